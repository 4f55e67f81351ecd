"""Temperatures against what is usual: monthly anomalies and long trends per weather station.

Input is the weather table as text.  A row counts if its date is valid and both
temperatures are plain numbers; its temperature is the mean of the two.  Days are added
up once, inside each task, and everything else works on sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import iso_date, plain_decimal
from quarry.sources.tables import read_table

#: Days in ten years, leap days included.
DAYS_PER_DECADE = 3652.5


def daily_temperatures(raw: DataFrame) -> DataFrame:
    """``station, date, twice, n``: the exact sum of both temperatures over the day's rows, and their number."""
    cells = [plain_decimal(c, 20, 6) for c in ("temperaturemin", "temperaturemax")]
    rows = raw.select("station", iso_date("date").alias("date"), (cells[0] + cells[1]).alias("twice"))
    return rows.where("date is not null and twice is not null").groupBy("station", "date").agg(
        F.sum("twice").alias("twice"), F.count(F.lit(1)).alias("n")
    )


def monthly_anomalies(raw: DataFrame) -> DataFrame:
    """How far each month's mean temperature at a station lies from that of the same month in all years.

    Returns ``station, year, month, n_days, mean_temperature, normal, anomaly``; the normals
    come from the monthly sums, not from a second look at the days.
    """
    months = daily_temperatures(raw).groupBy("station", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("twice").alias("twice"), F.sum("n").alias("n")
    )

    def mean(twice: Column, n: Column) -> Column:
        return twice.cast("double") / (2 * n)

    years = Window.partitionBy("station", "month")
    here = mean(F.col("twice"), F.col("n"))
    normal = mean(F.sum("twice").over(years), F.sum("n").over(years))
    return months.select("station", "year", "month", "n_days", here.alias("here"), normal.alias("normal")).select(
        "station", "year", "month", "n_days", F.round("here", 6).alias("mean_temperature"),
        F.round("normal", 6).alias("normal"), F.round(F.col("here") - F.col("normal"), 6).alias("anomaly"),
    )


def warming_trends(raw: DataFrame) -> DataFrame:
    """The steady change of each station's temperature apart from the seasons, in degrees per decade.

    Least squares with one level per calendar month and a common slope: the slope only sees
    how days differ from the mean day of their month, so sums per station and month suffice.
    Returns ``station, n_days, trend, std_error``, null where the days don't determine them.
    """
    day = F.datediff("date", F.lit("2000-01-01").cast("date")).cast("double")
    days = daily_temperatures(raw).select(
        "station", F.month("date").alias("month"), day.alias("x"), (F.col("twice").cast("double") / (2 * F.col("n"))).alias("y")
    )
    months = days.groupBy("station", "month").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("xx"), F.var_pop("y").alias("yy"), F.covar_pop("x", "y").alias("xy")
    )
    sums = [F.sum(F.col("n") * F.col(c)).alias(c) for c in ("xx", "yy", "xy")]
    stations = months.groupBy("station").agg(F.sum("n").alias("n_days"), (F.sum("n") - F.count(F.lit(1)) - 1).alias("free"), *sums)
    slope = F.when(F.col("xx") > 0, F.col("xy") / F.col("xx"))
    left = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    error = F.when((F.col("free") > 0) & (F.col("xx") > 0), F.sqrt(left / F.col("free") / F.col("xx")))
    return stations.select(
        "station", "n_days", (slope * DAYS_PER_DECADE).alias("trend"), (error * DAYS_PER_DECADE).alias("std_error")
    )


def weather_monthly_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_anomalies(read_table(spark, folder, "weather_obs"))


def warming_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    return warming_trends(read_table(spark, folder, "weather_obs"))
