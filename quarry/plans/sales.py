"""Retail order-line reports: best days, top lines, customers, periods.

Input is the order-line table as delivered (see
``quarry.sources.delimited.ORDER_LINE_SCHEMA``), either read from drop files
or from a Parquet copy.  A line's amount is quantity times unit price, exact to
the cent (``quarry.functions.money.line_amount``); the booked SALES column is
not used because it does not always equal that product.  Every row counts,
repeated and re-sent rows included, whatever its STATUS.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.money import TOTAL_TYPE, line_amount, total
from quarry.operators.topk import best_per_group, top_k, top_k_distinct
from quarry.sources.delimited import read_order_line_files, with_order_ts
from quarry.sources.tables import read_table


def with_day_and_amount(lines: DataFrame) -> DataFrame:
    """Add ``day`` (calendar date of the strictly parsed order time) and ``amount``."""
    if "order_ts" not in lines.columns:
        lines = with_order_ts(lines)
    return lines.withColumn("day", F.to_date("order_ts")).withColumn(
        "amount", line_amount("QUANTITYORDERED", "PRICEEACH")
    )


def daily_totals(lines: DataFrame) -> DataFrame:
    """``day, total_sales`` for every day that has at least one row.

    Rows without a day are grouped too and their single group is dropped
    after aggregating: filtering first would make the optimizer evaluate the
    date parse twice per row (once in the filter, once in the projection).
    """
    days = with_day_and_amount(lines).groupBy("day").agg(total("amount").alias("total_sales"))
    return days.where(F.col("day").isNotNull())


def best_selling_days(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` days with the highest total of quantity times unit price.

    Ties go to the earlier day.  The aggregate holds one row per day, so the
    final top-k merges at most (days x tasks) rows whatever the input size.
    """
    days = daily_totals(lines)
    ranked = top_k(days, [F.col("total_sales").desc(), F.col("day").asc()], k)
    return ranked.select("day", "total_sales", F.col("rank").cast("int"))


def top_order_lines(lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` single order lines with the highest amount.

    Ties go to the smaller order number, line number and source file; rows
    that are identical may fill several places.
    """
    priced = with_day_and_amount(lines).where(F.col("amount").isNotNull())
    order = [
        F.col("amount").desc(),
        F.col("ORDERNUMBER").asc(),
        F.col("ORDERLINENUMBER").asc(),
        F.col("SOURCE_FILE").asc(),
        F.col("QUANTITYORDERED").asc(),
        F.col("PRICEEACH").asc(),
    ]
    ranked = top_k(priced.select("ORDERNUMBER", "ORDERLINENUMBER", "QUANTITYORDERED", "PRICEEACH", "SOURCE_FILE", "amount"), order, k)
    return ranked.select(
        F.col("rank").cast("int"), "ORDERNUMBER", "ORDERLINENUMBER", "QUANTITYORDERED", "PRICEEACH", "amount"
    )


def top_order_amounts(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest distinct (order, line amount) pairs; ties to the smaller order.

    Amounts are handled as whole cents so each task can keep just its own k
    best distinct pairs; only those are shuffled, never every distinct pair.
    """
    priced = with_day_and_amount(lines).where(F.col("amount").isNotNull())
    cents = priced.select("ORDERNUMBER", (F.col("amount") * 100).cast("bigint").alias("cents"))
    ranked = top_k_distinct(cents, [("cents", False), ("ORDERNUMBER", True)], k)
    return ranked.select(
        "ORDERNUMBER", (F.col("cents").cast(TOTAL_TYPE) / 100).cast(TOTAL_TYPE).alias("amount"), F.col("rank").cast("int")
    )


def monthly_sales_totals(lines: DataFrame) -> DataFrame:
    """Per calendar (year, month) of the order day: total, line count, distinct orders."""
    dated = with_day_and_amount(lines)
    months = dated.groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(
        total("amount").alias("total_sales"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("ORDERNUMBER").alias("n_orders"),
    )
    # Rows without a day form one group, dropped after aggregating (see daily_totals).
    return months.where(F.col("year").isNotNull())


def best_day_per_year(lines: DataFrame) -> DataFrame:
    """For each calendar year, the day with the highest total; ties to the earlier day."""
    days = daily_totals(lines).withColumn("year", F.year("day"))
    best = best_per_group(days, ["year"], F.col("total_sales"), F.col("day"), ["day", "total_sales"])
    return best.select(F.col("year").cast("int"), "day", F.col("total_sales").cast(TOTAL_TYPE))


def customer_totals(lines: DataFrame) -> DataFrame:
    """Per customer name exactly as delivered: total amount and line count.

    One customer may hold a large share of all lines; the partial aggregate
    before the shuffle reduces each task's share of it to a single row.
    """
    priced = with_day_and_amount(lines)
    return priced.groupBy("CUSTOMERNAME").agg(
        total("amount").alias("total_sales"), F.count(F.lit(1)).alias("n_lines")
    )


def top_customers(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest total; ties to the smaller name."""
    ranked = top_k(customer_totals(lines), [F.col("total_sales").desc(), F.col("CUSTOMERNAME").asc()], k)
    return ranked.select("CUSTOMERNAME", "total_sales", "n_lines", F.col("rank").cast("int"))


def productline_yearly_totals(lines: DataFrame) -> DataFrame:
    """Total amount and line count per (PRODUCTLINE, YEAR_ID) as booked."""
    priced = with_day_and_amount(lines)
    return priced.groupBy("PRODUCTLINE", "YEAR_ID").agg(
        total("amount").alias("total_sales"), F.count(F.lit(1)).alias("n_lines")
    )


def approx_distinct_customers_per_year(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer names per booked year.

    The sketch has fixed size per group, so memory does not grow with the
    number of customers.
    """
    return lines.groupBy("YEAR_ID").agg(
        F.approx_count_distinct("CUSTOMERNAME", rsd=rsd).cast("bigint").alias("n_customers")
    )


def approx_line_amount_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line amount per booked year.

    ``percentile_approx`` keeps a bounded quantile summary per group; its rank
    error is at most 1/accuracy of the group's row count.
    """
    priced = with_day_and_amount(lines).where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], accuracy)
    return priced.groupBy("YEAR_ID").agg(q.alias("_q")).select(
        "YEAR_ID", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90")
    )


def late_order_lines(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Rows that arrived in a later drop file than their order day suggests.

    Each drop file's typical day is its median order day (bounded-memory
    ``percentile_approx``).  A file's ``watermark_day`` is the latest typical
    day among the files before it (SOURCE_FILE order); a row is late when its
    day is earlier than its file's watermark, and ``lag_days`` is the gap.
    The per-file table has one row per drop file; the join back to the rows
    is left to the planner (adaptive execution broadcasts it when small).
    """
    dated = with_day_and_amount(lines)
    day_num = F.date_diff("day", F.lit("1970-01-01").cast("date"))
    per_file = dated.groupBy("SOURCE_FILE").agg(F.percentile_approx(day_num, 0.5, accuracy).alias("_median"))
    # Rows without a day fail the join condition below, so they need no filter.
    earlier = Window.orderBy("SOURCE_FILE").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_file.select(
        "SOURCE_FILE",
        F.date_add(F.lit("1970-01-01").cast("date"), F.max("_median").over(earlier)).alias("watermark_day"),
    )
    joined = dated.join(marks, "SOURCE_FILE").where(F.col("day") < F.col("watermark_day"))
    return joined.select(
        "ORDERNUMBER", "ORDERLINENUMBER", "SOURCE_FILE", "day", "watermark_day",
        F.date_diff("watermark_day", "day").alias("lag_days"),
    )


# ---------------------------------------------------------------------------
# Bindings to a folder of tables / drop files.


def order_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def best_selling_days_from_files(spark: SparkSession, drop_folder: str, k: int = 10) -> DataFrame:
    """Flagship job: read the drop files and rank the best days."""
    return best_selling_days(read_order_line_files(spark, drop_folder), k)


def top_order_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_order_lines(order_lines_table(spark, folder))


def top_order_amounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_order_amounts(order_lines_table(spark, folder))


def monthly_sales_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_sales_totals(order_lines_table(spark, folder))


def best_day_per_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return best_day_per_year(order_lines_table(spark, folder))


def top_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers(order_lines_table(spark, folder))


def productline_yearly_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return productline_yearly_totals(order_lines_table(spark, folder))


def approx_distinct_customers_per_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_customers_per_year(order_lines_table(spark, folder))


def late_order_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_order_lines(order_lines_table(spark, folder))


def approx_line_amount_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_line_amount_quantiles(order_lines_table(spark, folder))
