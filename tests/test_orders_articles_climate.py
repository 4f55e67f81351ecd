"""Histories, baskets, cohorts, keywords, languages and temperatures against SQL and by hand."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.plans import climate


def test_a_steady_rise_is_found_under_the_seasons(spark):
    days = [dt.date(2001, 1, 1) + dt.timedelta(days=i) for i in range(0, 4000, 3)]
    rows = [("s", str(d), str(round(10 * (d.month % 7) + i * 0.003, 6)), str(round(10 * (d.month % 7) + i * 0.003, 6))) for i, d in enumerate(days)]
    rows += [("once", "2001-01-01", "1", "2"), ("bad", "2001-01-01", "M", "2")]
    table = spark.createDataFrame(rows, "station string, date string, temperaturemin string, temperaturemax string")
    found = {r.station: r for r in climate.warming_trends(table).collect()}
    assert set(found) == {"s", "once"} and found["once"].trend is None and found["once"].std_error is None
    assert abs(found["s"].trend - 3.6525) < 1e-6 and found["s"].std_error < 1e-4
    assert {r.anomaly for r in climate.monthly_anomalies(table.where(F.col("station") == "once")).collect()} == {0.0}
