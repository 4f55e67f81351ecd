"""Overall ranges of several columns in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_ranges(df: DataFrame, columns: Sequence[str], with_counts: bool = True) -> DataFrame:
    """One row per column: ``column, lo, hi`` (and ``n_values``, non-null count).

    All columns are aggregated in a single scan; the one-row result is then
    unpivoted, so the cost does not grow with the number of columns.
    """
    aggs: list[Column] = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"), F.count(c).alias(f"{c}__n")]
    one = df.agg(*aggs)
    fields = []
    for c in columns:
        parts = [
            F.lit(c).alias("column"),
            F.col(f"{c}__lo").cast("double").alias("lo"),
            F.col(f"{c}__hi").cast("double").alias("hi"),
        ]
        if with_counts:
            parts.append(F.col(f"{c}__n").alias("n_values"))
        fields.append(F.struct(*parts))
    return one.select(F.inline(F.array(*fields)))
