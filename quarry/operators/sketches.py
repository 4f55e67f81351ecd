"""Bounded-memory frequency sketch.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``counters`` entries
per task.  Each Arrow batch is counted exactly and folded into the summary;
whenever the summary holds more than ``counters`` values, the
(counters+1)-th largest count is subtracted from every entry and entries that
drop to zero are removed.  A value's estimate never exceeds its true count and
undercounts it by at most (rows in the task) / (counters + 1).  The per-task
summaries are then summed by an ordinary aggregate, so the total error stays
below N / (counters + 1) and no task ever holds more than ``counters`` plus
one batch of values.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summarise(column: str, counters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({column: summary.index.astype(object), "n_est": summary.values.astype("int64")})

    return run


def heavy_hitters(values: DataFrame, column: str, counters: int = 2000) -> DataFrame:
    """Candidate frequent values with lower-bound counts ``n_est``.

    Every value whose count exceeds N / (counters + 1) appears in the result.
    """
    schema = f"`{column}` string, n_est bigint"
    partial = values.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _summarise(column, counters), schema
    )
    return partial.groupBy(column).agg(F.sum("n_est").alias("n_est"))
