"""Top-k selection with a total order and a 1-based rank column.

``orderBy(...).limit(k)`` is planned as ``TakeOrderedAndProject``: every task
keeps only its own k best rows and one final task merges them, so no full sort
or shuffle of the input happens.  The rank is numbered afterwards over at most
k rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order`` with ``rank_col`` 1..k.

    ``order`` must be a total order over the rows that should be told apart;
    otherwise which tied rows are kept is not repeatable.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def best_per_group(df: DataFrame, keys: Sequence[str], value: Column, tiebreak: Column, cols: Sequence[str]) -> DataFrame:
    """Per group, the row with the highest ``value``; ties to the smallest ``tiebreak``.

    Planned as an ordinary aggregate of a struct (partial aggregation before
    the shuffle), so a hot group costs no more than any other group.
    """
    ranked = F.min(F.struct((-value).alias("_neg"), tiebreak.alias("_tie"), *[F.col(c) for c in cols]))
    picked = df.groupBy(*keys).agg(ranked.alias("_best"))
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def _local_distinct_top(columns: list[str], ascending: list[bool], k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for batch in batches:
            both = batch if best is None else pd.concat([best, batch], ignore_index=True)
            best = both.drop_duplicates().sort_values(columns, ascending=ascending, kind="mergesort").head(k)
        if best is not None:
            yield best

    return run


def top_k_distinct(df: DataFrame, order: Sequence[tuple[str, bool]], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` best distinct rows of ``df`` (integer columns only) with a rank.

    ``order`` lists ``(column, ascending)`` pairs covering every column, so it
    is a total order on distinct rows.  Each task keeps only its own k best
    distinct rows (a set's k best distinct rows are always among the union of
    its parts' k best), so at most k rows per task are shuffled instead of
    every distinct row.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    names = [c for c, _ in order]
    if sorted(names) != sorted(df.columns):
        raise ValueError("order must cover every column exactly once")
    local = df.select(*names).mapInPandas(
        _local_distinct_top(names, [asc for _, asc in order], k), df.select(*names).schema
    )
    spark_order = [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]
    return top_k(local.distinct(), spark_order, k, rank_col).select(*df.columns, rank_col)
