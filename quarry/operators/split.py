"""Repeatable random train/test splits that leave rows where they are.

Each row falls into one of many buckets by a seeded hash of its content, and the
first buckets make up the training part.  One count per bucket says where to stop, so
the split depends on the rows and the seed alone, not on files, partitions or cores.
Copies of one row share a bucket; where they are many, they are divided by count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000
#: A bucket with more than one row in so many is divided row by row.
HEAVY = 200
#: Copies of one row that a task restores from their count at a time.
COPIES = 100_000


def _hash(seed: int, columns: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]), F.lit(buckets))


def _first_buckets(counts: dict[int, int], fraction: float) -> int:
    """The bucket at which the rows before it come closest to ``fraction`` of all."""
    target, before, best = fraction * sum(counts.values()), 0, (float("inf"), 0)
    for bucket in sorted(counts):
        best = min(best, (abs(before - target), bucket))
        before += counts[bucket]
    return min(best, (abs(before - target), BUCKETS))[1]


def random_split(df: DataFrame, fraction: float = 0.7, seed: int = 1, flag: str = "is_train") -> DataFrame:
    """Every row of ``df`` once, with boolean ``flag`` true for about ``fraction`` of them, drawn at random."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    columns = df.columns
    bucket = _hash(seed, columns, BUCKETS)
    counts = {r["bucket"]: r["count"] for r in df.groupBy(bucket.alias("bucket")).count().collect()}  # at most BUCKETS rows
    heavy = [b for b, n in counts.items() if n > 1 and n * HEAVY > sum(counts.values())]  # fewer than HEAVY
    stop = _first_buckets({b: n for b, n in counts.items() if b not in heavy}, fraction)
    if not heavy:
        return df.withColumn(flag, bucket < stop)
    light = df.where(~bucket.isin(heavy)).withColumn(flag, bucket < stop)
    # Copies are alike, so a count stands for them: the shuffle carries one row per task and value.
    draw = _hash(seed + 1, columns, 1_000_000) / 1_000_000
    values = df.where(bucket.isin(heavy)).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    parts = values.withColumn("_train", F.floor(F.col("_n") * fraction + draw)).withColumn(
        "_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1, F.lit(COPIES).cast("bigint")))
    )
    copies = parts.repartition("_from", *columns).withColumn(
        "_copy", F.explode(F.sequence("_from", F.least(F.col("_n"), F.col("_from") + COPIES) - 1))
    )
    return light.unionByName(copies.select(*columns, (F.col("_copy") < F.col("_train")).alias(flag)))
