"""Keep-the-latest-row-per-key tables on plain Parquet.

``latest_per_key`` is an aggregate of ``max(struct(order..., rest...))``, so
it runs with partial aggregation (a key re-sent a million times is combined
inside each task before the shuffle) and breaks every tie deterministically.

``merge_latest`` upserts into a table that is cut into buckets of the key.  Only
the buckets that receive updates are read and merged; they are written anew beside
the old ones and published together (see ``quarry.operators.versions``), so a merge
that stops halfway changes nothing.  Merging is idempotent: merging the same rows
again, or a superset of earlier input, gives the same table as one merge over
everything.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.versions import KEPT, Version, folder_names, new_folder, publish, read_parts, read_version
from quarry.session import checkpoint_root

BUCKET = "_bucket"
SUMMARY = "summary"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order``, then by the remaining columns."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def read_latest_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """The table at ``path``, or None if it does not exist yet; ``version`` asks for a former one."""
    parts = read_version(spark, path, version).parts
    return read_parts(spark, path, [folder for name, folder in parts.items() if name != SUMMARY])


def read_summary(spark: SparkSession, path: str) -> DataFrame | None:
    """What ``summarise`` gave at the last merge, or None."""
    parts = read_version(spark, path).parts
    return read_parts(spark, path, [parts[SUMMARY]] if SUMMARY in parts else [])


def merge_latest(
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[str],
    buckets: int = 64,
    bucket: Column | None = None,
    spread: int = 16,
    keep: int | None = KEPT,
    summarise: Callable[[DataFrame, DataFrame, DataFrame | None], DataFrame] | None = None,
    stored: bool = False,
) -> Version:
    """Upsert ``updates`` into the table at ``path``, latest row per key winning; returns the new version.

    Rows are laid out by ``bucket`` (an int expression of the keys) or, by
    default, by a hash of the keys into ``buckets`` buckets.  A layout that
    follows how keys arrive (e.g. ranges of increasing order numbers) lets a
    batch touch only a few buckets.  Each bucket's rows are spread over up to
    ``spread`` tasks (by a hash of the key), so even a bucket holding a large
    share of the table is merged and written in parallel.

    ``summarise(before, after, summary)`` gets the touched buckets' rows before and
    after the merge and the last summary; its rows are published with the version.

    A merge into an existing table reads the updates twice and checkpoints them for that;
    ``stored`` says that they come from a checkpoint already.
    """
    spark = updates.sparkSession
    if bucket is None:
        bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))
    bucket = bucket.cast("int")
    columns = updates.columns
    current = read_version(spark, path)
    latest = latest_per_key(updates, keys, order)  # combines re-sent rows inside each task
    before = updates.limit(0)
    if current.parts:
        if not stored:
            checkpoint_root(spark)
            updates = latest = latest.checkpoint()
        # One small number for each touched bucket, as many as the version's own file holds at most.
        touched = [str(r[0]) for r in updates.select(bucket).distinct().collect()]
        if not touched and summarise is None:
            return current
        existing = read_parts(spark, path, [current.parts[name] for name in touched if name in current.parts])
        before = existing.select(*columns) if existing is not None else before
    # `_part` depends only on the key, so grouping by it as well changes no group but lets the
    # aggregate reuse the (bucket, part) partitioning: one shuffle, at most `spread` files per bucket.
    part = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(spread)).cast("int")
    staged = before.unionByName(latest).withColumn(BUCKET, bucket).withColumn("_part", part)
    merged = latest_per_key(staged.repartition(BUCKET, "_part"), [*keys, BUCKET, "_part"], order).drop("_part")
    folder = new_folder()
    merged.write.partitionBy(BUCKET).parquet(f"{path}/{folder}")
    prefix = f"{BUCKET}="
    written = {name.removeprefix(prefix): f"{folder}/{name}" for name in folder_names(spark, f"{path}/{folder}") if name.startswith(prefix)}
    parts = {**current.parts, **written}
    if summarise is not None:
        after = read_parts(spark, path, list(written.values()))
        last = read_parts(spark, path, [current.parts[SUMMARY]] if SUMMARY in current.parts else [])
        parts[SUMMARY] = new_folder()
        summary = summarise(before, after.select(*columns) if after is not None else before, last)
        summary.coalesce(1).write.parquet(f"{path}/{parts[SUMMARY]}")
    return publish(spark, path, parts, keep)
