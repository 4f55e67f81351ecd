"""Running counts over streams: word frequencies and yearly revenue totals.

* Word counts run as a stateful aggregate in update mode; each micro-batch
  emits only the words it changed, and they become a part of the table of their
  own.  Readers take the largest count per word (counts only grow, so the largest
  is the latest and a replayed batch changes nothing).  Now and then the parts are
  put together, so a batch costs about what it changed.
* Yearly totals aggregate per (year, ledger) - a state of years x ledgers
  rows - and rebuild the per-year report from that state after every batch;
  counting distinct ledgers this way needs no distinct aggregate on the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.versions import latest_snapshot, new_folder, publish, read_parts, read_version, write_snapshot
from quarry.plans.text import line_words
from quarry.streaming.runner import stream_writer, with_trigger


#: Parts of the word table that are put together into one.
MAX_PARTS = 16


def latest_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(F.max("n").alias("n"))


def start_word_counts(
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    max_parts: int = MAX_PARTS,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    counts = line_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = read_version(spark, out_path).parts
        if len(parts) >= max_parts:
            batch = latest_counts(batch.unionByName(read_parts(spark, out_path, list(parts.values()))))
            parts = {}
        folder = new_folder()
        batch.write.parquet(f"{out_path}/{folder}")
        publish(spark, out_path, {**parts, folder: folder})

    writer = stream_writer(counts, name, checkpoint, "update").foreachBatch(merge)
    return with_trigger(writer, available_now, processing_time).start()


def read_word_counts(spark: SparkSession, out_path: str) -> DataFrame:
    parts = read_parts(spark, out_path, list(read_version(spark, out_path).parts.values()))
    return latest_counts(parts if parts is not None else spark.createDataFrame([], "word string, n bigint"))


def start_yearly_totals(
    entries: DataFrame,
    out_path: str,
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    dated = entries.where(F.col("year").isNotNull())
    per_ledger = dated.groupBy("year", "source").agg(
        F.sum(F.col("euros").cast("bigint")).alias("total_euros"), F.count(F.lit(1)).alias("n_entries")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        report = batch.groupBy("year").agg(
            F.coalesce(F.sum("total_euros"), F.lit(0)).cast("bigint").alias("total_euros"),
            F.sum("n_entries").cast("bigint").alias("n_entries"),
            F.count_distinct("source").alias("n_sources"),
        )
        write_snapshot(report, out_path)

    writer = stream_writer(per_ledger, name, checkpoint, "complete").foreachBatch(publish)
    return with_trigger(writer, available_now, processing_time).start()


def read_yearly_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """The current yearly report: the newest snapshot."""
    return latest_snapshot(spark, out_path)
