"""Streaming order-line ingest: every micro-batch is quarantined and upserted.

The invalid rows of a micro-batch overwrite only what the same micro-batch
put into quarantine before, and its valid rows are merged into the
clean table laid out by order-number range (see ``quarry.plans.ingest``); both steps give the
same result when a batch is replayed, so together with the source checkpoint
the clean table is exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.money import TOTAL_TYPE, line_amount, total
from quarry.operators.upsert import merge_latest, read_summary
from quarry.plans.ingest import KEYS, ORDERS_PER_BUCKET, ingest_batch, order_range_bucket
from quarry.streaming.runner import stream_writer, with_trigger


def start_order_line_ingest(
    lines: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    orders_per_bucket: int = ORDERS_PER_BUCKET,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, clean_path, quarantine_path, orders_per_bucket, f"stream-{batch_id}")

    writer = stream_writer(lines, name, checkpoint, "append").foreachBatch(load)
    return with_trigger(writer, available_now, processing_time).start()


def status_totals(before: DataFrame, after: DataFrame, totals: DataFrame | None) -> DataFrame:
    """``totals`` per STATUS after some order lines changed: theirs before are taken off, theirs after added."""
    def counted(lines: DataFrame, sign: int) -> DataFrame:
        return lines.select("STATUS", F.lit(sign).cast("long").alias("n_lines"), (F.col("amount") * sign).cast(TOTAL_TYPE).alias("total_amount"))

    changes = counted(after, 1).unionByName(counted(before, -1))
    summed = (changes if totals is None else changes.unionByName(totals)).groupBy("STATUS").agg(
        F.sum("n_lines").alias("n_lines"), total("total_amount").alias("total_amount")
    )
    return summed.where("n_lines > 0")


def start_order_status(
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    orders_per_bucket: int = ORDERS_PER_BUCKET,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the number and value of order lines in each status current, each line counting by its latest row.

    The lines and the totals are published together after every micro-batch, so a batch
    that is replayed finds its own lines there and changes nothing.
    """
    amount = line_amount("QUANTITYORDERED", "PRICEEACH").alias("amount")
    current = lines.select(*KEYS, "SOURCE_FILE", "STATUS", amount)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(
            batch, out_path, KEYS, ["SOURCE_FILE", "STATUS", "amount"],
            bucket=order_range_bucket(orders_per_bucket), summarise=status_totals,
        )

    writer = stream_writer(current, name, checkpoint, "append").foreachBatch(merge)
    return with_trigger(writer, available_now, processing_time).start()


def read_order_status(spark: SparkSession, out_path: str) -> DataFrame:
    """``STATUS, n_lines, total_amount`` after the last micro-batch."""
    totals = read_summary(spark, out_path)
    return totals if totals is not None else spark.createDataFrame([], f"STATUS string, n_lines long, total_amount {TOTAL_TYPE}")
