"""Live leaderboards over arriving order-line drop files.

* Best-selling days: a running sum per day (state holds one row per day, so it
  is bounded by the calendar, not by the number of lines); after every
  micro-batch the whole top-k is recomputed from that state and published.
* Highest distinct (order, amount) pairs: no state store at all.  The top-k of
  a set only changes when better pairs arrive, so each micro-batch combines its
  own distinct pairs with the previous top-k and publishes the new top-k.
  Pairs that are there already change nothing, so a replayed batch does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.money import TOTAL_TYPE, total
from quarry.operators.topk import top_k
from quarry.operators.versions import latest_snapshot, write_snapshot
from quarry.plans.sales import with_day_and_amount
from quarry.streaming.runner import stream_writer, with_trigger


def start_best_selling_days(
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    k: int = 10,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    show_each_batch: bool = False,
) -> StreamingQuery:
    """Keep ``day, total_sales, rank`` for the best ``k`` days at ``out_path``
    (and print it after every batch when ``show_each_batch``)."""
    days = with_day_and_amount(lines).groupBy("day").agg(total("amount").alias("total_sales"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        ranked = top_k(batch.where(F.col("day").isNotNull()), [F.col("total_sales").desc(), F.col("day").asc()], k)
        board = ranked.select("day", "total_sales", F.col("rank").cast("int"))
        write_snapshot(board, out_path)
        if show_each_batch:
            print(f"batch {batch_id}")
            read_leaderboard(board.sparkSession, out_path).orderBy("rank").show(k, truncate=False)

    writer = stream_writer(days, name, checkpoint, "complete").foreachBatch(publish)
    return with_trigger(writer, available_now, processing_time).start()


def read_leaderboard(spark: SparkSession, out_path: str) -> DataFrame:
    """The current leaderboard: the newest snapshot."""
    return latest_snapshot(spark, out_path)


def start_top_order_amounts(
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    k: int = 10,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the ``k`` highest distinct (ORDERNUMBER, amount) pairs seen so far."""
    priced = with_day_and_amount(lines).where(F.col("amount").isNotNull())
    pairs = priced.select("ORDERNUMBER", F.col("amount").cast(TOTAL_TYPE).alias("amount"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = batch.distinct()
        previous = latest_snapshot(spark, out_path)
        if previous is not None:
            candidates = candidates.unionByName(previous.select("ORDERNUMBER", "amount")).distinct()
        ranked = top_k(candidates, [F.col("amount").desc(), F.col("ORDERNUMBER").asc()], k)
        write_snapshot(ranked.select("ORDERNUMBER", "amount", F.col("rank").cast("int")), out_path)

    writer = stream_writer(pairs, name, checkpoint, "append").foreachBatch(publish)
    return with_trigger(writer, available_now, processing_time).start()
