"""Starting and bounding streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, available_now: bool, processing_time: str | None) -> DataStreamWriter:
    """``availableNow`` processes what is there and stops; otherwise run continuously."""
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def run_to_end(query: StreamingQuery, timeout_s: float = 600.0) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; stop it if it overruns."""
    finished = query.awaitTermination(timeout_s)
    if not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_writer(df: DataFrame, name: str | None, checkpoint: str, mode: str) -> DataStreamWriter:
    """A writer with output mode and checkpoint; named only when ``name`` is given
    (names must be unique among the session's active queries)."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.queryName(name) if name else writer
