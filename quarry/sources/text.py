"""Corpora as one row per line: ``doc, line_no, line``.

``read_text_lines`` scans text files (a folder or glob) with Spark's text
source.  A large file is split into blocks read by different tasks, so line
numbers are built from one small row per block: the block's first row id and
its line count.  Row ids are consecutive within a task, so a line's number is
its id minus its block's first id, plus the lines of the file's earlier
blocks.  The block table is joined back to the lines (broadcast by adaptive
execution while it is small); no file is ever gathered into one task and the
lines are not shuffled to be numbered.

``lines_from_documents`` splits a text column of a table into its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``: ``doc`` (file name), ``line_no`` (1-based), ``line``.

    Lines end only at ``\n``; any other character, a carriage return
    included, stays part of the line.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_name").alias("doc"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    blocks = raw.groupBy("_file", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset")
    )
    joined = raw.join(offsets, ["_file", "_block"])
    line_no = F.col("_offset") + F.col("_pos") - F.col("_first") + 1
    return joined.select("doc", line_no.cast("bigint").alias("line_no"), "line")


def lines_from_documents(df: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Split a text column into ``doc, line_no, line`` rows.

    One final line break is removed first, so a document ending in a newline
    has as many lines as the same text read from a file.
    """
    body = F.regexp_replace(F.col(text), r"\n$", "")
    return df.select(F.col(doc).alias("doc"), F.posexplode(F.split(body, "\n")).alias("_i", "line")).select(
        "doc", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line"
    )
