"""Token files: documents as lists of token ids in Parquet, in document order.

Ids are a list column with dictionary or delta encoding.  Row groups and pages are
small enough that, with the column and offset indexes Parquet keeps, a reader gets
the ids of a few documents, or only the counts, without reading the rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.chunk_cache import ChunkCache
from quarry.llm.spans import SMALL_BYTES, WHITE, extended, slices, text_bytes, word_spans
from quarry.session import work_path
from quarry.sources.tables import read_table

#: Parquet writer options by encoding of the ids.
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}

_cache: dict[str, ChunkCache] = {}


def word_cache(tokenizer: str) -> ChunkCache:
    """This worker's cache for a tokenizer; only the last tokenizer's is kept."""
    if tokenizer not in _cache:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        loaded = Tokenizer.from_str(tokenizer)
        loaded.encode_special_tokens = True
        _cache.clear()
        _cache[tokenizer] = ChunkCache(lambda texts: [e.ids for e in loaded.encode_batch_fast(texts, add_special_tokens=False)])
    return _cache[tokenizer]


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, *, doc_id: str = "doc_id", text: str = "text",
    keep: Sequence[str] = (), encoding: str = "dictionary", row_group_bytes: int = 32 << 20, page_rows: int = 1000,
) -> None:
    """Encode ``text`` and write one row per document to ``path``, ascending by ``doc_id``.

    ``tokenizer`` is the JSON of a tokenizer that drops white space between words.
    ``end_id`` closes every document; a null or empty text is that id alone.
    Documents without an id come first; those with equal ids stand together in any
    order.  Columns: ``doc_id``, those of ``keep`` (other than the names that
    follow), ``part`` and ``part_start`` (the file part and the ids before the
    document in it), ``n_tokens`` and ``ids``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # one vocabulary: a few megabytes
    made = {"part": "int", "part_start": "long", "n_tokens": "long", "ids": "array<int>"}
    kept = [doc_id, *(c for c in keep if c not in {doc_id, *made})]
    wanted = list(dict.fromkeys([*kept, text]))
    rows = (
        docs.select([docs[c] for c in wanted])
        .repartitionByRange(doc_id)
        .sortWithinPartitions(doc_id)
        .select(*wanted, F.spark_partition_id().alias("__part"))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, before = word_cache(shared.value), 0
        for batch in slices(batches, text, size=SMALL_BYTES):
            data, offsets = text_bytes(batch.column(text))
            starts, ends, words = word_spans(data, offsets, ~WHITE)
            found, counts = cache.lookup(data, starts, ends)
            edges = np.concatenate([[0], np.cumsum(counts)])[words]
            found = np.insert(found, edges[1:], end_id)
            edges += np.arange(len(edges))
            columns = [
                batch.column("__part"), pa.array(before + edges[:-1]), pa.array(np.diff(edges)),
                pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(found.astype(np.int32))),
            ]
            before += int(edges[-1])
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + columns, kept + [*made])

    options = ENCODINGS[encoding] | {"parquet.block.size": row_group_bytes, "parquet.page.row.count.limit": page_rows}
    rows.mapInArrow(encode, extended(rows, kept, made)).write.options(**options).option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files with ``start``, the number of ids before each document.

    Selecting columns reaches the scan: counts and starts are read without the ids.
    """
    rows = spark.read.parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per file part, as many as shuffle partitions at most
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    return rows.join(F.broadcast(shifts), "part").withColumn("start", F.col("part_start") + F.col("shift")).drop("part", "part_start", "shift")


def add_checksum(tokens: DataFrame, ids: str = "ids", checksum: str = "ids_crc32") -> DataFrame:
    """Replace the ids by the unsigned CRC-32 of them as little-endian 32-bit integers; null counts as none."""
    kept = [c for c in tokens.columns if c not in (ids, checksum)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(ids)
            little = column.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            crc = pa.array([zlib.crc32(little[a:b]) for a, b in zip([0, *ends], ends)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [crc], kept + [checksum])

    return tokens.mapInArrow(sums, extended(tokens, kept, {checksum: "long"}))


def document_token_index(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and list start, length and checksum of each."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = work_path(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer, end_id=1)
    tokens = read_token_files(spark, path)
    return add_checksum(tokens.select("doc_id", "start", "n_tokens", "ids"))
