"""Substring dedup: remove passages that an earlier document already has.

Lines are cut into sentences, and long sentences into pieces at places that their words
choose, so that equal passages give equal pieces wherever they stand.  Normalised forms
are grouped by digest over the whole corpus.  The earliest occurrence stays.  Later ones go if, with their repeated
neighbours, they make a passage of enough words; a repeated phrase on its own stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.spans import BASE, LOWER, WHITE, extended, mix, prefix_hashes, ragged, slices, span_hashes, text_bytes, word_spans
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

#: Words that a removed passage has at least.
MIN_WORDS = 10
#: Sentences of at least ``LONG`` words are cut, about once or more in ``PIECE`` words.  With
#: these lengths, of any 50 words that an earlier text has in a row, at least ten are found.
LONG, PIECE = 20, 12

NEWLINE = ord("\n")
STOPS = np.zeros(256, dtype=bool)
STOPS[[ord(c) for c in ".!?"]] = True


def piece_starts(hashes: np.ndarray, sentence: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The words before which long sentences are cut.

    Of each ``PIECE`` words in a row, the one is chosen whose hash with the next word is
    least.  In a phrase said over and over, only the first choice counts.
    """
    if len(hashes) <= PIECE:
        return np.zeros(0, np.int64)
    low = np.uint64(0xFFFFFFFF)
    least = (mix(hashes[:-1] * np.uint64(BASE) + hashes[1:]) & ~low) | np.arange(len(hashes) - 1, dtype=np.uint64)
    for step in (1, 2, 4, PIECE - 8):
        least = np.minimum(least[:-step], least[step:])
    least = least[(sentence[PIECE:] == sentence[:-PIECE]) & (sizes[sentence[PIECE:]] >= LONG)]
    least = least[np.append(True, least[1:] != least[:-1])[:len(least)]]
    at = (least & low).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] & ~low != least[:-1] & ~low) | (sentence[at[1:]] != sentence[at[:-1]])
    return at[new]


def units(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sentences of each text, long ones in pieces: start and end byte (white space after it included), row, words and hash.

    A sentence ends with its line, or with white space after a full stop, question or
    exclamation mark.  The hash is that of its words in lower case.  That of a piece
    covers at least ``MIN_WORDS`` words of its sentence, so common short phrases do not match.
    """
    data, rows = text_bytes(column)
    starts, ends, word_rows = word_spans(data, rows, ~WHITE)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none.astype(np.uint64)
    row_of = np.repeat(np.arange(len(column)), np.diff(word_rows))
    hashes = span_hashes(prefix_hashes(LOWER[data]), starts, ends)
    lines = np.concatenate([[0], np.cumsum(data == NEWLINE)])[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (row_of[1:] != row_of[:-1]) | (lines[1:] != lines[:-1]) | STOPS[data[ends[:-1] - 1]]
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(starts)))
    sentence = np.repeat(np.arange(len(first)), sizes)
    stops = first + sizes
    new[piece_starts(hashes, sentence, sizes)] = True
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(starts)))
    long = sizes[sentence[first]] >= LONG
    from_ = np.where(long, np.minimum(first, stops[sentence[first]] - MIN_WORDS), first)
    covered = np.where(long, np.maximum(first + counts - from_, MIN_WORDS), counts)
    # The hash depends on the order of the words: each is weighted by its place.
    words, begin = ragged(from_, covered), np.cumsum(covered) - covered
    place = (words - np.repeat(from_, covered)).astype(np.uint64)
    total = mix(np.add.reduceat(mix(hashes[words] + place * np.uint64(BASE)), begin) + covered.astype(np.uint64))
    return starts[first], np.minimum(np.append(starts[first][1:], len(data)), rows[1:][row_of[first]]), row_of[first], counts, total


def cut(batch: pa.RecordBatch, text: str, flags: str, min_words: int) -> list[pa.Array]:
    """Cut runs of flagged sentences out of each text: what is left, and start and end character of each cut."""
    column = batch.column(text)
    data, rows = text_bytes(column)
    starts, ends, row_of, words, _ = units(column)
    lists = batch.column(flags)
    flagged_rows = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    flagged = np.zeros(len(starts) + 1, bool)
    flagged[np.searchsorted(row_of, flagged_rows) + lists.flatten().to_numpy(zero_copy_only=False)] = True
    flagged = flagged[:len(starts)]
    new = np.ones(len(starts), bool)
    new[1:] = (flagged[1:] != flagged[:-1]) | (row_of[1:] != row_of[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    if len(first):
        gone = flagged[first] & (np.add.reduceat(words, first) >= min_words)
        first, last = first[gone], last[gone]
    from_, to = starts[first], ends[last]
    marks = np.zeros(len(data) + 1, np.int8)
    np.add.at(marks, from_, 1)
    np.add.at(marks, to, -1)
    keep = np.cumsum(marks[:-1], dtype=np.int8) == 0
    edges = np.concatenate([[0], np.cumsum(keep)])[rows].astype(np.int32)
    left = pa.Array.from_buffers(pa.string(), len(column), [None, pa.py_buffer(edges), pa.py_buffer(data[keep])])
    if column.null_count:
        left = pa.compute.if_else(column.is_valid(), left, None)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    cuts = np.searchsorted(row_of[first], np.arange(len(column) + 1)).astype(np.int32)
    base = characters[rows[row_of[first]]]
    return [left, *(pa.ListArray.from_arrays(cuts, pa.array((characters[at] - base).astype(np.int32))) for at in (from_, to))]


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Replace ``text`` by what is left of it, and add ``removed_starts`` and ``removed_ends``.

    These are the first character of each removed stretch of the original text and the
    one after it.  Documents rank by id (a null id first), those with equal ids by a
    hash; rows equal in id and text count as one document and are cut alike.  A null
    text stays null; a text that is all repeats becomes empty.
    """
    checkpoint_root(docs.sparkSession)
    new = ["removed_starts", "removed_ends"]
    kept = [c for c in docs.columns if c not in new]
    docs = docs.select(*kept, F.xxhash64(doc_id, text).alias("__row"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, _, row_of, _, hashes = units(batch.column("text"))
            number = np.arange(len(row_of)) - np.searchsorted(row_of, row_of)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column("id").take(pa.array(row_of)), batch.column("__row").take(pa.array(row_of)), pa.array(number.astype(np.int32))],
                ["digest", "id", "__row", "number"],
            )

    texts = docs.select(F.col(doc_id).alias("id"), "__row", F.col(text).alias("text"))
    sentences = texts.mapInArrow(split, extended(texts.select("id"), [], {"digest": "bigint"}).add(texts.schema["id"]).add("__row", "long").add("number", "integer"))
    rank = F.struct("id", "__row", "number")
    firsts = sentences.groupBy("digest").agg(F.min(rank).alias("first"), F.max(rank).alias("last")).where("first <> last").drop("last")
    firsts = firsts.checkpoint()  # a table of its own, so that the join may split frequent sentences
    repeats = (
        sentences.join(firsts, "digest").where(rank != F.col("first"))
        .groupBy("__row").agg(F.collect_set("number").alias("__repeats"))  # sentences of one document
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            left, *removed = cut(batch, text, "__repeats", min_words)
            yield pa.RecordBatch.from_arrays([left if c == text else batch.column(c) for c in kept] + removed, kept + new)

    return docs.join(repeats, "__row", "left").select(*kept, "__repeats").mapInArrow(remove, extended(docs, kept, dict.fromkeys(new, "array<int>")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where they stood."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    removed = F.aggregate(F.zip_with("removed_starts", "removed_ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda n, x: n + x)
    return remove_repeated_passages(docs).withColumn("n_removed", removed)
