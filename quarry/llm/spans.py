"""Words, spans and hashes of UTF-8 text columns, on whole Arrow batches.

Texts are handled as one byte array per slice of rows, so splitting and hashing
cost a few numpy passes instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text handled at once.  A longer document is a slice of its own.
SLICE_BYTES = 4 << 20
#: The same for work that takes many bytes of memory for each byte of text.
SMALL_BYTES = 1 << 20

#: Odd multiplier of the rolling hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def extended(docs: DataFrame, kept: list[str], new: dict[str, str]) -> StructType:
    """The schema of the ``kept`` columns followed by ``new`` ones, given as name and type."""
    own = {field.name: field for field in docs.schema}
    return StructType([own[c] for c in kept] + StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in new.items())).fields)


def slices(batches: Iterator[pa.RecordBatch], *columns: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that the text ``columns`` together hold about ``size`` bytes in each."""
    for batch in batches:
        ends = sum(text_bytes(batch.column(c))[1] for c in columns)
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, side="right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the ``rows + 1`` offsets into them; null is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64) - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes, and the ``rows + 1`` word offsets.

    ``is_word`` tells for each of the 256 byte values whether it belongs to a
    word.  Words never cross rows.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.take(is_word, data, out=inside[:-1])
    change = np.empty(len(data) + 1, dtype=bool)
    change[0] = inside[0]
    np.not_equal(inside[1:], inside[:-1], out=change[1:])
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    edges = np.flatnonzero(change)
    if len(cuts):
        edges = np.sort(np.concatenate([edges, cuts, cuts]))
    starts, ends = edges[0::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling sums from which ``span_hashes`` gets the hash of any span."""
    n = len(data)
    if len(_powers[0]) <= n:
        for i, base in enumerate((BASE, BASE_INVERSE)):
            powers = np.full(max(n, SMALL_BYTES) + 1, base, dtype=np.uint64)
            powers[0] = 1
            _powers[i] = np.multiply.accumulate(powers)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * _powers[0][:n], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + counts[i] - 1`` of every i, one after another."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)


def shingle_hashes(words: np.ndarray, word_offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words and their row; a shorter row, if not empty, is one shingle."""
    counts = np.diff(word_offsets)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    first = ragged(word_offsets[:-1], n)
    length = np.repeat(np.minimum(counts, size), n)
    total = np.zeros(len(first), dtype=np.uint64)
    for i in range(size):
        here = words[np.minimum(first + i, len(words) - 1)] if len(words) else words
        total = total * np.uint64(BASE) + np.where(i < length, here, np.uint64(0))
    return mix(total), np.repeat(np.arange(len(counts)), n)
