"""Document fingerprints that follow edit distance: order MinHash.

Every k-mer of a text is numbered by occurrence, so repeats count.  In each of many
bins the k-mers with the least hashes are chosen, put back into text order and hashed
together: two texts agree in a bin only if they share those k-mers in that order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.spans import BASE, SMALL_BYTES, extended, mix, prefix_hashes, slices, span_hashes, text_bytes

BINS = 64
KMER_BYTES = 5
#: Bits of a sort key that hold a position; the others hold a hash.
PLACE_BITS = np.uint64(24)
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def order_minhash(column: pa.Array, bins: int = BINS, size: int = KMER_BYTES) -> np.ndarray:
    """One row of ``bins`` 32-bit values for each text; 0 marks a bin without k-mers.

    A text shorter than ``size`` bytes, if not empty, is one k-mer.
    """
    data, rows = text_bytes(column)
    lengths = np.diff(rows)
    row_of = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.flatnonzero((np.arange(len(data)) + size <= rows[1:][row_of]) | (np.arange(len(data)) == rows[:-1][row_of]))
    hashes = span_hashes(prefix_hashes(data), starts, np.minimum(starts + size, rows[1:][row_of[starts]])) >> PLACE_BITS
    if len(data) < 1 << int(PLACE_BITS):  # hash and place in one number: much faster to sort
        keys = np.sort((hashes << PLACE_BITS) | starts.astype(np.uint64))
        hashes, starts = keys >> PLACE_BITS, (keys & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    else:
        order = np.argsort(hashes, kind="stable")
        hashes, starts = hashes[order], starts[order]
    rows_here = row_of[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows_here[1:] != rows_here[:-1])
    occurrence = np.arange(len(starts)) - np.maximum.accumulate(np.where(new, np.arange(len(starts)), 0))
    numbered = mix(hashes * np.uint64(BASE) + occurrence.astype(np.uint64))
    bin_of = rows_here * bins + (numbered % np.uint64(bins)).astype(np.int64)
    # The place within the text, coarser in texts of over 16 MB, fills the low bits.
    step = 1 + (lengths >> int(PLACE_BITS))
    place = ((starts - rows[:-1][rows_here]) // step[rows_here]).astype(np.uint64)
    keys = (numbered >> PLACE_BITS << PLACE_BITS) | place
    least = np.full(len(lengths) * bins, NONE)
    np.minimum.at(least, bin_of, keys)
    rest = keys != least[bin_of]
    second = np.full(len(lengths) * bins, NONE)
    np.minimum.at(second, bin_of[rest], keys[rest])
    low = np.uint64((1 << int(PLACE_BITS)) - 1)
    swap = (second != NONE) & ((second & low) < (least & low))
    first, then = np.where(swap, second, least), np.where(swap, least, second)
    joint = mix((first >> PLACE_BITS) * np.uint64(BASE) + (then >> PLACE_BITS)) >> np.uint64(32)
    return np.where(least == NONE, 0, np.maximum(joint, 1)).astype(np.uint32).reshape(len(lengths), bins)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of bins in which the fingerprints agree, of those that either fills; 1 for two empty texts."""
    filled = ((a > 0) | (b > 0)).sum(axis=1)
    return np.where(filled > 0, ((a == b) & (a > 0)).sum(axis=1) / np.maximum(filled, 1), 1.0)


def with_next_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", following: str = "next") -> DataFrame:
    """``doc_id``, ``text`` and the text of the document with the next higher id; after the last, the first's.

    Null texts are empty.  Ids are cut into ranges of about equal size, each of which also
    gets the first document of the range after it, so no task sees more than a range.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(doc_id, [i / n for i in range(n)])).first()[0]
    firsts = F.array(*[F.lit(i) for i in sorted(set(cuts or [0]))])
    own = F.size(F.filter(firsts, lambda first: first <= F.col(doc_id))) - 1
    ranges = F.when(F.array_contains(firsts, F.col(doc_id)), F.array(own, F.pmod(own - 1, F.size(firsts)))).otherwise(F.array(own))
    dealt = docs.select(doc_id, F.coalesce(text, F.lit("")).alias(text), F.posexplode(ranges).alias("__ahead", "__range"))
    after = F.lead(text).over(Window.partitionBy("__range").orderBy("__ahead", doc_id))
    return dealt.select(doc_id, text, "__ahead", after.alias(following)).where("__ahead = 0").drop("__ahead")


def compare_fingerprints(docs: DataFrame, text: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """Add the fingerprint of ``text``, and how like it the texts of other columns are.

    Adds ``fingerprint`` (hexadecimal) and, for each column c of ``others``,
    ``c_fingerprint`` and ``near_c`` (0 to 1).  Null counts as empty; equal texts have
    equal fingerprints.  Columns of ``docs`` with these names are replaced.
    """
    new = {"fingerprint": "string"}
    for c in others:
        new |= {f"{c}_fingerprint": "string", f"near_{c}": "double"}
    kept = [c for c in docs.columns if c not in new]
    spell = lambda prints: pa.array([row.tobytes().hex() for row in prints.astype(">u4")], pa.string())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, *others, size=SMALL_BYTES):
            own = order_minhash(batch.column(text))
            columns = [spell(own)]
            for c in others:
                other = order_minhash(batch.column(c))
                columns += [spell(other), pa.array(likeness(own, other))]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + columns, kept + [*new])

    return docs.mapInArrow(add, extended(docs, kept, new))
