"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Each shingle sends points at random times, the more often the greater its weight; each
register of a signature keeps the shingle that reached it first.  Two texts agree in a
register with the probability Jaccard similarity of their shingles.  Bands of registers
give candidate pairs, which are then verified on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.spans import (
    BASE, LOWER, WHITE, mix, prefix_hashes, ragged, shingle_hashes, slices, span_hashes, text_bytes, word_spans,
)
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
#: At similarity 0.8, a pair shares no band once in 300,000.  If all that differs is said over
#: and over, so that it weighs twice as much as the rest, once in 200.
BANDS, ROWS = 24, 4

#: Texts are compared in blocks of about so many, or so many bytes.
BLOCK_TEXTS, BLOCK_BYTES = 512, 4 << 20

HASH_BITS = np.uint64(44)  #: of a shingle, beside its row, in a sort key


def shingle_sets(column: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: its row, a 44-bit hash and how often it occurs, sorted."""
    data, rows = text_bytes(column)
    data = LOWER[data]
    starts, ends, word_rows = word_spans(data, rows, ~WHITE)
    hashes, row_of = shingle_hashes(span_hashes(prefix_hashes(data), starts, ends), word_rows, words)
    keys = np.sort((row_of.astype(np.uint64) << HASH_BITS) | (hashes >> (np.uint64(64) - HASH_BITS)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> HASH_BITS).astype(np.int64), keys & np.uint64((1 << int(HASH_BITS)) - 1), counts


def prob_minhash(row_of: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n_rows: int, registers: int) -> np.ndarray:
    """Signatures (a shingle hash per register and row); rows without shingles get zeros.

    A shingle of weight w sends its points as a Poisson process of rate w.  It stops as
    soon as its next point comes later than every register of its row has been reached.
    """
    never = np.uint64(0xFFFFFFFFFFFFFFFF)
    state = np.full((n_rows, registers), never)
    flat, live = state.reshape(-1), np.arange(len(shingles))
    times, seeds = np.zeros(len(shingles)), mix(shingles * np.uint64(BASE))
    while len(live):
        seeds = mix(seeds + np.uint64(BASE))
        times -= np.log(((seeds >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53) / weights[live]
        # The time as an ordered 32-bit number, and 32 bits of the shingle to tell which it was.
        arrival = times.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        register = (mix(seeds) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(flat, row_of[live] * registers + register, arrival | (shingles[live] & np.uint64(0xFFFFFFFF)))
        going = arrival <= state.max(axis=1)[row_of[live]]
        live, times, seeds = live[going], times[going], seeds[going]
    return np.where(state == never, 0, mix(state & np.uint64(0xFFFFFFFF)))


def band_keys(column: pa.Array, bands: int = BANDS, rows: int = ROWS) -> list[list[int]]:
    """One 64-bit key per band for each text; none for a text without words."""
    row_of, shingles, counts = shingle_sets(column)
    # A repeated shingle weighs more, but less than two: pairs are verified without weights.
    signature = prob_minhash(row_of, shingles, 2 - 1 / counts, len(column), bands * rows).reshape(len(column), bands, rows)
    keys = np.zeros((len(column), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
    for r in range(rows):
        keys = mix(keys * np.uint64(BASE) + signature[:, :, r])
    filled = np.bincount(row_of, minlength=len(column)) > 0
    return [k if f else [] for k, f in zip(keys.view(np.int64).tolist(), filled.tolist())]


def alike_rows(
    texts: pa.Array, blocks: np.ndarray, groups: np.ndarray, leads: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose shingle sets have at least this Jaccard similarity.

    ``blocks`` ascend.  Each row that leads is compared with the later rows of its block
    that are in other groups.  A pair makes two groups one, so a block gives fewer pairs
    than it has rows, yet connects all that belong together.
    """
    row_of, shingles, _ = shingle_sets(texts)
    values, ids = np.unique(shingles, return_inverse=True)
    starts = np.searchsorted(row_of, np.arange(len(texts) + 1))
    sizes, ends = np.diff(starts), np.searchsorted(blocks, blocks, side="right")
    groups, mine = groups.copy(), np.zeros(len(values), np.int32)
    pairs = [np.zeros((2, 0), np.int64)]
    for row in np.flatnonzero(leads):
        others = row + 1 + np.flatnonzero(groups[row + 1:ends[row]] != groups[row])
        # Sets of too different sizes can't be alike.
        bound = np.minimum(sizes[others], sizes[row]) / np.maximum(np.maximum(sizes[others], sizes[row]), 1)
        others = others[bound >= similarity]
        if not len(others):
            continue
        own = ids[starts[row]:starts[row + 1]]
        mine[own] = 1
        n = sizes[others]
        shared = np.add.reduceat(mine[ids[ragged(starts[others], n)]], np.cumsum(n) - n)
        mine[own] = 0
        found = others[shared / (n + sizes[row] - shared) >= similarity]
        if len(found):
            joined, first = np.unique(groups[found], return_index=True)
            pairs.append(np.stack([np.full(len(first), row), found[first]]))
            later = groups[row + 1:ends[row]]
            later[np.isin(later, joined)] = groups[row]
    a, b = np.concatenate(pairs, axis=1)
    return a, b


def text_key(text: Column) -> Column:
    """128 bits that stand for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``block`` into pieces that end with a block."""
    held = None
    for batch in slices(batches, "text"):
        batch = batch if held is None else pa.concat_batches([held, batch])
        blocks = batch.column("block").to_numpy()
        cut = int(np.searchsorted(blocks, blocks[-1]))
        if cut:
            yield batch.slice(0, cut)
        held = batch.slice(cut)
    if held is not None:
        yield held


def links_in_blocks(rows: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Compare the texts of each block: pairs of text keys, ``a`` and ``b``.

    ``rows`` has columns ``block``, ``key``, ``group`` and ``leads``, as in ``alike_rows``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_blocks(batches):
            blocks, groups, leads = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "group", "leads"))
            ends = alike_rows(batch.column("text"), blocks, groups, leads, similarity)
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(e)) for e in ends], ["a", "b"])

    rows = rows.select("block", "key", "group", "leads").join(texts, "key")
    return rows.repartition("block").sortWithinPartitions("block", F.desc("leads")).mapInArrow(compare, "a binary, b binary")


def blocks_for(n: str, n_bytes: str) -> Column:
    """How many blocks hold so many texts of so many bytes."""
    return F.ceil(F.greatest(F.col(n) / BLOCK_TEXTS, F.col(n_bytes) / BLOCK_BYTES))


def similar_texts(docs: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Groups of different texts that are near-duplicates: columns ``node`` (text key) and ``component``.

    Links are pairs with at least ``similarity``; groups are what links connect.  Any two
    texts that share a band bucket are compared, unless other links have put them in one
    group before.  First, each bucket is dealt into blocks, and texts are compared within
    them; this is all for most buckets, and joins most texts of the large ones.  Then the
    texts of a large bucket that are outside its largest group meet all others, block by
    block.  Texts travel once per block, not once per pair.  Only a large family of texts
    that aren't linked still costs the square of its blocks.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.where(F.col(text).isNotNull()).select(text_key(F.col(text)).alias("key"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bands = pa.array(band_keys(batch.column("text")), pa.list_(pa.int64()))
            sizes = pa.array(np.diff(text_bytes(batch.column("text"))[1]))
            yield pa.RecordBatch.from_arrays([batch.column("key"), sizes, bands], ["key", "bytes", "bands"])

    signed = texts.mapInArrow(sign, "key binary, bytes bigint, bands array<bigint>").dropDuplicates(["key"])
    members = signed.select("key", "bytes", F.explode("bands").alias("bucket")).checkpoint()
    mark = F.xxhash64("key")
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"), F.bit_xor(mark).alias("x"), F.sum(F.shiftright(mark, 32)).alias("s"))
        .where("n > 1")
        .groupBy("n", "bytes", "x", "s").agg(F.min("bucket").alias("bucket"))  # of buckets with the same texts, one will do
        .select("bucket", blocks_for("n", "bytes").alias("blocks"))
    )
    members = members.join(buckets, "bucket").checkpoint()
    texts = texts.join(members.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"]).checkpoint()

    dealt = F.xxhash64("key", "bucket")
    block = F.xxhash64("bucket", F.pmod(dealt, "blocks"))
    links = links_in_blocks(members.select(block.alias("block"), "key", mark.alias("group"), F.lit(True).alias("leads")), texts, similarity)
    groups = connected_components(links)
    large = members.where("blocks > 1")
    if large.isEmpty():
        return groups

    large = large.join(groups, F.col("key") == F.col("node"), "left").withColumn("group", F.xxhash64(F.coalesce("component", "key")))
    outside = (
        large.groupBy("bucket", "group").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
        .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes"), F.max(F.struct("n", "group", "bytes")).alias("largest"))
        .where("n > largest.n")
        .select("bucket", F.col("largest.group").alias("largest"), (F.col("n") - F.col("largest.n")).alias("n"), (F.col("bytes") - F.col("largest.bytes")).alias("out"))
        .select("bucket", "largest", blocks_for("n", "out").alias("lead_blocks"))
    )
    large = large.join(outside, "bucket").checkpoint()
    every = large.select(
        "bucket", "key", "group", F.lit(False).alias("leads"), F.pmod(dealt, "blocks").alias("block"),
        F.explode(F.expr("sequence(0, lead_blocks - 1)")).alias("lead_block"),
    )
    ahead = large.where("group <> largest").select(
        "bucket", "key", "group", F.lit(True).alias("leads"), F.pmod(dealt, "lead_blocks").alias("lead_block"),
        F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"),
    )
    rows = every.unionByName(ahead).withColumn("block", F.xxhash64("bucket", "block", "lead_block"))
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(known.union(links_in_blocks(rows, texts, similarity)))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the least id in its class) and ``class_size``.

    A class holds equal texts and the near-duplicates of them.  Null and empty texts
    are equal; a text shorter than a shingle is one shingle.  Null ids count in the
    size only.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("key"))
    rows = rows.join(similar_texts(docs, text, similarity), F.col("key") == F.col("node"), "left")
    rows = rows.select("doc_id", F.coalesce("component", "key").alias("component"))
    classes = rows.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(classes, "component").select("doc_id", "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The documents with the least id in each class (a null id comes first), all columns kept.

    Of rows that agree in id and text, one stays.
    """
    groups = similar_texts(docs, text, similarity)
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), text_key(docs[text]).alias("key"), docs[doc_id].alias("id"))
    first = (
        keyed.select("key", "id").join(groups, F.col("key") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "key")).agg(F.min(F.struct("id", "key")).alias("first"))
        .select(F.col("first.key").alias("first_key"), F.col("first.id").alias("first_id"))
    )
    kept = keyed.join(first, (F.col("key") == F.col("first_key")) & F.col("id").eqNullSafe(F.col("first_id")), "left_semi")
    return kept.dropDuplicates(["key", "id"]).select("document.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
