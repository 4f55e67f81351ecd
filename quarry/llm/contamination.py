"""Benchmark decontamination: find benchmark passages in training documents.

Each batch of documents is a shard with a suffix array over its words.  Every suffix
of the benchmark is looked up by binary search, which gives its longest verbatim
match and where it stands; documents with enough matched words can then be removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.spans import LOWER, extended, prefix_hashes, ragged, slices, span_hashes, text_bytes, word_spans
from quarry.sources.tables import read_table

#: Words are runs of digits, letters and non-ASCII characters, in lower case.
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False

#: Bytes of benchmark text that go to the executors at once; a larger benchmark takes several passes.
BLOCK_BYTES = 8 << 20

#: What ``find_passages`` adds to each document.
FOUND = {"n_words": "long", "hit_starts": "array<int>", "hit_ends": "array<int>", "items": "array<string>", "longest": "long"}


class Passages(NamedTuple):
    """A block of benchmark items: their words as numbers, and the suffixes to search for."""

    vocabulary: np.ndarray  #: sorted hashes of the distinct words; word i has number i + 1
    words: np.ndarray  #: all items' words, one item after another
    starts: np.ndarray  #: where each suffix begins
    lengths: np.ndarray  #: words from there to the end of its item
    needed: np.ndarray  #: words that make a window of its item
    items: np.ndarray  #: its item's id


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and the offsets of its rows into them."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, IS_WORD)
    return span_hashes(prefix_hashes(data), starts, ends), rows


def passages(ids: list, texts: list, window: int) -> Passages:
    """Prepare benchmark items for the search."""
    hashes, rows = words_of(pa.array(texts, pa.large_string()))
    vocabulary, words = np.unique(hashes, return_inverse=True)
    counts = np.diff(rows)
    item = np.repeat(np.arange(len(counts)), counts)
    lengths = rows[1:][item] - np.arange(len(words))
    needed = np.minimum(counts, window)[item]
    use = np.flatnonzero(lengths >= needed)
    return Passages(vocabulary, words + 1, use, lengths[use], needed[use], np.array([str(i) for i in ids], dtype=object)[item[use]])


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their suffixes, which count as equal after ``depth`` words."""
    _, rank = np.unique(words, return_inverse=True)
    order, step = np.argsort(rank, kind="stable"), 1
    while step < depth and len(words) > 1:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        keys = rank * np.int64(len(words) + 2) + after
        order = np.argsort(keys, kind="stable")
        changes = np.diff(keys[order]) != 0
        rank[order] = np.concatenate([[0], np.cumsum(changes)])
        if changes.all():
            break
        step *= 2
    return order


def narrow(words: np.ndarray, order: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray, target: np.ndarray) -> np.ndarray:
    """First place in each range ``low..high`` of the suffix array whose word at ``depth`` is not below ``target``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        below = words[order[np.minimum(middle, len(order) - 1)] + depth] < target
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def search(words: np.ndarray, order: np.ndarray, wanted: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Look up every benchmark suffix: the number of words of its longest verbatim match,
    and the ranges of the suffix array that hold that match (row 0) and its window (row 1).

    ``words`` ends with zeros, which match nothing."""
    n = len(wanted.starts)
    longest, first, last = np.zeros(n, np.int64), np.zeros((2, n), np.int64), np.zeros((2, n), np.int64)
    live, low, high, depth = np.arange(n), np.zeros(n, np.int64), np.full(n, len(order)), 0
    while len(live):
        target = wanted.words[wanted.starts[live] + depth]
        low, high = narrow(words, order, depth, low, high, target), narrow(words, order, depth, low, high, target + 1)
        found = low < high
        live, low, high = live[found], low[found], high[found]
        depth += 1
        longest[live] = depth
        for kind, now in enumerate((live >= 0, wanted.needed[live] == depth)):
            first[kind, live[now]], last[kind, live[now]] = low[now], high[now]
        more = wanted.lengths[live] > depth
        live, low, high = live[more], low[more], high[more]
    return longest, first, last


def match_shard(column: pa.Array, wanted: Passages) -> list[pa.Array]:
    """The columns of ``FOUND`` for one shard of documents."""
    hashes, rows = words_of(column)
    row_of = np.repeat(np.arange(len(column)), np.diff(rows))
    least, depth = int(wanted.needed.min(initial=1 << 30)), int(wanted.lengths.max(initial=0))
    # A match consists of benchmark words only, so the array needs no others: keep runs that could hold a window.
    place = np.searchsorted(wanted.vocabulary, hashes)
    number = np.where(np.append(wanted.vocabulary, 0)[place] == hashes, place + 1, 0) if len(wanted.vocabulary) else np.zeros(len(hashes), np.int64)
    cut = np.flatnonzero((number[1:] == 0) | (number[:-1] == 0) | (row_of[1:] != row_of[:-1])) + 1 if len(number) else np.zeros(0, np.int64)
    edges = np.concatenate([[0], cut, [len(number)]])
    runs = np.flatnonzero((np.diff(edges) >= least) & (np.append(number, 0)[edges[:-1]] > 0))
    place = ragged(edges[runs], np.diff(edges)[runs] + 1)  # each run and the place after it, made a separator
    words = np.append(number, 0)[place]
    words[np.cumsum(np.diff(edges)[runs] + 1) - 1] = 0
    order = suffix_array(words, depth)
    longest, first, last = search(np.append(words, np.zeros(depth + 1, np.int64)), order, wanted)
    hit = np.flatnonzero(last[1] > first[1])
    # Equal windows share one range of the array, so each place is listed once, however often an item repeats itself.
    ranges, range_of = np.unique(np.stack([first[1, hit], last[1, hit], wanted.needed[hit]]), axis=1, return_inverse=True)
    range_of, sizes = range_of.ravel(), ranges[1] - ranges[0]
    at, which = place[order[ragged(ranges[0], sizes)]], np.repeat(np.arange(len(sizes)), sizes)
    marks = np.zeros(len(number) + 1, np.int64)
    np.add.at(marks, at, 1)
    np.add.at(marks, at + ranges[2][which], -1)
    covered = np.concatenate([[False], np.cumsum(marks)[:-1] > 0, [False]])
    split = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(number))]
    split = np.unique(split[covered[split] & covered[split + 1]])
    bounds = np.sort(np.concatenate([np.flatnonzero(np.diff(covered)), split, split]))
    starts, ends = bounds[0::2], bounds[1::2]
    spans = np.searchsorted(starts, rows).astype(np.int32)
    base = rows[:-1][np.searchsorted(rows, starts, side="right") - 1] if len(starts) else starts
    items: list[set] = [set() for _ in range(len(column))]
    best, matched = np.zeros(len(column), np.int64), np.zeros(len(order), np.int64)
    for length, a, b in np.unique(np.stack([longest[hit], first[0, hit], last[0, hit]]), axis=1).T:  # longer ones last
        matched[a:b] = length
    np.maximum.at(best, row_of[place[order[matched > 0]]], matched[matched > 0])
    names: list[set] = [set() for _ in sizes]
    for i, item in zip(range_of.tolist(), wanted.items[hit].tolist()):
        names[i].add(item)
    for row, i in np.unique(np.stack([row_of[at], which]), axis=1).T.tolist():
        items[row] |= names[i]
    return [
        pa.array(np.diff(rows)),
        pa.ListArray.from_arrays(spans, pa.array((starts - base).astype(np.int32))),
        pa.ListArray.from_arrays(spans, pa.array((ends - base).astype(np.int32))),
        pa.array([sorted(i) for i in items], pa.list_(pa.string())),
        pa.array(best),
    ]


def find_passages(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = 13, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    A window is ``window`` consecutive words of an item; a shorter item, unless it
    has no words, is one window.  New columns (they replace any of the same name):
    ``n_words``; ``hit_starts`` and ``hit_ends``, the stretches of words inside
    occurrences of windows, ``longest``, the most words of one verbatim match, and
    ``items``, the sorted ids (as text) of the items that occur.  Null texts have no
    words; an item without an id is listed as ``None``.  Repeated rows are judged alike.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null").dropDuplicates(["id", "text"])
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + int(size) // block_bytes
    kept = [c for c in docs.columns if c not in FOUND]

    def match(block: int) -> DataFrame:
        mine = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block).collect()  # about block_bytes
        wanted = spark.sparkContext.broadcast(passages([r.id for r in mine], [r.text for r in mine], window))

        def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text):
                columns = match_shard(batch.column(text), wanted.value)
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + columns, kept + [*FOUND])

        return docs.select(*kept).mapInArrow(shard, extended(docs, kept, FOUND))

    if n_blocks == 1:
        return match(0)
    # Equal texts have equal matches: the passes are united per distinct text that has any.
    key = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    some = [match(b).where("size(items) > 0").select(key.alias("key"), F.lit(b).alias("block"), *FOUND) for b in range(n_blocks)]
    union = some[0]
    for other in some[1:]:
        union = union.unionByName(other)
    found = (
        union.dropDuplicates(["key", "block"])
        .groupBy("key")  # at most one row for each block
        .agg(
            F.array_sort(F.flatten(F.collect_list(F.arrays_zip("hit_starts", "hit_ends")))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.max("longest").alias("longest"),
        )
    )
    merged = F.expr("""aggregate(spans, cast(array() as array<struct<hit_starts: int, hit_ends: int>>), (done, s) ->
        if(size(done) > 0 and s.hit_starts <= element_at(done, -1).hit_ends,
           concat(slice(done, 1, size(done) - 1), array(named_struct(
               'hit_starts', element_at(done, -1).hit_starts, 'hit_ends', greatest(s.hit_ends, element_at(done, -1).hit_ends)))),
           concat(done, array(s))))""")
    found = found.select("key", merged.alias("__spans"), "items", "longest")
    every = match(0).drop("hit_starts", "hit_ends", "items", "longest").withColumn("__key", key)
    return every.join(found, every["__key"] == found["key"], "left").select(
        *[every[c] for c in kept], "n_words",
        F.coalesce("__spans.hit_starts", F.array().cast("array<int>")).alias("hit_starts"),
        F.coalesce("__spans.hit_ends", F.array().cast("array<int>")).alias("hit_ends"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("longest", F.lit(0)).cast("long").alias("longest"),
    )


def hit_words() -> Column:
    """Number of words inside occurrences of benchmark windows, after ``find_passages``."""
    return F.aggregate(F.zip_with("hit_starts", "hit_ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda n, x: n + x)


def contaminated(share: int = 20) -> Column:
    """Whether at least one word in ``share`` is hit, and not none."""
    return (hit_words() > 0) & (hit_words() * share >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that are not contaminated, with the columns they came with."""
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs[text].alias("text"))
    return find_passages(packed, benchmark, **options).where(~contaminated()).select("document.*")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and from which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), contaminated().alias("contaminated"), "longest",
    )
