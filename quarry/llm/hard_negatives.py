"""Hard negatives for training embeddings: rows of other labels that score almost as well as a positive.

Every anchor is scored against all rows, in blocks.  A task keeps only the rows that can
still be among an anchor's best, packed into keys that sort by anchor, descending score
and id.  The shuffle sorts them, and a reader that goes through each anchor's keys opens a
window at every positive and fills it with the negatives that come next; it holds a few
windows, never the rows of an anchor.  Anchors are taken in batches of bounded size, each
of which leaves its result in a table, so a lost executor costs one batch.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import work_path

#: Components of all anchors in a batch, and scores that a task computes at once.
BATCH_COMPONENTS, BLOCK_SCORES = 1 << 20, 1 << 20

#: Rows that a task gathers before it sorts out the best ones again.
GATHERED = 1 << 17

#: A packed key: bytes that sort by anchor, descending score, positives first, and id.
KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("id", ">u8")])
ONE_KEY = struct.Struct(">QQBQ")
SIGN = np.uint64(1 << 63)

LEAST, MOST = np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max


def pack(anchors: np.ndarray, scores: np.ndarray, negative: bool, ids: np.ndarray) -> pa.Array:
    """One binary key for each score."""
    keys = np.empty(len(ids), KEY)
    keys["anchor"], keys["id"] = anchors.view(np.uint64) ^ SIGN, ids.view(np.uint64) ^ SIGN
    keys["score"], keys["negative"] = (-scores).view(np.uint64) ^ SIGN, negative
    ends = np.arange(len(keys) + 1, dtype=np.int32) * KEY.itemsize
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(ends), pa.py_buffer(keys.tobytes())])


def unpack(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, scores and ids of packed keys."""
    found = np.frombuffer(b"".join(keys), KEY)
    anchors, scores, ids = ((found[name].astype(np.uint64) ^ SIGN).view(np.int64) for name in ("anchor", "score", "id"))
    return anchors, -scores, ids


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows of ``width`` numbers; missing components are 0, further ones are left out."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width), np.int64)
    out[row[at < width], at[at < width]] = flat[at < width]
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class Best:
    """The first ``k`` rows of every group by descending score, then id; kept while blocks of rows pass."""

    def __init__(self, groups: int, k: int):
        self.k, self.floor = k, np.full(groups, LEAST)
        self.kept = np.zeros((4, 0), np.int64)  # group, score, id and number of each row
        self.new: list[np.ndarray] = []

    def add(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Take in rows; scores below a group's ``floor`` can be left out."""
        self.new.append(np.stack([groups, scores, ids, rows]))
        if sum(part.shape[1] for part in self.new) > GATHERED + self.kept.shape[1]:
            self.sort_out()

    def sort_out(self) -> np.ndarray:
        """Keep only the best rows and return them."""
        rows = np.concatenate([self.kept, *self.new], axis=1)
        rows, self.new = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))], []
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, place == self.k - 1]
        self.floor[last[0]] = last[1]
        self.kept = rows[:, place < self.k]
        return self.kept


def candidates(rows: DataFrame, anchors: dict[str, np.ndarray], high: np.ndarray, low: np.ndarray, k: int, negative: bool) -> DataFrame:
    """Keys of the rows that may be among the first ``k`` in a window of scores of some anchor.

    ``high`` and ``low`` hold the bounds of each anchor's windows.  ``negative`` asks for rows of
    other labels than the anchor's, else those of the same label count.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, high, low))  # one batch of anchors

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, high, low = shared.value
        windows = high.shape[1]
        best, seen = Best(high.size, k), 0
        step = max(1, BLOCK_SCORES // len(queries["id"]))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                ids, labels = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                found = products(queries["vector"], matrix(part.column("vector"), queries["vector"].shape[1]))
                same = queries["label"][:, None] == labels
                fit = (same != negative) & (queries["id"][:, None] != ids)
                for w in range(windows):
                    floor = np.maximum(low[:, w], best.floor[w::windows])
                    a, r = np.nonzero(fit & (found <= high[:, w, None]) & (found >= floor[:, None]))
                    best.add(a * windows + w, found[a, r], ids[r], seen + r)
                seen += part.num_rows
        group, scores, ids, numbers = best.sort_out()
        _, once = np.unique(np.stack([group // windows, numbers]), axis=1, return_index=True)  # windows overlap
        keys = pack(queries["id"][group[once] // windows], scores[once], negative, ids[once])
        yield pa.RecordBatch.from_arrays([keys], ["key"])

    return rows.mapInArrow(score, "key binary")


def in_order(keys: DataFrame):
    """Partitions of sorted keys in which all of an anchor's keys follow each other."""
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = keys.rdd.map(lambda row: (bytes(row[0]), None))
    return pairs.repartitionAndSortWithinPartitions(parts, lambda key: int.from_bytes(key[:8], "big")).keys()


def first_keys(keys: Iterator[bytes], k: int) -> Iterator[tuple[bytes]]:
    """The first ``k`` keys of every anchor."""
    anchor, count = b"", 0
    for key in keys:
        count = count + 1 if key[:8] == anchor else 1
        anchor = key[:8]
        if count <= k:
            yield (key,)


def fill_windows(keys: Iterator[bytes], k: int, low_percent: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Open a window at each positive and give it the next ``k`` negatives that score high enough."""
    anchor, windows = b"", []
    for key in keys:
        if key[:8] != anchor:
            anchor, windows = key[:8], []
        number, score, negative, row = ONE_KEY.unpack(key)
        number, score, row = number - (1 << 63), (1 << 63) - score, row - (1 << 63)
        if not negative:
            windows.append([row, score, 0])
            continue
        windows = [w for w in windows if w[2] < k and 100 * score >= low_percent * w[1]]
        for window in windows:
            window[2] += 1
            yield number, window[0], window[2], row, window[1], score


def hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80,
    id: str = "vec_id", label: str = "label", vector: str = "embedding", scale: int = 256,
) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives that score at most as much
    and at least ``low_percent`` per cent of it.

    Scores are inner products of the vectors' components times ``scale``, rounded down, and must fit
    64 bits; the components that the shorter of two vectors lacks count as 0.  Ids and labels are
    integers.  Ties go to the smaller id.  Rows with a null id or label, a null vector, or a component
    that is null or not finite take no part.  Repeated rows are rows of their own, but the rows with an
    anchor's id never serve it, and are one anchor.  Further columns don't matter.  Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = rows.sparkSession
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
    named = [F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector")]
    chosen = rows.where(anchor).select(*named).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    size = chosen.agg(F.count("*"), F.max(F.size("row.vector"))).first()
    batches = size[0] * max(size[1] or 0, 1) // BATCH_COMPONENTS + 1
    dealt, out = work_path(spark, "anchors"), work_path(spark, "hard-negatives")
    chosen.select("id", "row.*").repartition(batches).withColumn("batch", F.spark_partition_id()).write.partitionBy("batch").parquet(dealt)
    rows = rows.select(*named)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(out)
    for batch in range(batches) if size[0] else []:
        table = spark.read.parquet(dealt).where(F.col("batch") == batch).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        queries = {c: table[c].to_numpy() for c in ("id", "label")}
        queries["vector"] = matrix(table["vector"].combine_chunks(), size[1])
        open_ended = np.full((table.num_rows, 1), MOST)
        near = in_order(candidates(rows, queries, open_ended, -open_ended, positives, negative=False))
        best = work_path(spark, "positives")
        near.mapPartitions(lambda keys: first_keys(keys, positives)).toDF("key binary").write.parquet(best)
        owners, scores, _ = unpack([r[0] for r in spark.read.parquet(best).collect()])  # a few for each anchor of the batch
        place = np.argsort(queries["id"])
        owner = place[np.searchsorted(queries["id"], owners, sorter=place)]
        order = np.argsort(owner, kind="stable")
        owner, scores = owner[order], scores[order]
        nth = np.arange(len(owner)) - np.searchsorted(owner, owner)
        high, low = np.full((table.num_rows, positives), LEAST), np.full((table.num_rows, positives), MOST)
        high[owner, nth], low[owner, nth] = scores, -(-low_percent * scores // 100)
        keys = spark.read.parquet(best).union(candidates(rows, queries, high, low, negatives, negative=True))
        filled = in_order(keys).mapPartitions(lambda keys: fill_windows(keys, negatives, low_percent))
        filled.toDF(schema).write.mode("append").parquet(out)
    return spark.read.parquet(out)
