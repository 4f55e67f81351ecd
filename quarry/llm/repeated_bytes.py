"""Suffix-based dedup: remove every byte inside a long string that also starts earlier.

Suffixes are sorted outside memory, but not all of them.  Text positions are sampled by
content, so that each window of ``LENGTH`` bytes holds a sample and equal windows hold
the same one.  Spark's sorted shuffle, which spills runs to disk and merges them through
a priority queue, brings equal samples together; each is compared with its neighbours in
that order.  Only at the edges of a repeat are single windows compared, in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.spans import extended, mix, prefix_hashes, ragged, slices, span_hashes, text_bytes
from quarry.session import work_path
from quarry.sources.tables import read_table

LENGTH = 100
SAMPLE = 40
PLACE_BITS = np.uint64(32)


def sampled_windows(data: np.ndarray, rows: np.ndarray, length: int, sample: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their sample.

    For each run: its row, first window, number of windows, the hash of the sample
    and a hash of all the bytes the run covers and of where the sample lies in them.
    """
    n = len(data) - length + 1
    none = np.zeros(0, np.int64)
    if n <= 0 or not (np.diff(rows) >= length).any():
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums = prefix_hashes(data)
    places = np.arange(len(data) - sample + 1)
    hashes = span_hashes(sums, places, places + sample)
    least = (hashes >> PLACE_BITS << PLACE_BITS) | places.astype(np.uint64)  # of equals, the leftmost
    width, have = length - sample + 1, 1  # samples in a window; those covered by the minimum so far
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    at = (least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    row_of = np.searchsorted(rows, np.arange(n), side="right") - 1
    whole = np.arange(n) + length <= rows[1:][row_of]
    new = np.ones(n, bool)
    new[1:] = (at[1:] != at[:-1]) | (row_of[1:] != row_of[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, n))
    first, count = first[whole[first]], count[whole[first]]
    context = mix(span_hashes(sums, first, first + count + length - 1) + (at[first] - first).astype(np.uint64))
    return row_of[first], first, count, hashes[at[first]], context


def cut_bytes(column: pa.Array, runs: pa.Array, length: int) -> list[pa.Array]:
    """Remove what the listed runs of windows cover: kept bytes, bytes removed, stretches removed."""
    data, rows = text_bytes(column)
    flat = runs.flatten()
    row_of = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    first, count = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    marks = np.zeros(len(data) + 1, np.int64)
    np.add.at(marks, rows[row_of] + first, 1)
    np.add.at(marks, rows[row_of] + first + count + length - 1, -1)
    gone = np.cumsum(marks[:-1]) > 0
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    edges = rows[:-1][np.diff(rows) > 0]
    opens[edges] = gone[edges]
    total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[rows])
    ends = np.concatenate([[0], np.cumsum(~gone)])[rows].astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
    return [kept, pa.array(total(gone)), pa.array(total(opens))]


def same_as_before(columns: list[np.ndarray]) -> np.ndarray:
    """Whether each row equals the one before it in all columns; the first does not."""
    same = np.zeros(len(columns[0]), bool)
    same[1:] = np.logical_and.reduce([c[1:] == c[:-1] for c in columns])
    return same


def judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted runs, those that repeat an earlier one whole, and (``edge``) those to compare window by window.

    A run with the context of an earlier one repeats it.  The first of each context may
    share windows with other contexts of its sample.  A sample at either end of a batch
    may go on in the next, so the first runs there are compared in any case.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sample, context, *rank = (batch.column(c).to_numpy() for c in ("sample", "context", "id", "twin", "first"))
        starts = np.flatnonzero(~same_as_before([sample, context]))
        first = np.repeat(starts, np.diff(np.append(starts, len(sample))))
        again = np.logical_or.reduce([r != r[first] for r in rank])
        head = sample[starts]
        edge = (head == sample[0]) | (head == sample[-1])
        edge[1:] |= head[1:] == head[:-1]
        edge[:-1] |= head[1:] == head[:-1]
        taken = np.concatenate([np.flatnonzero(again), starts[edge]])
        columns = [batch.column(c).take(pa.array(taken)) for c in ("id", "twin", "first", "count")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(np.arange(len(taken)) >= again.sum())], ["id", "twin", "first", "count", "edge"])


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with the fields of ``document`` as columns, cut to bounded size."""
    for batch in batches:
        fields = batch.column("document")
        names = [field.name for field in fields.type]
        flat = pa.RecordBatch.from_arrays([batch.column(c) for c in ("id", "twin", "runs")] + fields.flatten(), ["id", "twin", "runs", *names])
        yield from slices(iter([flat]), "bytes")


def window_rows(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """A row for each window of the listed runs, with its hash.

    Windows that a smaller row of the batch has too are ``later`` ones.  They need no
    comparison and get a hash of their own, so a frequent window costs one row a batch.
    """
    data, rows = text_bytes(batch.column("bytes"))
    flat, times = batch.column("runs").flatten(), batch.column("runs").value_lengths().to_numpy(zero_copy_only=False)
    first, count = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    row_of = np.repeat(np.repeat(np.arange(len(rows) - 1), times), count)
    place = ragged(first, count)
    hashes = span_hashes(prefix_hashes(data), rows[row_of] + place, rows[row_of] + place + length)
    ids, twins = (batch.column(c).to_numpy() for c in ("id", "twin"))
    ranks = np.empty(len(ids), np.int64)  # equal for rows that are one document
    by_rank = np.lexsort((twins, ids))
    ranks[by_rank] = np.cumsum(~same_as_before([ids[by_rank], twins[by_rank]]))
    order = np.lexsort((place, ranks[row_of], hashes))
    starts = np.flatnonzero(~same_as_before([hashes[order]]))
    least = np.repeat(order[starts], np.diff(np.append(starts, len(order))))
    later = np.zeros(len(order), bool)
    later[order] = (ranks[row_of[order]] != ranks[row_of[least]]) | (place[order] != place[least])
    hashes[later] = mix(hashes[later] + mix(ids[row_of[later]].view(np.uint64)) + place[later].astype(np.uint64))
    taken = pa.array(row_of)
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), batch.column("id").take(taken), batch.column("twin").take(taken), pa.array(place.astype(np.int32)), pa.array(later)],
        ["window", "id", "twin", "first", "later"],
    )


def later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted windows, those that an earlier row has too, as runs of one window."""
    before = None  # the first row of the last window so far
    for batch in batches:
        sure = batch.column("later").to_numpy(zero_copy_only=False)
        columns = [batch.column(c).to_numpy()[~sure] for c in ("window", "id", "twin", "first")]
        again = np.zeros(0, bool)
        if len(columns[0]):
            if before is not None:
                columns = [np.append(b, c) for b, c in zip(before, columns)]
            starts = np.flatnonzero(~same_as_before(columns[:1]))
            first = np.repeat(starts, np.diff(np.append(starts, len(columns[0]))))
            again = np.logical_or.reduce([c != c[first] for c in columns[1:]])[len(first) - int((~sure).sum()):]
            before = [c[starts[-1]] for c in columns]
        gone = sure.copy()
        gone[~sure] = again
        out = batch.select(["id", "twin", "first"]).filter(pa.array(gone))
        yield pa.RecordBatch.from_arrays([*out.columns, pa.array(np.ones(out.num_rows, np.int32))], ["id", "twin", "first", "count"])


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, sample: int = SAMPLE) -> DataFrame:
    """Remove each byte of ``text`` covered by a ``length``-byte string that also starts earlier.

    Earlier: in a document with a smaller id (null is smallest) or further up in the
    same one; overlaps count, and strings are judged on the input.  Adds ``kept``
    (binary: a cut may split a character), ``n_removed`` and ``n_spans``; columns with
    these names are replaced.  Ids are integers.  A null text is empty.  Rows equal in id and text count
    as one document.
    """
    new = {"kept": "binary", "n_removed": "long", "n_spans": "long"}
    kept = [c for c in docs.columns if c not in new]
    others = [c for c in kept if c != text]
    texts = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2 ** 63))).alias("id"), F.hash(text).alias("twin"),
        F.struct(F.col(text).alias("bytes"), F.struct(F.lit(0).alias("__none"), *others).alias("others")).alias("document"),
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes"):
            data, rows = text_bytes(batch.column("bytes"))
            row_of, first, count, samples, context = sampled_windows(data, rows, length, sample)
            taken = pa.array(row_of)
            columns = [pa.array((first - rows[row_of]).astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(samples.view(np.int64)), pa.array(context.view(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(taken), batch.column("twin").take(taken), *columns], ["id", "twin", "first", "count", "sample", "context"])

    # Ranges of whole sort keys, so that a frequent sample is spread over several tasks.
    order = ["sample", "context", "id", "twin", "first"]
    runs = texts.select("id", "twin", F.col("document.bytes").alias("bytes")).mapInArrow(find, "id long, twin int, first int, count int, sample long, context long")
    judged = work_path(docs.sparkSession, "repeated-runs")
    found = runs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(judge_runs, "id long, twin int, first int, count int, edge boolean")
    found.write.parquet(judged)  # few are left; both uses below read these, not the sorted runs again
    judged = docs.sparkSession.read.parquet(judged)
    edges = judged.where("edge").groupBy("id", "twin").agg(F.collect_list(F.struct("first", "count")).alias("runs"))  # runs of one document

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            yield window_rows(batch, length)

    # Whole documents go into both joins, so that Spark shuffles them once for the two.
    order = ["window", "id", "twin", "first"]
    windows = texts.join(edges, ["id", "twin"]).select("id", "twin", "document", "runs").mapInArrow(spell, "window long, id long, twin int, first int, later boolean")
    single = windows.repartition("window").sortWithinPartitions(*order).mapInArrow(later_windows, "id long, twin int, first int, count int")
    found = judged.where("not edge").drop("edge").union(single).groupBy("id", "twin").agg(F.collect_list(F.struct("first", "count")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            column = batch.column("bytes")
            yield pa.RecordBatch.from_arrays([column, batch.column("others"), *cut_bytes(column, batch.column("runs"), length)], ["bytes", "others", *new])

    joined = texts.join(found, ["id", "twin"], "left").select("id", "twin", "document", "runs")
    cut = joined.mapInArrow(remove, extended(texts.select("document.*"), ["bytes", "others"], new))
    return cut.select(*[F.col("bytes").alias(c) if c == text else F.col("others")[c].alias(c) for c in kept], *new)


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document, what repeats take away, and the checksum of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
