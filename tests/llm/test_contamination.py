"""Benchmark overlap against a plain search of every window in every document."""

from __future__ import annotations

import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import contamination
from quarry.llm.contamination import find_passages, hit_words, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text: str | None, items: list[tuple], window: int) -> tuple[int, int, list[str]]:
    doc, hit, found = words(text), set(), set()
    for i, t in items:
        item = words(t)
        n = min(window, len(item))
        windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if n else set()
        for k in range(len(doc) - n + 1 if n else 0):
            if tuple(doc[k:k + n]) in windows:
                hit.update(range(k, k + n))
                found.add(str(i))
    return len(doc), len(hit), sorted(found)


@pytest.fixture(scope="module")
def case():
    rng = random.Random(3)
    vocabulary = ["a", "b", "c", "É", "und", "x1"]
    say = lambda n, of=vocabulary: " ".join(rng.choices(of, k=n))
    items = [(i, say(rng.randint(1, 9))) for i in range(12)] + [(20, None), (21, ""), (22, "!?"), (None, "b b b b b"), (3, "x1 x1 x1 x1")]
    docs = [say(rng.randint(0, 60), vocabulary + ["other", "words", "here"]) for _ in range(150)]
    docs += [None, "", "?!", items[0][1].upper() + "!", "a-b," * 4000, docs[0], docs[0]]
    return items, docs


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_same_as_brute_force(spark, case, block_bytes):
    items, docs = case
    table = spark.createDataFrame([(i, d, "mine", 1) for i, d in enumerate(docs)], "n int, text string, items string, spans int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = find_passages(table, benchmark, window=5, block_bytes=block_bytes).withColumn("n_hit", hit_words()).collect()
    assert len(found) == len(docs)
    for row in found:
        n, hit, names = brute(docs[row.n], items, 5)
        assert (row.n_words, row.n_hit, row["items"]) == (n, hit, names), docs[row.n]
        assert (row.longest > 0) == (hit > 0) and row.longest <= max([0, *(b - a for a, b in zip(row.hit_starts, row.hit_ends))])


def test_a_word_repeated_on_both_sides_takes_little_memory():
    wanted = contamination.passages([1, 2], ["so " * 800, "so " * 12 + "it"], 13)
    tracemalloc.start()
    n, starts, ends, items, longest = contamination.match_shard(pa.array(["so " * 50_000 + "it", "so it"]), wanted)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (starts.to_pylist(), ends.to_pylist(), items.to_pylist()) == ([[0], []], [[50_001], []], [["1", "2"], []])
    assert longest.to_pylist() == [800, 0] and peak < 100 << 20


def test_copies_of_an_item_are_sent_once(spark, monkeypatch):
    sent = []
    prepare = contamination.passages
    monkeypatch.setattr(contamination, "passages", lambda ids, *rest: sent.append(ids) or prepare(ids, *rest))
    docs = spark.createDataFrame([("so one two three four five six",)], "text string")
    items = spark.createDataFrame([("a", "one two three four five")] * 500, "item_id string, text string")
    assert find_passages(docs, items, window=5, block_bytes=1000).first()["items"] == ["a"]
    assert sent == [["a"]]


def test_removal_keeps_columns_and_clean_rows(spark):
    benchmark = spark.createDataFrame([(1, "one two three four five six")], "item_id int, text string")
    rows = [(1, "one two three four five six", 5), (2, "one two three four", 6), (3, None, 7), (4, "so " * 200 + "one two three four five six", 8)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_words int")
    left = remove_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(tuple(r) for r in left.collect()) == sorted(tuple(r) for r in docs.where("doc_id > 1").collect())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert [(r.n_words, r["items"]) for r in find_passages(docs, none).collect()] == [(2, [])]
    assert find_passages(docs.where(F.lit(False)), none).collect() == []
