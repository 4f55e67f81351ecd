"""Duplicate removal at every scale of match, against plain searches."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import near_duplicates
from quarry.llm.near_duplicates import alike_rows, band_keys, drop_near_duplicates, near_duplicate_classes, prob_minhash, shingle_sets
from quarry.llm.repeated_bytes import remove_repeated_bytes
from quarry.llm.repeated_passages import remove_repeated_passages

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefgé", k=RNG.randint(1, 7))) for _ in range(3000)]


def say(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


def edit(text: str, changes: int) -> str:
    words = text.split()
    for i in RNG.sample(range(len(words)), changes):
        words[i] = RNG.choice(WORDS)
    return " ".join(words)


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def likeness(a: set, b: set) -> float:
    return len(a & b) / max(len(a | b), 1)


def test_signatures_estimate_probability_jaccard():
    a, b = np.arange(1, 401, dtype=np.uint64) * np.uint64(7919), np.arange(101, 501, dtype=np.uint64) * np.uint64(7919)
    rows = np.repeat([0, 1], 400)
    signature = prob_minhash(rows, np.concatenate([a, b]), np.ones(800), 2, 4096)
    assert abs((signature[0] == signature[1]).mean() - 300 / 500) < 0.04


@pytest.mark.parametrize("similarity, alike", [(1 / 3, [0, 1]), (0.34, [1]), (1, [1])])
def test_similarity_is_jaccard_of_five_word_shingles(similarity, alike):
    pairs = [("a b c d e f", "A b c d e g"), ("one two", "one  two"), (None, None), ("", "x")]
    texts, blocks = pa.array([t for pair in pairs for t in pair]), np.repeat(np.arange(4), 2)
    a, b = alike_rows(texts, blocks, np.arange(8), np.ones(8, bool), similarity)
    assert a.tolist() == [2 * i for i in alike] and b.tolist() == [2 * i + 1 for i in alike]
    assert len(shingle_sets(pa.array(["x y"]))[0]) == 1


def test_leading_rows_are_compared_with_other_groups_of_their_block():
    texts = pa.array(["a b c d e f"] * 7)
    blocks, groups = np.array([1, 1, 1, 1, 2, 2, 2]), np.array([1, 2, 2, 1, 5, 6, 7])
    a, b = alike_rows(texts, blocks, groups, np.array([1, 0, 0, 0, 0, 0, 0], bool), 0.8)
    assert (a.tolist(), b.tolist()) == ([0], [1])


def test_texts_that_differ_in_a_much_repeated_block_share_a_band():
    shared = [say(400) for _ in range(200)]
    a, b = (pa.array([f"{text} " + f"{say(40)} " * 50 for text in shared]) for _ in range(2))
    assert min(likeness(shingles_of(x), shingles_of(y)) for x, y in zip(a.to_pylist(), b.to_pylist())) >= 0.8
    assert np.mean([bool(set(x) & set(y)) for x, y in zip(band_keys(a), band_keys(b))]) > 0.97


def test_classes_hold_all_links(spark):
    base = [say(300) for _ in range(25)]
    texts = [t for b in base for t in (b, edit(b, 5), edit(b, 5), b)] + [say(300) for _ in range(40)] + [None, "", "a b", "a b"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, class_id string").repartition(4)
    of = {r.doc_id: r for r in near_duplicate_classes(docs).collect()}
    assert len(of) == len(texts)
    for i in range(100):
        assert (of[i].class_id, of[i].class_size) == (i - i % 4, 4)
    assert all(of[i].class_id == i for i in range(100, 141)) and of[141].class_id == 140 and of[143].class_id == 142
    left = drop_near_duplicates(docs.union(docs.where("doc_id < 3")))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({r.class_id for r in of.values()})
    assert near_duplicate_classes(docs.where("false")).collect() == []
    assert drop_near_duplicates(docs.where("false")).collect() == []


@pytest.mark.parametrize("block", [512, 60])  # buckets of one block, and of several
def test_links_inside_a_large_family_below_the_threshold(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    base = say(200)
    texts = [edit(base, 4) for _ in range(500)]
    texts += [edit(t, 4) for t in texts[:4]]
    sets = [shingles_of(t) for t in texts]
    want, alike = np.arange(len(texts)), []
    for x, y in itertools.combinations(range(len(texts)), 2):
        alike.append(likeness(sets[x], sets[y]))
        if alike[-1] >= 0.8:
            want[want == max(want[x], want[y])] = min(want[x], want[y])
    assert 4 <= len(texts) - len(set(want)) < 50 and np.median(alike) > 0.6
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == dict(enumerate(want.tolist()))


def test_repeated_passages_go_and_offsets_tell_where(spark):
    passage, phrase = say(60) + ".", "see above."
    texts = [f"{say(20)}. {passage} {say(20)}.", f"{say(15)}.\n{passage.upper().replace('É', 'é')}\n{phrase} {say(9)}", f"{phrase}\n{say(30)}", passage, None, "", passage]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, removed_starts int").repartition(3)
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert len(rows) == len(texts)
    assert rows[0].text == texts[0] and rows[2].text == texts[2] and rows[4].text is None
    assert rows[1].text == texts[1].split("\n")[0] + "\n" + texts[1].split("\n")[2]
    assert rows[3].text == rows[5].text == rows[6].text == ""
    for i, text in enumerate(texts):
        left, at = "", 0
        for a, b in zip(rows[i].removed_starts, rows[i].removed_ends):
            left, at = left + (text or "")[at:a], b
        assert left + (text or "")[at:] == (rows[i].text or "")
    assert remove_repeated_passages(docs.where("false")).collect() == []


def test_passages_inside_long_sentences(spark):
    passages = [say(50) for _ in range(300)]
    first = [f"{say(RNG.randint(0, 40))} {p} {say(RNG.randint(0, 40))}".strip() for p in passages]
    second = [f"{say(RNG.randint(0, 40))} {p} {say(RNG.randint(0, 40))}".strip() for p in passages]
    texts = first + second + ["ha " * 200 + say(30)]
    rows = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert all(rows[i].text == t for i, t in enumerate(first)) and rows[600].text == texts[600]
    for i, text in enumerate(second):
        gone = [text[a:b].strip() for a, b in zip(rows[300 + i].removed_starts, rows[300 + i].removed_ends)]
        assert len(gone) == 1 and len(gone[0].split()) >= 10 and gone[0] in passages[i]


def plain_removal(texts: list, length: int) -> list[tuple[int, int, bytes]]:
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(data[i:i + length])
        gone = gone[:-1]
        out.append((int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum()), bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize("length, sample, batch", [(100, 40, 10_000), (100, 24, 7), (20, 6, 50)])
def test_repeated_bytes_match_a_plain_search(spark, length, sample, batch):
    passages = [say(40) for _ in range(8)]
    texts = []
    for _ in range(60):
        parts = [say(RNG.randint(0, 25)), RNG.choice(passages)[RNG.randint(0, 60):], say(RNG.randint(0, 10)), RNG.choice(passages)[:RNG.randint(1, 250)]]
        texts.append(RNG.choice(["", " "]).join(parts))
    texts += [None, "", texts[3], texts[3], edit(texts[4], 2), "ab" * 200, "x" * 99, "x" * 100, "x" * 350, "é" * 120]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, kept string").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)  # repeats reach across batches
    try:
        rows = {r.doc_id: r for r in remove_repeated_bytes(docs, length=length, sample=sample).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for i, want in enumerate(plain_removal(texts, length)):
        assert (rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) == want, i
    assert remove_repeated_bytes(docs.where("false")).collect() == []
