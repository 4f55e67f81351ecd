"""Language identification and language-model scores against enumeration, counts and held-out texts."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import language_id
from quarry.llm.language_id import document_languages, fit_field, fit_languages, identify_languages, keep_identified, profiles
from quarry.llm.language_model import BRANCHES, CLASSES, Model, document_scores, log_chances, score_texts, tree_paths


def test_profiles_equal_enumeration_of_all_labellings():
    rng = np.random.default_rng(4)
    fits, turns, words = rng.random((7, 3)), rng.normal(size=(3, 3)), np.array([0, 5, 5, 7])
    found = profiles(fits, words, turns)
    for row, (a, b) in enumerate(zip(words[:-1], words[1:])):
        total = np.zeros(3)
        for labels in itertools.product(range(3), repeat=b - a) if b > a else ():
            chance = np.exp(turns[:, labels[0]]).sum() * math.prod(fits[a + i, y] for i, y in enumerate(labels))
            total += chance * math.prod(np.exp(turns[x, y]) for x, y in zip(labels, labels[1:])) * np.bincount(labels, minlength=3)
        assert found[row] == pytest.approx(total / max(total.sum(), 1e-300))


def test_long_texts_are_not_cut():
    rng = np.random.default_rng(5)
    fits, turns = rng.random((1000, 2)), rng.normal(size=(2, 2))
    step, ahead, behind = np.exp(turns), [np.ones(2) / 2], [np.ones(2) / 2]
    for t in range(1000):
        x = (ahead[-1] @ step) * fits[t]
        ahead.append(x / x.sum())
        y = step @ (fits[999 - t] * behind[-1])
        behind.append(y / y.sum())
    both = np.array(ahead[1:]) * np.array(behind[:-1][::-1])
    assert profiles(fits, np.array([0, 1000]), turns)[0] == pytest.approx((both / both.sum(axis=1, keepdims=True)).mean(axis=0))


def test_odd_texts_have_no_language(spark):
    rng = random.Random(1)
    say = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(80))
    field = fit_field([say("abcde") for _ in range(30)] + [say("vwxyz") for _ in range(30)], ["first"] * 30 + ["second"] * 30)
    texts = [say("abcde"), say("vwxyz"), None, "", "12 + 3!", say("abcde") + " " + say("vwxyz")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, score int").repartition(2)
    rows = {r.doc_id: r for r in identify_languages(docs, field).collect()}
    assert [rows[i].lang_pred for i in range(5)] == ["first", "second", "und", "und", "und"]
    assert rows[0].score > 0.95 and rows[2].score == 0 and 0.4 < rows[5].score < 0.6
    assert identify_languages(docs.where("false"), field).collect() == []
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert identify_languages(docs, fit_field([], [])).where("lang_pred <> 'und'").count() == 0
    assert keep_identified(unlabelled.where("false")).columns == unlabelled.columns


def test_languages_of_few_much_copied_texts_are_learned(spark):
    rows = [(f"{lang} text {i}", lang) for lang in ("first", "second") for i in range(4)] * 300
    assert fit_languages(spark.createDataFrame(rows, "text string, lang string"), per_language=5).languages == ["first", "second"]


def test_unlabelled_documents_with_letters_are_kept(spark):
    docs = spark.createDataFrame([(1, "one text", None), (2, "еще", None), (3, "12 + 3", None), (4, None, None)], "doc_id int, text string, lang string")
    kept = keep_identified(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_texts_travel_to_the_workers_once(spark):
    docs = spark.createDataFrame([(1, "one text", "en", 0.5), (2, "un texte", "fr", 0.5)], "doc_id int, text string, lang string, score double")
    kept = keep_identified(docs, least=0.0)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect())) and kept.columns == docs.columns
    plan = kept._jdf.queryExecution().analyzed().toString()
    packed = re.search(r"struct\((.*?)\) AS document", plan)[1]
    assert "doc_id" in packed and "text" not in packed


def test_features_found_in_pieces_are_the_same(monkeypatch):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["one", "два", "x1", "-", "été"], k=rng.randint(0, 30))) for _ in range(60)] + ["", "?"]
    whole = language_id.features(pa.array(texts, pa.large_string()))
    monkeypatch.setattr(language_id, "SMALL_BYTES", 100)
    for a, b in zip(whole, language_id.features_in_pieces(texts)):
        assert a.tolist() == b.tolist()


def test_held_out_languages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    found = document_languages(spark, folder).where("held_out and lang_pred <> 'und'").join(truth, "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    print("held-out accuracy", right)
    assert right > 0.95


def test_counts_and_base_scores(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["a", "B", "b", "é", "longer", "w%d" % rng.randint(0, 40)], k=rng.randint(0, 30))) for _ in range(80)]
    texts += [None, "", " \t\n", texts[0], texts[0], "x" * 50_000]
    own = "n int, text string, train boolean, score string, more int, gain int, rare int"
    docs = spark.createDataFrame([(i, t, i % 4 > 0, "mine", 1, 2, 3) for i, t in enumerate(texts)], own).repartition(3)
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    counts = Counter(w for i, t in enumerate(texts) if i % 4 for w in split(t))
    total = sum(counts.values())
    for known in (200_000, 3, 0):
        rows = score_texts(docs, F.col("train"), known=known).collect()
        assert len(rows) == len(texts)
        for row in rows:
            words = split(texts[row.n])
            base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
            assert row.base_score == pytest.approx(base) and row.score < 0
    assert score_texts(docs.where("false"), F.col("train")).collect() == []


@pytest.mark.parametrize("words", [0, 30, 31, 32, 40, 1100, 40_000])
def test_chances_of_all_words_after_a_context_sum_to_one(words):
    rng = np.random.default_rng(words)
    kinds = np.append(np.where(rng.random(words) < 0.9, 5, rng.integers(0, CLASSES, words)), np.arange(CLASSES))
    paths, sizes = tree_paths(kinds, rng.integers(1, 50, len(kinds)).astype(float))
    assert len(np.unique(paths, axis=0)) == len(kinds)
    weights = [rng.normal(size=shape).astype(np.float32) for shape in [(1 << 14, CLASSES), (CLASSES,), (1 << 12, BRANCHES)]]
    model = Model(*weights, np.log(np.maximum(sizes, 1e-9)).astype(np.float32))
    # Each word in turn follows the same two; only the third of each text is looked at.
    tokens = np.stack([np.full(len(kinds), 11), np.full(len(kinds), 12), np.arange(len(kinds)) + 100], axis=1).astype(np.uint64).ravel()
    each = np.repeat(np.arange(len(kinds)), 3)
    log = log_chances(model, tokens, kinds[each], paths[each], np.arange(0, len(tokens) + 1, 3))
    assert (10 ** log[2::3]).sum() == pytest.approx(1, abs=1e-3)


def test_words_follow_their_context(spark):
    rng = random.Random(3)
    names = ["q%03d" % i for i in range(300)]  # one class, each word always followed by the same other one
    texts = [" ".join(w for i in rng.choices(range(0, 300, 2), k=600) for w in names[i:i + 2]) for _ in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string").repartition(2)
    model, base = score_texts(docs, F.col("n") % 5 > 0).where("n % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert model > 0.7 * base  # half of all words are certain; both are negative


def test_model_beats_counts_on_held_out_texts(spark, data_root):
    scores = document_scores(spark, os.path.join(data_root, "sf0.01")).where("held_out")
    model, base = scores.agg(F.sum("score"), F.sum("base_score")).first()
    print("held-out log10 chance: model", model, "counts", base)
    assert model > 0.94 * base  # both are negative
