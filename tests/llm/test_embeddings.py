"""Hard negatives and integer clusters against plain searches."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as mining
from quarry.llm.centroids import centroid_clusters, embedding_clusters
from quarry.llm.hard_negatives import hard_negatives

ODD = [
    (900, None, [1.0] * 8), (1000, 1, None), (1100, 1, [math.nan] * 8), (1200, 1, [math.inf] + [0.0] * 7),
    (1300, 2, [None] + [0.5] * 7), (None, 1, [1.0] * 8),
]


def made(n: int, dimensions: int = 8) -> list:
    """Made-up vectors around one direction, with many ties, and rows that can't be used."""
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(0.5, 0.3, (n, dimensions)), 1).tolist()
    return [(i, int(rng.integers(4)), v) for i, v in enumerate(vectors)] + ODD


def searched(rows: list, positives: int, negatives: int, low: int, every: int) -> list:
    """All scores of every anchor, sorted."""
    rows = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])]
    whole = {(n, i): [math.floor(256 * x) for x in v] for n, (i, _, v) in enumerate(rows)}
    out = []
    for a, label, own in {r[0]: r for r in rows if r[0] % every == 0}.values():
        scored = sorted(
            (-sum(math.floor(256 * x) * y for x, y in zip(own, whole[n, i])), i, other)
            for n, (i, other, _) in enumerate(rows) if i != a
        )
        for p_score, p, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and low * -p_score <= 100 * -s[0] <= 100 * -p_score]
            out += [(a, p, rank, i, -p_score, -s) for rank, (s, i, _) in enumerate(fit[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("batch", [1 << 20, 64])
def test_hard_negatives_match_a_plain_search(spark, monkeypatch, batch):
    monkeypatch.setattr(mining, "BATCH_COMPONENTS", batch)
    rows = made(600)
    rows += rows[5:25] + [(7000 + i, 2, rows[50][2]) for i in range(300)]  # repeated rows and a common vector
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, batch string").repartition(5)
    found = hard_negatives(table, F.col("vec_id") % 50 == 0)
    want = searched(rows, 5, 5, 80, 50)
    assert len(want) > 100 and sorted(map(tuple, found.collect())) == want


def test_sorting_out_while_rows_pass_loses_none(spark, monkeypatch):
    monkeypatch.setattr(mining, "GATHERED", 10)
    monkeypatch.setattr(mining, "BLOCK_SCORES", 100)
    rng = np.random.default_rng(8)
    best, rows = mining.Best(3, 4), rng.integers(-9, 9, (500, 3))
    for n, (g, s, i) in enumerate(rows):
        best.add(*(np.array([x]) for x in (g % 3, s, i, n)))
    kept = best.sort_out()
    for g in range(3):
        want = sorted((-s, i) for other, s, i in rows if other % 3 == g)[:4]
        assert [(-s, i) for s, i in kept[1:3, kept[0] == g].T] == want


def test_no_anchor_or_no_row(spark):
    table = spark.createDataFrame(made(30), "vec_id long, label int, embedding array<double>")
    assert hard_negatives(table, F.lit(False)).collect() == []
    assert hard_negatives(table.where("false"), F.lit(True)).collect() == []
    assert hard_negatives(table.where("label = 1"), F.lit(True)).collect() == []


def clustered(rows: list, k: int, rounds: int, scale: int) -> dict:
    vectors = [(i, [math.floor(scale * x) for x in v]) for i, _, v in rows if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)]
    drawn = sorted(vectors, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:k]]
    nearest = lambda v: min((sum((x - c) ** 2 for x, c in zip(v, centre)), n) for n, centre in enumerate(centroids))
    for _ in range(rounds):
        homes = [nearest(v)[1] for _, v in vectors]
        groups = [[v for (_, v), home in zip(vectors, homes) if home == n] for n in range(len(centroids))]
        centroids = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, centroids)]
    return sorted((i, n, d, hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, v in vectors for d, n in [nearest(v)])


def test_clusters_match_plain_rounds(spark):
    rows = [r for r in made(300) if r[0] is not None] + made(20)[:20] + [(5000, 1, [1.0] * 7), (5001, 1, [])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, cluster int").repartition(5)
    found = centroid_clusters(table, k=6, dimensions=8).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in found) == clustered(rows, 6, 3, 64)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for r in found:
        assert r.cluster_inertia == sum(o.distance for o in found if o.cluster == r.cluster)


def test_fewer_vectors_than_clusters(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, None)], "vec_id int, embedding array<float>")
    found = centroid_clusters(table, dimensions=2).orderBy("vec_id").collect()
    assert [(r.vec_id, r.cluster, r.inertia) for r in found] == [(1, 0, 0), (2, 0, 0)]
    assert centroid_clusters(table.where("vec_id = 3"), dimensions=2).collect() == []


def test_clusters_need_no_python_on_rows(spark, data_root):
    found = embedding_clusters(spark, os.path.join(data_root, "odd"))
    assert found.count() > 0
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
