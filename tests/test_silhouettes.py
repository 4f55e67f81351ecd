"""The sweep over numbers of clusters: few passes over the points, and silhouettes by their definition."""

import numpy as np
import pytest

from quarry.operators.silhouettes import cluster_sums, nearest, silhouette_sums
from quarry.plans import clustering


def test_sweep_shares_its_passes_between_numbers_of_clusters(spark):
    # Made-up groups at whole places.
    rows = [(i % 5 + (i % 7) * 0.01, i % 5 * 3 % 5 + (i % 11) * 0.01) for i in range(1100)]
    points, sc = spark.createDataFrame(rows, "a double, b double"), spark.sparkContext
    before = set(sc.statusTracker().getJobIdsForGroup(None))
    sweep = {r.k: r.silhouette for r in clustering.silhouette_sweep(points, ["a", "b"], 2, 13).collect()}
    jobs = set(sc.statusTracker().getJobIdsForGroup(None)) - before
    assert max(sweep, key=sweep.get) == 5
    assert len(jobs) < 100  # with a fit for each number and start, there were more


def test_silhouettes_by_definition():
    rng = np.random.default_rng(3)
    points, centres = rng.random((2, 60)), np.vstack([rng.random((4, 2)), [5, 5], [9, 9]])
    points[:, 0] = 5  # alone in its cluster, and one centre has no points
    labels, scores = nearest(points, centres), []
    far = ((points[:, :, None] - points[:, None, :]) ** 2).sum(axis=0)
    assert labels.tolist() == ((points.T[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1).tolist()
    for i, label in enumerate(labels):
        n = (labels == label).sum()
        own = far[i, labels == label].sum() / max(n - 1, 1)
        other = min(far[i, labels == c].mean() for c in set(labels) - {label})
        scores.append((other - own) / max(own, other) if n > 1 else 0)
    got = silhouette_sums([centres], [cluster_sums([centres], distances=True)(points)])(points)
    assert got[0, 0] == pytest.approx(sum(scores), rel=1e-9)


def test_fewer_places_than_clusters(spark):
    points = spark.createDataFrame([(0.0, 0.0)] * 5 + [(1.0, 0.0)] * 3 + [(0.0, 1.0)] * 2, "a double, b double")
    found = [r.silhouette for r in clustering.silhouette_sweep(points, ["a", "b"], 3, 6).collect()]
    assert found == pytest.approx([1.0] * 4)
