"""Model queries on the point and regression tables, checked by brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import clustering, regression
from tests.conftest import table_dirs


def scaled_points(df, features):
    arr = np.array([[r[f] for f in features] for r in df.select(*features).collect()], dtype=float)
    lo, hi = arr.min(axis=0), arr.max(axis=0)
    span = np.where(hi > lo, hi - lo, 1.0)
    return np.where(hi > lo, (arr - lo) / span, 0.5), lo, hi


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_assignment_and_silhouette_by_brute_force(spark, data_root, scale):
    folder = table_dirs(data_root, (scale,))[0]
    df = clustering.points2d(spark, folder)
    fitted = clustering.fit_clusters(df, ["a", "b"], 5)
    pts, lo, hi = scaled_points(df, ["a", "b"])
    centres = np.array(fitted.centres(original_units=False))
    nearest = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assigned = clustering.assign(fitted, df).select("a", "b", "cluster").collect()
    assert len(assigned) == len(pts)
    got = {}
    for r in assigned:
        got.setdefault((r["a"], r["b"]), set()).add(r["cluster"])
    want = {}
    for (a, b), c in zip(df.select("a", "b").collect(), nearest):
        want.setdefault((a, b), set()).add(int(c))
    agree = sum(1 for key in want if got[key] == want[key])
    assert agree >= 0.999 * len(want)
    # Silhouette with squared distances, as the evaluator computes it.
    labels = nearest
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2) if len(pts) <= 2000 else None
    sil = clustering.silhouette_at(df, ["a", "b"], 5).first()["silhouette"]
    if d is not None:
        scores = []
        for i in range(len(pts)):
            own = labels == labels[i]
            n_own = own.sum()
            if n_own == 1:
                scores.append(0.0)
                continue
            a = d[i, own].sum() / (n_own - 1)
            b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
            scores.append((b - a) / max(a, b))
        assert sil == pytest.approx(float(np.mean(scores)), rel=1e-6)
    else:
        assert 0.9 < sil <= 1.0


def test_unscaled_centres_are_means_of_their_points(spark, data_root):
    folder = table_dirs(data_root, ("sf0.01",))[0]
    df = clustering.points3d(spark, folder)
    fitted = clustering.fit_clusters(df, ["a", "b", "c"], 5, scale=False)
    means = clustering.assign(fitted, df).groupBy("cluster").agg(F.avg("a"), F.avg("b"), F.avg("c")).orderBy("cluster")
    for centre, row in zip(fitted.centres(), means.collect()):
        assert centre == pytest.approx(list(row)[1:], rel=1e-3)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
@pytest.mark.parametrize("parts", [1, 6])
def test_centres_are_the_means_of_compact_groups(spark, data_root, scale, parts):
    """Groups found without k-means: points closer than a tenth of the range to a seed far from all others."""
    folder = table_dirs(data_root, (scale,))[0]
    kept, _ = clustering.split_clean_points(spark.read.parquet(f"{folder}/points2d_raw.parquet"))
    for df in (kept, clustering.points2d(spark, folder)):
        points, lo, hi = scaled_points(df, ["a", "b"])
        seeds = [np.median(points[(np.abs(points - points[0]) < 0.1).all(axis=1)], axis=0)]
        while len(seeds) < 5:
            away = np.min([np.abs(points - s).max(axis=1) for s in seeds], axis=0)
            far = points[away > 0.15]
            dense = max(far[:: max(1, len(far) // 200)], key=lambda p: (np.abs(far - p).max(axis=1) < 0.05).sum())
            seeds.append(np.median(far[np.abs(far - dense).max(axis=1) < 0.1], axis=0))
        group = np.argmin([((points - s) ** 2).sum(axis=1) for s in seeds], axis=0)
        means = sorted((points[group == g].mean(axis=0) * (hi - lo) + lo).tolist() for g in range(5))
        fitted = clustering.fit_clusters(df.repartition(parts), ["a", "b"], 5)
        assert np.allclose(fitted.centres(), means, rtol=0.01, atol=0.005)


def test_sweep_peaks_at_five_on_the_tables(spark, data_root):
    folder = table_dirs(data_root, ("sf0.001",))[0]
    for df, features in ((clustering.points2d(spark, folder), ["a", "b"]), (clustering.points3d(spark, folder), ["a", "b", "c"])):
        sweep = {r["k"]: r["silhouette"] for r in clustering.silhouette_sweep(df, features, 2, 8).collect()}
        assert max(sweep, key=sweep.get) == 5


def test_test_metrics_by_hand(spark, data_root):
    folder = table_dirs(data_root, ("sf0.001",))[0]
    split = regression.train_test_split(regression.clean_labelled(regression.labelled_table(spark, folder)))
    model = regression.fit_linear(split.where("is_train"))
    test = [(r["X"], r["label"]) for r in split.where(~F.col("is_train")).collect()]
    pred = np.array([model.intercept + model.coefficients[0] * x for x, _ in test])
    y = np.array([l for _, l in test])
    r = regression.test_metrics(model, split.where(~F.col("is_train"))).first()
    assert r["n_test"] == len(test)
    assert r["rmse"] == pytest.approx(float(np.sqrt(((pred - y) ** 2).mean())), rel=1e-9)
    assert r["r2"] == pytest.approx(float(1 - ((pred - y) ** 2).sum() / ((y - y.mean()) ** 2).sum()), rel=1e-9)


def test_regression_job_scores_are_close_to_the_full_model(spark, data_root):
    folder = table_dirs(data_root, ("sf0.01",))[0]
    scored = regression.regression_job(spark, folder).collect()
    full = regression.fit_linear(regression.clean_labelled(regression.labelled_table(spark, folder)))
    for r in scored:
        want = full.intercept + full.coefficients[0] * r["X"]
        assert abs(r["prediction"] - want) <= max(0.01 * abs(want), 0.05)
