import pytest
from pyspark.sql import functions as F

from quarry.plans import clustering, clustering_sql, regression, regression_sql
from tests.conftest import assert_same_rows, table_dirs


def test_linear_fit_matches_closed_form(spark, data_root):
    for folder in table_dirs(data_root):
        clean = regression.clean_labelled(regression.labelled_table(spark, folder))
        model = regression.fit_linear(clean)
        assert_same_rows(regression.model_parameters(model), regression_sql.FIT_LINEAR_SQL, folder, rel=1e-4)
        assert_same_rows(
            regression.predict(model, clean).select("X", "label", "prediction"),
            regression_sql.LINEAR_TRAINING_PREDICTIONS_SQL, folder, rel=1e-4,
        )


def test_score_csv_exports_and_refuses_to_overwrite(spark, data_root, tmp_path):
    folder = table_dirs(data_root, ("sf0.001",))[0]
    model = regression.fit_linear(regression.clean_labelled(regression.labelled_table(spark, folder)))
    inputs = spark.read.parquet(f"{folder}/score_inputs.parquet")
    dst = str(tmp_path / "scores")
    scored = regression.score_csv(model, inputs, dst)
    assert_same_rows(scored, regression_sql.SCORE_CSV_SQL, folder, rel=1e-4)
    assert open(next((tmp_path / "scores").glob("part-*.csv"))).readline().strip() == "X,prediction"
    with pytest.raises(Exception):
        regression.score_csv(model, inputs, dst)


def test_score_inputs_parsing(spark):
    # Made-up dirty feature text.
    texts = ["1.5", " 2 ", "\t3.25\t", "", None, "abc", "NaN", "Infinity", "12,5", "1e3", "-0", "1e999", "-1e400", "9" * 400]
    df = spark.createDataFrame([(t,) for t in texts], "X string")
    got = [r["X"] for r in regression.parse_score_inputs(df).collect()]
    assert got == [1.5, 2.0, 3.25, 1000.0, -0.0]


def test_split_is_random_and_independent_of_layout(spark, data_root):
    for folder in table_dirs(data_root):
        df = regression.labelled_table(spark, folder)
        one, seven = regression.train_test_split(df.coalesce(1)), regression.train_test_split(df.repartition(7))
        n = df.count()
        assert abs(one.where("is_train").count() / n - 0.7) <= 0.01
        assert one.exceptAll(seven).count() == 0 and one.count() == seven.count() == n
        assert one.drop("is_train").exceptAll(df).count() == 0
        for seed in (2, 3):  # a row keeps its side with chance 0.7 * 0.7 + 0.3 * 0.3
            other = regression.train_test_split(df, seed=seed)
            assert 0.3 < one.exceptAll(other).count() / n < 0.55


def test_split_divides_copies_by_count(spark):
    df = spark.range(3000).selectExpr("if(id < 1000, -1, id) as X", "if(id % 1000 = 7, null, 1.5) as label")
    split = regression.train_test_split(df.repartition(5))
    assert split.exceptAll(regression.train_test_split(df.coalesce(1))).count() == 0
    assert split.drop("is_train").exceptAll(df).count() == 0 and split.count() == 3000
    assert abs(split.where("X = -1 and is_train").count() - 700) <= 2
    assert abs(split.where("is_train").count() - 2100) <= 30
    assert regression.train_test_split(df.where("false")).count() == 0


def test_test_metrics_are_sane(spark, data_root):
    folder = table_dirs(data_root, ("sf0.01",))[0]
    split = regression.train_test_split(regression.clean_labelled(regression.labelled_table(spark, folder)))
    model = regression.fit_linear(split.where("is_train"))
    r = regression.test_metrics(model, split.where(~F.col("is_train"))).first()
    assert r["n_test"] == split.where(~F.col("is_train")).count()
    assert r["rmse"] > 0 and 0.5 < r["r2"] <= 1.0


@pytest.mark.parametrize(
    "job,sql",
    [
        (lambda s, f: clustering.encode_label(clustering.points2d(s, f)).select("a", "b", "LABEL", "label_code"), clustering_sql.ENCODE_LABEL_SQL),
        (lambda s, f: clustering.scale_features(clustering.points3d(s, f), ["a", "b", "c"]).select("a", "b", "c", "a_scaled", "b_scaled", "c_scaled"), clustering_sql.SCALE_FEATURES_SQL),
        (clustering.point_column_ranges_job, clustering_sql.POINT_COLUMN_RANGES_SQL),
        (clustering.clean_points_job, clustering_sql.CLEAN_POINTS_SQL),
    ],
)
def test_point_jobs_match_sql(spark, data_root, job, sql):
    for folder in table_dirs(data_root):
        assert_same_rows(job(spark, folder), sql, folder)


def test_constant_feature_scales_to_half(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = [tuple(r) for r in clustering.scale_features(df, ["a", "b"]).select("a_scaled", "b_scaled").collect()]
    assert got == [(0.0, 0.5), (1.0, 0.5)]


def planted(spark, n_per_group=200):
    """Five tight made-up groups; groups 0 and 4 are all Fatal."""
    rows = []
    centres = [(-0.8, 1.0), (-0.35, 8.9), (0.1, 2.2), (0.55, 5.6), (0.95, 0.6)]
    for g, (a, b) in enumerate(centres):
        for i in range(n_per_group):
            da, db = ((i % 7) - 3) * 0.002, ((i % 5) - 2) * 0.01
            label = "Fatal" if g in (0, 4) else "Ok"
            rows.append((a + da, b + db, label, g))
    return spark.createDataFrame(rows, "a double, b double, LABEL string, g int"), centres


def test_planted_clusters_are_recovered(spark):
    df, _ = planted(spark)
    means = sorted(tuple(r)[1:] for r in df.groupBy("g").agg(F.avg("a"), F.avg("b")).collect())
    fitted = clustering.fit_clusters(df, ["a", "b"], 5)
    for got, want in zip(fitted.centres(), means):
        assert got == pytest.approx(list(want), abs=1e-9)
    assigned = clustering.assign(fitted, df)
    assert assigned.groupBy("g").agg(F.count_distinct("cluster").alias("n")).where("n != 1").count() == 0
    assert {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.count("*").alias("n")).collect()} == {i: 200 for i in range(5)}
    fatal = clustering.target_class_centres(df, ["a", "b"], 5)
    got = [v for r in fatal.collect() for v in tuple(r)[1:]]
    assert got == pytest.approx([v for m in (means[0], means[4]) for v in m], abs=1e-9)


def silhouette_by_formula(points, labels):
    """Mean silhouette with squared distances, from per-cluster means and mean square norms."""
    clusters = {}
    for p, c in zip(points, labels):
        clusters.setdefault(c, []).append(p)
    stats = {c: ([sum(x[i] for x in ps) / len(ps) for i in range(len(ps[0]))], sum(sum(v * v for v in x) for x in ps) / len(ps), len(ps)) for c, ps in clusters.items()}
    total = 0.0
    for p, c in zip(points, labels):
        def d(k):
            mu, q, _ = stats[k]
            return sum(v * v for v in p) + q - 2 * sum(v * m for v, m in zip(p, mu))
        n = stats[c][2]
        if n == 1:
            continue
        a = d(c) * n / (n - 1)
        b = min(d(k) for k in stats if k != c)
        total += (b - a) / max(a, b)
    return total / len(points)


def test_silhouette_matches_formula_and_peaks_at_planted_k(spark):
    df, _ = planted(spark, 60)
    sweep = {r["k"]: r["silhouette"] for r in clustering.silhouette_sweep(df, ["a", "b"], 2, 7).collect()}
    assert max(sweep, key=sweep.get) == 5
    fitted = clustering.fit_clusters(df, ["a", "b"], 5)
    scaled = clustering.scale_features(df, ["a", "b"])
    rows = clustering.assign(fitted, scaled).select("a_scaled", "b_scaled", "cluster").collect()
    expected = silhouette_by_formula([(r[0], r[1]) for r in rows], [r[2] for r in rows])
    assert sweep[5] == pytest.approx(expected, rel=1e-6)


def test_clean_points_reasons(spark):
    # Made-up dirty point rows.
    rows = [("0.5", "5", "Fatal"), (" 0.25", "1,5", "Ok"), ("NaN", "5", "Ok"), ("-0.98484", "9.81266", "fatal"),
            ("1.06883", "5", "Ok"), ("0.1", "5", None), ("0.1", "5", "UNKNOWN"), ("0.1", "5", ""), ("error", "5", "Ok"),
            ("0.1", "5", " null "), ("0.1", "5", "  "), ("0.1", "5", "xErrorx")]
    kept, rejected = clustering.split_clean_points(spark.createDataFrame(rows, "a string, b string, LABEL string"))
    assert sorted(tuple(r) for r in kept.collect()) == [(-0.98484, 9.81266, "fatal"), (0.5, 5.0, "Fatal")]
    assert rejected.count() == 10


def test_closed_form_equals_mllib(spark, data_root):
    for folder in table_dirs(data_root, ("sf0.001", "sf0.01")):
        clean = regression.clean_labelled(regression.labelled_table(spark, folder))
        a = regression.fit_linear(clean)
        b = regression.fit_linear(clean, use_mllib=True)
        assert a.coefficients[0] == pytest.approx(b.coefficients[0], rel=1e-5)
        assert a.intercept == pytest.approx(b.intercept, rel=1e-5, abs=1e-6)
        assert a.n_rows == b.n_rows


def test_constant_feature_gives_zero_slope(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0)], "X double, label double")
    fit = regression.fit_linear(df)
    assert fit.coefficients == [0.0] and fit.intercept == 3.0
