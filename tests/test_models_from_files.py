"""Models fed from files, chosen by cross-validation or silhouette, and judged on planted structure."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import clustering, regression
from quarry.plans.sales import order_lines_table
from quarry.session import work_path
from tests.conftest import duck, table_dirs


def test_every_row_of_feature_files_is_accounted_for(spark, tmp_path):
    cells = ["X", "1.5", "", " 2 ", '"3"', "1e3", "abc", "12,5", "NaN", "1e999", "X", '"a;b"', "\t-0.5\r"]
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text("\n".join(cells) + "\n", encoding="utf-8")
    model = regression.LinearFit(["X"], [2.0], 1.0, 9)
    found = regression.score_feature_files(model, spark, str(tmp_path), str(tmp_path / "scores"))
    want = [1.5, None, 2.0, 3.0, 1000.0, None, None, None, None, None, None, -0.5]
    assert sorted(map(str, ((r.X, r.prediction) for r in found.collect()))) == sorted(
        str((x, None if x is None else 2 * x + 1)) for x in want * 2
    )
    with pytest.raises(Exception, match="exist"):
        regression.score_feature_files(model, spark, str(tmp_path), str(tmp_path / "scores"))


def test_written_feature_files_keep_their_rows(spark, data_root):
    for folder in table_dirs(data_root):
        inputs = spark.read.parquet(f"{folder}/score_inputs.parquet")
        path = work_path(spark, "features")
        inputs.na.fill("").write.option("header", "true").option("sep", ";").csv(path)
        assert regression.read_feature_files(spark, path).count() == inputs.count()


def test_moments_of_parts_add_up(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(5, 2, 400)
    y = 3 * x + rng.normal(0, 1, 400)
    table = spark.createDataFrame([(float(a), float(b), i % 7) for i, (a, b) in enumerate(zip(x, y))], "X double, label double, part int")
    total = sum(regression.moments(table, "X", "label", F.col("part")), regression.Moments())
    cov = np.cov(x, y, bias=True)
    assert total.n == 400
    assert [total.mx, total.my, total.xx, total.yy, total.xy] == pytest.approx([x.mean(), y.mean(), cov[0, 0], cov[1, 1], cov[0, 1]])
    assert total.squared_error(2.0, 1.0) == pytest.approx(((y - 1 - 2 * x) ** 2).mean())


def test_cross_validation_matches_plain_folds(spark, data_root):
    folder = table_dirs(data_root, ("sf0.01",))[0]
    rows = np.array(duck("SELECT X, label FROM labelled_points WHERE X IS NOT NULL AND label IS NOT NULL", folder)[1])
    fold = np.random.default_rng(1).integers(3, size=len(rows))
    errors, best = regression.tune_penalty(regression.clean_labelled(regression.labelled_table(spark, folder)))
    found = {(r.regularisation, r.l1_share): r.rmse for r in errors.collect()}
    assert len(found) == 6
    for (reg, share), rmse in found.items():
        squares = []
        for part in range(3):
            x, y = rows[fold != part].T
            sx, sy, r = x.std(), y.std(), np.corrcoef(x, y)[0, 1]
            slope = math.copysign(max(abs(r) - reg * share / sy, 0) / (1 + reg * (1 - share) / sy), r) * sy / sx
            x, y_mean, test = x.mean(), y.mean(), rows[fold == part]
            squares += [*(test[:, 1] - y_mean - slope * (test[:, 0] - x)) ** 2]
        assert rmse == pytest.approx(math.sqrt(np.mean(squares)), rel=0.1)
    assert found[best.settings["regParam"], best.settings["elasticNetParam"]] == min(found.values())


def test_the_number_of_clusters_is_chosen(spark, data_root, tmp_path):
    folder = table_dirs(data_root, ("sf0.001",))[0]
    raw = spark.read.parquet(f"{folder}/points2d_raw.parquet")
    raw.write.options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(str(tmp_path / "points"))
    kept, rejected = clustering.split_clean_points(raw)
    found = clustering.cluster_point_files(spark, str(tmp_path / "points"), str(tmp_path / "rejected")).collect()
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == rejected.count()
    assert len(found) == 5 and sum(r.n_points for r in found) == kept.count()
    assert [r.a for r in sorted(found)] == sorted(r.a for r in found)
    fatal = kept.where("LABEL = 'Fatal'").count()
    assert sum(r.n_points * r.fatal_share for r in found) == pytest.approx(fatal)


def test_fits_do_not_parse_the_point_files_again(spark, tmp_path):
    rows = [(str(i % 5 * 0.2), str(i % 5 * 3 % 5 + 1 + i % 7 * 0.01), "Fatal") for i in range(100)]  # made-up points
    spark.createDataFrame(rows, "a string, b string, LABEL string").write.options(header="true").csv(str(tmp_path / "points"))
    found = clustering.cluster_point_files(spark, str(tmp_path / "points"), str(tmp_path / "rejected"))
    assert found.inputFiles() == [] and found.count() == 5


def test_risk_ignores_the_labels_at_the_same_place(spark, data_root):
    folder = table_dirs(data_root, ("sf0.01",))[0]
    kept, _ = clustering.split_clean_points(spark.read.parquet(f"{folder}/points2d_raw.parquet"))
    kept = kept.checkpoint()
    found = clustering.fatal_risk(kept, ["a", "b"])
    outcome = (F.col("LABEL") == "Fatal").cast("int")
    groups = clustering.class_shares(fitted := clustering.fit_clusters(kept, ["a", "b"], 5), clustering.encode_label(kept))
    shared = clustering.assign(fitted, kept).join(groups, "cluster")
    error = found.agg(F.avg((F.col("risk") - outcome) ** 2)).first()[0]
    assert found.count() == kept.count() and error <= 0.02 + shared.agg(F.avg((F.col("fatal_share") - outcome) ** 2)).first()[0]
    # A place whose own labels are all of the other class keeps its risk.
    place = kept.select("a", "b").first()
    turned = kept.withColumn("LABEL", F.when((F.col("a") == place.a) & (F.col("b") == place.b), F.lit("Fatal")).otherwise(F.col("LABEL")))
    risks = [
        df.where((F.col("a") == place.a) & (F.col("b") == place.b)).first().risk
        for df in (found, clustering.fatal_risk(turned, ["a", "b"]))
    ]
    assert risks[0] == pytest.approx(risks[1])
