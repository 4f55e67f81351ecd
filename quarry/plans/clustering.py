"""K-means clustering of labelled points: centres, assignments, class shares,
silhouette scores and the cleaning of raw point files.

Features are min-max scaled to [0, 1] (a constant feature becomes 0.5) so a
feature with a large range (``c`` in the 3-D points) does not dominate the
distance; centres are reported back in original units as
``v * (max - min) + min`` using the fitted scaler's own ranges.  Clusters are
renumbered 0..k-1 by ascending centre coordinates so results are stable
across runs.  Fitting is ``pyspark.ml`` (distributed k-means||, Lloyd iterations as
aggregations), but a silhouette sweep fits all its models together (see
``quarry.operators.silhouettes``); only centres reach the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import plain_double, trim_space
from quarry.operators.ranges import column_ranges
from quarry.operators.silhouettes import silhouettes
from quarry.session import checkpoint_root, work_path
from quarry.sources.delimited import DISTINCT_EMPTY_READ_OPTIONS, read_delimited
from quarry.sources.tables import read_table

SEED = 1
MAX_ITER = 20
TOLERANCE = 1e-4
# Starts of each k-means fit, and rounds in which each of them gathers candidate centres.
STARTS = 3
INIT_STEPS = 5
TARGET_LABEL = "Fatal"

# Accepted ranges of the 2-D point features and labels that mark a bad row.
POINT_BOUNDS = {"a": (-0.98484, 1.06882), "b": (0.06052, 9.81266)}
BAD_LABELS = ("null", "error", "unknown")


@dataclass
class Clustering:
    """A fitted clustering: the pipeline, feature names and the renumbering."""

    model: PipelineModel
    features: list[str]
    scaled: bool
    order: list[int]  # order[new_number] = k-means cluster index

    @property
    def k(self) -> int:
        return len(self.order)

    def raw_centres(self) -> list[list[float]]:
        return [list(map(float, c)) for c in self.model.stages[-1].clusterCenters()]

    def centres(self, original_units: bool = True) -> list[list[float]]:
        """Centres in renumbered order, in original or scaled units."""
        raw = self.raw_centres()
        if self.scaled and original_units:
            scaler = self.model.stages[1]
            lo, hi = scaler.originalMin.toArray(), scaler.originalMax.toArray()
            raw = [[float(v * (hi[i] - lo[i]) + lo[i]) for i, v in enumerate(c)] for c in raw]
        return [raw[i] for i in self.order]

    def renumber(self) -> Column:
        """Expression mapping the k-means index in ``_cluster`` to the stable number."""
        new_of_old = [0] * self.k
        for new, old in enumerate(self.order):
            new_of_old[old] = new
        return F.element_at(F.array(*[F.lit(v) for v in new_of_old]), F.col("_cluster") + 1)


def feature_columns(df: DataFrame, label: str = "LABEL") -> list[str]:
    """Every column except the label, for tables whose other columns are all features."""
    return [c for c in df.columns if c != label]


def best_kmeans(points: DataFrame, column: str, k: int, seed: int = SEED, max_iter: int = MAX_ITER) -> KMeansModel:
    """The k-means model with the least cost of several starts, whose seeds follow from ``seed``.

    A single start can end with two centres in one group and none in another.
    """
    km = KMeans(
        featuresCol=column, predictionCol="_cluster", k=k, maxIter=max_iter, tol=TOLERANCE,
        initSteps=INIT_STEPS, distanceMeasure="euclidean",
    )
    with ThreadPool(STARTS) as starts:  # the fits share the cluster's cores
        models = starts.map(lambda start: km.copy({km.seed: seed + start}).fit(points), range(STARTS))
    return min(models, key=lambda model: model.summary.trainingCost)


def fit_clusters(df: DataFrame, features: Sequence[str], k: int, seed: int = SEED, max_iter: int = MAX_ITER, scale: bool = True) -> Clustering:
    """Fit (optionally scaled) k-means and fix the cluster numbering by sorted centre."""
    stages = [VectorAssembler(inputCols=list(features), outputCol="_raw")]
    if scale:
        stages.append(MinMaxScaler(inputCol="_raw", outputCol="_features"))
    column = stages[-1].getOutputCol()
    prepared = Pipeline(stages=stages).fit(df)
    points = prepared.transform(df).select(column).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = PipelineModel([*prepared.stages, best_kmeans(points, column, k, seed, max_iter)])
    finally:
        points.unpersist()
    centres = [list(map(float, c)) for c in model.stages[-1].clusterCenters()]
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    return Clustering(model, list(features), scale, order)


def centres_frame(clustering: Clustering, original_units: bool = True) -> DataFrame:
    """``cluster, <features>`` with one row per centre (k rows)."""
    spark = SparkSession.getActiveSession()
    rows = [(i, *c) for i, c in enumerate(clustering.centres(original_units))]
    schema = "cluster int, " + ", ".join(f"`{f}` double" for f in clustering.features)
    return spark.createDataFrame(rows, schema)


def assign(clustering: Clustering, df: DataFrame) -> DataFrame:
    """``df`` plus ``cluster``, the stable number of the nearest centre."""
    out = clustering.model.transform(df)
    return out.withColumn("cluster", clustering.renumber().cast("int")).drop("_raw", "_features", "_cluster")


def encode_label(df: DataFrame, label: str = "LABEL", target: str = TARGET_LABEL, out: str = "label_code") -> DataFrame:
    """``out`` = 0 when ``label`` equals ``target`` exactly, else 1 (null included)."""
    return df.withColumn(out, F.when(F.col(label) == F.lit(target), F.lit(0)).otherwise(F.lit(1)).cast("int"))


def scale_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``<f>_scaled`` = (v - min) / (max - min) over the table, 0.5 when max = min.

    The ranges are one aggregate row (two numbers per feature) brought to the
    driver and applied as literals.
    """
    r = {row["column"]: (row["lo"], row["hi"]) for row in column_ranges(df, features, with_counts=False).collect()}
    out = df
    for f in features:
        lo, hi = r[f]
        if lo is None or hi is None:
            scaled = F.lit(None).cast("double")
        elif hi == lo:
            scaled = F.when(F.col(f).isNotNull(), F.lit(0.5))
        else:
            scaled = (F.col(f) - F.lit(lo)) / F.lit(hi - lo)
        out = out.withColumn(f"{f}_scaled", scaled.cast("double"))
    return out


def class_shares(clustering: Clustering, df: DataFrame, code: str = "label_code") -> DataFrame:
    """Per cluster: ``n_points``, ``n_fatal`` (code 0) and ``fatal_share``."""
    assigned = assign(clustering, df)
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum(F.when(F.col(code) == 0, 1).otherwise(0)).cast("bigint").alias("n_fatal"),
    ).withColumn("fatal_share", F.col("n_fatal") / F.col("n_points"))


def target_class_centres(df: DataFrame, features: Sequence[str], k: int = 5, label: str = "LABEL", target: str = TARGET_LABEL, min_share: float = 1.0) -> DataFrame:
    """Cluster with the label code as an extra feature; centres of clusters whose
    share of ``target`` rows is at least ``min_share``, renumbered from 0."""
    coded = encode_label(df, label, target)
    clustering = fit_clusters(coded, [*features, "label_code"], k)
    shares = class_shares(clustering, coded).where(F.col("fatal_share") >= F.lit(min_share))
    keep = {r["cluster"] for r in shares.select("cluster").collect()}  # at most k rows
    centres = [c[: len(features)] for i, c in enumerate(clustering.centres()) if i in keep]
    centres.sort()
    spark = SparkSession.getActiveSession()
    schema = "cluster int, " + ", ".join(f"`{f}` double" for f in features)
    return spark.createDataFrame([(i, *c) for i, c in enumerate(centres)], schema)


def silhouette_sweep(df: DataFrame, features: Sequence[str], low: int = 2, high: int = 13, seed: int = SEED) -> DataFrame:
    """``k, silhouette`` for each k in [low, high] on features scaled once.

    Silhouette uses squared Euclidean distance; all k are fitted in the same passes
    over the scaled points.
    """
    if not 2 <= low <= high:
        raise ValueError("need 2 <= low <= high")
    assembled = VectorAssembler(inputCols=list(features), outputCol="_raw").transform(df)
    scaled = MinMaxScaler(inputCol="_raw", outputCol="_features").fit(assembled).transform(assembled)
    ks = range(low, high + 1)
    found = silhouettes(
        scaled.select(vector_to_array("_features").alias("point")), "point", ks, range(seed, seed + STARTS), INIT_STEPS, MAX_ITER, TOLERANCE
    )
    return df.sparkSession.createDataFrame(list(zip(ks, found)), "k int, silhouette double")


def silhouette_at(df: DataFrame, features: Sequence[str], k: int = 5, seed: int = SEED) -> DataFrame:
    """One row ``k, silhouette`` for a single k."""
    return silhouette_sweep(df, features, k, k, seed)


def clean_points(raw: DataFrame, bounds: dict[str, tuple[float, float]] | None = None, label: str = "LABEL", bad_labels: Sequence[str] = BAD_LABELS) -> DataFrame:
    """Raw text points with ``reason`` (null for a good row) and parsed features.

    A feature fails when it is not plain decimal text, is NaN, or lies outside
    its inclusive bounds; the label fails when null, blank or if it contains one
    of ``bad_labels`` in any case.
    """
    bounds = bounds or POINT_BOUNDS
    parsed = raw
    reason = F.lit(None).cast("string")
    checks = []
    for f, (lo, hi) in bounds.items():
        v = plain_double(f)
        parsed = parsed.withColumn(f"_{f}", v)
        checks.append((F.col(f"_{f}").isNull(), f"{f} is not a number"))
        checks.append((~F.col(f"_{f}").between(lo, hi), f"{f} out of range"))
    lab = F.col(label)
    checks.append(
        (lab.isNull() | (trim_space(lab) == "") | F.lower(lab).rlike("|".join(re.escape(b.lower()) for b in bad_labels)), "unusable label")
    )
    for cond, why in reversed(checks):
        reason = F.when(cond, F.lit(why)).otherwise(reason)
    return parsed.withColumn("reason", reason)


def split_clean_points(raw: DataFrame, bounds: dict[str, tuple[float, float]] | None = None) -> tuple[DataFrame, DataFrame]:
    """(kept rows ``a, b, LABEL``, rejected raw rows with ``reason``)."""
    checked = clean_points(raw, bounds)
    kept = checked.where(F.col("reason").isNull()).select(
        *[F.col(f"_{f}").alias(f) for f in (bounds or POINT_BOUNDS)], "LABEL"
    )
    rejected = checked.where(F.col("reason").isNotNull()).select(*raw.columns, "reason")
    return kept, rejected


def cluster_report(points: DataFrame, features: Sequence[str], low: int = 2, high: int = 13, tolerance: float = 0.05) -> DataFrame:
    """Choose the number of clusters and describe each: centre, ``n_points`` and ``fatal_share``.

    The smallest k whose mean silhouette is within ``tolerance`` of the best is taken; the
    silhouette of every k is printed.  Clusters are numbered by ascending centre.
    """
    sweep = silhouette_sweep(points, features, low, high).orderBy("k").collect()  # one row for each k
    for row in sweep:
        print(f"k = {row.k}: silhouette {row.silhouette:.4f}")
    best = max(row.silhouette for row in sweep)
    k = min(row.k for row in sweep if row.silhouette >= best - tolerance)
    clustering = fit_clusters(points, features, k)
    shares = class_shares(clustering, encode_label(points))
    return centres_frame(clustering).join(shares, "cluster").select("cluster", *features, "n_points", "fatal_share")


def cluster_point_files(spark: SparkSession, path: str, rejected_path: str) -> DataFrame:
    """The cluster report of comma-separated point files; rows that can't be used go to ``rejected_path`` with a reason.

    The kept points are checkpointed, since every fit reads them again and parsing takes far longer.
    """
    checkpoint_root(spark)
    raw = read_delimited(spark, path, schema="a string, b string, LABEL string", quote='"', escape='"', **DISTINCT_EMPTY_READ_OPTIONS)
    kept, rejected = split_clean_points(raw)
    rejected.write.mode("errorifexists").parquet(rejected_path)
    return cluster_report(kept.checkpoint(), list(POINT_BOUNDS))


def fatal_risk(points: DataFrame, features: Sequence[str], k: int = 10, label: str = "LABEL") -> DataFrame:
    """``points`` with ``risk``: how likely a point at that place is of the target class, judged by other points.

    Places are cut into ``k`` clusters; the risk is the target's share among the cluster's points,
    without those at the very same place, so no point's own label counts.  Where no other
    points are left, it is the share among all others, and one half for a single place.
    """
    placed = assign(fit_clusters(points, features, k), encode_label(points, label))
    here = placed.groupBy("cluster", *features).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label_code") == 0).alias("hits"))
    clusters = here.groupBy("cluster").agg(F.sum("n").alias("n_near"), F.sum("hits").alias("hits_near"))
    everywhere = clusters.agg(F.sum("n_near"), F.sum("hits_near")).first()

    def share(hits: Column, n: Column) -> Column:
        return F.when(n > F.col("n"), (hits - F.col("hits")) / (n - F.col("n")))

    risk = F.coalesce(
        share(F.col("hits_near"), F.col("n_near")), share(F.lit(everywhere[1]), F.lit(everywhere[0])), F.lit(0.5)
    )
    places = here.join(clusters, "cluster").select(*features, risk.alias("risk"))  # a place lies in one cluster
    return points.join(places, list(features))


# ---------------------------------------------------------------------------
# Bindings to a folder of tables.

FEATURES_2D = ["a", "b"]
FEATURES_3D = ["a", "b", "c"]


def points2d(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "points2d")


def points3d(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "points3d")


def cluster_centres_2d_job(spark: SparkSession, folder: str) -> DataFrame:
    return centres_frame(fit_clusters(points2d(spark, folder), FEATURES_2D, 5))


def cluster_centres_3d_job(spark: SparkSession, folder: str) -> DataFrame:
    return centres_frame(fit_clusters(points3d(spark, folder), FEATURES_3D, 5))


def cluster_centres_scaled_units_job(spark: SparkSession, folder: str) -> DataFrame:
    return centres_frame(fit_clusters(points2d(spark, folder), FEATURES_2D, 5), original_units=False)


def cluster_centres_unscaled_job(spark: SparkSession, folder: str) -> DataFrame:
    return centres_frame(fit_clusters(points3d(spark, folder), FEATURES_3D, 5, scale=False))


def assign_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    df = points2d(spark, folder)
    return assign(fit_clusters(df, FEATURES_2D, 5), df).select("a", "b", "LABEL", "cluster")


def cluster_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    df = points2d(spark, folder)
    assigned = assign(fit_clusters(df, FEATURES_2D, 5), df)
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points"))


def class_share_per_cluster_job(spark: SparkSession, folder: str) -> DataFrame:
    coded = encode_label(points2d(spark, folder))
    clustering = fit_clusters(coded, [*FEATURES_2D, "label_code"], 5)
    return class_shares(clustering, coded).select("cluster", "n_points", "n_fatal", "fatal_share")


def fatal_cluster_centres_job(spark: SparkSession, folder: str) -> DataFrame:
    return target_class_centres(points2d(spark, folder), FEATURES_2D, 5)


def silhouette_at_k_job(spark: SparkSession, folder: str) -> DataFrame:
    return silhouette_at(points2d(spark, folder), FEATURES_2D, 5)


def silhouette_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    return silhouette_sweep(points2d(spark, folder), FEATURES_2D, 2, 13)


def silhouette_sweep_3d_job(spark: SparkSession, folder: str) -> DataFrame:
    return silhouette_sweep(points3d(spark, folder), FEATURES_3D, 2, 13)


def encode_label_job(spark: SparkSession, folder: str) -> DataFrame:
    return encode_label(points2d(spark, folder)).select("a", "b", "LABEL", "label_code")


def scale_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return scale_features(points3d(spark, folder), FEATURES_3D).select(
        "a", "b", "c", "a_scaled", "b_scaled", "c_scaled"
    )


def point_column_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_ranges(points3d(spark, folder), FEATURES_3D, with_counts=False)


def clean_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kept points; prints how many rows were rejected, per reason."""
    kept, rejected = split_clean_points(read_table(spark, folder, "points2d_raw"))
    for r in rejected.groupBy("reason").count().orderBy("reason").collect():
        print(f"rejected {r['count']} rows: {r['reason']}")
    return kept


def fatal_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    """The risk at each clean raw point; prints its mean squared error, and writes rejected rows to a folder of their own."""
    kept, rejected = split_clean_points(read_table(spark, folder, "points2d_raw"))
    quarantine = work_path(spark, "rejected-points")
    rejected.write.mode("errorifexists").parquet(quarantine)
    found = fatal_risk(kept, FEATURES_2D).select("a", "b", "LABEL", "risk")
    miss = F.col("risk") - (F.col("LABEL") == TARGET_LABEL).cast("int")
    print(f"mean squared error {found.agg(F.avg(miss * miss)).first()[0]}; rejected rows written to {quarantine}")
    return found


def cluster_centres_from_raw_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw points (rejected rows written to a quarantine folder), then cluster."""
    kept, rejected = split_clean_points(read_table(spark, folder, "points2d_raw"))
    quarantine = work_path(spark, "rejected-points")
    rejected.write.mode("errorifexists").parquet(quarantine)
    print(f"rejected rows written to {quarantine}")
    return centres_frame(fit_clusters(kept, FEATURES_2D, 5))
