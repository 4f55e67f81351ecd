"""Integer k-means in built-in expressions only: no Python runs on the rows.

Vectors become whole numbers, so distances and sums are exact and the result doesn't depend
on the order of rows.  Each round puts the centroids into the plan as literals, measures the
distance to each with array functions, and takes the least pair of distance and number.  The
new centroids come from one aggregate of column sums; only those sums reach the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_path
from quarry.sources.tables import read_table


def whole_vectors(rows: DataFrame, id: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``vector`` (components times ``scale``, rounded down) of the rows that have a usable vector."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return rows.where((F.size(vector) == dimensions) & usable).select(F.col(id).alias("id"), whole.alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The ``k`` vectors with the smallest hashes of seed and id: a random choice that can be repeated."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [list(row.vector) for row in vectors.orderBy(drawn, "vector").limit(k).collect()]


def nearest(centroids: list[list[int]]) -> Column:
    """A struct of the squared distance to the nearest centroid and its number; ties go to the smaller number."""
    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with("vector", F.lit(centroid).cast("array<long>"), lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    return F.array_min(F.array(*[
        F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)
    ]))


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The mean of each centroid's vectors, rounded down; a centroid without any stays."""
    sums = [F.sum(F.col("vector")[i]).alias(f"sum_{i}") for i in range(len(centroids[0]))]
    assigned = vectors.select("vector", nearest(centroids)["cluster"].alias("cluster"))
    out = list(centroids)
    for cluster, count, *totals in assigned.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():  # k rows
        out[cluster] = [total // count for total in totals]
    return out


def centroid_clusters(
    rows: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1,
    id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """Cluster the vectors of ``rows``: ``id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    ``distance`` is squared and in whole units of 1/``scale``; the inertias are its sums over the cluster
    and over all rows.  Rows whose vector is null, has another number of components, or holds one that is
    null or not finite are left out; if fewer than ``k`` are left, there are that many clusters, and none
    for an empty table.  Repeated rows count each time, and distances must fit 64 bits.  Further columns
    don't matter.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows, id, vector, dimensions, scale)
    centroids = first_centroids(vectors, k, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved(vectors, centroids)
    found = nearest(centroids or [[0] * dimensions])
    path = work_path(spark, "clusters")
    vectors.select(F.col("id").alias(id), found.alias("found")).select(id, "found.cluster", "found.distance").write.parquet(path)
    assigned = spark.read.parquet(path)
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    described = [(i, inertia[i], sum(inertia.values()), name) for i, name in enumerate(names) if i in inertia]
    clusters = spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(  # k rows
        id, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The clusters of the ``embeddings`` table."""
    return centroid_clusters(read_table(spark, folder, "embeddings"))
