"""Connected components of a large graph, with joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (columns ``a`` and ``b``) its component: the least node in it.

    Edges have no direction; loops, repeats and edges with a null end are ignored.
    In turn, each node's larger and then its smaller neighbours are linked to the
    least node next to it, until only such links are left; long chains shrink by a
    constant factor each time.  Returns columns ``node`` and ``component``.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (
            both.join(least, "node").where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()
        )
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        links = (
            larger.join(least, "node")
            .select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .where("node <> other").distinct().checkpoint()
        )
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.withColumnRenamed("other", "component").unionByName(roots)
