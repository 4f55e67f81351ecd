"""K-means for several numbers of clusters at once, and the silhouette of each.

One pass over the points serves every number of clusters and every start, so a sweep reads
them about thirty times, however many fits it compares.  Points lie in blocks, and each task
adds up its blocks before Spark adds up the tasks: only centres and their sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rounds of the local fit that turns weighted candidates into starting centres.
LOCAL_ROUNDS = 30


def in_blocks(points: DataFrame, column: str) -> DataFrame:
    """Arrays of equal length as ``points``: a matrix of many of them in each row, one component after another."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([pa.array([values.T.tobytes()], pa.binary())], ["points"])

    return points.select(column).mapInArrow(pack, "points binary")


def matrices(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in batch.column(0):
            yield np.frombuffer(block.as_buffer()).reshape(dimensions, -1)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the centre nearest to each column of ``points``; ties go to the smaller number."""
    least, found = np.full(points.shape[1], np.inf), np.zeros(points.shape[1], np.int64)
    for number, far in enumerate((centres ** 2).sum(axis=1)[:, None] - 2 * centres @ points):
        found[far < least] = number
        np.minimum(far, least, out=least)
    return found


def squares(points: np.ndarray, centres: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The squared distance of each point to the centre with its label."""
    return ((points - centres.T[:, labels]) ** 2).sum(axis=0)


def added_up(blocks: DataFrame, dimensions: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of the table that ``measure`` makes of each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for points in matrices(batches, dimensions):
            total = measure(points) if total is None else total + measure(points)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), *map(pa.array, total.T)], ["row", *map(str, range(total.shape[1]))])

    width = measure(np.zeros((dimensions, 0))).shape[1]
    columns = [f"`{i}`" for i in range(width)]
    sums = blocks.mapInArrow(add, ", ".join(["row long", *[f"{c} double" for c in columns]]))
    rows = sums.groupBy("row").agg(*[F.sum(c) for c in columns]).orderBy("row").collect()  # a row for each centre
    return np.array([tuple(r)[1:] for r in rows])


def cluster_sums(fits: Sequence[np.ndarray], distances: bool = False) -> Callable[[np.ndarray], np.ndarray]:
    """A measure with a row for each centre of each fit: its points' number and component sums, then their squared distances."""

    def measure(points: np.ndarray) -> np.ndarray:
        rows = []
        for centres in fits:
            labels = nearest(points, centres)
            parts = [None, *points, *([squares(points, centres, labels)] if distances else [])]
            rows.append(np.stack([np.bincount(labels, part, len(centres)).astype(float) for part in parts], axis=1))
        return np.concatenate(rows)

    return measure


def per_fit(rows: np.ndarray, fits: Sequence[np.ndarray]) -> list[np.ndarray]:
    return np.split(rows, np.cumsum([len(centres) for centres in fits])[:-1])


def candidates(blocks: DataFrame, dimensions: int, count: int, seeds: Sequence[int], rounds: int) -> list[np.ndarray]:
    """For each seed, points from which to choose starting centres: ``count`` more in each round.

    A point is drawn the more likely, the farther it is from those drawn before (k-means||).
    """
    drawn = [np.zeros((0, dimensions)) for _ in seeds]
    for turn in range(rounds + 1):
        known, some = list(drawn), count if turn else 1

        def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chance = [np.random.default_rng([seed, turn, TaskContext.get().partitionId()]) for seed in seeds]
            for points in matrices(batches, dimensions):
                for start, before in enumerate(known):
                    weight = squares(points, before, nearest(points, before)) if turn else np.ones(points.shape[1])
                    away = np.flatnonzero(weight)
                    # The first arrivals at rates equal to the weights are a weighted draw without repeats.
                    arrival = chance[start].exponential(size=len(weight))[away] / weight[away]
                    first = np.argsort(arrival)[:some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([start] * len(first), pa.int32()), pa.array(arrival[first]), pa.array(points[:, away[first]].T.tolist(), pa.list_(pa.float64()))],
                        ["start", "arrival", "point"],
                    )

        order = F.row_number().over(Window.partitionBy("start").orderBy("arrival", "point"))
        found = blocks.mapInArrow(draw, "start int, arrival double, point array<double>").withColumn("at", order)
        for row in found.where(F.col("at") <= some).orderBy("start", "at").collect():  # ``some`` points for each seed
            drawn[row.start] = np.vstack([drawn[row.start], row.point])
    return [np.unique(points, axis=0) for points in drawn]


def starting_centres(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` centres of a few weighted points by k-means++; fewer if there are fewer points."""
    rng = np.random.default_rng([seed, k])
    centres, chance = points[:0], weights
    while len(centres) < k and chance.any():
        centres = np.vstack([centres, points[rng.choice(len(points), p=chance / chance.sum())]])
        chance = weights * squares(points.T, centres, nearest(points.T, centres))
    for _ in range(LOCAL_ROUNDS):
        labels = nearest(points.T, centres)
        n = np.bincount(labels, weights, len(centres))
        sums = np.stack([np.bincount(labels, weights * part, len(centres)) for part in points.T], axis=1)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def settled(blocks: DataFrame, dimensions: int, fits: list[np.ndarray], max_iter: int, tolerance: float) -> list[np.ndarray]:
    """Move the centres of each fit to their points' means, until none moves by more than ``tolerance``."""
    fits, moving = list(fits), list(range(len(fits)))
    for _ in range(max_iter):
        live = [fits[i] for i in moving]
        still = []
        for i, rows in zip(moving, per_fit(added_up(blocks, dimensions, cluster_sums(live)), live)):
            n = rows[:, :1]
            means = np.where(n > 0, rows[:, 1:] / np.maximum(n, 1), fits[i])
            if ((means - fits[i]) ** 2).sum(axis=1).max() > tolerance ** 2:
                still.append(i)
            fits[i] = means
        moving = still
        if not moving:
            break
    return fits


def silhouette_sums(fits: Sequence[np.ndarray], clusters: Sequence[np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    """A measure with one row for each fit: the sum of its points' silhouettes.

    ``clusters`` has the rows of ``cluster_sums`` with distances.  The mean squared distance of a
    point to a cluster is that to the cluster's mean plus the cluster's own variance.
    """

    def measure(points: np.ndarray) -> np.ndarray:
        totals = []
        for centres, rows in zip(fits, clusters):
            n, labels, own, other = rows[:, 0], nearest(points, centres), np.zeros(points.shape[1]), np.full(points.shape[1], np.inf)
            for number in np.flatnonzero(n):
                mean = rows[number, 1:-1] / n[number]
                variance = max(rows[number, -1] / n[number] - ((mean - centres[number]) ** 2).sum(), 0)
                far, inside = ((points - mean[:, None]) ** 2).sum(axis=0) + variance, labels == number
                own[inside] = far[inside] * n[number] / max(n[number] - 1, 1)
                np.minimum(other, far, out=other, where=~inside)
            larger = np.maximum(own, other)
            scored = (n[labels] > 1) & (larger > 0)  # a point alone in its cluster scores 0
            totals.append([((other - own)[scored] / larger[scored]).sum()])
        return np.array(totals)

    return measure


def silhouettes(
    points: DataFrame, column: str, ks: Sequence[int], seeds: Sequence[int], rounds: int, max_iter: int, tolerance: float
) -> list[float]:
    """The mean silhouette (squared Euclidean) of k-means with each of ``ks`` clusters.

    ``column`` holds arrays of equal length.  Of the fits that start from each of ``seeds``, the one
    with the least cost counts.
    """
    blocks = in_blocks(points, column).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dimensions = len(points.select(column).first()[0])
        pools = candidates(blocks, dimensions, 2 * max(ks), seeds, rounds)
        weights = [rows[:, 0] for rows in per_fit(added_up(blocks, dimensions, cluster_sums(pools)), pools)]
        starts = [starting_centres(pool, weight, k, seed) for k in ks for pool, weight, seed in zip(pools, weights, seeds)]
        fits = settled(blocks, dimensions, starts, max_iter, tolerance)
        clusters = per_fit(added_up(blocks, dimensions, cluster_sums(fits, distances=True)), fits)
        best = [min(range(i, i + len(seeds)), key=lambda fit: clusters[fit][:, -1].sum()) for i in range(0, len(fits), len(seeds))]
        if any(np.count_nonzero(clusters[i][:, 0]) < 2 for i in best):
            raise ValueError("a silhouette needs two clusters, but all points lie at one place")
        sums = added_up(blocks, dimensions, silhouette_sums([fits[i] for i in best], [clusters[i] for i in best]))
        return (sums[:, 0] / clusters[0][:, 0].sum()).tolist()
    finally:
        blocks.unpersist()
