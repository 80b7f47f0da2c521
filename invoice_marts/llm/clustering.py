"""Clusters of vectors around moving centroids, with exact integer distances.

Components become integers, so every sum, centroid and distance is exact and results do not
depend on how the vectors are partitioned. The nearest centroid is found without comparing
all of them: centroids are sorted by the mean of their components, and each vector scans
outward from its own mean. For ``n`` components, a distance is at least
``n * (difference of means)**2``; once that exceeds the best distance, no centroid further
out can win. A centroid within reach is still rejected unheard if that term plus the squared
difference of the deviations from the mean is too large. The rest get their exact distance.

Each round reads the vectors once. Tasks add up their vectors per cluster, so a round sends
one row per cluster and component to the driver, however many vectors there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Integer components must be smaller than this, so that squared distances fit a long.
LARGEST = 1 << 24


def cluster(
    vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` and the sums and digest of the cluster, per vector.

    A component ``x`` of ``embedding`` counts as ``floor(scale * x)``. Centroids start as the
    ``k`` vectors whose ids have the smallest hashes under ``seed``. Each round assigns every
    vector to its nearest centroid (ties: the smaller number) and moves every centroid that
    has vectors to their floored mean; the assignment after the last round is returned, with
    squared distances. ``centroid_sha256`` digests the final centroid's components.

    Vectors of another length, null ones and those with null or non-finite components are
    left out. Repeated rows all count. Rows without a ``vec_id`` are the last to start a
    centroid. With fewer than ``k`` vectors each starts one; an empty table gives no rows.
    Other columns are not read. A component beyond ``LARGEST`` is an error.
    """
    points = vectors.select("vec_id", "embedding").mapInArrow(
        _integers(dimensions, scale), "vec_id long, point array<long>"
    )
    first = points.orderBy(
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "point"
    ).limit(k)
    centroids = np.array([row.point for row in first.collect()], np.int64).reshape(-1, dimensions)
    for _ in range(rounds):
        for number, (count, _, sums) in _totals(points, centroids).items():
            centroids[number] = [total // count for total in sums]
    inertia = {number: distance for number, (_, distance, _) in _totals(points, centroids).items()}
    return points.mapInArrow(
        _assigned(centroids, inertia),
        "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string",
    )


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each point's nearest centroid and the squared distance to it."""
    n_centroids, length = centroids.shape
    sums, deviations = _sum_and_deviation(centroids)
    order = np.argsort(sums, kind="stable")
    sums, deviations = sums[order], deviations[order]
    own_sum, own_deviation = _sum_and_deviation(points)
    right = np.searchsorted(sums, own_sum)
    left = right - 1
    best = np.full(len(points), np.iinfo(np.int64).max)
    number = np.full(len(points), n_centroids)
    scanning = np.arange(len(points))
    while len(scanning):
        at = own_sum[scanning]
        lower, upper = left[scanning], right[scanning]
        below = np.where(lower >= 0, at - sums[lower], np.inf)
        above = np.where(upper < n_centroids, sums[np.minimum(upper, n_centroids - 1)] - at, np.inf)
        means = np.minimum(below, above) ** 2 / length
        reached = means * (1 - 1e-9) <= best[scanning]
        scanning, means = scanning[reached], means[reached]
        down = (below <= above)[reached]
        pick = np.where(down, lower[reached], upper[reached])
        left[scanning] -= down
        right[scanning] += ~down
        # The margins are far above the rounding errors, so no true winner is rejected.
        apart = np.abs(own_deviation[scanning] - deviations[pick])
        apart = np.maximum(apart - 1e-9 * (own_deviation[scanning] + deviations[pick]), 0)
        near = (means + apart**2) * (1 - 1e-9) <= best[scanning]
        rows, candidates = scanning[near], order[pick[near]]
        difference = points[rows] - centroids[candidates]
        distance = np.einsum("ij,ij->i", difference, difference)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (candidates < number[rows]))
        best[rows[closer]] = distance[closer]
        number[rows[closer]] = candidates[closer]
    return number, best


def _sum_and_deviation(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of each row and the length of its difference from its own mean."""
    sums = points.sum(axis=1)
    squares = np.einsum("ij,ij->i", points, points)
    return sums, np.sqrt((points.shape[1] * squares - sums * sums) / points.shape[1])


def _integers(dimensions: int, scale: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = pc.fill_null(pc.equal(pc.list_value_length(batch.column("embedding")), dimensions), False)
            batch = batch.filter(whole)
            values = pc.list_flatten(batch.column("embedding")).to_numpy(zero_copy_only=False)
            values = values.astype(np.float64).reshape(-1, dimensions)
            finite = np.isfinite(values).all(axis=1)
            points = np.floor(values[finite] * scale)
            if (np.abs(points) >= LARGEST).any():
                raise ValueError(f"a vector has a component of {LARGEST} or more after scaling")
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(pa.array(finite)), _lists(points.astype(np.int64))],
                names=["vec_id", "point"],
            )

    return emit


def _lists(points: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(points) + 1, dtype=np.int32) * points.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(points.ravel()))


def _table(batch: pa.RecordBatch, length: int) -> np.ndarray:
    return pc.list_flatten(batch.column("point")).to_numpy(zero_copy_only=False).reshape(-1, length)


def _totals(points: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Per cluster that has vectors: their number, summed distance and summed components."""
    n_centroids, length = centroids.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Columns: number of vectors, summed distance, summed components.
        totals = np.zeros((n_centroids, 2 + length), np.int64)
        for batch in batches:
            table = _table(batch, length)
            number, distance = nearest_centroids(table, centroids)
            np.add.at(totals, number, np.column_stack([np.ones_like(distance), distance, table]))
        place = np.indices(totals.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place[0]), pa.array(place[1]), pa.array(totals.ravel())], names=["cluster", "place", "total"]
        )

    rows = (
        points.mapInArrow(partial, "cluster long, place long, total long")
        .groupBy("cluster", "place")
        .agg(F.sum("total").alias("total"))
        .collect()
    )
    totals = [[0] * (2 + length) for _ in range(n_centroids)]
    for row in rows:
        totals[row.cluster][row.place] = row.total
    return {i: (count, distance, sums) for i, (count, distance, *sums) in enumerate(totals) if count}


def _assigned(centroids: np.ndarray, inertia: dict[int, int]):
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = np.array([inertia.get(i, 0) for i in range(len(centroids))], np.int64)
    total = sum(inertia.values())

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest_centroids(_table(batch, centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array(number.astype(np.int32)),
                    pa.array(distance),
                    pa.array(of_cluster[number]),
                    pa.array(np.full(len(number), total, np.int64)),
                    pa.array([digests[i] for i in number], pa.string()),
                ],
                names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"],
            )

    return emit
