"""Approximate nearest neighbours from a few stable projections and a kd-tree.

Vectors are projected to a few dimensions with Gaussian weights, and a kd-tree over the
projections gives every query its points nearest first. Leaf after leaf is verified on the
original vectors. For a point at original distance ``d``, the squared projected distance
over ``d**2`` follows a chi-square distribution, so the search stops once any closer point
would, with high probability, have turned up among the leaves already seen.

Spark deals the vectors into blocks of bounded size, meets each with blocks of queries, and
ranks what the blocks found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 6
LEAF = 64
BLOCK, QUERIES = 8192, 16384
#: Queries searched together within a task.
TOGETHER = 256
#: The probability with which a closer point would have been seen when the search stops.
SURE = 0.97


def chi_square(x: np.ndarray) -> np.ndarray:
    """The distribution function for ``DIMENSIONS`` (an even number) degrees of freedom."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half ** i / math.factorial(i) for i in range(DIMENSIONS // 2))


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """The points of each leaf of a kd-tree that halves the widest side."""
    done, rest = [], [np.arange(len(points))]
    while rest:
        part = rest.pop()
        if len(part) <= LEAF:
            done.append(part)
            continue
        side = np.ptp(points[part], axis=0).argmax()
        order = np.argpartition(points[part, side], len(part) // 2)
        rest += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
    return done


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
    """Rows of (query, id, inner product) for the nearest ``k`` of the vectors to each query.

    The largest inner product is turned into the smallest distance by one more coordinate,
    which gives all vectors the same length.
    """
    squares = (vectors ** 2).sum(axis=1)
    top = squares.max()
    longer = np.c_[vectors, np.sqrt(np.maximum(top - squares, 0))]
    weights = np.random.default_rng(0).normal(size=(longer.shape[1], DIMENSIONS))
    near = longer @ weights
    tree = leaves(near)
    order = np.concatenate(tree)
    ends = np.cumsum([0, *map(len, tree)])
    vectors, ids, near = vectors[order], ids[order], near[order]
    low = np.array([near[a:b].min(axis=0) for a, b in zip(ends, ends[1:], strict=False)])
    high = np.array([near[a:b].max(axis=0) for a, b in zip(ends, ends[1:], strict=False)])
    scores = np.empty((TOGETHER, len(vectors)))
    for first in range(0, len(queries), TOGETHER):
        some, own = queries[first:first + TOGETHER], query_ids[first:first + TOGETHER]
        at = some @ weights[:-1]
        gaps = sum(
            np.maximum(np.maximum(low[:, j] - at[:, j, None], at[:, j, None] - high[:, j]), 0) ** 2
            for j in range(DIMENSIONS)
        )
        turn = np.argsort(np.argsort(gaps, axis=1), axis=1)
        gaps = np.sort(gaps, axis=1)
        found = scores[:len(some)]
        found.fill(-np.inf)
        active, seen, step = np.arange(len(some)), 0, 4
        kth = np.full(len(some), -np.inf)
        while len(active) and seen < len(tree):
            wave = (turn[active] >= seen) & (turn[active] < seen + step)
            for leaf in np.flatnonzero(wave.any(axis=0)):
                a, b = ends[leaf], ends[leaf + 1]
                who = active[wave[:, leaf]]
                found[who, a:b] = np.where(ids[a:b] == own[who, None], -np.inf, some[who] @ vectors[a:b].T)
            seen, step = seen + step, step * 2
            if len(vectors) > k:
                kth[active] = np.partition(found[active], len(vectors) - k, axis=1)[:, -k]
            if seen < len(tree):
                distance = top + (some[active] ** 2).sum(axis=1) - 2 * kth[active]
                ratio = gaps[active, seen] / np.maximum(distance, 1e-12)
                active = active[~((chi_square(ratio) >= SURE) & (kth[active] > -np.inf))]
        for i, query in enumerate(some):
            hits = np.flatnonzero((found[i] >= kth[i] - 1e-9) & (found[i] > -np.inf))
            exact = (vectors[hits] * query).sum(axis=1)
            best = np.lexsort((ids[hits], -exact))[:k]
            yield own[i], ids[hits[best]], exact[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in doubles.

    Both tables have ``vec_id`` and ``embedding``; other columns are not read. Every query
    gets its ``k`` nearest vectors found, ties going to the smaller ``vec_id``, or all if there
    are fewer. A vector is never its own neighbour, nor is a row with the same ``vec_id``.
    Rows with a null id and vectors that are null, zero or hold a null or non-finite
    component take no part, and only vectors of equal length are compared. Of queries that
    share a ``vec_id``, the one with the smallest vector counts.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = max(1, math.ceil(vectors.count() / BLOCK))
    parts = max(1, math.ceil(queries.count() / QUERIES))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["block", "part", "length"]
    vectors = vectors.select(
        "*", F.size("embedding").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    ).withColumn("part", every(parts))
    queries = queries.select(
        "*", F.size("embedding").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")
    ).withColumn("block", every(blocks))

    def find(some: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if some.num_rows and asked.num_rows:
            rows = list(search(*_arrays(some), *_arrays(asked), k))
        sizes = [len(r[1]) for r in rows]
        return pa.table({
            "query_id": pa.array(np.repeat([r[0] for r in rows], sizes), pa.int64()),
            "vec_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(r[1] for r in rows)])),
            "score": pa.array(np.concatenate([[], *(r[2] for r in rows)]), pa.float64()),
        })

    found = vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        find, "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _usable(vectors: DataFrame) -> DataFrame:
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)
    )


def _arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = np.asarray(rows.column("embedding").combine_chunks().flatten(), np.float64)
    return flat.reshape(rows.num_rows, -1), np.asarray(rows.column("vec_id"), np.int64)
