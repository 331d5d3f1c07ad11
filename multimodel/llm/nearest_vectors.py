"""Approximate nearest vectors by inner product, through a few random projections.

Vectors get one more component, so that the largest inner product becomes the smallest distance. A
stable (Gaussian) projection to ``PROJECTIONS`` dimensions keeps distances in proportion: the squared
ratio follows a chi-square distribution. A kd-tree over the projected vectors hands out its leaves in
the order of their projected distance to a query, and each leaf is verified on the full vectors. The
search stops when the next leaf lies so far off that a better vector would be projected there with a
probability of at most ``MISS``.

Both sides are dealt into blocks, and each two blocks meet in one task, which returns the best few of
its block for each query. Every vector is searched, and no task holds more than two blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from multimodel.sources.tables import table_path

PROJECTIONS = 8
MISS = 0.01
LEAF = 256
BLOCK = 16_384


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is neither null nor zero and has only finite components."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & finite & F.exists(column, lambda x: x != 0))


def stop_ratio(projections: int = PROJECTIONS, miss: float = MISS) -> float:
    """The value that a chi-square variable (of an even number of degrees) exceeds with chance ``miss``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        half = (low + high) / 4
        above = math.exp(-half) * sum(half**i / math.factorial(i) for i in range(projections // 2))
        low, high = ((low + high) / 2, high) if above > miss else (low, (low + high) / 2)
    return high


def kd_leaves(points: np.ndarray, size: int = LEAF) -> list[np.ndarray]:
    """Rows of ``points`` split at medians of the widest dimension into leaves of at most ``size``."""
    leaves, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        own = points[rows]
        widest = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        order = np.argpartition(own[:, widest], len(rows) // 2)
        open_ += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def _candidates(products: np.ndarray, worst: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the best ``k`` allowed products of each row that reach its ``worst``, and of all near ties.

    A matrix product rounds equal vectors differently by their places; the margin is far wider than that.
    """
    margin = 1e-9 * np.abs(products).max(initial=0)
    products = np.where(allowed, products, -np.inf)
    if products.shape[1] > k:
        worst = np.maximum(worst, np.partition(products, -k, axis=1)[:, -k])
    return np.nonzero(allowed & (products >= worst[:, None] - margin))


def search(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, vector row and inner product of the best ``k`` found for each query.

    ``own`` and ``ids`` are the ids of queries and vectors; a query never finds itself. Of equal
    products the smaller id comes first.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    squares = (vectors**2).sum(axis=1)
    longest = squares.max()
    lengths = np.sqrt((queries**2).sum(axis=1))
    directions = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
    points = vectors @ directions[:-1] + np.sqrt(np.maximum(longest - squares, 0))[:, None] * directions[-1]
    asked = (queries / lengths[:, None] * math.sqrt(longest)) @ directions[:-1]
    leaves = kd_leaves(points)
    gaps = np.stack([np.maximum(np.maximum(points[x].min(axis=0) - asked, asked - points[x].max(axis=0)), 0)
                     for x in leaves], axis=1)
    far = (gaps**2).sum(axis=2)
    path, ratio = np.argsort(far, axis=1), stop_ratio()
    worst = np.full(len(queries), -np.inf)
    best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        found = [best]
        for leaf in np.unique(path[active, step]):
            rows, of = leaves[leaf], active[path[active, step] == leaf]
            q, v = _candidates(queries[of] @ vectors[rows].T, worst[of], own[of][:, None] != ids[rows], k)
            # Summed in the same order for every pair, so that equal vectors get equal products.
            found.append((of[q], rows[v], np.einsum("ij,ij->i", queries[of[q]], vectors[rows[v]])))
        query, vector, product = map(np.concatenate, zip(*found))
        first = np.lexsort((vector, -product, query))
        query, vector, product = query[first], vector[first], product[first]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = query[rank < k], vector[rank < k], product[rank < k]
        worst[query[rank == k - 1]] = product[rank == k - 1]
        if step + 1 < len(leaves):
            distance = 2 * longest - 2 * math.sqrt(longest) * worst[active] / lengths[active]
            active = active[far[active, path[active, step + 1]] < ratio * np.maximum(distance, 1e-12 * longest)]
            if not len(active):
                break
    return best[0], order[best[1]], best[2]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
            column: str = "embedding", block: int = BLOCK) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query, nearest first.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. A vector of the query's own id is left
    out, as are vectors that are null, zero or not finite, and those of another length than most.
    """
    both = [usable(df.select(F.col(key).alias("id"), F.col(column).cast("array<double>").alias("vector")), "vector")
            for df in (vectors, queries)]
    sizes = both[0].groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    wide = sizes["size"] if sizes else 0
    both = [df.where(F.size("vector") == wide) for df in both]
    blocks = [-(-df.count() // block) or 1 for df in both]

    def dealt(side: int) -> DataFrame:
        mine, other = ("v", "q") if side == 0 else ("q", "v")
        return both[side].select(
            "id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks[side])).alias(mine),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[1 - side] - 1).cast("long"))).alias(other))

    def meet(found: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(found) or not len(asked):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        ids, own = (t.column("id").to_numpy() for t in (found, asked))
        rows, wanted = (t.column("vector").combine_chunks().flatten().to_numpy().reshape(len(t), -1)
                        for t in (found, asked))
        query, vector, product = search(wanted, own, rows, ids, k)
        return pa.table([pa.array(own[query]), pa.array(ids[vector]), pa.array(product)], names)

    met = (dealt(0).groupBy("v", "q").cogroup(dealt(1).groupBy("v", "q"))
           .applyInArrow(meet, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str, every: int = 20) -> DataFrame:
    """The 20 nearest vectors of each whose id is divisible by ``every``, among all vectors."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))
