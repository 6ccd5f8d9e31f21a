"""Nearest neighbours by inner product, through stable projections and kd-trees.

A few random projections keep distances in expectation: the squared distance of
two projected vectors, divided by the true one, follows a chi-square law. A
kd-tree over the projected vectors gives neighbours from near to far, leaf by
leaf, and their true products are computed. The search ends when, by that law,
a vector nearer than those found would hardly lie as far off as the next leaf.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 8
LEAF = 256


def usable(vector: Column) -> Column:
    """True for vectors that are neither null nor zero and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _limit(confidence_deviate: float = 1.6449) -> float:
    """Quantile of the chi-square law (95 % by default), after Wilson and Hilferty."""
    spread = 2 / (9 * PROJECTIONS)
    return PROJECTIONS * (1 - spread + confidence_deviate * spread**0.5) ** 3


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Leaves of a kd-tree: halves along the widest axis until ``LEAF`` points are left."""
    out, rest = [], [np.arange(len(points))]
    while rest:
        own = rest.pop()
        if len(own) <= LEAF:
            out.append(own)
            continue
        axis = np.ptp(points[own], axis=0).argmax()
        half = len(own) // 2
        order = own[np.argpartition(points[own, axis], half)]
        rest += [order[half:], order[:half]]
    return out


def search(queries: np.ndarray, vectors: np.ndarray, count: int, norm: float) -> np.ndarray:
    """Places of about the ``count`` vectors with the largest product for every query.

    One more coordinate lifts all vectors to length ``norm``; the nearest is then the one with the
    largest product.
    """
    count = min(count, len(vectors))
    lift = np.sqrt(np.maximum(norm**2 - (vectors**2).sum(axis=1), 0))
    axes = np.random.default_rng(11).normal(size=(vectors.shape[1] + 1, PROJECTIONS))
    low = np.column_stack([vectors, lift]) @ axes
    own = queries @ axes[:-1]
    leaves = _leaves(low)
    floor, top = np.array([low[x].min(axis=0) for x in leaves]), np.array([low[x].max(axis=0) for x in leaves])
    length, limit = (queries**2).sum(axis=1), _limit()
    best = np.full((len(queries), count), -np.inf)
    place = np.zeros((len(queries), count), np.int64)
    gap = np.stack([(np.maximum(np.maximum(a - own, own - b), 0) ** 2).sum(axis=1) for a, b in zip(floor, top, strict=True)], axis=1)
    order = gap.argsort(axis=1, kind="stable")
    going = np.arange(len(queries))
    for turn in range(len(leaves)):
        leaf = order[going, turn]
        reach = norm**2 + length[going] - 2 * best[going].min(axis=1)
        more = gap[going, leaf] <= limit * np.maximum(reach, 1e-12)
        going, leaf = going[more], leaf[more]
        if not len(going):
            break
        by_leaf = np.argsort(leaf, kind="stable")
        for own_rows in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
            rows, members = going[own_rows], leaves[leaf[own_rows[0]]]
            values = np.concatenate([best[rows], queries[rows] @ vectors[members].T], axis=1)
            places = np.concatenate([place[rows], np.broadcast_to(members, (len(rows), len(members)))], axis=1)
            kept = np.argpartition(-values, count - 1, axis=1)[:, :count]
            best[rows], place[rows] = np.take_along_axis(values, kept, axis=1), np.take_along_axis(places, kept, axis=1)
    return place


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, sorted by id."""
    flat = table.column("vector").combine_chunks()
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    ids = table.column("id").to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], flat.flatten().to_numpy().reshape(len(ids), -1).astype(float)[order]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 20, block: int = 8192
) -> DataFrame:
    """Return (query_id, rank, id, score): for every query the ``count`` vectors with the largest inner product.

    Both tables have an id and an array column; a query's own id is no neighbour of it. Scores are exact, in
    double precision; ties go to the smaller id. Vectors that are null, zero or not finite take no part,
    and vectors meet only others of their length. Every block of vectors has a tree of its own and meets every
    block of queries; rows with the same id count once.
    """
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    asked = queries.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    total, norm = rows.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    blocks, chunks = -(-max(1, total) // block), -(-max(1, asked.count()) // block)
    size, place = F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    part = F.pmod(F.xxhash64("id"), F.lit(chunks)).alias("chunk")
    left = asked.select("*", size, part, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    right = rows.select("*", size, place, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))).alias("chunk"))
    result = "query_id long, id long, score double"

    def find(ask: pa.Table, have: pa.Table) -> pa.Table:
        names = result.replace(" long", "").replace(" double", "").split(", ")
        if not ask.num_rows or not have.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        (ask_ids, q), (ids, x) = _matrix(ask), _matrix(have)
        # equal vectors go in once; more than count + 1 of their ids are never needed
        _, first, group = np.unique(x.view(np.dtype((np.void, x.shape[1] * 8)))[:, 0], return_index=True, return_inverse=True)
        order = np.argsort(group, kind="stable")
        sizes = np.bincount(group)
        start = np.cumsum(sizes) - sizes
        near = search(q, x[first], count + 1, norm)
        taken = np.minimum(sizes, count + 1)[near]
        row = np.repeat(np.arange(len(q)), taken.sum(axis=1))
        flat, many = near.ravel(), taken.ravel()
        member = order[np.repeat(start[flat] - (np.cumsum(many) - many), many) + np.arange(many.sum())]
        score = (q[row] * x[member]).sum(axis=1)
        other = ids[member] != ask_ids[row]
        row, member, score = row[other], member[other], score[other]
        best = np.lexsort((ids[member], -score, row))
        place = np.arange(len(best)) - np.searchsorted(row[best], row[best])
        best = best[place < count]
        return pa.table([pa.array(ask_ids[row[best]]), pa.array(ids[member[best]]), pa.array(score[best])], names)

    found = left.groupBy("size", "block", "chunk").cogroup(right.groupBy("size", "block", "chunk")).applyInArrow(find, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(id_col), "score")
