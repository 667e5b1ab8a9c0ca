"""Exact nearest vectors by inner product, with bounds from segment statistics to skip most work.

Split a vector into segments and keep each segment's mean and its deviation from it.  For a query
q and a vector x, the inner product is at most the sum over segments of
``length * mean(q) * mean(x) + deviation(q) * deviation(x)``; as the vectors' lengths are known, this
is a lower bound of their distance.  Few long segments give a rough bound at little cost, many
short ones a close one.  Vectors that can't reach a query's current best k are left out level by
level; the rest is multiplied out exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = (1, 4, 16)
ROWS = 2048  # vectors compared with the queries at a time
SCALE = 1024
EXACT = 2.0**53


def _statistics(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, segment means times the root of the segment's length, and segment deviations."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    lengths = np.diff(edges)
    means = np.add.reduceat(vectors, edges[:-1], axis=1) / lengths
    spread = np.add.reduceat((vectors - np.repeat(means, lengths, axis=1)) ** 2, edges[:-1], axis=1)
    return means * np.sqrt(lengths), np.sqrt(spread)


def _inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of whole-numbered vectors, within the range of 64 bits."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT:
        return (a @ b.T).astype(np.int64)
    exact = a.astype(object) @ b.astype(object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


class _Best:
    """The best k of the vectors seen so far, for each of a block of queries of the same length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.levels = [np.hstack(_statistics(vectors, s)) for s in SEGMENTS]
        self.found = [np.zeros((0, 2), np.int64)] * len(ids)  # score and vec_id, best first
        self.least = np.full(len(ids), -np.inf)  # score that a vector needs at least

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        rows, queries = np.arange(len(ids)), np.arange(len(self.ids))
        for segments, level in zip(SEGMENTS, self.levels, strict=True):
            bound = level[queries] @ np.hstack(_statistics(vectors[rows], segments)).T
            reaches = bound * (1 + 1e-9) + 1 >= self.least[queries, None]
            rows, queries = rows[reaches.any(axis=0)], queries[reaches.any(axis=1)]
            if not len(rows):
                return
        scores = _inner_products(self.vectors[queries], vectors[rows])
        for query, score in zip(queries, scores, strict=True):
            good = (score >= self.least[query]) & (ids[rows] != self.ids[query])
            if good.any():
                both = np.vstack([self.found[query], np.column_stack([score[good], ids[rows][good]])])
                both = both[np.lexsort((both[:, 1], -both[:, 0]))][: self.k]
                self.found[query] = both
                if len(both) == self.k:
                    self.least[query] = both[-1, 0]


def _whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``numbers``, the scaled and floored components; without rows that take no part."""
    usable = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & usable & (F.size("vector") > 0))
        .select("vec_id", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")).alias("numbers"))
    )


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = 2048) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query; ties go to the smaller ``vec_id``.

    Both tables have ``vec_id`` and ``embedding``.  Components count as ``floor(1024 * x)``, so scores are whole
    numbers.  A query isn't compared with rows of its own ``vec_id``, nor with vectors of another
    length.  Vectors that are null or empty, or hold null, NaN or infinity, take no part; rows without
    ``vec_id`` neither.  Equal query rows count once.

    Queries go out in blocks of about ``block``, one pass over ``vectors`` for each; every task returns its
    best k a query, and these meet in two steps, so that no group grows with the number of tasks alone.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    wanted = _whole_numbers(queries).distinct()
    blocks = -(-wanted.count() // block)
    rows = _whole_numbers(vectors)
    schema = "query int, query_id bigint, vec_id bigint, score bigint"
    found = spark.createDataFrame([], schema + ", block int")
    for number in range(blocks):
        picked = wanted.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        ids = picked["vec_id"].to_numpy()
        numbers = picked["numbers"].combine_chunks()

        def search(batches: Iterator[pa.RecordBatch], ids: np.ndarray = ids, numbers: pa.Array = numbers) -> Iterator[pa.RecordBatch]:
            lengths = numbers.value_lengths().to_numpy()
            members = {n: np.flatnonzero(lengths == n) for n in np.unique(lengths)}
            best = {n: _Best(ids[m], numbers.take(pa.array(m)).flatten().to_numpy().reshape(-1, n), k) for n, m in members.items()}
            for batch in batches:
                column, vec_ids = batch.column(1), batch.column(0).to_numpy()
                sizes = column.value_lengths().to_numpy()
                for n in np.intersect1d(np.unique(sizes), list(best)):
                    at = np.flatnonzero(sizes == n)
                    for low in range(0, len(at), ROWS):
                        part = at[low : low + ROWS]
                        best[n].add(vec_ids[part], column.take(pa.array(part)).flatten().to_numpy().reshape(-1, n))
            for n, m in members.items():
                for query, pairs in zip(m, best[n].found, strict=True):
                    if len(pairs):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(pairs), query), pa.int32()), pa.array(np.full(len(pairs), ids[query])),
                             pa.array(pairs[:, 1]), pa.array(pairs[:, 0])],
                            names=["query", "query_id", "vec_id", "score"],
                        )

        found = found.unionByName(rows.mapInArrow(search, schema).withColumn("block", F.lit(number)))
    pair = F.struct((-F.col("score")).alias("before"), "vec_id")
    best = F.slice(F.array_sort(F.collect_list(pair)), 1, k)
    query = ["block", "query", "query_id"]
    part = found.groupBy(*query, F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("part")).agg(best.alias("best"))
    part = part.select(*query, F.inline("best")).withColumn("score", -F.col("before"))
    ranked = part.groupBy(*query).agg(best.alias("best")).select("query_id", F.posexplode("best").alias("place", "pair"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "pair.vec_id", (-F.col("pair.before")).alias("score"))
