"""Whitening embeddings: decorrelated components of variance one, from exact sums of squares.

Covariances come from variances alone: what the variance of the sum of two dimensions has beyond
their own variances is twice their covariance.  So tasks only add up squares, of each dimension and
of each sum of two, on whole numbers near their centre; these sums are exact in any order, and the
covariance matrix is the same in every run, however rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedvet.workspace import stored

LARGEST = 2**48  # components of this size or more, once scaled, count as not finite
EXACT = 2**62


def whole_numbers(vector: Column, scale: int) -> Column:
    """A vector in steps of 1 / ``scale``, rounded down; null if an entry is null or not finite."""
    steps = F.transform(vector, lambda c: c.cast("double") * scale)
    usable = F.forall(steps, lambda c: F.coalesce(F.abs(c) < float(LARGEST), F.lit(False)))  # NaN is above all numbers
    return F.when(usable, F.transform(steps, lambda c: F.floor(c)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    size = len(vectors[0]) if len(vectors) else 0
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size)


def _sum_of_squares(values: np.ndarray) -> list[int]:
    """Exact sums of squares by column."""
    if int(np.abs(values).max(initial=0)) ** 2 * len(values) < EXACT:
        return (values * values).sum(axis=0).tolist()
    return (values.astype(object) ** 2).sum(axis=0).tolist()


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector; ``rows`` is the number of different vectors learned from.

    The mean of a dimension is ``centre + rest / rows``.  ``directions`` has a column for each component,
    ``variances`` its variance, 0 where there is none, and ``explained`` its share of all variance.
    """

    scale: int
    rows: int
    centre: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None


def _different(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """Each different vector once, of the length that most of them have (the longer one in a tie)."""
    different = stored(vectors.select(whole_numbers(F.col(column), scale).alias("x")).where("x IS NOT NULL").distinct(), "vectors")
    usual = different.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return different.where(F.size("x") == (usual["length"] if usual else 0))


def _squares(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sums of squares of centred dimensions (on the diagonal) and of sums of two of them, as Python's whole numbers."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(centre)
        rows, columns = np.triu_indices(size)
        total = np.zeros(len(rows), object)
        for batch in batches:
            if batch.num_rows:
                near = _matrix(batch.column(0)) - centre
                sums = []
                for i in range(size):
                    sums += _sum_of_squares(near[:, i : i + 1]) + _sum_of_squares(near[:, i : i + 1] + near[:, i + 1 :])
                total += np.array(sums, object)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int32()), pa.array(columns, pa.int32()), pa.array(map(Decimal, total), pa.decimal128(38, 0))],
            names=["i", "j", "squares"],
        )

    out = np.zeros((len(centre), len(centre)), object)
    cells = vectors.mapInArrow(add_up, "i int, j int, squares decimal(38, 0)").groupBy("i", "j").agg(F.sum("squares").alias("squares"))
    for i, j, squares in cells.collect():  # as many as there are pairs of dimensions
        out[i, j] = out[j, i] = int(squares)
    return out


def fit(vectors: DataFrame, column: str = "embedding", components: int = 4, scale: int = 256) -> Whitening:
    """Learn how to whiten from each different vector once.

    Vectors that are null, hold null or non-finite entries, or have another length than most take no part.
    Only sums for pairs of dimensions reach the driver.  Without vectors there are no components.
    """
    different = _different(vectors, column, scale)
    sums = different.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.count("*"), F.sum(F.col("x").cast("decimal(38, 0)")))
    found = sorted(sums.collect())
    rows, totals = (found[0][1] if found else 0), [int(r[2]) for r in found]
    centre = np.array([(2 * s + rows) // (2 * rows) for s in totals], np.int64)
    rest = [s - rows * int(c) for s, c in zip(totals, centre, strict=True)]
    size = len(centre)
    squares = _squares(different, centre)
    covariance = np.zeros((size, size))
    for i in range(size):
        for j in range(size):
            products = squares[i, i] if i == j else (squares[i, j] - squares[i, i] - squares[j, j]) // 2
            covariance[i, j] = (rows * products - rest[i] * rest[j]) / rows**2
    values, directions = np.linalg.eigh(covariance) if size else (np.zeros(0), np.zeros((0, 0)))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    values = np.where(values > trace * size * np.finfo(float).eps, values, 0.0)
    learned = Whitening(scale, rows, centre, np.array(rest, object), directions, values, values / trace if trace else values)
    return Whitening(**{**vars(learned), "identity_error": _identity_error(different, learned)})


def _identity_error(different: DataFrame, learned: Whitening) -> float | None:
    """By how much the covariances of whitened vectors miss those of independent components of variance one."""
    own = [i for i, value in enumerate(learned.variances) if value > 0]
    pairs = [(i, j) for i in own for j in own if i <= j]
    if not pairs:
        return None
    white = different.select(_whiten(learned)(F.col("x"))["whitened"].alias("w"))
    found = white.agg(*[F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True))


def _whiten(learned: Whitening):
    size, rows = len(learned.centre), learned.rows
    with np.errstate(divide="ignore"):
        factors = np.where(learned.variances > 0, 1 / np.sqrt(learned.variances), np.nan)
    rest = learned.rest.astype(float) / max(rows, 1)

    @F.arrow_udf("struct<whitened: array<double>, deviation: bigint>")
    def whiten(vectors: pa.Array) -> pa.Array:
        usable = pc.equal(pc.fill_null(pc.list_value_length(vectors), -1), size).to_numpy(zero_copy_only=False)
        near = _matrix(vectors.filter(pa.array(usable))) - learned.centre if usable.any() else np.zeros((0, size), np.int64)
        white = ((near - rest) @ learned.directions * factors).ravel()
        reach = int(np.abs(near).max(initial=0)) * rows + max((abs(r) for r in learned.rest), default=0)
        kind = np.int64 if reach**2 * size < EXACT else object
        deviations = ((near.astype(kind) * rows - learned.rest.astype(kind)) ** 2).sum(axis=1).tolist()
        offsets = np.concatenate([[0], np.cumsum(usable * len(factors))]).astype(np.int32)
        each = iter(deviations)
        return pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(white, mask=np.isnan(white))),
                pa.array([d if u and (d := next(each)) < 2**63 else None for u in usable], pa.int64()),
            ],
            ["whitened", "deviation"],
            mask=pa.array(~usable),
        )

    return whiten


def whiten(vectors: DataFrame, learned: Whitening, column: str = "embedding") -> DataFrame:
    """Whiten vectors.  Returns ``row``, the whole row of ``vectors``, and ``found``, null where a vector takes no part.

    ``found`` has ``whitened``, a value for each component (null for one without variance), and
    ``deviation``: the sum over dimensions of ``(rows * x - sum of x) ** 2`` in whole numbers, null beyond 64 bits.
    Equal vectors get equal values, so repeated rows are whitened alike.
    """
    return vectors.select(F.struct(*vectors.columns).alias("row"), _whiten(learned)(whole_numbers(F.col(column), learned.scale)).alias("found"))
