"""Whiten vectors: uncorrelated components of variance one.

Components of a vector become whole numbers first, ``floor(64 * c) + 1000000``,
so that vectors that differ by noise below that step count as one. Equal vectors
are grouped, and the fit runs over the groups: each weighs one, or as much as it
has members. Sums are exact; the covariance is the product of the centred and
weighted vectors, added up in the tasks. Each distinct vector is projected once
and joined back to its members.

Vectors that are null or hold null or non-finite components take no part.
Vectors of different lengths are fitted each on their own. Directions without
variance have no component, so a single distinct vector gives no rows. Repeated
rows are kept. Components must stay below 10**11, so that sums fit in 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchboard.llm.storage import stored
from dispatchboard.llm.totals import array_total

STEP, OFFSET = 64, 1_000_000
_NO_VARIANCE = 1e-12


def whole_numbers(vector: str):
    """The components of a vector column as whole numbers."""
    return F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * STEP) + OFFSET)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass(frozen=True)
class Whitening:
    """A fitted projection; ``sums`` over ``weight`` is the mean."""

    weight: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; the whole part is taken off exactly."""
        near, rest = np.divmod(self.sums, self.weight)
        return (x - near) - rest / self.weight

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions


def fit_whitening(distinct: DataFrame, size: int, most: int = 16) -> Whitening:
    """Fit on the columns ``x`` (vectors of length ``size``) and ``weight``."""
    x_and_weight = distinct.select("x", "weight")
    weight = distinct.agg(F.sum("weight")).first()[0]
    sums = array_total(x_and_weight, lambda b: b.column(1).to_numpy() @ _matrix(b.column(0)), (size,), "long")
    flat = Whitening(weight, sums, np.eye(size), np.ones(size))
    covariance = weighted_covariance(x_and_weight, flat, size)
    values, vectors = np.linalg.eigh(covariance)
    kept = np.argsort(-values, kind="stable")[:most]
    kept = kept[values[kept] > _NO_VARIANCE * np.trace(covariance)]
    return Whitening(weight, sums, vectors[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(covariance))


def weighted_covariance(distinct: DataFrame, projection: Whitening, size: int) -> np.ndarray:
    """Covariance of the projected vectors, each counted as often as it weighs."""

    def product(batch: pa.RecordBatch) -> np.ndarray:
        points = projection(_matrix(batch.column(0)))
        return (points * batch.column(1).to_numpy()[:, None]).T @ points

    return array_total(distinct, product, (size, size)) / projection.weight


def _whiten_length(distinct: DataFrame, size: int, most: int) -> DataFrame:
    fitted = fit_whitening(distinct, size, most)
    kept = len(fitted.explained)
    error = np.abs(weighted_covariance(distinct.select("x", "weight"), fitted, kept) - np.eye(kept)).max(initial=0.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = fitted(_matrix(batch.column(0)))
            ends = pa.array(np.arange(len(points) + 1) * kept, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, points.ravel())], names=["x", "whitened"])

    fit = F.struct(
        F.lit(fitted.weight).cast("long").alias("weight"),
        F.lit(fitted.sums.tolist()).cast("array<long>").alias("sums"),
        F.lit(fitted.explained.tolist()).cast("array<double>").alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
    return distinct.select("x").mapInArrow(project, "x array<long>, whitened array<double>").withColumn("fit", fit)


def whiten(vectors: DataFrame, most: int = 16, by_count: bool = False) -> DataFrame:
    """Whitened components of every usable row of ``vec_id`` and ``vector``.

    Columns: ``vec_id``, ``x`` (the whole numbers), ``whitened`` (at most ``most``
    components, the largest variance first), and ``fit``: the total ``weight``,
    the ``sums`` of each dimension, the share of variance ``explained`` by each
    component, and ``identity_error``, the largest departure of the whitened
    covariance from the identity. With ``by_count`` a vector weighs as many as it
    has rows, otherwise one.
    """
    usable = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size("vector") > 0)
    rows = stored(vectors.filter(usable).select("vec_id", whole_numbers("vector").alias("x")), "whole-vectors")
    weight = F.count("*") if by_count else F.lit(1).cast("long")
    distinct = stored(rows.groupBy("x").agg(weight.alias("weight")), "distinct-vectors")
    sizes = sorted(row.size for row in distinct.select(F.size("x").alias("size")).distinct().collect())
    parts = [_whiten_length(distinct.filter(F.size("x") == size), size, most) for size in sizes]
    if not parts:
        return rows.selectExpr("vec_id", "x", "cast(null as array<double>) whitened", "cast(null as struct<weight:long,sums:array<long>,explained:array<double>,identity_error:double>) fit")
    return rows.join(reduce(DataFrame.union, parts), "x").select("vec_id", "x", "whitened", "fit")
