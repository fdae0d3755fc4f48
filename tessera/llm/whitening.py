"""Whiten embeddings: centre them and turn them so that all directions vary alike.

Equal vectors are grouped first.  The covariance is a weighted sum over the distinct
vectors, each of which counts once or as often as it occurs, and each distinct
vector is whitened once, whatever the number of its copies.  Vectors are held as whole
numbers, so that their sums and deviations are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import join_hot_keys
from tessera.workspace import cut_lineage

#: Steps to which one unit of a component is rounded down, and the number that stands for 0.
STEPS = 64
ORIGIN = 1_000_000
COMPONENTS = 16
#: Directions that vary less than this share of the strongest one are noise of rounding.
FLAT = 1e-12
#: Vectors are multiplied in groups of so many.
ROWS_AT_ONCE = 4096


@dataclass(frozen=True)
class Whitening:
    """Exact sums of the fit vectors, and the directions and variances of the components kept."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float


def whole_numbers(vector: Column) -> Column:
    """Each component as a whole number of steps; null for a null vector and one with a null or non-finite component."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN))


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dims)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows minus the mean: the whole part is taken off exactly."""
    whole = sums // n
    return (x - whole) - (sums - whole * n) / n


def _covariance(vectors: DataFrame, column: str, weight: str, n: int, sums: np.ndarray) -> np.ndarray:
    """Weighted covariance of all rows: each task multiplies its own and gives one number per matrix entry."""
    dims = len(sums)

    def products(batches):
        total = np.zeros((dims, dims))
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = _centred(_matrix(part[column], dims), n, sums)
                total += (rows * part[weight].to_numpy()[:, None]).T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims * dims)), pa.array(total.ravel())], names=["entry", "value"])

    entries = vectors.select(column, weight).mapInArrow(products, "entry bigint, value double").groupBy("entry").agg(F.sum("value").alias("value"))
    out = np.zeros(dims * dims)
    for row in entries.collect():
        out[row.entry] = row.value
    return out.reshape(dims, dims) / n


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on ``x``, arrays of whole numbers of one length, weighted by ``weight``; None without rows.

    Only sums and one matrix of the vectors' width come to the driver.
    """
    sums = distinct.select("weight", F.posexplode("x").alias("dim", "value")).groupBy("dim").agg(
        F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("value")).alias("sum")
    ).orderBy("dim").collect()
    if not sums:
        return None
    if len({row.n for row in sums}) > 1:
        raise ValueError("vectors differ in length")
    n, exact = sums[0].n, np.array([row["sum"] for row in sums], np.int64)
    variances, directions = np.linalg.eigh(_covariance(distinct, "x", "weight", n, exact))
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > FLAT * max(variances.max(), 0)]
    directions = directions[:, order]
    # Of the two directions of a component, take the one whose largest entry is positive.
    largest = np.abs(directions).argmax(0)
    directions = directions * np.sign(directions[largest, np.arange(len(order))])
    return Whitening(n, exact, directions, variances[order], float(variances.sum()))


def exact_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Squared distance of each row from the mean, times n squared; None where it leaves 64 bits."""
    rough = ((_centred(x, n, sums) * n) ** 2).sum(1)
    if rough.max(initial=0) < 2.0**62:
        return ((x * n - sums) ** 2).sum(1).tolist()
    exact = ((x.astype(object) * n - sums.astype(object)) ** 2).sum(1)
    return [value if value < 2**63 else None for value in exact]


def _whiten(batches, fit: Whitening):
    scale = fit.directions / np.sqrt(fit.variances)
    for batch in batches:
        x = _matrix(batch["x"], len(fit.sums))
        white = np.concatenate([_centred(x[i : i + ROWS_AT_ONCE], fit.n, fit.sums) @ scale for i in range(0, len(x), ROWS_AT_ONCE)] or [np.zeros((0, scale.shape[1]))])
        whitened = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * scale.shape[1], pa.int32()), pa.array(white.ravel()))
        yield pa.RecordBatch.from_arrays([batch["x"], batch["weight"], pa.array(exact_deviations(x, fit.n, fit.sums), pa.int64()), whitened], names=["x", "weight", "deviation", "whitened"])


def whiten_vectors(
    embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS, weigh_copies: bool = False,
) -> DataFrame:
    """Whitened components of every vector, strongest first.

    One row per input row: the id, ``n`` (weight of all fit vectors), ``deviation`` (squared
    distance from the mean in steps, times n squared, null beyond 64 bits), ``whitened``,
    ``explained`` (each component's share of the variance) and ``identity_error``, by how
    much the covariance of the whitened vectors differs from the identity at most.  Distinct
    vectors weigh one each, or as much as they have copies with ``weigh_copies``.

    Rows are left out whose vector is null or empty or holds a null or non-finite
    component.  Directions in which the vectors do not vary give no component, so equal
    vectors have none.  Vectors of different lengths are an error.
    """
    rows = embeddings.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col)).alias("x")).where(F.size("x") > 0)
    weight = F.count("*") if weigh_copies else F.lit(1).cast("long")
    distinct = cut_lineage(rows.groupBy("x").agg(weight.alias("weight")), "distinct_vectors")
    fit = fit_whitening(distinct, components)
    if fit is None:
        fit = Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    whitened = distinct.mapInArrow(lambda batches: _whiten(batches, fit), "x array<bigint>, weight bigint, deviation bigint, whitened array<double>")
    whitened = cut_lineage(whitened, "whitened")
    kept = len(fit.variances)
    spread = _white_covariance(whitened, fit.n, kept) if kept else np.zeros((0, 0))
    explained = F.array(*(F.lit(float(v) / fit.total) for v in fit.variances)).cast("array<double>")
    error = F.lit(float(np.abs(spread - np.eye(kept)).max(initial=0)))
    return join_hot_keys(rows, whitened.drop("weight"), ["x"]).select(
        F.col("id").alias(id_col), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), error.alias("identity_error")
    )


def _white_covariance(whitened: DataFrame, n: int, kept: int) -> np.ndarray:
    means = whitened.select(*(F.sum(F.col("whitened")[k] * F.col("weight")) for k in range(kept))).head()
    return _covariance(whitened, "whitened", "weight", n, np.array(means, float))


def whitened_components(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The result of ``whiten_vectors`` with one row per vector and ``component``, numbered from 1."""
    white = whiten_vectors(embeddings, id_col, vector_col, components)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    return white.select(id_col, "n", "deviation", "identity_error", each).select(
        id_col, (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value.whitened").alias("whitened"),
        F.col("value.explained").alias("explained"), "identity_error",
    )
