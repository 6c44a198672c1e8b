"""Whitening of embeddings from exact integer cross-products.

Vector components are scaled to whole numbers.  Each task packs the bits of a
dimension across its rows into machine words, one plane per bit, after taking
off the dimension's smallest value.  AND and a count of the bits that are left
give the cross-products of two planes; weighted by their powers of two, these
add up to exact cross-products of two dimensions.  A further dimension of ones
yields the sums and the number of rows in the same way.  The products are added
up by Spark and centred as integers, so that the covariance handed to ``eigh``
carries no error but its last rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.snapshot import read_raw

COMPONENTS = 32
#: Whole numbers count 64ths of a unit; a constant added to all of them would cancel.
SCALE = 64
#: Scaled values are held to this bound on both sides.
LARGEST = 1 << 40
_TILE = 8_192
#: Variance below this share of the whole is rounding.
_NO_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """What turns vectors into whitened ones: a fitted model of size dimensions x components."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: list[float | None]


def scaled(vectors: pa.Array) -> np.ndarray:
    """The vectors as whole numbers, one row each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of x[:, i] * x[:, j], with a column of ones appended to x, as Python integers."""
    x = np.column_stack([x, np.ones(len(x), dtype=np.int64)])
    least = x.min(axis=0)
    least[-1] = 0
    shifted = np.ascontiguousarray((x - least).T, dtype=np.uint64)
    n_bits = int(shifted.max()).bit_length()
    width = len(least)
    by_weight = np.zeros((2 * n_bits, width, width), dtype=np.int64)
    for at in range(0, len(x), _TILE):
        tile = shifted[:, at : at + _TILE]
        tile = np.pad(tile, ((0, 0), (0, -tile.shape[1] % 64)))
        planes = [np.packbits((tile >> np.uint64(b)).astype(np.uint8) & 1, axis=1).view(np.uint64) for b in range(n_bits)]
        for a in range(n_bits):
            for b in range(a, n_bits):
                both = np.bitwise_count(planes[a][:, None, :] & planes[b]).sum(axis=2, dtype=np.int64)
                by_weight[a + b] += both if a == b else both + both.T
    products = sum((counts.astype(object) << weight for weight, counts in enumerate(by_weight)), np.zeros((), dtype=object))
    sums, least = products[-1], least.astype(object)
    return products + np.outer(least, sums) + np.outer(sums, least) + len(x) * np.outer(least, least)


def _sums(of_batch: Callable[[pa.RecordBatch], np.ndarray], kind: pa.DataType, as_value: Callable):
    """Add up a symmetric matrix over all batches of a task; one row per entry on or above the diagonal."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                matrix = of_batch(batch)
                total = matrix if total is None else total + matrix
        if total is not None:
            i, j = np.triu_indices(len(total))
            values = pa.array([as_value(v) for v in total[i, j]], kind)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "v"])

    return run


def _matrix(parts: DataFrame, dtype: type) -> np.ndarray | None:
    """The sum of all tasks' matrices; its size depends on the dimensions only."""
    entries = parts.groupBy("i", "j").agg(F.sum("v")).collect()
    if not entries:
        return None
    size = 1 + max(i for i, _, _ in entries)
    matrix = np.zeros((size, size), dtype=dtype)
    for i, j, v in entries:
        matrix[i, j] = matrix[j, i] = int(v) if dtype is object else v
    return matrix


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the column ``vector``, whose arrays have one length; None without rows."""
    exact = _sums(lambda b: cross_products(scaled(b.column("vector"))), pa.decimal128(38, 0), lambda v: Decimal(int(v)))
    products = _matrix(rows.select("vector").mapInArrow(exact, "i int, j int, v decimal(38,0)"), object)
    if products is None:
        return None
    n, sums = products[-1, -1], products[-1, :-1]
    covariance = ((n * products[:-1, :-1] - np.outer(sums, sums)) / (n * n)).astype(np.float64)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    whole = float(np.trace(covariance))
    explained = [float(variances[i]) / whole if whole else None for i in order]
    return Whitening(n, list(sums), axes[:, order], np.where(variances > _NO_VARIANCE * whole, variances, 0)[order], explained)


def whitened(model: Whitening, x: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
    """Whitened rows (NaN where a component has no variance) and their exact deviations.

    A deviation is the sum over dimensions of (n * x - sum)^2, null beyond 64 bits.
    """
    middle = np.array([round(s / model.n) for s in model.sums], dtype=np.int64)
    left = np.array([s - model.n * int(m) for s, m in zip(model.sums, middle, strict=True)], dtype=np.int64)
    near = x - middle
    with np.errstate(divide="ignore", invalid="ignore"):
        values = (near - left / model.n) @ model.axes / np.sqrt(model.variances)
    values[:, model.variances == 0] = np.nan
    rough = ((near * float(model.n) - left) ** 2).sum(axis=1)
    small = rough < 2.0**62
    far = near[~small].astype(object) * model.n - left
    deviations = np.empty(len(x), dtype=object)
    deviations[small] = ((near[small] * model.n - left) ** 2).sum(axis=1)
    deviations[~small] = [d if d < 1 << 63 else None for d in (far * far).sum(axis=1)]
    return values, deviations.tolist()


def _apply(model: Whitening):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values, deviations = whitened(model, scaled(batch.column("vector")))
            flat = pa.array(values.ravel(), from_pandas=True)
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(deviations, pa.int64()), pa.ListArray.from_arrays(offsets, flat)],
                names=["id", "deviation", "whitened"],
            )

    return run


def identity_error(rows: DataFrame, model: Whitening) -> float | None:
    """The largest absolute difference between the whitened rows' covariance and the identity.

    Components without variance are left out; null if there is no other.
    """
    varied = model.variances > 0
    if not varied.any():
        return None

    def products(batch: pa.RecordBatch) -> np.ndarray:
        values = whitened(model, scaled(batch.column("vector")))[0][:, varied]
        values = np.column_stack([values, np.ones(len(values))])
        return values.T @ values

    found = _matrix(rows.select("vector").mapInArrow(_sums(products, pa.float64(), float), "i int, j int, v double"), float)
    means = found[-1, :-1] / model.n
    covariance = found[:-1, :-1] / model.n - np.outer(means, means)
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """Vectors projected on their strongest components, each with variance one.

    Returns per vector its id, ``n`` (vectors fitted), ``deviation`` (its exact
    squared distance from the mean, times n squared), ``whitened``,
    ``explained`` (each component's share of the variance) and
    ``identity_error``.  Vectors that are null, empty, or hold a null or
    non-finite component are left out, and so are those whose length is not the
    most frequent one (of equally frequent ones, the largest).  Components
    without variance give null.  Null and repeated ids get rows of their own;
    other columns are not read; without vectors there are no rows.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & finite).select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("vector") == (length["length"] if length else 0))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, deviation long, whitened array<double>"
    model = fit(rows, components)
    if model is None:
        found, explained, error = vectors.sparkSession.createDataFrame([], schema), [], None
    else:
        found, explained, error = rows.mapInArrow(_apply(model), schema), model.explained, identity_error(rows, model)
    return found.select(
        F.col("id").alias(id_column),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 strongest components, one row per vector and component."""
    found = whiten(read_raw(spark, folder, "embeddings"))
    return found.select(
        "vec_id",
        "n",
        "deviation",
        "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part"),
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("part.whitened").alias("whitened"),
        F.col("part.explained").alias("explained"),
        "identity_error",
    )
