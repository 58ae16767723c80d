"""Embeddings on their principal axes, with variance 1 on each of them.

Entries are scaled to whole numbers first, so that equal vectors are equal byte by byte and
their sums are exact. The axes are fitted on each distinct vector once: however often a
vector is repeated, it has the weight of one. Tasks add up centred products, and only their
total, one number for each two dimensions, comes to the driver, where the leading
eigenvectors are found. Every row is then projected on them where it lies.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashline.llm import eigen
from hashline.llm import words as w
from hashline.llm.scratch import stored

COMPONENTS = 16
#: An entry ``c`` becomes ``floor(SCALE * c) + SHIFT``.
SCALE, SHIFT = 64.0, 1_000_000
#: Scaled entries from here on can't be added up exactly and count as not finite.
LARGEST = 2.0**40
#: An axis with a smaller share of the variance is rounding error, not a direction of the data.
LEAST_SHARE = 1e-10
#: Entries taken at a time, which bounds memory for long vectors.
ENTRIES = 1 << 20


@dataclass
class Axes:
    """What a task needs to project a vector."""

    n: int
    base: np.ndarray  # whole part of each dimension's mean
    rest: np.ndarray  # what the sums hold beyond n times base; less than n
    onto: np.ndarray  # eigenvectors over the roots of their eigenvalues

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.base) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """Exact sum over dimensions of ``(n * x - sum) ** 2``, as Python integers."""
        x = x - self.base
        most = int(np.abs(x).max(initial=0))
        if most * max(most, self.n) * len(self.rest) >= 2**62:
            x = x.astype(object)
        squares, products = (x * x).sum(1).astype(object), (x * self.rest).sum(1).astype(object)
        return self.n**2 * squares - 2 * self.n * products + sum(int(r) ** 2 for r in self.rest)


def _scaled(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with usable vectors, the scaled entries of all of them, and where each one starts."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    step = max(1, ENTRIES // max(1, int(lengths.max(initial=1))))
    for at in range(0, len(column), step):
        part = column.slice(at, step)
        rows = np.flatnonzero(part.is_valid().to_numpy(zero_copy_only=False))
        entries = part.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        x = np.floor(SCALE * entries)
        usable = np.abs(x) < LARGEST  # false for null, NaN and infinity
        own = lengths[at + rows].astype(np.int64)
        bounds = np.append(0, np.cumsum(own))
        whole = (w.row_sums((~usable).astype(np.int64), bounds) == 0) & (own > 0)
        x = x[np.repeat(whole, own)].astype(np.int64) + SHIFT
        yield at + rows[whole], x, np.append(0, np.cumsum(own[whole]))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, x, bounds in _scaled(batch.column(0)):
            buffers = [None, pa.py_buffer((8 * bounds).astype("<i4").tobytes()), pa.py_buffer(x.astype("<i8").tobytes())]
            packed = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
            yield pa.RecordBatch.from_arrays([packed, pa.array(np.diff(bounds))], ["vector", "dims"])


def _matrices(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[np.ndarray]:
    for batch in batches:
        step = max(1, ENTRIES // dims)
        for at in range(0, len(batch), step):
            yield np.frombuffer(b"".join(batch.column(0).slice(at, step).to_pylist()), "<i8").reshape(-1, dims)


def _sum_rows(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(dims, np.int64)
    for x in _matrices(batches, dims):
        total += x.sum(0)
    yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])


def _products(batches: Iterator[pa.RecordBatch], axes: Axes) -> Iterator[pa.RecordBatch]:
    """Sums of the products of each two dimensions, or of each two components once they are known."""
    total = 0.0
    for x in _matrices(batches, len(axes.base)):
        y = axes.centred(x) @ axes.onto
        total = total + y.T @ y
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["sums"])


def _total(parts: DataFrame) -> np.ndarray:
    """The sum of arrays of one length, element by element; adding is left to Spark."""
    each = parts.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in each.orderBy("at").collect()])


def _covariance(fit: DataFrame, axes: Axes) -> np.ndarray:
    size = axes.onto.shape[1]
    sums = _total(fit.mapInArrow(functools.partial(_products, axes=axes), "sums array<double>"))
    return sums.reshape(size, size) / axes.n


def _projected(batches: Iterator[pa.RecordBatch], axes: Axes) -> Iterator[pa.RecordBatch]:
    dims = len(axes.base)
    for batch in batches:
        for rows, x, bounds in _scaled(batch.column(1)):
            own = np.diff(bounds) == dims
            x = x[np.repeat(own, np.diff(bounds))].reshape(-1, dims)
            values = axes.centred(x) @ axes.onto
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1])
            columns = [
                batch.column(0).take(pa.array(rows[own])),
                pa.array(axes.deviations(x).tolist(), pa.decimal128(38)),
                pa.ListArray.from_arrays(ends, pa.array(values.ravel())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "deviation", "whitened"])


def whitened(
    vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row for each usable row of ``vectors`` and each of the first ``components`` axes.

    Columns: ``id_col``; ``component``, from 1 by falling variance; ``n``, the number of distinct
    vectors; ``deviation``, the exact sum over dimensions of ``(n * x - sum) ** 2`` as a decimal;
    ``whitened``, the centred vector's place on the axis over the axis's standard deviation;
    ``explained``, the axis's share of the variance; ``identity_error``, how far the covariance of
    the whitened distinct vectors is from the identity, measured on them.

    Rows whose vector is null or empty, or holds a null, NaN, infinite or huge entry have no result.
    Of vectors of several lengths, those of the commonest one count (of the longer one in a tie).
    Repeated rows are all projected. There are fewer axes where the distinct vectors vary in fewer
    directions, and so no rows at all for an empty table or a single vector.
    """
    fit = stored(vectors.select(vector_col).mapInArrow(_packed, "vector binary, dims long").distinct(), "fit-vectors")
    schema = f"{id_col} long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    nothing = vectors.sparkSession.createDataFrame([], schema)
    most = fit.groupBy("dims").count().orderBy(F.desc("count"), F.desc("dims")).first()
    if most is None:
        return nothing
    dims, n = int(most["dims"]), int(most["count"])
    fit = fit.where(F.col("dims") == dims).select("vector")
    sums = _total(fit.mapInArrow(functools.partial(_sum_rows, dims=dims), "sums array<long>"))
    axes = Axes(n, sums // n, sums % n, np.eye(dims))
    covariance = _covariance(fit, axes)
    variance = np.trace(covariance)
    values, found = eigen.leading(covariance, components)
    real = (values > LEAST_SHARE * variance) & (variance > 0)
    values, found = values[real], found[:, real]
    if not len(values):
        return nothing
    axes.onto = found / np.sqrt(values)
    error = float(np.abs(_covariance(fit, axes) - np.eye(len(values))).max())
    shares = F.array(*(F.lit(float(v)) for v in values / variance))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector_col).mapInArrow(
        functools.partial(_projected, axes=axes), "id long, deviation decimal(38,0), whitened array<double>"
    )
    return rows.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
