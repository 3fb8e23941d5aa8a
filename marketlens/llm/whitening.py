"""Whitening of embeddings on exact sums of integer products.

An entry c becomes the integer ``floor(64 * c) + 1000000``.  Less the smallest value of
its dimension it has few bits, so a batch of vectors is a handful of bit planes per
dimension, each packed across the rows into 64-bit words.  The number of common ones of
two planes, weighted by their places, adds up to the sum of products of two dimensions.
These sums are whole numbers of any size: they are centred as integers, and only then
divided and given to the eigenvalue solver.  What reaches Spark's driver is one number
for each pair of dimensions.

Vectors that are null, hold null or non-finite entries or differ from the most frequent
length are left out.  Repeated rows each count and each return, keys may be null, and
further columns are ignored.  Directions without variance have null whitened values; so
do all of them if there is a single vector.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.vectors import matrix, usable
from marketlens.session import ship_package

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
#: Bits held in memory at a time, before packing.
BITS = 1 << 23
#: Sums travel as four parts of 40 bits.
PART, PARTS = 40, 4
LIMIT = 2.0**61


def integers(entries: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(SCALE * entries), -LIMIT, LIMIT).astype(np.int64) + SHIFT


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Planes of non-negative integers (rows x dimensions): dimensions x bits x words."""
    ones = np.stack([(values >> b & 1).T.astype(np.uint8) for b in range(bits)], axis=1)
    packed = np.packbits(ones, axis=2)
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8)))).view(np.uint64)


def products(values: np.ndarray, bits: int) -> np.ndarray:
    """Sum over rows of the product of each pair of dimensions (upper triangle), as Python integers."""
    planes = bit_planes(values, bits)
    places = 2 ** np.arange(bits).astype(object) if 2 * bits > 40 else 2 ** np.arange(bits)
    total = np.zeros((len(planes), len(planes)), dtype=object)
    for i, own in enumerate(planes):
        for b, plane in enumerate(own):
            common = np.bitwise_count(plane & planes[i:]).sum(axis=2, dtype=np.int64)
            total[i, i:] += (common * places).sum(axis=1).astype(object) << b
    return total


def scatter(low: np.ndarray, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of products of a task's vectors.  A last dimension of ones adds the plain sums and the number of rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, total = len(low), 0
        rows = max(64, BITS // ((size + 1) * bits))
        for batch in batches:
            values = integers(matrix(batch["vector"], size)) - low
            values = np.pad(values, ((0, 0), (0, 1)), constant_values=1)
            for i in range(0, len(values), rows):
                total = total + products(values[i:i + rows], bits)
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(size + 1)
            parts = [(total[i, j] >> PART * k & (1 << PART) - 1).astype(np.int64) for k in range(PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (i, j, *parts)],
                                             ["i", "j", *(f"p{k}" for k in range(PARTS))])

    return sums


def exact_products(vectors: DataFrame, low: np.ndarray, bits: int) -> np.ndarray:
    """The sums over all vectors as a symmetric table of Python integers."""
    names = [f"p{k}" for k in range(PARTS)]
    parts = vectors.select("vector").mapInArrow(scatter(low, bits), "i long, j long, " + ", ".join(f"{p} long" for p in names))
    total = np.zeros((len(low) + 1, len(low) + 1), dtype=object)
    for row in parts.groupBy("i", "j").agg(*(F.sum(p).alias(p) for p in names)).collect():
        total[row.i, row.j] = total[row.j, row.i] = sum(row[p] << PART * k for k, p in enumerate(names))
    return total


class Whitener:
    """Mean and directions of the vectors; the first directions carry the most variance."""

    def __init__(self, low: np.ndarray, total: np.ndarray, components: int):
        self.low, self.rows, self.sums = low, int(total[-1, -1]), total[-1, :-1]
        centred = self.rows * total[:-1, :-1] - np.outer(self.sums, self.sums)
        covariance = (centred / self.rows**2).astype(np.float64)
        variances, directions = np.linalg.eigh(covariance)
        variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
        self.varied = variances > max(variances[0], 0.0) * len(low) * np.finfo(float).eps
        trace = float(np.trace(covariance))
        self.explained = [float(v) / trace if ok else 0.0 for v, ok in zip(variances, self.varied)]
        with np.errstate(divide="ignore", invalid="ignore"):
            self.scaled = np.where(self.varied, directions / np.sqrt(variances), np.nan)
        self.mean = (self.sums / self.rows).astype(np.float64)

    def transform(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whitened vectors, their deviations, and which of these fit into a long.

        The deviation is the squared distance from the mean times the squared number of
        rows.  Integer arithmetic wraps, so it is exact whenever the true value fits.
        """
        values = integers(entries) - self.low
        centred = values - self.mean
        wrapped = np.array([int(s) % 2**64 for s in self.sums], dtype=np.uint64).view(np.int64)
        distance = self.rows * values - wrapped
        fits = self.rows**2 * (centred**2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        return centred @ self.scaled, (distance * distance).sum(axis=1), fits


def identity_error(vectors: DataFrame, model: Whitener) -> float | None:
    """Greatest difference between the covariance of the whitened vectors and the identity."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            white = model.transform(matrix(batch["vector"], len(model.low)))[0][:, model.varied]
            total = total + white.T @ white
        if isinstance(total, np.ndarray):
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.reshape(-1))], ["i", "j", "product"])

    covariance = vectors.select("vector").mapInArrow(sums, "i long, j long, product double").groupBy("i", "j").agg(
        (F.sum("product") / model.rows).alias("covariance"))
    return covariance.agg(F.max(F.abs(F.col("covariance") - (F.col("i") == F.col("j")).cast("double")))).first()[0]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id``, ``n`` (vectors fitted), ``deviation``, the arrays ``whitened`` and ``explained`` and the ``identity_error``.

    ``deviation`` is null if it exceeds a long.
    """
    ship_package(vectors.sparkSession)
    rows, size = usable(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")), "vector")
    schema = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    bounds = (rows.select(F.posexplode("vector").alias("dimension", "entry")).groupBy("dimension")
              .agg(F.min("entry").alias("low"), F.max("entry").alias("high")).orderBy("dimension").collect()) if size else []
    if not bounds:
        return vectors.sparkSession.createDataFrame([], schema)
    low, high = (integers(np.array([b[name] for b in bounds])) for name in ("low", "high"))
    bits = max(1, max(int(h) - int(l) for l, h in zip(low, high)).bit_length())
    model = Whitener(low, exact_products(rows, low, bits), components)
    error = identity_error(rows, model)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white, deviation, fits = model.transform(matrix(batch["vector"], size))
            ends = np.arange(len(batch) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(deviation, mask=~fits),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(white.reshape(-1), from_pandas=True))],
                ["vec_id", "deviation", "whitened"])

    white = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").mapInArrow(
        transform, "vec_id long, deviation long, whitened array<double>")
    return white.select("vec_id", F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
                        F.lit(model.explained).cast("array<double>").alias("explained"), F.lit(error).cast("double").alias("identity_error"))
