"""Singular values and vectors of a large sparse matrix held as a table of entries.

Block Krylov iteration: a few random vectors are multiplied by the matrix and its
transpose again and again, each time as a join and a sum.  The products of all rounds
span a space that holds the leading singular vectors closely, even where singular values
lie close together.  Only tables of numbers as large as that space squared reach Spark's
driver; the vectors stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import ship_package
from marketlens.sources.files import kept

WIDTH, ROUNDS = 16, 6
# Directions whose length falls below this share of the longest one are left out as rounding errors.
SMALLEST = 1e-7


def multiply(entries: DataFrame, vectors: DataFrame, by: str, onto: str, width: int) -> DataFrame:
    """Sum over ``by`` of value times vector, for each ``onto``: ``(id, vector)``."""
    joined = entries.join(vectors.select(F.col("id").alias(by), "vector"), by)
    return joined.groupBy(F.col(onto).alias("id")).agg(
        F.array(*(F.sum(F.col("value") * F.col("vector")[i]) for i in range(width))).alias("vector"))


def inner_products(rows: DataFrame, left: str, right: str) -> np.ndarray:
    """Sum over all rows of the outer product of two vector columns."""

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for frame in frames:
            if len(frame):
                total = total + np.stack(frame[left].to_numpy()).T @ np.stack(frame[right].to_numpy())
        if isinstance(total, np.ndarray):
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pd.DataFrame({"i": i, "j": j, "product": total.reshape(-1)})

    table = rows.select(left, *([right] if right != left else [])).mapInPandas(products, "i int, j int, product double")
    sums = table.groupBy("i", "j").agg(F.sum("product").alias("product")).toPandas()
    out = np.zeros((sums["i"].max() + 1, sums["j"].max() + 1)) if len(sums) else np.zeros((0, 0))
    out[sums["i"], sums["j"]] = sums["product"]
    return out


def transformed(rows: DataFrame, column: str, matrix: np.ndarray) -> DataFrame:
    """``(id, vector)`` with the column's vectors times the matrix."""

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"id": frame["id"], "vector": list(np.stack(frame[column].to_numpy()) @ matrix)})

    return rows.select("id", column).mapInPandas(apply, "id long, vector array<double>")


def orthogonal(gram: np.ndarray) -> np.ndarray:
    """Matrix that turns vectors with these inner products into orthonormal ones."""
    squares, directions = np.linalg.eigh(gram)
    keep = squares > squares.max(initial=0) * SMALLEST**2
    return directions[:, keep] / np.sqrt(squares[keep])


def truncated_svd(entries: DataFrame, rank: int, width: int = WIDTH, rounds: int = ROUNDS) -> tuple[DataFrame, list[float]]:
    """Leading left singular vectors as ``(id, vector)``, one row per matrix row, and the singular values.

    ``entries`` has ``row``, ``column`` and ``value``; several values of a place add up.
    A matrix of lower rank has fewer singular values, and zeros in place of the other entries.
    """
    ship_package(entries.sparkSession)
    entries = kept(entries.select("row", "column", F.col("value").cast("double").alias("value")), "matrix")
    # uniform numbers from -1 to 1 that every run draws alike
    vectors = kept(entries.select(F.col("row").alias("id")).distinct().select("id", F.array(
        *(F.xxhash64("id", F.lit(i)) / 2.0**63 for i in range(width))).alias("vector")), "krylov")
    space = vectors.select("id", F.array().cast("array<double>").alias("basis"), F.array().cast("array<double>").alias("image"))
    for _ in range(rounds):
        size = len(vectors.first()["vector"]) if not vectors.isEmpty() else 0
        if not size:
            break
        image = kept(multiply(entries, multiply(entries, vectors, "row", "column", size), "column", "row", size), "krylov_image")
        space = space.join(vectors, "id").join(image.withColumnRenamed("vector", "next"), "id").select(
            "id", F.concat("basis", "vector").alias("basis"), F.concat("image", "next").alias("image"))
        vectors = kept(transformed(image, "vector", orthogonal(inner_products(image, "vector", "vector"))), "krylov")
    space = kept(space, "krylov_space")
    gram = inner_products(space, "basis", "basis")
    if not gram.size:
        return space.select("id", F.array_repeat(F.lit(0.0), rank).alias("vector")), []
    basis = orthogonal(gram)
    squares, turn = np.linalg.eigh(basis.T @ (lambda m: (m + m.T) / 2)(inner_products(space, "basis", "image")) @ basis)
    leading = [i for i in np.argsort(-squares)[:rank] if squares[i] > squares.max() * SMALLEST]
    matrix = np.pad(basis @ turn[:, leading], ((0, 0), (0, rank - len(leading))))
    return transformed(space, "basis", matrix), np.sqrt(squares[leading]).tolist()
