"""A stored index for nearest vectors by cosine.

Vectors are dealt into lists around centres.  A search looks only into the lists whose
centres are nearest to the query, so each query meets a part of the table.  How many
lists that takes depends on the data; it is measured when the index is built, on a
bounded sample of queries against the exact search, and stored with the centres.

Two tables make up an index: ``rows`` (length, list, id and unit vector, laid out by list) and
``centres`` (one row per list).  Only the centres, at most ``MOST_LISTS`` for each vector
length, pass through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.neighbours import cell_top_k, nearest
from marketlens.operators.relational import top_k_per_group
from marketlens.session import ship_package

MOST_LISTS = 2_048
# Vectors that the centres are fitted on, and queries that measure how many lists to search.
CENTRE_SAMPLE, QUERY_SAMPLE = 50_000, 400
# Share of the true neighbours that the searched lists must hold.
WANTED_SHARE = 0.97
# Queries and rows that meet in one task.
QUERY_ROWS, LIST_ROWS = 50_000, 50_000
# Lists share a cell, to which each query is copied once, where a search looks into at least this share of them.
SHARED_FROM = 0.25


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``_id``, ``_vec`` scaled to length one, and ``size``; unusable vectors are left out.

    Those are null, empty or zero vectors and vectors with null, NaN or infinite elements.
    """
    entries = vectors.select("_id", F.col("_vec").cast("array<double>").alias("v")).where(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("v") > 0))
    # dividing by the greatest element first keeps the squares of very large or small elements in range
    scaled = entries.withColumn("m", F.array_max(F.transform("v", F.abs))).where("m > 0").select(
        "_id", F.transform("v", lambda x: x / F.col("m")).alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return scaled.withColumn("n", length).select("_id", F.transform("v", lambda x: x / F.col("n")).alias("_vec"),
                                                 F.size("v").alias("size"))


def fit_centres(vectors: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of unit vectors by k-means on the cosine; empty lists keep their centre."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(lists, len(vectors))).astype(int)].copy()
    for _ in range(rounds):
        nearest_centre = np.concatenate([np.argmax(part @ centres.T, axis=1) for part in np.array_split(vectors, len(vectors) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest_centre, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


class Lists:
    """Centres, row counts and number of lists to search, for each vector length."""

    def __init__(self, table: pd.DataFrame):
        self.by_size = {size: (np.stack(part["centre"].to_numpy()), part["list"].to_numpy(), part["rows"].to_numpy(), int(part["searched"].iloc[0]))
                        for size, part in table.sort_values(["size", "list"]).groupby("size")}

    def ranked(self, size: int, vectors: np.ndarray) -> np.ndarray:
        """For each vector the positions of the lists, nearest centre first."""
        return np.argsort(-(vectors @ self.by_size[size][0].T), axis=1, kind="stable")

    def cells(self, size: int) -> np.ndarray:
        """The cell of each list: its own, or one with other lists up to ``LIST_ROWS`` rows where most are searched anyway."""
        _, names, rows, searched = self.by_size[size]
        if searched < SHARED_FROM * len(names):
            return np.arange(len(names))
        cells, cell, held = [], 0, 0
        for n in rows:
            if held and held + n > LIST_ROWS:
                cell, held = cell + 1, 0
            cells.append(cell)
            held += n
        return np.array(cells)

    def to_search(self, size: int, vectors: np.ndarray, k: int) -> list[np.ndarray]:
        """Cells of the nearest lists, and of further ones until they hold ``k`` rows besides the query."""
        _, _, rows, searched = self.by_size[size]
        order, cells = self.ranked(size, vectors), self.cells(size)
        enough = (np.cumsum(rows[order], axis=1) <= k).sum(axis=1) + 1
        return [np.unique(cells[o[:max(searched, e)]]) for o, e in zip(order, enough)]


def _by_size(frame: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame, np.ndarray]]:
    for size, part in frame.groupby("size"):
        yield size, part, np.stack(part["_vec"].to_numpy())


def _cells_to_search(units: DataFrame, lists: Lists, k: int) -> DataFrame:
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part, vectors in _by_size(frame):
                if size in lists.by_size:
                    yield part.assign(cell=lists.to_search(size, vectors, k))

    found = units.mapInPandas(search, "_id long, _vec array<double>, size int, cell array<int>")
    return found.withColumn("cell", F.explode("cell"))


def build_index(vectors: DataFrame, path: str) -> None:
    """Write the index of ``vectors`` (``_id``, ``_vec``) to the two tables under ``path``."""
    ship_package(vectors.sparkSession)
    spark, units = vectors.sparkSession, unit_vectors(vectors)
    counts = {r["size"]: r["count"] for r in units.groupBy("size").count().collect()}
    sample = units.orderBy(F.xxhash64("_id"), "_id").limit(CENTRE_SAMPLE).toPandas()
    centres = {size: fit_centres(v, min(MOST_LISTS, int(np.ceil(np.sqrt(counts[size]))))) for size, _, v in _by_size(sample)}

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part, matrix in _by_size(frame):
                near = np.argmax(matrix @ centres[size].T, axis=1) if size in centres else np.zeros(len(part), dtype=int)
                yield part.assign(list=near.astype(np.int32))

    dealt = units.mapInPandas(deal, "_id long, _vec array<double>, size int, list int")
    dealt.repartitionByRange("size", "list", "_id").sortWithinPartitions("size", "list").write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    held = rows.groupBy("size", "list").agg(F.count(F.lit(1)).alias("rows")).toPandas()
    held["centre"] = [centres[s][i].tolist() if s in centres else [0.0] * s for s, i in zip(held["size"], held["list"])]
    held["searched"] = 1
    lists = Lists(held)

    # where the true neighbours of a sample of queries lie
    queries = rows.orderBy(F.xxhash64("_id", F.lit(1)), "_id").limit(QUERY_SAMPLE)
    for size in lists.by_size:
        own = rows.where(F.col("size") == size)
        asked = queries.where(F.col("size") == size)
        true = nearest(own.select("_id", "_vec"), asked.select("_id", "_vec"), 5, exclude_self=True)
        found = (true.join(own.select(F.col("_id").alias("neighbour_id"), "list"), "neighbour_id")
                 .join(asked.select(F.col("_id").alias("query_id"), "_vec"), "query_id").select("_vec", "list").toPandas())
        searched = len(lists.by_size[size][1])
        if len(found):
            position = np.searchsorted(lists.by_size[size][1], found["list"])
            places = np.argmax(lists.ranked(size, np.stack(found["_vec"])) == position[:, None], axis=1)
            searched = int(np.quantile(places, WANTED_SHARE, method="higher")) + 1
        held.loc[held["size"] == size, "searched"] = searched
    spark.createDataFrame(held, "size int, list int, rows long, centre array<double>, searched int").coalesce(1).write.parquet(f"{path}/centres")


def search_index(spark: SparkSession, path: str, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``neighbour_id`` and ``score`` (cosine) of the ``k`` nearest rows found for each query.

    A row never neighbours the query of its own id.  Queries have ``_id`` and ``_vec`` and
    only meet vectors of their length.  Cells of many rows or queries are cut into blocks.
    """
    ship_package(spark)
    rows, centres = spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/centres")
    lists = Lists(centres.toPandas())
    asked = _cells_to_search(unit_vectors(queries), lists, k)
    cells = spark.createDataFrame([(int(size), int(name), int(cell)) for size, (_, names, _, _) in lists.by_size.items()
                                   for name, cell in zip(names, lists.cells(size))], "size int, list int, cell int")
    held = centres.join(cells, ["size", "list"]).groupBy("size", "cell").agg(F.ceil(F.sum("rows") / LIST_ROWS).cast("int").alias("row_blocks"))
    # A few cells are cut by queries until every core has work.
    n_cells = sum(len(np.unique(lists.cells(size))) for size in lists.by_size)
    least = -(-spark.sparkContext.defaultParallelism // max(1, n_cells))
    blocks = asked.groupBy("size", "cell").agg(F.greatest(F.ceil(F.count(F.lit(1)) / QUERY_ROWS), F.lit(least)).cast("int").alias("query_blocks")).join(
        held, ["size", "cell"])
    key = ["size", "cell", "query_block", "row_block"]

    def block(count: str):
        return F.pmod(F.xxhash64("_id"), F.col(count)).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    left = asked.join(blocks, ["size", "cell"]).select("*", block("query_blocks").alias("query_block"), every("row_blocks").alias("row_block"))
    right = rows.join(cells, ["size", "list"]).join(blocks, ["size", "cell"]).select("*", block("row_blocks").alias("row_block"), every("query_blocks").alias("query_block"))
    best = cell_top_k(k, "cosine", True)

    def meet(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        return best(q, r) if len(q) and len(r) else pd.DataFrame()

    found = left.select(*key, "_id", "_vec").groupBy(*key).cogroup(right.select(*key, "_id", "_vec").groupBy(*key)).applyInPandas(
        meet, "query_id long, neighbour_id long, score double")
    return top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("neighbour_id")], k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "neighbour_id", "score")
