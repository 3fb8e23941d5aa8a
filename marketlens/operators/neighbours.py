"""Exact nearest neighbours without materialising all pairs.

Queries and corpus are cut into hashed blocks of bounded size and every
(query block, corpus block) cell meets once in a ``cogroup`` (see
``operators.blocks``).  Inside a cell, numpy scores sub-blocks of queries
against sub-blocks of the corpus and keeps a running best ``k`` per query, so
memory per task is bounded whatever the table sizes.  A final top-k per query
over the per-cell lists gives the exact answer; the shuffle carries at most
``k`` rows per query and corpus block, never the full cross product, and no
vectors pass through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.blocks import block_cogroup
from marketlens.operators.relational import top_k_per_group

# Rows per block on each side of the search, and per scoring step inside a cell.  Blocks of like size
# hold the fewest rows in a cell for the same number of copies.
QUERY_BLOCK_ROWS = 10_000
CORPUS_BLOCK_ROWS = 10_000
QUERY_STEP = 256
CORPUS_STEP = 4_096


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _scores(q_mat: np.ndarray, c_mat: np.ndarray, metric: str) -> np.ndarray:
    """Higher is nearer: cosine, or the negated Euclidean distance; NaN where undefined."""
    if metric == "cosine":
        qn = np.linalg.norm(q_mat, axis=1)
        cn = np.linalg.norm(c_mat, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            return (q_mat @ c_mat.T) / (np.where(qn == 0, np.nan, qn)[:, None] * np.where(cn == 0, np.nan, cn)[None, :])
    d2 = (q_mat * q_mat).sum(axis=1)[:, None] + (c_mat * c_mat).sum(axis=1)[None, :] - 2.0 * q_mat @ c_mat.T
    return -np.sqrt(np.maximum(d2, 0.0))


def best_k(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the ``k`` best (score desc, id asc) of ``scores`` with column ids ``ids`` (2-D)."""
    if len(scores) and scores.shape[1] > k:
        # Only scores that reach the k-th best are sorted, with all that tie with it.
        least = np.partition(scores, -k, axis=1)[:, -k, None]
        most = (scores >= least).sum(axis=1).max()
        near = np.argpartition(scores, -most, axis=1)[:, -most:]
        scores, ids = np.take_along_axis(scores, near, axis=1), np.take_along_axis(ids, near, axis=1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def cell_top_k(k: int, metric: str, exclude_self: bool, q_step: int = QUERY_STEP, c_step: int = CORPUS_STEP):
    """Function of (queries, corpus) frames that gives the best ``k`` corpus rows of each query."""

    def run(queries: pd.DataFrame, corpus: pd.DataFrame) -> pd.DataFrame:
        q_ids_all = queries["_id"].to_numpy(dtype=np.int64)
        q_all = _stack(queries["_vec"])
        c_ids_all = corpus["_id"].to_numpy(dtype=np.int64)
        c_all = _stack(corpus["_vec"])
        out = []
        for qs in range(0, len(q_ids_all), q_step):
            q_ids, q_mat = q_ids_all[qs:qs + q_step], q_all[qs:qs + q_step]
            best_s = np.full((len(q_ids), 0), -np.inf)
            best_i = np.zeros((len(q_ids), 0), dtype=np.int64)
            for cs in range(0, len(c_ids_all), c_step):
                c_ids = c_ids_all[cs:cs + c_step]
                s = _scores(q_mat, c_all[cs:cs + c_step], metric)
                if exclude_self:
                    s = np.where(q_ids[:, None] == c_ids[None, :], np.nan, s)
                s = np.where(np.isnan(s), -np.inf, s)
                ids = np.broadcast_to(c_ids, s.shape)
                best_s, best_i = best_k(np.concatenate([best_s, s], axis=1),
                                         np.concatenate([best_i, ids], axis=1), k)
            keep = np.isfinite(best_s).reshape(-1)
            out.append(pd.DataFrame({"query_id": np.repeat(q_ids, best_s.shape[1])[keep],
                                     "neighbour_id": best_i.reshape(-1)[keep], "score": best_s.reshape(-1)[keep]}))
        return pd.concat(out, ignore_index=True)

    return run


def nearest(corpus: DataFrame, queries: DataFrame, k: int, metric: str = "cosine",
            exclude_self: bool = False, block_rows: tuple[int, int] = (QUERY_BLOCK_ROWS, CORPUS_BLOCK_ROWS),
            steps: tuple[int, int] = (QUERY_STEP, CORPUS_STEP)) -> DataFrame:
    """Top ``k`` corpus rows per query.

    ``corpus`` and ``queries`` have ``_id`` (bigint) and ``_vec`` (array of numbers).
    Returns query_id, rank (1-based), neighbour_id and ``score`` (cosine, or the
    negated Euclidean distance).  Zero vectors never match under cosine; ties go
    to the smaller neighbour id.  ``block_rows`` bounds the rows of each side per
    task and ``steps`` the rows scored at once inside a task.
    """
    qs = queries.select("_id", F.col("_vec").cast("array<double>").alias("_vec")).where(F.col("_vec").isNotNull())
    corpus = corpus.select("_id", F.col("_vec").cast("array<double>").alias("_vec")).where(F.col("_vec").isNotNull())
    partial = block_cogroup(qs, corpus, "_id", "_id", block_rows[0], block_rows[1],
                            cell_top_k(k, metric, exclude_self, *steps), "query_id long, neighbour_id long, score double")
    top = top_k_per_group(partial, ["query_id"], [F.col("score").desc(), F.col("neighbour_id").asc()], k)
    return top.select("query_id", F.col("rank").cast("int"), "neighbour_id", "score")
