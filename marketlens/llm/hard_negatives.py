"""Hard negatives: rows of another label that score closely below the true matches of an anchor.

Entries become the integers ``floor(256 * x)`` and a score is an integer inner product,
so results are exact.  The search uses an inverted multi-index: either half of the
vectors has a codebook, and a pair of codes is a cell.  No row of a cell scores higher
than the sum of two bounds, each the score of the half's centre plus the length of the
anchor's half times the radius of the code.  A heap over the two sorted lists of bounds
names the cells from the highest sum down, and the visit ends once every wanted window
of scores is certified: it is full and no later cell reaches its last score, or no later
cell reaches the window at all.

Anchors and rows meet in blocks of bounded size, and only the best of each block are
shuffled, so neither copies of a vector nor a frequent label load one task.

Rows without ``vec_id`` or label, and vectors that are null, hold null or non-finite
entries or entries beyond half a million, or differ from the most frequent length take
no part.  Rows that share a ``vec_id`` all take part, but never match it as an anchor;
an anchor that comes twice is searched once, by the row with the smaller label.  Further
columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlens.llm.tables import stored
from marketlens.llm.vectors import usable
from marketlens.operators.blocks import block_cogroup

SCALE, GREATEST = 256, 1 << 19
POSITIVES, NEGATIVES = 5, 10
#: Negatives score between these hundredths of the positive.
LOWEST, HIGHEST = 30, 90
#: Codes of each half, and the rows that the codebooks are fitted on.
CODES, SAMPLE = 16, 20_000
#: Anchors and rows that meet in one task, and rows scored at a time.
ANCHOR_BLOCK, ROW_BLOCK, STEP = 2_000, 50_000, 4_096


def codebook(points: np.ndarray, codes: int = CODES, rounds: int = 10) -> np.ndarray:
    """Centres of the points by k-means, started from points spread over the sample."""
    centres = points[np.linspace(0, len(points) - 1, min(codes, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = assign(points, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


class MultiIndex:
    """Rows sorted by cell, with the radius of every code."""

    def __init__(self, codebooks: tuple[np.ndarray, np.ndarray], rows: pd.DataFrame):
        entries = np.stack(rows["entries"].to_numpy())
        self.halves = (slice(0, codebooks[0].shape[1]), slice(codebooks[0].shape[1], None))
        self.codebooks, codes, self.radii = codebooks, [], []
        for centres, half in zip(codebooks, self.halves):
            code = assign(entries[:, half].astype(float), centres)
            radii = np.full(len(centres), -np.inf)
            np.maximum.at(radii, code, np.linalg.norm(entries[:, half] - centres[code], axis=1))
            codes.append(code)
            self.radii.append(radii)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.bounds = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))
        exact = np.float64 if entries.shape[1] * float(np.abs(entries).max()) ** 2 < 2**53 else np.int64
        self.entries = entries[order].astype(exact)
        self.ids, self.labels = rows["id"].to_numpy()[order], rows["label"].to_numpy()[order]

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells with rows and what these score at most, from the greatest sum of half bounds down."""
        bounds = []
        for centres, radii, half in zip(self.codebooks, self.radii, self.halves):
            used = np.flatnonzero(radii >= 0)
            length = np.linalg.norm(anchor[half])
            most = centres[used] @ anchor[half] + length * radii[used]
            most += 1 + 1e-9 * length * (np.linalg.norm(centres[used], axis=1) + radii[used])  # for rounding
            order = np.argsort(-most)
            bounds.append((most[order].tolist(), used[order].tolist()))
        (first, first_codes), (second, second_codes) = bounds
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            most, i, j = heapq.heappop(heap)
            cell = first_codes[i] * len(self.codebooks[1]) + second_codes[j]
            if self.bounds[cell] < self.bounds[cell + 1]:
                yield -most, slice(self.bounds[cell], self.bounds[cell + 1])
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))

    def search(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[float, float]], k: int):
        """For each window ``(lowest, highest)`` the ids and scores of its first ``k`` wanted rows."""
        best = [(np.empty(0, dtype=np.int64), np.empty(0)) for _ in windows]
        cells = self.cells(anchor)
        following = next(cells, None)
        while following is not None:
            parts, size = [], 0
            while following is not None and size < STEP:
                parts.append(following[1])
                size += following[1].stop - following[1].start
                following = next(cells, None)
            scores = np.concatenate([self.entries[part] for part in parts]) @ anchor.astype(self.entries.dtype)
            rows = np.concatenate([np.where(wanted[part], self.ids[part], -1) for part in parts])
            allowed = np.concatenate([wanted[part] for part in parts])
            certified = True
            for w, (lowest, highest) in enumerate(windows):
                ids, found = best[w]
                least = max(lowest, found[-1]) if len(found) == k else lowest
                inside = allowed & (scores >= least) & (scores <= highest)
                ids, found = np.r_[ids, rows[inside]], np.r_[found, scores[inside]]
                order = np.lexsort((ids, -found))[:k]
                best[w] = ids[order], found[order]
                least = max(lowest, best[w][1][-1]) if len(order) == k else lowest
                certified &= following is None or following[0] < least
            if certified:
                break
        return best


def positives_in_block(codebooks: tuple[np.ndarray, np.ndarray], anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    index, out = MultiIndex(codebooks, rows), []
    for key, label, entries in zip(anchors["id"], anchors["label"], anchors["entries"]):
        wanted = (index.labels == label) & (index.ids != key)
        (ids, scores), = index.search(entries, wanted, [(-np.inf, np.inf)], POSITIVES)
        out.append(pd.DataFrame({"anchor_id": key, "positive_id": ids, "positive_score": scores.astype(np.int64)}))
    return pd.concat(out)


def negatives_in_block(codebooks: tuple[np.ndarray, np.ndarray], anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    index, out = MultiIndex(codebooks, rows), []
    for key, label, entries, positives in zip(anchors["id"], anchors["label"], anchors["entries"], anchors["positives"]):
        scores = [int(p["positive_score"]) for p in positives]
        windows = [(-(-LOWEST * s // 100), HIGHEST * s // 100) for s in scores]
        for positive, score, (ids, found) in zip(positives, scores, index.search(entries, index.labels != label, windows, NEGATIVES)):
            out.append(pd.DataFrame({"anchor_id": key, "positive_id": positive["positive_id"], "positive_score": score,
                                     "place": positive["place"], "negative_id": ids, "negative_score": found.astype(np.int64)}))
    return pd.concat(out)


def first_rows(found: DataFrame, keys: list[str], score: str, other: str, k: int, rank: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Per anchor and positive the highest different-label rows that score 30 to 90 hundredths of the positive.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on
    ``vec_id``.  Positives are the highest-scoring other rows of the anchor's label.
    Equal scores go by the smaller ``vec_id``.
    """
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows, size = usable(vectors.where("vec_id is not null and label is not null")
                        .select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
                        .where(F.forall("vector", lambda x: F.abs(x) <= GREATEST)), "vector")
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.select("vec_id", F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                       F.transform("vector", lambda x: F.floor(x * SCALE)).alias("entries"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("entries").toPandas()
    points = np.stack(sample["entries"].to_numpy()).astype(float)
    codebooks = codebook(points[:, :size // 2]), codebook(points[:, size // 2:])

    anchors = (rows.where(is_anchor).withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy("label", "entries")))
               .where("copy = 1").select("id", "label", "entries"))
    rows = rows.select("id", "label", "entries")
    found = block_cogroup(anchors, rows, "id", "id", ANCHOR_BLOCK, ROW_BLOCK, partial(positives_in_block, codebooks),
                          "anchor_id long, positive_id long, positive_score long")
    positives = first_rows(found, ["anchor_id"], "positive_score", "positive_id", POSITIVES, "place")
    matched = stored(anchors.join(positives.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score", "place")).alias("positives")), "id"), "anchors")
    found = block_cogroup(matched, rows, "id", "id", ANCHOR_BLOCK, ROW_BLOCK, partial(negatives_in_block, codebooks),
                          "anchor_id long, positive_id long, positive_score long, place int, negative_id long, negative_score long")
    return (first_rows(found, ["anchor_id", "place"], "negative_score", "negative_id", NEGATIVES, "rank")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
