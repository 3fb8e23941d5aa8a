"""Severity of toxic texts by cumulative-link ordinal regression.

A text has one score: the sum of its features' weights.  The chance that its severity
exceeds grade k is the logistic function of the score minus threshold k, so all grades
share one set of weights and differ only in their ordered thresholds.  The expected
severity is the sum of these chances.

Features are the words of a text and their first four and five letters (inflected forms of
an abusive word share them), hashed into a fixed number of columns.  A feature counts once
per text.  Only features whose texts have clearly other grades than the rest get a weight,
so long texts do not gather weight from ordinary words.

A null text, or one without words, has no features and gets the severity of the thresholds
alone.  Without training rows, or with one grade only, every severity is that grade (or 0).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

COLUMNS = 2**18
PREFIXES = (4, 5)
WORD = re.compile(r"\w+")
# Most labelled texts a model is fitted on, chosen by the hash of their key.
TRAINING_TEXTS = 12_000
# Documents above this expected severity are rejected.
REJECT_ABOVE = 0.3
STEPS, RATE, PENALTY = 300, 0.05, 1e-5
# Standard errors by which the mean grade of a feature's texts must lie off the mean of all.
CLEAR = 5.0
REMEMBERED_WORDS = 300_000


def word_columns(word: str) -> list[int]:
    forms = {word, *(f"{word[:n]}-" for n in PREFIXES if len(word) >= n)}
    return [zlib.crc32(form.encode()) % COLUMNS for form in forms]


def text_columns(texts: list[str | None], chosen: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The distinct columns that each text fills, of all or of the chosen ones (a mask)."""
    known: dict[str, list[int]] = {}
    for text in texts:
        found: set[int] = set()
        for word in set(WORD.findall((text or "").lower())):
            columns = known.get(word)
            if columns is None:
                columns = known[word] = [c for c in word_columns(word) if chosen is None or chosen[c]]
            if columns:
                found.update(columns)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        yield np.fromiter(found, dtype=np.int32, count=len(found))


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def severity(self, texts: list[str | None]) -> np.ndarray:
        scores = np.array([self.weights[columns].sum(dtype=float) for columns in text_columns(texts, self.weights != 0)])
        above = logistic(scores.reshape(-1, 1) - self.thresholds)
        return self.grades[0] + above @ np.diff(self.grades)


def clear_columns(columns: list[np.ndarray], grades: np.ndarray) -> np.ndarray:
    """How many standard errors the mean grade of each column's texts lies above the mean of all."""
    flat, y = np.concatenate(columns), np.asarray(grades, dtype=float)
    texts = np.bincount(flat, minlength=COLUMNS)
    total = np.bincount(flat, np.repeat(y, [len(c) for c in columns]), minlength=COLUMNS)
    return (total - texts * y.mean()) / np.sqrt(np.maximum(texts, 1) * max(y.var(), 1e-12))


def grade_by_extent(columns: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades from yes-or-no labels: 0 for clean texts, 2 for toxic ones with at least as many
    distinct abusive features as the median toxic text, 1 for the other toxic ones."""
    abusive = clear_columns(columns, toxic) > CLEAR
    extent = np.array([abusive[c].sum() for c in columns])
    middle = np.median(extent[toxic > 0]) if (toxic > 0).any() else 0
    return np.where(toxic > 0, 1 + (extent >= middle), 0)


def fit(columns: list[np.ndarray], grades: np.ndarray) -> SeverityModel:
    """Maximum likelihood with a small penalty on the weights, by gradient steps of adaptive length."""
    levels, y = np.unique(np.asarray(grades, dtype=float), return_inverse=True)
    if len(levels) < 2:
        return SeverityModel(np.zeros(COLUMNS, np.float32), np.zeros(0), levels if len(levels) else np.zeros(1))
    chosen = np.flatnonzero(np.abs(clear_columns(columns, y)) > CLEAR)
    width, place = len(chosen), np.full(COLUMNS, -1)
    place[chosen] = np.arange(width)
    flat, owner = place[np.concatenate(columns)], np.repeat(np.arange(len(columns)), [len(c) for c in columns])
    flat, owner = flat[flat >= 0], owner[flat >= 0]
    share_above = np.array([(y > k).mean() for k in range(len(levels) - 1)])
    # Thresholds are a first one and positive steps, held as logarithms, so they stay in order.
    start = np.log((1 - share_above) / share_above)
    free = np.concatenate([np.zeros(width), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, STEPS + 1):
        steps = np.exp(free[width + 1:])
        thresholds = free[width] + np.concatenate([[0], np.cumsum(steps)])
        scores = np.bincount(owner, free[flat], minlength=len(columns))
        # Chances to lie above the lower and the upper threshold of each text's own grade.
        above = np.column_stack([np.ones(len(y)), logistic(scores[:, None] - thresholds), np.zeros(len(y))])
        rows = np.arange(len(y))
        lower, upper = above[rows, y], above[rows, y + 1]
        chance = np.maximum(lower - upper, 1e-12)
        by_lower, by_upper = lower * (1 - lower) / chance, -upper * (1 - upper) / chance
        by_score = -(by_lower + by_upper) / len(y)
        by_threshold = np.zeros(len(thresholds) + 2)
        np.add.at(by_threshold, y, by_lower / len(y))
        np.add.at(by_threshold, y + 1, by_upper / len(y))
        by_threshold = by_threshold[1:-1]
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(flat, by_score[owner], minlength=width) + PENALTY * free[:width],
                                   later[:1], later[1:] * steps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        free -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    thresholds = free[width] + np.concatenate([[0], np.cumsum(np.exp(free[width + 1:]))])
    weights = np.zeros(COLUMNS, np.float32)
    weights[chosen] = free[:width]
    return SeverityModel(weights, thresholds, levels)


def learn_severity(labelled: DataFrame, most: int = TRAINING_TEXTS) -> SeverityModel:
    """Fit on rows ``(doc_id, text, toxic)``: at most ``most`` of them are used and sent to the driver as columns."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = pa.array([c.tolist() for c in text_columns(batch.column("text").to_pylist())], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([columns, batch.column("toxic")], ["columns", "toxic"])

    rows = (labelled.where("toxic is not null").select("text", F.col("toxic").cast("int"))
            .mapInArrow(extract, "columns array<int>, toxic int").limit(most).toArrow())
    columns = [c.values.to_numpy() if c.is_valid else np.zeros(0, np.int32) for c in rows["columns"]]
    if not columns:
        return fit([], np.zeros(0))
    return fit(columns, grade_by_extent(columns, rows["toxic"].to_numpy()))


def severity(text: Column | str, model: SeverityModel) -> Column:
    """Expected severity of a text, from the lowest to the highest grade of the model."""

    @arrow_udf("double")
    def expected(texts: pa.Array) -> pa.Array:
        return pa.array(model.severity(texts.to_pylist()))

    return expected(text)


def sample_labelled(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> DataFrame:
    """Texts and labels of ``most`` labelled documents, picked by the hash of their key."""
    picked = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
