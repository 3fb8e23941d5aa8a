"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound into one
vector: the first is rotated by two places, the second by one, and the three are multiplied.
A text is the sum of the vectors of its three-letter runs, a language the sum over its training
texts, each with the same weight.  What all languages have in common is taken off, and a text
gets the language whose vector has the largest cosine with its own.

Letters count in lower case; other characters only mark where words begin and end.  A text
without letters, a null text, and every text when nothing was learnt, is ``und`` with score 0.
Of equally close languages the first by name wins.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

DIMENSIONS = 1024
LETTERS = 4096  # letter numbers; 0 is the space between words
OWN_NUMBER = ("LATIN ", "GREEK ", "CYRILLIC ")  # letters of other scripts share the numbers that are left
SLICE_CHARACTERS, SLICE_TEXTS = 2_000_000, 512
UNKNOWN = "und"


@functools.cache
def letter_numbers() -> np.ndarray:
    """Number of every Unicode character: 0 unless it is a letter."""
    letters = [c for c in range(0x110000) if chr(c).isalpha()]
    own = [c for c in letters if unicodedata.name(chr(c), "").startswith(OWN_NUMBER)]
    numbers = np.zeros(0x110000, dtype=np.uint16)
    numbers[letters] = 1 + len(own) + np.array(letters) % (LETTERS - 1 - len(own))
    numbers[own] = np.arange(1, len(own) + 1)
    return numbers


@functools.cache
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of all letters as the first, second and third of a run."""
    v = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.float32), (LETTERS, DIMENSIONS))
    return np.roll(v, 2, axis=1), np.roll(v, 1, axis=1), v


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """Bound vectors of three-letter runs, each given as one number."""
    first, second, v = letter_vectors()
    return first[runs // LETTERS**2] * second[runs // LETTERS % LETTERS] * v[runs % LETTERS]


def count_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of some texts, and how often each text has each."""
    characters = np.frombuffer("".join(f" {t.lower()} " for t in texts).encode("utf-32-le", "replace"), dtype="<u4")
    letters = letter_numbers()[characters].astype(np.int64)
    sizes = np.array([len(t.lower()) + 2 for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    runs = letters[:-2] * LETTERS**2 + letters[1:-1] * LETTERS + letters[2:]
    inside = letters[1:-1] > 0
    runs, owner = runs[inside], owner[1:-1][inside]
    place, distinct = pd.factorize(runs, sort=True)  # hashes the runs and sorts only the distinct ones
    counts = np.bincount(owner * len(distinct) + place, minlength=len(texts) * len(distinct))
    return distinct, counts.reshape(len(texts), len(distinct)).astype(np.float32)


def slices(texts: list[str | None]) -> Iterator[slice]:
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= SLICE_CHARACTERS or end - start == SLICE_TEXTS or end == len(texts):
            yield slice(start, end)
            start, size = end, 0


def sum_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vector sums per language over one partition."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, languages = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), dtype=object)
        for part in slices(texts):
            runs, counts = count_runs([t or "" for t in texts[part]])
            counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
            names, which = np.unique(languages[part].astype(str), return_inverse=True)
            shares = np.stack([counts[which == i].sum(axis=0) for i in range(len(names))])
            for name, vector in zip(names.tolist(), shares @ run_vectors(runs)):
                sums[name] = sums.get(name, 0) + vector.astype(float)
    yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()),
                                      "vector": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))})


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit vector of every language among rows ``(text, lang)``: as many rows come back as there are languages."""
    sums = (labelled.where("lang is not null").select("text", "lang")
            .mapInArrow(sum_languages, "lang string, vector array<double>")
            .select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).value.alias("vector")).collect())
    vectors = {row.lang: np.array(row.vector) for row in sorted(sums, key=lambda row: row.lang)}
    vectors = {lang: v / np.linalg.norm(v) for lang, v in vectors.items() if v.any()}
    common = sum(vectors.values()) / len(vectors) if len(vectors) > 1 else 0
    return {lang: (v - common) / np.linalg.norm(v - common) for lang, v in vectors.items()}


def identify(docs: DataFrame, languages: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` (0 to 1) for their ``text``; columns of these names are replaced."""
    names, matrix = list(languages), np.array(list(languages.values()), dtype=np.float32).reshape(-1, DIMENSIONS)
    rest = docs.drop("lang_pred", "score")
    kept = [name for name in rest.columns if name != "text"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found, scores = batch.column("text").to_pylist(), [], []
            for part in slices(texts):
                runs, counts = count_runs([t or "" for t in texts[part]])
                vectors = counts @ run_vectors(runs)
                cosine = vectors @ matrix.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                for has_letters, row in zip(counts.any(axis=1).tolist(), cosine):
                    known = has_letters and len(names) > 0
                    found.append(names[int(row.argmax())] if known else UNKNOWN)
                    scores.append(min(1.0, max(0.0, float(row.max()))) if known else 0.0)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(found, pa.string()),
                                              pa.array(scores, pa.float64())], [*kept, "lang_pred", "score"])

    schema = rest.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rest.mapInArrow(predict, schema)
