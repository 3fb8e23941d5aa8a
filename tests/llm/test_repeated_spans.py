"""Removal of repeated passages against a plain search of all 50-byte strings."""

import random

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import repeated_spans
from marketlens.llm.repeated_spans import WINDOW, remove_repeats

SCHEMA = "doc_id long, text string, name string, doc long, digest int"


def plain(rows):
    """For each row the kept bytes and the removed spans, by looking every string up among smaller ids."""
    out = []
    first = {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - WINDOW + 1):
            s = data[i:i + WINDOW]
            order = 2**63 - 1 if key is None else key
            first[s] = min(first.get(s, order), order)
    for key, text in rows:
        data, order = (text or "").encode(), 2**63 - 1 if key is None else key
        gone = [False] * len(data)
        for i in range(len(data) - WINDOW + 1):
            if first[data[i:i + WINDOW]] < order:
                gone[i:i + WINDOW] = [True] * WINDOW
        spans, i = [], 0
        while i < len(data):
            j = i
            while j < len(data) and gone[j]:
                j += 1
            if j > i:
                spans.append((i, j))
            i = max(j, i + 1)
        out.append((key, bytes(b for b, g in zip(data, gone) if not g), len(data), spans))
    return out


def texts(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé漢") for _ in range(rng.randint(1, 7)))
    words = [word() for _ in range(300)]
    passage = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [passage(n) for n in (9, 12, 15, 40, 200)]
    rows = []
    for _ in range(120):
        parts = [passage(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            s = rng.choice(shared)
            cut = rng.randint(0, len(s) // 2)
            parts += [s[cut:], passage(rng.randint(0, 8))]
        rows.append(" ".join(parts))
    rows += ["a" * 400, "b" + "a" * 130, "ab" * 90, "\x00" * 70, "\x00" * 70 + "x", rows[3], rows[3], rows[5] + " end", "", None, " "]
    rng.shuffle(rows)
    ids = rng.sample(range(1000), len(rows))
    return list(zip(ids, rows))


def check(spark, rows):
    frame = spark.createDataFrame([(k, t, "x", 1, 2) for k, t in rows], SCHEMA).repartition(3)
    got = [(r.doc_id, bytes(r.kept), r.n_bytes, [tuple(s) for s in r.removed]) for r in remove_repeats(frame).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    assert sorted(got, key=order) == sorted(plain(rows), key=order)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_plain_search(spark, seed):
    check(spark, texts(seed))


def test_index_agrees_with_hashes():
    rows = [(key, text) for key, text in texts(3) if text]
    found = []
    data, offsets = repeated_spans.flat(pa.array([text for _, text in rows]))
    for text, starts, strings, _ in repeated_spans.stretches(data, offsets):
        pieces = repeated_spans.flat(repeated_spans.gather(data, starts, strings + WINDOW - 1))
        docs = np.array([key for key, _ in rows])[text]
        found.append(repeated_spans.indexed_repeats(*pieces, docs))
        assert (found[-1] == repeated_spans.hashed_repeats(*pieces, docs)).all()
    assert any(part.any() for part in found)


def test_odd_rows(spark):
    long = "lorem ipsum " * 20_000  # made up for the test
    check(spark, [(1, "x" * 49), (2, "x" * 49), (3, "x" * 50), (4, "x" * 51), (None, "x" * 60), (None, "x" * 60),
                  (5, "y" * 80), (5, "y" * 80), (5, "z" + "y" * 60), (6, None), (None, None), (7, long), (8, long[7:])])


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
