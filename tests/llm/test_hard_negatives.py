"""Hard negatives against a plain search of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives as module
from marketlens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, entries int, place int"


def plain(rows, every):
    x = {k: ([math.floor(256 * c) for c in v], label) for k, v, label in rows}
    score = lambda a, b: sum(p * q for p, q in zip(x[a][0], x[b][0]))
    out = []
    for a in [k for k in x if k % every == 0]:
        order = sorted((-score(a, b), b) for b in x if b != a)
        for minus, positive in [o for o in order if x[o[1]][1] == x[a][1]][:5]:
            inside = [o for o in order if x[o[1]][1] != x[a][1] and 30 * -minus <= 100 * -o[0] <= 90 * -minus]
            out += [(a, positive, rank, b, -minus, -s) for rank, (s, b) in enumerate(inside[:10], 1)]
    return sorted(out)


def rows(seed, number, size, clusters=4):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(clusters)]
    out = []
    for i in range(number):
        centre = rng.choice(centres)
        out.append((i, [c + rng.gauss(0, 0.3) for c in centre], rng.randrange(3)))
    return out + [(number + i, out[1][1], i % 3) for i in range(30)]  # ties


def frame(spark, data):
    return spark.createDataFrame([(k, v, label, "x", 1, 2) for k, v, label in data], SCHEMA).repartition(3)


@pytest.mark.parametrize("size,scale", [(6, 1.0), (5, 1000.0), (1, 1.0)])
def test_matches_plain_search(spark, monkeypatch, size, scale):
    monkeypatch.setattr(module, "STEP", 20)
    monkeypatch.setattr(module, "ROW_BLOCK", 150)
    data = [(k, [float(f"{scale * c:.3g}") for c in v], label) for k, v, label in rows(size, 400, size)]
    table = frame(spark, data)
    data = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    expected = plain(data, 20)
    odd = [(0, None, 1), (1000, None, 1), (None, data[0][1], 1), (1020, data[0][1], None), (1040, [math.nan] * size, 1), (1060, [], 1)]
    got = hard_negatives(table.union(frame(spark, odd)), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == expected and expected


def test_few_cells_are_visited(monkeypatch):
    import numpy as np
    import pandas as pd

    monkeypatch.setattr(module, "STEP", 1)
    data = pd.DataFrame({"id": range(430), "label": 0, "entries": [np.array([math.floor(256 * c) for c in v]) for _, v, _ in rows(2, 400, 6, 12)]})
    points = np.stack(data["entries"]).astype(float)
    index = module.MultiIndex((module.codebook(points[:, :3]), module.codebook(points[:, 3:])), data)
    visited = []
    cells = index.cells
    index.cells = lambda anchor: (visited.append(1) or cell for cell in cells(anchor))
    all_cells = len(list(cells(points[0])))
    index.search(points[0], index.labels == 0, [(-np.inf, np.inf)], 5)
    assert len(visited) < all_cells / 2


def test_empty_and_single(spark):
    assert hard_negatives(frame(spark, []), F.lit(True)).collect() == []
    assert hard_negatives(frame(spark, [(0, [1.0, 2.0], 1)]), F.lit(True)).collect() == []
