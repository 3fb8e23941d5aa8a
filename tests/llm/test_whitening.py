"""Whitening against plain integer sums and numpy."""

import math

import numpy as np
import pytest

from marketlens.llm.whitening import products, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, vector string, low int"


def frame(spark, vectors):
    return spark.createDataFrame([(k, v, 1, "x", 2) for k, v in vectors], SCHEMA).repartition(3)


@pytest.mark.parametrize("bits", [1, 7, 30, 62])
def test_products_are_exact(bits):
    values = np.random.default_rng(bits).integers(0, 2**bits, (150, 4))
    expected = [[sum(int(a) * int(b) for a, b in zip(values[:, i], values[:, j])) for j in range(4)] for i in range(4)]
    assert np.triu(products(values, bits)).tolist() == np.triu(np.array(expected, dtype=object)).tolist()


def test_matches_numpy(spark):
    rng = np.random.default_rng(5)
    entries = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    vectors = [(i, row.tolist()) for i, row in enumerate(entries)]
    vectors += [(7, vectors[7][1]), (None, vectors[8][1])]  # a repeated row and one without a key
    odd = [(900, None), (901, [1.0, None, 2.0, 3.0, 4.0, 5.0]), (902, [math.nan] * 6), (903, [math.inf] * 6), (904, [1.0]), (905, [])]
    got = whiten(frame(spark, vectors + odd), components=4).collect()
    assert len(got) == 402

    x = np.array([[math.floor(64 * c) + 1_000_000 for c in row] for _, row in vectors])
    n, sums = len(x), x.sum(axis=0)
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    centred = x - x.mean(axis=0)
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    expected = {}
    for (key, _), d, row in zip(vectors, deviation, centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])):
        expected.setdefault(key, (d, np.abs(row)))
    for row in got:
        d, white = expected[row.vec_id]
        assert (row.n, row.deviation) == (n, d)
        assert np.abs(row.whitened) == pytest.approx(white, abs=1e-8)
        assert row.explained == pytest.approx(values[::-1][:4] / values.sum())
        assert row.identity_error < 1e-9


def test_directions_without_variance(spark):
    rows = whiten(frame(spark, [(i, [float(i), 2.0 * i, 5.0]) for i in range(9)])).collect()
    assert all(r.whitened[0] is not None and r.whitened[1:] == [None, None] and r.explained == [pytest.approx(1), 0, 0] for r in rows)


def test_single_vector_and_empty_table(spark):
    row, = whiten(frame(spark, [(1, [0.5, 0.25])])).collect()
    assert (row.n, row.deviation, row.whitened, row.identity_error) == (1, 0, [None, None], None)
    assert whiten(frame(spark, [])).collect() == []


def test_large_entries(spark):
    rows = whiten(frame(spark, [(1, [3e30, 0.0]), (2, [-3e30, 1.0]), (3, [0.0, 0.5])])).collect()
    assert len(rows) == 3 and {r.deviation for r in rows if r.vec_id != 3} == {None}
