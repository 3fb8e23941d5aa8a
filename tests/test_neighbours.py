"""Exact blocked neighbour search against brute force, with many small blocks."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from marketlens.operators.neighbours import CORPUS_BLOCK_ROWS, QUERY_BLOCK_ROWS, best_k, cell_top_k, nearest


def _brute(q, c, k, metric, exclude_self):
    out = {}
    for qi, qv in q.items():
        cand = []
        for ci, cv in c.items():
            if exclude_self and ci == qi:
                continue
            qv_, cv_ = np.array(qv), np.array(cv)
            if metric == "cosine":
                nq, nc = np.linalg.norm(qv_), np.linalg.norm(cv_)
                if nq == 0 or nc == 0:
                    continue
                s = float(qv_ @ cv_ / (nq * nc))
            else:
                s = -float(np.linalg.norm(qv_ - cv_))
            cand.append((-s, ci))
        out[qi] = [(ci, -ns) for ns, ci in sorted(cand)[:k]]
    return out


def test_blocks_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vecs = {i: [float(x) for x in rng.integers(-2, 3, size=4)] for i in range(1, 90)}
    vecs[90] = [0.0, 0.0, 0.0, 0.0]          # zero vector: no cosine neighbours
    vecs[91] = list(vecs[5])                 # exact duplicate: a tie broken by id
    rows = [(i, v) for i, v in vecs.items()] + [(92, None)]
    df = spark.createDataFrame(rows, "_id long, _vec array<double>")
    for metric in ("cosine", "euclidean"):
        for exclude_self in (False, True):
            got = {}
            res = nearest(df, df, 4, metric, exclude_self, block_rows=(7, 20), steps=(3, 5))
            for r in res.collect():
                got.setdefault(r.query_id, []).append((r.rank, r.neighbour_id, r.score))
            ref = _brute(vecs, vecs, 4, metric, exclude_self)
            for qi, best in ref.items():
                mine = sorted(got.get(qi, []))
                assert [m[0] for m in mine] == list(range(1, len(best) + 1))
                assert [m[1] for m in mine] == [b[0] for b in best], (metric, exclude_self, qi)
                assert all(abs(m[2] - b[1]) < 1e-9 for m, b in zip(mine, best))
            assert 92 not in got


@pytest.mark.parametrize("metric", ["euclidean", "cosine"])
def test_a_cell_takes_little_memory(metric):
    rng = np.random.default_rng(3)
    frame = lambda n, start: pd.DataFrame({"_id": np.arange(n) + start, "_vec": list(rng.normal(size=(n, 8)))})
    queries, corpus = frame(1_100, 0), frame(9_000, 5_000)
    tracemalloc.start()
    cell_top_k(3, metric, False)(queries, corpus)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120e6


def test_ties_beyond_the_best_go_to_the_smaller_id():
    scores = np.array([[1.0, 2.0, 1.0, 1.0, 1.0], [-np.inf, 3.0, -np.inf, -np.inf, 2.0]])
    best, ids = best_k(scores, np.broadcast_to(np.array([9, 8, 7, 3, 5]), scores.shape), 3)
    assert ids[0].tolist() == [8, 3, 5] and best[0].tolist() == [2.0, 1.0, 1.0]
    assert ids[1].tolist()[:2] == [8, 5] and best[1].tolist() == [3.0, 2.0, -np.inf]


def test_a_cell_of_full_blocks_takes_little_memory():
    vectors = np.random.default_rng(4).normal(size=(QUERY_BLOCK_ROWS + CORPUS_BLOCK_ROWS, 256))
    frame = pd.DataFrame({"_id": np.arange(len(vectors)), "_vec": list(vectors)})
    tracemalloc.start()
    cell_top_k(3, "cosine", False)(frame[:100], frame[QUERY_BLOCK_ROWS:])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6
