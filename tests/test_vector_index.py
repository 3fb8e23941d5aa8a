"""The stored vector index against the exact search."""

import math

import numpy as np
import pandas as pd

from marketlens.operators import vector_index
from marketlens.operators.vector_index import build_index, search_index
from marketlens.plans.vectors import similar_vectors
from marketlens.sources.tables import Tables


def hits(got, vectors):
    """Share of rows that score no worse than the true fifth neighbour; ids, ranks and cosines are checked on the way."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], dtype=float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, -np.inf)
    place = {key: n for n, key in enumerate(ids)}
    fifth = np.sort(cosines, axis=1)[:, -5]
    by_query, got = {}, list(got)
    for query, rank, neighbour, cosine in got:
        assert abs(cosine - cosines[place[query], place[neighbour]]) < 1e-9
        by_query.setdefault(query, []).append((rank, neighbour, cosine))
    assert sorted(by_query) == ids.tolist()
    for found in by_query.values():
        found.sort()
        assert [r for r, _, _ in found] == [1, 2, 3, 4, 5] and len({n for _, n, _ in found}) == 5
        assert [c for _, _, c in found] == sorted((c for _, _, c in found), reverse=True)
    return np.mean([cosine >= fifth[place[query]] - 1e-5 for query, _, _, cosine in got])


def test_recall_on_the_embeddings(spark, sf_small):
    vectors = {r.vec_id: r.embedding for r in Tables(spark, sf_small).embeddings.collect()}
    assert hits(map(tuple, similar_vectors(spark, sf_small).collect()), vectors) >= 0.9


def test_clustered_vectors_need_few_lists(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_index, "LIST_ROWS", 40)
    monkeypatch.setattr(vector_index, "QUERY_ROWS", 25)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 8))
    vectors = {i: (centres[i % 20] + 0.1 * rng.normal(size=8)).tolist() for i in range(1500)}
    vectors |= {2000 + i: vectors[0] for i in range(100)}  # a large group of copies
    frame = spark.createDataFrame(list(vectors.items()), "_id long, _vec array<double>")
    build_index(frame, f"{tmp_path}/index")
    lists = spark.read.parquet(f"{tmp_path}/index/centres")
    assert lists.first().searched <= lists.count() / 4
    assert hits(map(tuple, search_index(spark, f"{tmp_path}/index", frame).collect()), vectors) >= 0.9


def test_unusable_and_short_vectors(spark, tmp_path):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 1e300]), (4, [1.0]), (5, None), (6, []), (7, [0.0, 0.0]), (8, [1.0, None]),
            (9, [1.0, math.nan]), (10, [math.inf, 1.0]), (11, [1.0, 2.0, 3.0]), (12, [3.0, 2.0, 1.0])]
    frame = spark.createDataFrame(rows, "_id long, _vec array<double>")
    build_index(frame, f"{tmp_path}/index")
    got = sorted((r.query_id, r["rank"], r.neighbour_id) for r in search_index(spark, f"{tmp_path}/index", frame).collect())
    assert got == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 2), (3, 2, 1), (11, 1, 12), (12, 1, 11)]


def test_empty_table(spark, tmp_path):
    frame = spark.createDataFrame([], "_id long, _vec array<double>")
    build_index(frame, f"{tmp_path}/index")
    assert search_index(spark, f"{tmp_path}/index", frame).collect() == []


def test_queries_are_copied_to_few_cells_where_most_lists_are_searched():
    table = pd.DataFrame({"size": 2, "list": range(1000), "rows": 1000, "searched": 800,
                          "centre": [[math.cos(i), math.sin(i)] for i in range(1000)]})
    queries = np.array([[1.0, 0.0], [0.0, 1.0]])
    assert [len(cells) for cells in vector_index.Lists(table).to_search(2, queries, 5)] == [20, 20]
    assert [len(cells) for cells in vector_index.Lists(table.assign(searched=3)).to_search(2, queries, 5)] == [3, 3]
