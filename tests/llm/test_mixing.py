import math
from collections import Counter

from marketlens.llm.mixing import mix


def corpus(spark, sizes, extra=()):
    rows = [(i * 100 + j, f"s{i}", "word " * (1 + j % 7), 5) for i, n in enumerate(sizes) for j in range(n)]
    return spark.createDataFrame(rows + list(extra), "doc_id long, source string, text string, epoch int").repartition(6)


def drawn_tokens(rows):
    tokens = Counter()
    for r in rows:
        tokens[r.source] += len((r.text or "").split())
    return tokens


def test_every_document_stays_and_repeats_are_limited(spark):
    docs = corpus(spark, [90, 60, 30, 5])
    rows = mix(docs, most_repeats=3.0).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    per_doc = Counter(r.doc_id for r in rows)
    assert max(per_doc.values()) == 3 and per_doc[0] == 1
    assert all(sorted(r.epoch for r in rows if r.doc_id == d) == list(range(1, n + 1)) for d, n in per_doc.items())
    drawn, weights = drawn_tokens(rows), {r.source: r.weight for r in rows}
    assert math.isclose(sum(weights.values()), 1, rel_tol=1e-9)
    for source, weight in weights.items():
        assert abs(drawn[source] - weight * sum(drawn.values())) <= 12


def test_budget_and_entropy(spark):
    docs = corpus(spark, [90, 60, 30])
    rows = mix(docs, budget=300, most_repeats=10, entropy=1.05).collect()
    weights = {r.source: r.weight for r in rows}
    assert abs(-sum(w * math.log(w) for w in weights.values()) - 1.05) < 1e-4
    drawn = drawn_tokens(rows)
    assert all(0 <= 300 * w - drawn[s] < 8 for s, w in weights.items())


def test_odd_rows(spark):
    odd = [(None, None, "a b", 1), (7001, None, None, 1), (7002, "blank", "", 1), (7002, "blank", "", 1), (0, "s0", "word ", 5)]
    rows = mix(corpus(spark, [20, 10], odd)).collect()
    assert {(r.doc_id, r.source) for r in rows} >= {(None, None), (7001, None), (7002, "blank")}
    assert mix(corpus(spark, [0], odd[2:4])).count() == 2
    assert mix(corpus(spark, [1]).where("doc_id < 0")).count() == 0


def test_columns_named_like_those_of_the_plan(spark):
    rows = [(i, f"s{i % 2}", "a b c", 1, 2, 3, 4, 5) for i in range(9)]
    names = ["passes", "last_place", "place", "document", "a.b"]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, " + ", ".join(f"`{n}` int" for n in names))
    drawn = mix(docs)
    assert drawn.columns == [*docs.columns, "weight", "epoch"]
    assert {tuple(r[:8]) for r in drawn.collect()} == set(rows)
