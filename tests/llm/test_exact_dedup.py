import hashlib

from marketlens.llm import exact_dedup
from marketlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def test_longest_text_then_smallest_key_stays(spark):
    rows = [(5, "a b c", 1), (3, "abc", 1), (4, "a b\tc", 1), (9, None, 1), (8, "", 1), (7, " \n", 1), (2, "a\xa0bc", 1),
            (6, "x", 1), (6, "x", 1), (None, "abc", 1), (None, "only", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(20)
    got = exact_duplicates(docs, fan_in=2).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got if r.doc_id}
    assert [by_id[i].keep_id for i in (3, 4, 5, 7, 8, 9, 2, 6)] == [4, 4, 4, 7, 7, 7, 2, 6]
    assert [by_id[i].group_size for i in (3, 7, 2, 6)] == [4, 3, 1, 2]
    assert sum(r.kept for r in got) == len({r.text_sha256 for r in got}) == 5
    assert by_id[3].text_sha256 == hashlib.sha256(b"abc").hexdigest()
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "only"), (2, "a\xa0bc"), (4, "a b\tc"), (6, "x"), (7, " \n")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).collect() == [] and drop_exact_duplicates(docs).collect() == []


def test_a_null_differs_from_every_value(spark):
    rows = [(5, None), (None, "5"), (None, None), (7, "x|y")]
    kept = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text or "") for r in kept) == ["", "5", "x|y"]


def test_only_repeated_texts_are_merged(spark, monkeypatch):
    merge, merged = exact_dedup.merge_runs, []
    monkeypatch.setattr(exact_dedup, "merge_runs", lambda *args: merged.append(merge(*args)) or merged[-1])
    rows = [(i, f"text {i}") for i in range(100)] + [(200 + i, "common") for i in range(50)] + [(None, "text 7"), (None, "alone"), (3, "text 3"), (300, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(20)
    got = {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size) for r in exact_duplicates(docs, fan_in=2).collect()}
    assert sorted(r.group_size for r in merged[0].collect()) == [2, 2, 50]
    digest = lambda text: hashlib.sha256(text.replace(" ", "").encode()).hexdigest()
    assert got[5, digest("text 5")] == (5, 1) and got[3, digest("text 3")] == (3, 2) and got[249, digest("common")] == (200, 50)
    assert got[None, digest("text 7")] == (7, 2) and got[None, digest("alone")] == (None, 1) and got[300, digest("")] == (300, 1)
