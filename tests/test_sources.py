"""Sources and sinks: file export round trips, schema evolution, commented views,
JDBC through an in-process Derby database and a folder of documents."""

import datetime as dt

import pytest

from marketlens.sources import documents as D
from marketlens.sources import files as S


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame([(1, "a", dt.date(2024, 1, 5), 2.5), (2, None, dt.date(2024, 2, 1), None),
                                  (3, "c,\"q\"", dt.date(2024, 2, 9), 1.0)],
                                 "id int, name string, day date, amount double")


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_export_round_trip(spark, rows, tmp_path, fmt):
    path = str(tmp_path / fmt)
    S.export_files(rows, path, fmt, max_records_per_file=1)
    reader = spark.read.schema(rows.schema)
    back = (reader.option("header", True).csv(path) if fmt == "csv" else reader.format(fmt).load(path))
    assert sorted(back.collect()) == sorted(rows.collect())
    parts = [str(p) for p in (tmp_path / fmt).iterdir() if p.name.startswith("part-")]
    per_file = [(reader.option("header", True).csv(p) if fmt == "csv" else reader.format(fmt).load(p)).count()
                for p in parts]
    assert sum(per_file) == 3 and max(per_file) == 1


def test_evolve_and_view(spark, rows, tmp_path):
    from pyspark.sql import functions as F

    path = str(tmp_path / "t")
    S.write_table(rows, path)
    new = rows.limit(1).withColumn("band", F.lit("high")).drop("amount")
    out = S.evolve_table(spark, path, new, drop=["name"])
    got = sorted(((r.id, r.band, r.amount) for r in out.collect()), key=repr)
    assert got == sorted([(1, None, 2.5), (1, "high", None), (2, None, None), (3, None, 1.0)], key=repr)
    assert "name" not in out.columns
    S.publish_view(rows, "commented_rows", {"amount": "order value in rand"})
    desc = {r.col_name: r.comment for r in spark.sql("DESCRIBE commented_rows").collect()}
    assert desc["amount"] == "order value in rand" and desc["id"] is None


def test_jdbc_round_trip(spark, rows):
    url = "jdbc:derby:memory:marketlens_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    S.write_database(rows.drop("day"), url, "ROWS_T", mode="overwrite", batch_size=2, properties=props)
    back = S.read_database(spark, url, "ROWS_T", "ID", (1, 3), partitions=2, properties=props)
    assert back.rdd.getNumPartitions() == 2
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows.drop("day").collect())


def test_read_documents(spark, tmp_path):
    folder = tmp_path / "docs"
    (folder / "sub").mkdir(parents=True)
    # made-up pages for the test
    (folder / "a.txt").write_text("plain words\nline two", encoding="utf-8")
    (folder / "sub" / "b.html").write_text("<html><style>x{}</style><p>Caf&eacute; <b>menu</b></p></html>",
                                           encoding="utf-8")
    (folder / "c.bin").write_bytes(b"\x00\x01")
    got = {r.path.rsplit("/", 1)[-1]: (r.text, r.error) for r in D.read_documents(spark, str(folder)).collect()}
    assert got["a.txt"] == ("plain words\nline two", None)
    assert got["b.html"] == ("Café menu", None)
    assert got["c.bin"][0] is None and "no extractor" in got["c.bin"][1]
    custom = D.read_documents(spark, str(folder), "*.bin", {"bin": lambda data, path: data.hex()}).collect()
    assert [(r.text, r.error) for r in custom] == [("0001", None)]
