"""Reading documents and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.session import fresh_dir
from marketlens.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The chosen columns of ``documents``; the Parquet scan reads no others."""
    return read_table(spark, tables_dir, "documents").select(*columns)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table once under the shared work folder and read it back.

    This cuts the lineage: lost executors cost no more than the tasks they ran,
    and a table used in several places is computed once.  Spark knows the size of
    the files, so it broadcasts such a table only when it is small.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, "llm", name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def fold(key: str, folds: int = 5):
    """Remainder of the CRC-32 of a key's decimal text (null: empty): a split that never changes."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds
