"""File sinks and sources: partitioned Parquet tables, delimited and JSON files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.session import fresh_dir


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = (),
                max_records_per_file: int | None = None, dynamic_partitions: bool = False,
                fmt: str = "parquet") -> None:
    """Write a table folder.

    ``mode='overwrite'`` is a full refresh with the new schema; with
    ``dynamic_partitions`` only the partitions present in ``df`` are replaced, so a
    rerun over the same days replaces them instead of doubling them.
    """
    if partition_by:
        # adaptive rebalancing: coalesces small partitions and splits large ones
        # before the write, so each task writes few, evenly sized files
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to a new folder of the shared work folder and read it from there.

    What builds on it neither computes it again nor loses it with an executor.
    """
    path = fresh_dir(df.sparkSession, "tables", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",",
                   null_value: str | None = None, header: bool = True, with_file_name: bool = False) -> DataFrame:
    """CSV/TSV/pipe files with a header; a glob reads several yearly files as one table."""
    reader = spark.read.option("header", header).option("sep", sep).option("encoding", "UTF-8")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    if with_file_name:
        df = df.select("*", "_metadata.file_name")
    return df


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | None = None,
                      multiline: bool = False) -> DataFrame:
    """JSON lines (or one JSON array with ``multiline``); bad records land in ``_corrupt_record``."""
    reader = spark.read.option("multiLine", multiline).option("mode", "PERMISSIVE")
    if schema is not None:
        fields = list(schema.fields)
        if "_corrupt_record" not in schema.fieldNames():
            fields.append(T.StructField("_corrupt_record", T.StringType(), True))
        reader = reader.schema(T.StructType(fields)).option("columnNameOfCorruptRecord", "_corrupt_record")
    return reader.json(path)


def export_files(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                 max_records_per_file: int | None = None, header: bool = True) -> None:
    """Export a table as CSV, JSON or Parquet files, optionally partitioned and capped
    in rows per file; each task writes its own files, nothing is gathered first."""
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.format(fmt).mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", header)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.save(path)


def evolve_table(spark: SparkSession, path: str, new_rows: DataFrame, drop: Sequence[str] = (),
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Append rows whose schema adds columns, then read the folder with schema merging.

    Old files keep their bytes; their rows read NULL in the new columns.  Dropped
    columns leave the returned view only (a rewrite would be needed to remove them
    from the files).
    """
    write_table(new_rows, path, mode="append", partition_by=partition_by)
    return spark.read.option("mergeSchema", "true").parquet(path).drop(*drop)


def publish_view(df: DataFrame, name: str, comments: dict[str, str] | None = None) -> DataFrame:
    """Register ``df`` as a temporary view whose columns carry descriptions.

    The descriptions travel in column metadata (``comment``), so ``DESCRIBE`` and
    the catalog list them.  Returns the commented DataFrame.
    """
    from pyspark.sql import functions as F

    comments = comments or {}
    out = df.select(*[F.col(c).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(c)
                      for c in df.columns])
    out.createOrReplaceTempView(name)
    return out


def read_database(spark: SparkSession, url: str, table: str, partition_col: str | None = None,
                  bounds: tuple[int, int] | None = None, partitions: int = 8,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Read a relational table over JDBC, sliced into ``partitions`` parallel range reads
    of ``partition_col`` between ``bounds`` (rows outside the bounds still land in the
    first and last slice)."""
    props = dict(properties or {})
    if partition_col and bounds:
        return spark.read.jdbc(url, table, column=partition_col, lowerBound=bounds[0], upperBound=bounds[1],
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_database(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000,
                   properties: dict[str, str] | None = None) -> None:
    """Write over JDBC in batches of ``batch_size`` rows per insert, one connection per task."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    df.write.jdbc(url, table, mode=mode, properties=props)
