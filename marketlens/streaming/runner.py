"""Stream sources and sinks shared by the streaming jobs.

Every run keeps its progress in a checkpoint folder under the shared work folder,
so a restarted query resumes where it stopped: file sinks commit through their
metadata log, and update-mode results go to an update log written idempotently
per micro-batch (a replayed batch overwrites its own folder).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import fresh_dir, ship_package, use_utc
from marketlens.sources.schemas import SCHEMAS


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder, a file or a folder of files, as a stream with its declared schema.

    All files that wait are read as one batch.  Their names say nothing about event time, and
    rows of one file must not count as late because another file was read before it.
    """
    use_utc(spark)
    ship_package(spark)
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet*")


# Rows of history that a stream gets at a time.
SLICE_ROWS = 20_000_000


def replay(table: DataFrame, millis: str, run: Callable[[DataFrame], None], heartbeat: DataFrame | None = None) -> None:
    """Feed a stored table to a stream in order of event time, a slice of bounded size after the other.

    ``millis`` is the event time in SQL, as epoch milliseconds.  ``run`` gets the stream and processes what is available, each time from the same
    checkpoint.  As slices follow event time, no row comes late and the watermark clears
    state between them: the stream never holds a whole backlog.  ``heartbeat``, a row from
    the far future, comes last; it moves the watermark past every window of the table.
    """
    spark = table.sparkSession
    folder = fresh_dir(spark, "streams", "replay")
    slices = max(1, -(-table.count() // SLICE_ROWS))
    timed = table.select("*", F.coalesce(F.expr(millis), F.lit(0)).cast("double").alias("_millis"))
    cuts = sorted(set(timed.approxQuantile("_millis", [i / slices for i in range(1, slices)], 0.1 / slices))) if slices > 1 else []
    parts = [timed.where((F.col("_millis") >= low) & (F.col("_millis") < high)).drop("_millis")
             for low, high in zip([float("-inf"), *cuts], [*cuts, float("inf")])]
    for i, part in enumerate(parts + ([heartbeat] if heartbeat is not None else [])):
        part.write.parquet(f"{folder}/part-{i}")
        run(spark.readStream.schema(table.schema).option("recursiveFileLookup", "true").parquet(folder))


def run_append(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()) -> None:
    """Append the stream to a Parquet folder and process everything available now."""
    w = (df.writeStream.outputMode("append").format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        w = w.partitionBy(*partition_by)
    q = w.start()
    q.awaitTermination()


def run_updates(df: DataFrame, log_path: str, checkpoint: str) -> None:
    """Write each micro-batch's updated rows to ``log_path/batch=<id>`` (idempotent on replay)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")

    q = (df.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def latest_from_log(spark: SparkSession, log_path: str, keys: Sequence[str]) -> DataFrame:
    """Current rows of an update log: for each key, the row of the latest batch."""
    log = spark.read.parquet(log_path)
    cols = [c for c in log.columns if c not in keys and c != "batch"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_r"))
    return best.select(*keys, *[F.col("_r")[c].alias(c) for c in cols])
