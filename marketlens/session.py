"""Session settings and the shared work folder used for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic and adaptive execution
# (partition coalescing and skew-join splitting decided at run time).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "marketlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Day, month and hour boundaries in every job are UTC ones."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and written tables.

    Taken from ``spark.checkpoint.dir``, which on a cluster names a folder all
    executors can reach.  Only a local-mode session without that setting gets a
    fresh folder of its own (as in unit tests); a cluster session without it is
    an error, because a machine-local folder would lose state with its executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    base = conf_dir or ctx_dir
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running marketlens jobs")
        base = tempfile.mkdtemp(prefix="marketlens-")
        spark.sparkContext.setCheckpointDir(base)
    if not ctx_dir:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the work folder for one job's output, e.g. ``tables/order_lines``."""
    return "/".join([work_dir(spark), "marketlens", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the work folder (one per stream run)."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def path_tag(path: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never mix."""
    import hashlib

    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:10]


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs, grouped maps).

    The package folder is zipped once per Spark context and added with
    ``addPyFile``; Spark copies it to every executor.
    """
    import shutil

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="marketlens-pyfiles-")
    archive = shutil.make_archive(os.path.join(out_dir, "marketlens"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
