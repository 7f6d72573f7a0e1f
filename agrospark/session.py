"""Spark session settings and the shared folder jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC day boundaries, adaptive execution for
# runtime re-planning (partition coalescing, skew splits, broadcast switch),
# and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "agrospark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or one set
    on the context). Only a local session without one gets a fresh private
    folder; a cluster session without one is a configuration error, since a
    machine-local folder is not visible to every executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
    if not current:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="agrospark-")
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir() or current
    return current.rstrip("/")


_CREATED: set[str] = set()


def created_here(path: str) -> bool:
    """Whether ``path`` lies in a run folder this process created."""
    p = path.rstrip("/")
    return any(p == c or p.startswith(c + "/") for c in _CREATED)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/runs/{job}/{uuid.uuid4().hex}"
    _CREATED.add(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as a Parquet table in the shared folder and read it back.

    This cuts the lineage: a lost executor does not force recomputation of the
    steps before it, and later steps plan against a short lineage instead of a
    growing join tree. Parquet keeps the copy columnar and compressed, which is
    cheaper than a row-serialized checkpoint for large tables.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'materialized')}/table"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
