"""Session helpers: where jobs keep their tables, and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins and partition counts at
# run time and splits skewed sort-merge join partitions; timestamps are written
# as INT64 micros so Parquet min/max statistics prune time filters.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: ``spark.checkpoint.dir``.

    When the setting is absent (a local session), a fresh folder is created and
    set as the checkpoint folder, so later calls agree on it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="cadenza-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run under the shared folder."""
    return f"{shared_dir(spark)}/cadenza/{name}-{uuid.uuid4().hex[:12]}"


def apply_recommended(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
