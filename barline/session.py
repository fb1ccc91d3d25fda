"""Spark session defaults and the shared work folder.

Jobs that write tables put them in a fresh folder under a shared root. The root is
``spark.barline.workDir`` when set, otherwise the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORK_DIR_CONF = "spark.barline.workDir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "barline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs rely on (UTC, AQE, dynamic
    partition overwrite). ``conf`` entries override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Settings the table writes and date logic need, applied to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The checkpoint directory the session names, or None."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def work_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables."""
    root = spark.conf.get(WORK_DIR_CONF, None) or checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            f"no shared folder for written tables: set {WORK_DIR_CONF} or spark.checkpoint.dir")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/barline/{name}-{stamp}-{uuid.uuid4().hex[:10]}"


def run_timestamp() -> _dt.datetime:
    """One timestamp per run, taken once on the driver, in UTC."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: _dt.datetime) -> Column:
    """A UTC wall-clock datetime as a Spark timestamp literal, whatever the session zone."""
    return F.lit(value.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")
