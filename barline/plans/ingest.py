"""Streaming jobs: keep raw and published current from landed deliveries, and keep the
snapshot mart current as runs publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barline.operators import models as M
from barline.plans.loading import Workspace, open_tables, valid_with_bars
from barline.plans.runs import RunsResult, apply_runs
from barline.session import apply_job_settings, new_work_dir
from barline.sources import tables
from barline.sources.sinks import materialize_table
from barline.streaming.ingest import RunIngestor, drain


def folder_ingestor(ws: Workspace, **options) -> RunIngestor:
    """An ingestor for tables that started with a folder's rows, which the folder keeps."""
    return RunIngestor(ws.spark, f"{ws.folder}/stream", ws.raw, ws.published,
                       tables.raw_bars(ws.spark, ws.tables_dir),
                       tables.published_bars(ws.spark, ws.tables_dir), **options)


def run_ingest_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's deliveries and bar lines through write-audit-publish, starting
    from its raw and published tables; returns the final published table."""
    apply_job_settings(spark)
    ws = open_tables(spark, tables_dir, "ingest_on_arrival")
    ingestor = folder_ingestor(ws)
    drain(ingestor, tables_dir)
    return ws.published.read()


def run_stream_daily_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``run_ingest_on_arrival``, rebuilding the snapshot table after every processing
    step that published rows; returns the final snapshot."""
    apply_job_settings(spark)
    ws = open_tables(spark, tables_dir, "stream_daily_snapshot")
    path = f"{ws.folder}/snapshot_bars"
    materialize_table(M.daily_snapshot(ws.published.read()), path)

    def rebuild(_published_rows: int) -> None:
        materialize_table(M.daily_snapshot(ws.published.read()), path)

    ingestor = folder_ingestor(ws, on_publish=rebuild)
    drain(ingestor, tables_dir)
    return spark.read.parquet(path)


def _all_runs(spark: SparkSession, tables_dir: str) -> RunsResult:
    apply_job_settings(spark)
    folder = new_work_dir(spark, "all_runs")
    validated, bars = valid_with_bars(spark, tables_dir)
    return apply_runs(tables.raw_bars(spark, tables_dir), tables.published_bars(spark, tables_dir),
                      validated, bars, lambda df, name: materialize_table(df, f"{folder}/{name}"))


def run_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each run ended: whether it was complete, whether it passed its audit (NULL without
    one), and how many rows it published."""
    return _all_runs(spark, tables_dir).runs.select(
        "run_id", "landed_at", "complete", "passed", "published_rows")


def run_audit_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failed rules of every run's audit, which kept the run from publishing."""
    return _all_runs(spark, tables_dir).audits.where("not success").drop("success")
