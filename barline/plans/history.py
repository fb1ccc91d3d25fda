"""Jobs that look back over the runs: versions of raw bars, where published bars came from,
retries of runs that failed their audit, and the withdrawal of a run's publish."""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline import schemas as S
from barline.operators import deliveries as D
from barline.operators import quality as Q
from barline.operators.history import bar_versions
from barline.operators.replay import payload_mark, scope_cells
from barline.plans.loading import publish_rows, valid_with_bars
from barline.plans.runs import RunsResult, apply_runs, publish_runs
from barline.session import (apply_job_settings, new_work_dir, run_timestamp, timestamp_literal)
from barline.sources import tables
from barline.sources.sinks import materialize_table
from barline.sources.store import BarTable, month_of

log = logging.getLogger(__name__)


def run_raw_bar_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every raw bar with the time it was valid, stored as a table."""
    apply_job_settings(spark)
    validated, bars = valid_with_bars(spark, tables_dir)
    versions = bar_versions(tables.raw_bars(spark, tables_dir), D.valid_deliveries(validated), bars)
    return materialize_table(versions, f"{new_work_dir(spark, 'raw_bar_history')}/versions")


def published_lineage(published: DataFrame, result: RunsResult, manifest: DataFrame) -> DataFrame:
    """For each published row after all runs, the run that put it there and the delivery that its
    values came from. Rows of ``published`` that no run replaced have neither."""
    untouched = (published.select(*S.KEY).join(result.published_cells, S.KEY, "left_anti")
                 .select(*S.KEY, F.lit(None).cast("bigint").alias("run_id"),
                         F.lit(None).cast("bigint").alias("delivery_id")))
    files = D.distinct_deliveries(manifest).select("delivery_id", "file_uri", "landed_at")
    return (untouched.unionByName(result.published_from).join(files, "delivery_id", "left")
            .select(*S.KEY, "run_id", "delivery_id", "file_uri", "landed_at"))


def run_published_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace every published bar to its run and its landed file."""
    apply_job_settings(spark)
    validated, bars = valid_with_bars(spark, tables_dir)
    published = tables.published_bars(spark, tables_dir)
    folder = new_work_dir(spark, "published_lineage")
    result = apply_runs(tables.raw_bars(spark, tables_dir), published, validated, bars,
                        lambda df, name: materialize_table(df, f"{folder}/{name}"))
    return published_lineage(published, result, tables.deliveries(spark, tables_dir))


@dataclasses.dataclass
class RetryResult:
    published: DataFrame  # the published table after the retries
    audits: DataFrame     # run_id plus the ten rule results of every retried run

    @property
    def failed_again(self) -> DataFrame:
        """The rules that the retried runs failed once more."""
        return self.audits.where("not success").drop("success")


def retry_failed_runs(spark: SparkSession, raw: DataFrame, published: DataFrame,
                      runs: DataFrame, folder: str) -> RetryResult:
    """Audit the scope of every complete run of ``runs`` that failed its audit again, on ``raw`` as
    it is now, and publish the scopes that pass.

    The audit results and the new published table are written below ``folder``; ``published``
    itself is not changed, so a job that stops midway leaves no window half replaced."""
    failed = runs.where("complete and not passed")
    cells = scope_cells(failed, F.col("landed_at"))
    in_scope = cells.join(raw, S.KEY).withColumnRenamed("query_id", "run_id")
    # Scope cells are built from each run's own symbols, so the in-set rule counts 0 rows.
    suite = [*Q.RAW_SUITE, Q.in_set_rule(())]
    audits = materialize_table(
        Q.evaluate(in_scope, suite, table_columns=raw.columns, group=["run_id"],
                   groups=failed.select("run_id")), f"{folder}/retry_audits")
    passing = audits.groupBy("run_id").agg(F.every("success").alias("ok")).where("ok")
    replaced = (cells.join(passing.select(F.col("run_id").alias("query_id")), "query_id", "left_semi")
                .select(*S.KEY).distinct())
    rows = publish_rows(raw.join(replaced, S.KEY, "left_semi"), timestamp_literal(run_timestamp()))
    after = published.join(replaced, S.KEY, "left_anti").select(*S.PUBLISHED_COLUMNS).unionByName(rows)
    return RetryResult(materialize_table(after, f"{folder}/published_bars"), audits)


def run_retry_failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all runs, then retry those whose audit failed; returns the published table. Neither
    audits nor publishing need the text of a payload, so raw rows go through without it."""
    apply_job_settings(spark)
    folder = new_work_dir(spark, "retry_failed_runs")
    validated, bars = valid_with_bars(spark, tables_dir)

    def keep(df: DataFrame, name: str) -> DataFrame:
        return materialize_table(df, f"{folder}/{name}")

    def light(raw: DataFrame) -> DataFrame:
        return raw.withColumn("raw_payload", payload_mark())

    result = apply_runs(light(tables.raw_bars(spark, tables_dir)),
                        tables.published_bars(spark, tables_dir), validated, bars, keep)
    retried = retry_failed_runs(spark, keep(light(result.raw), "audited_bars"), result.published,
                                keep(result.runs, "runs"), folder)
    again = keep(retried.failed_again, "failed_again")
    log.warning("%d runs failed their audit again; their rules are in %s",
                again.select("run_id").distinct().count(), f"{folder}/failed_again")
    return retried.published


def withdraw_run(table: BarTable, published_before: DataFrame, result: RunsResult,
                 run_id: int) -> None:
    """Give the published ``table``, which holds the outcome of all runs of ``result``, what it would
    hold if one run had not published. ``published_before`` is the table before all runs. Cells that
    a later run published stay. The withdrawal is one switch of the table, and is not repeated."""
    tag = f"withdraw-{run_id}"
    if table.committed(tag) is not None:
        return
    cells = result.published_cells.where(F.col("run_id") == run_id).select(*S.KEY)
    others = result.passing.where(F.col("run_id") != run_id)
    earlier = publish_runs(published_before, result.states, others)[0].join(cells, S.KEY, "left_semi")
    months = [r[0] for r in cells.select(month_of().alias("m")).distinct().collect()]
    table.replace_cells(cells, earlier, sorted(months), tag)


def run_withdraw_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all runs, then withdraw the one that most published rows come from."""
    apply_job_settings(spark)
    folder = new_work_dir(spark, "withdraw_run")
    validated, bars = valid_with_bars(spark, tables_dir)
    published = tables.published_bars(spark, tables_dir)
    result = apply_runs(tables.raw_bars(spark, tables_dir), published, validated, bars,
                        lambda df, name: materialize_table(df, f"{folder}/{name}"))
    table = BarTable(spark, f"{folder}/published_bars", "published")
    table.create(result.published, check=False)
    most = (result.published_from.groupBy("run_id").count()
            .orderBy(F.desc("count"), "run_id").first())
    if most is not None:
        withdraw_run(table, published, result, most["run_id"])
    return table.read()
