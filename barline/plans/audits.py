"""Audit jobs: the stored rule suite on the whole raw table, on one scope, and per run."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators import deliveries as D
from barline.operators import quality as Q
from barline.operators.normalize import normalize_bars
from barline.operators.replay import as_of_deciders, scope_cells, states_as_of, window_cells
from barline.operators.scope import Scope, apply_scope
from barline.session import apply_job_settings, run_timestamp, timestamp_literal, work_root
from barline.sources import tables

AUDIT_START, AUDIT_END, AUDIT_SYMBOLS = "2024-04-01", "2024-06-28", ("HQX=F",)
RAW_SUITE_NAME = "raw_bars"
log = logging.getLogger(__name__)


def audit_table_path(spark: SparkSession) -> str:
    """The shared append-only table of audit results."""
    return f"{work_root(spark)}/barline/audit_results"


def record_results(spark: SparkSession, results: DataFrame, suite: str,
                   scope: Scope | None = None) -> DataFrame:
    """Append result rows with the run time, suite and scope to the audit table, and return
    this run's rows read back from it."""
    audit_id = uuid.uuid4().hex
    stamped = results.select(
        F.lit(audit_id).alias("audit_id"), timestamp_literal(run_timestamp()).alias("run_at"),
        F.lit(suite).alias("suite"),
        F.lit(scope.start_date if scope else None).cast("date").alias("scope_start"),
        F.lit(scope.end_date if scope else None).cast("date").alias("scope_end"),
        F.array(*[F.lit(s) for s in ((scope.symbols or ()) if scope else ())])
        .cast("array<string>").alias("scope_symbols"),
        *results.columns)
    path = audit_table_path(spark)
    stamped.write.mode("append").parquet(path)
    back = spark.read.schema(stamped.schema).parquet(path).where(F.col("audit_id") == audit_id)
    return back.select(*results.columns)


def audit_scope(raw: DataFrame, scope: Scope, columns: list[str] | None = None) -> DataFrame:
    """The stored suite plus the in-set rule on the rows of one scope. ``columns`` are those
    of the stored table, where they may differ from the ones read."""
    suite = list(Q.RAW_SUITE) + [Q.in_set_rule(scope.symbols or ())]
    return Q.evaluate(apply_scope(raw, scope), suite, table_columns=columns or raw.columns)


def run_audit_full_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine stored rules on the whole raw table, appended to the audit table."""
    apply_job_settings(spark)
    raw = tables.raw_bars(spark, tables_dir)
    columns = tables.stored_columns(spark, tables_dir, "raw_bars")
    return record_results(spark, Q.evaluate(raw, Q.RAW_SUITE, table_columns=columns),
                          RAW_SUITE_NAME)


def run_audit_scoped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rules plus the symbol-set rule on the audit scope. A failed rule stops the run,
    which then has only its stored results to give."""
    apply_job_settings(spark)
    scope = Scope.of(AUDIT_START, AUDIT_END, AUDIT_SYMBOLS)
    try:
        return gate_scoped(spark, tables.raw_bars(spark, tables_dir), scope, "scope",
                           tables.stored_columns(spark, tables_dir, "raw_bars"))
    except Q.AuditFailed as failure:
        log.warning("audit run stopped: %s", failure)
        return failure.results


def gate_scoped(spark: SparkSession, raw: DataFrame, scope: Scope, suite: str,
                columns: list[str] | None = None) -> DataFrame:
    """Audit the scope and store the results. If a rule failed, raise ``AuditFailed``, which names
    the failed rules and has the stored ``results``; a run stops there. Otherwise return them."""
    results = record_results(spark, audit_scope(raw, scope, columns), suite, scope)
    return Q.raise_on_failures(results)


def audit_runs(raw: DataFrame, validated: DataFrame, bars: DataFrame,
               columns: list[str] | None = None) -> DataFrame:
    """Audit every complete run's scope against the raw table as loading left it when the
    run's last file landed: raw plus every valid delivery landed at or before that time,
    applied in landing order. All runs are evaluated in one job: each scope cell takes the
    last covering delivery as of the run's time (an as-of window over each (symbol, day)),
    then the suite is aggregated per run."""
    valid = D.valid_deliveries(validated)
    runs = D.window_envelope(validated).where(F.col("complete"))
    coverage = window_cells(valid, carry=["landed_at"]).select(
        "symbol", "trade_date", "delivery_id", F.col("landed_at").alias("t"),
        F.col("delivery_id").alias("tie"))
    deciders = as_of_deciders(coverage, scope_cells(runs, F.col("landed_at")))
    states = states_as_of(raw, bars, deciders).withColumnRenamed("query_id", "run_id")
    # Scope cells are built from each run's own symbols, so the in-set rule counts 0 rows.
    suite = list(Q.RAW_SUITE) + [Q.in_set_rule(())]
    return Q.evaluate(states, suite, table_columns=columns or raw.columns, group=["run_id"],
                      groups=runs.select("run_id"))


def run_audit_every_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten scoped rules for every complete run, each on its own point-in-time raw."""
    apply_job_settings(spark)
    bars = normalize_bars(tables.vendor_bars(spark, tables_dir))
    validated = D.validate_deliveries(tables.deliveries(spark, tables_dir), bars)
    return audit_runs(tables.raw_bars(spark, tables_dir), validated, bars,
                      tables.stored_columns(spark, tables_dir, "raw_bars"))


AUDIT_FULL_TABLE_SQL = """
WITH k AS (SELECT symbol, trade_date, count(*) AS n FROM raw_bars GROUP BY symbol, trade_date),
c AS (
  SELECT count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE symbol IS NULL)::BIGINT AS n_symbol,
         count(*) FILTER (WHERE trade_date IS NULL)::BIGINT AS n_date,
         count(*) FILTER (WHERE close_price IS NULL)::BIGINT AS n_close,
         count(*) FILTER (WHERE raw_payload IS NULL)::BIGINT AS n_payload,
         count(*) FILTER (WHERE close_price < 0.01 OR isnan(close_price))::BIGINT AS low_close,
         count(*) FILTER (WHERE volume < 0)::BIGINT AS low_volume
  FROM raw_bars
), d AS (SELECT coalesce(sum(n) FILTER (WHERE n > 1 AND NOT (symbol IS NULL AND trade_date IS NULL)), 0)::BIGINT AS dup FROM k),
r AS (
  SELECT 1 AS rule_no, 'column_set' AS rule, NULL AS column_name, 0::BIGINT AS unexpected_count FROM c
  UNION ALL SELECT 2, 'row_count', NULL, CASE WHEN rows > 0 THEN 0 ELSE 1 END FROM c
  UNION ALL SELECT 3, 'not_null', 'symbol', n_symbol FROM c
  UNION ALL SELECT 4, 'not_null', 'trade_date', n_date FROM c
  UNION ALL SELECT 5, 'not_null', 'close_price', n_close FROM c
  UNION ALL SELECT 6, 'not_null', 'raw_payload', n_payload FROM c
  UNION ALL SELECT 7, 'min_value', 'close_price', low_close FROM c
  UNION ALL SELECT 8, 'min_value', 'volume', low_volume FROM c
  UNION ALL SELECT 9, 'compound_unique', 'symbol,trade_date', dup FROM d
)
SELECT rule_no::INT AS rule_no, rule, column_name::VARCHAR AS column_name, (SELECT rows FROM c) AS element_count,
       unexpected_count::BIGINT AS unexpected_count, unexpected_count = 0 AS success
FROM r
"""

AUDIT_SCOPED_SQL = """
WITH s AS (SELECT * FROM raw_bars WHERE trade_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-28' AND symbol IN ('HQX=F')),
k AS (SELECT symbol, trade_date, count(*) AS n FROM s GROUP BY symbol, trade_date),
c AS (
  SELECT count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE symbol IS NULL)::BIGINT AS n_symbol,
         count(*) FILTER (WHERE trade_date IS NULL)::BIGINT AS n_date,
         count(*) FILTER (WHERE close_price IS NULL)::BIGINT AS n_close,
         count(*) FILTER (WHERE raw_payload IS NULL)::BIGINT AS n_payload,
         count(*) FILTER (WHERE close_price < 0.01 OR isnan(close_price))::BIGINT AS low_close,
         count(*) FILTER (WHERE volume < 0)::BIGINT AS low_volume,
         count(*) FILTER (WHERE symbol NOT IN ('HQX=F'))::BIGINT AS not_in_set
  FROM s
), d AS (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS dup FROM k),
r AS (
  SELECT 1 AS rule_no, 'column_set' AS rule, NULL AS column_name, 0::BIGINT AS unexpected_count FROM c
  UNION ALL SELECT 2, 'row_count', NULL, CASE WHEN rows > 0 THEN 0 ELSE 1 END FROM c
  UNION ALL SELECT 3, 'not_null', 'symbol', n_symbol FROM c
  UNION ALL SELECT 4, 'not_null', 'trade_date', n_date FROM c
  UNION ALL SELECT 5, 'not_null', 'close_price', n_close FROM c
  UNION ALL SELECT 6, 'not_null', 'raw_payload', n_payload FROM c
  UNION ALL SELECT 7, 'min_value', 'close_price', low_close FROM c
  UNION ALL SELECT 8, 'min_value', 'volume', low_volume FROM c
  UNION ALL SELECT 9, 'compound_unique', 'symbol,trade_date', dup FROM d
  UNION ALL SELECT 10, 'in_set', 'symbol', not_in_set FROM c
)
SELECT rule_no::INT AS rule_no, rule, column_name::VARCHAR AS column_name, (SELECT rows FROM c) AS element_count,
       unexpected_count::BIGINT AS unexpected_count, unexpected_count = 0 AS success
FROM r
"""
