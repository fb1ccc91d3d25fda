"""Jobs over the delivery manifest and landed vendor bar lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators import deliveries as D
from barline.operators import inspect as I
from barline.operators.normalize import normalize_bars
from barline.session import apply_job_settings, new_work_dir
from barline.sources import tables
from barline.sources.sinks import materialize_table


def normalized_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_bars(tables.vendor_bars(spark, tables_dir))


def validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery with parsed window, bar count and rejection reason."""
    return D.validate_deliveries(tables.deliveries(spark, tables_dir),
                                 normalized_bars(spark, tables_dir))


def run_normalize_vendor_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed vendor lines as raw-table records."""
    apply_job_settings(spark)
    return normalized_bars(spark, tables_dir)


def run_delivery_window_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's requested window parsed into dates and flagged when unusable."""
    apply_job_settings(spark)
    parsed = D.parse_windows(D.distinct_deliveries(tables.deliveries(spark, tables_dir)))
    return parsed.select("delivery_id", "start_date", "end_date", "window_ok", "weekdays")


def run_delivery_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries rejected whole before loading, with the first reason. They are put in quarantine:
    the list and all landed lines of these deliveries are stored side by side."""
    apply_job_settings(spark)
    return quarantine(validated(spark, tables_dir), tables.vendor_bars(spark, tables_dir),
                      new_work_dir(spark, "delivery_rejections"))


def quarantine(checked: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Store the rejected deliveries and their lines below ``folder``; returns the list."""
    rejected = materialize_table(D.rejections(checked), f"{folder}/rejected")
    materialize_table(lines.join(rejected.select("delivery_id"), "delivery_id", "left_semi"),
                      f"{folder}/rejected_lines")
    return rejected


def run_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid delivery: commodity, symbol, window and rows loaded."""
    apply_job_settings(spark)
    return D.load_summary(validated(spark, tables_dir))


def run_window_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: the audit and publish scope derived from its delivery summaries."""
    apply_job_settings(spark)
    return D.window_envelope(validated(spark, tables_dir)).select(
        "run_id", "landed_at", "start_date", "end_date", "symbols", "deliveries",
        "loaded_rows", "complete")


def run_compound_unique_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated (symbol, trade_date) keys over all normalised vendor bars."""
    apply_job_settings(spark)
    return I.key_repetition(normalized_bars(spark, tables_dir))


def run_vendor_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar days sent by several valid deliveries with differing closes."""
    apply_job_settings(spark)
    v = validated(spark, tables_dir)
    bars = D.delivery_bars(normalized_bars(spark, tables_dir), D.valid_deliveries(v))
    return I.vendor_revisions(bars)


def run_empty_delivery_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each valid empty delivery, the raw and published rows its load would delete."""
    apply_job_settings(spark)
    v = D.valid_deliveries(validated(spark, tables_dir)).where(F.col("bar_rows") == 0)
    return I.window_impact(v, tables.raw_bars(spark, tables_dir),
                           tables.published_bars(spark, tables_dir))


# Window parsing stated in SQL: trimmed text must be yyyy-MM-dd and a real date.
DELIVERY_WINDOW_PARSE_SQL = r"""
WITH d AS (SELECT DISTINCT delivery_id, window_start, window_end FROM deliveries),
t AS (
  SELECT delivery_id,
         regexp_replace(window_start, '^[ \t]+|[ \t]+$', '', 'g') AS ws,
         regexp_replace(window_end, '^[ \t]+|[ \t]+$', '', 'g') AS we
  FROM d
), p AS (
  SELECT delivery_id,
         CASE WHEN regexp_full_match(ws, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ws, '%Y-%m-%d')::DATE END AS start_date,
         CASE WHEN regexp_full_match(we, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(we, '%Y-%m-%d')::DATE END AS end_date
  FROM t
)
SELECT delivery_id, start_date, end_date,
       coalesce(start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date, false) AS window_ok,
       CASE WHEN coalesce(start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date, false)
            THEN (SELECT count(*) FROM generate_series(start_date, end_date, INTERVAL 1 DAY) g(x)
                  WHERE isodow(x) <= 5)::INT END AS weekdays
FROM p
"""
