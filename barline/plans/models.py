"""Model jobs over a folder of bar tables: staging view, metrics, snapshot, custom bands.

Each job function takes ``(spark, tables_dir)`` and returns a DataFrame. Tables that a job
stores go to a fresh folder under the session's shared work root.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline import schemas as S
from barline.operators import models as M
from barline.operators.scope import Scope
from barline.session import apply_job_settings, new_work_dir
from barline.sources import tables
from barline.sources.sinks import materialize_table, materialize_view
from barline.sources.store import BarTable

STAGING_VIEW = "staged_bars"
METRICS_VIEW = "band_metrics"

# The snapshot mart stated in SQL over the published table: the fused 20-row frame with
# metrics blanked while it is short.
DAILY_SNAPSHOT_SQL = """
WITH framed AS (
  SELECT *,
         count(*) OVER w AS frame_rows,
         avg(close_price) OVER w AS frame_mean,
         stddev_pop(close_price) OVER w AS frame_dev
  FROM published_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), metrics AS (
  SELECT *,
         CASE WHEN frame_rows = 20 THEN frame_mean END AS sma_20,
         CASE WHEN frame_rows = 20 THEN frame_dev END AS volatility
  FROM framed
)
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
       high_price - low_price AS daily_range,
       CASE WHEN open_price > 0 THEN (close_price - open_price) / open_price * 100 END AS daily_return_pct,
       sma_20, volatility,
       sma_20 + 2 * volatility AS upper_band,
       sma_20 - 2 * volatility AS lower_band,
       CASE WHEN volatility > 0 AND (sma_20 + 2 * volatility) > (sma_20 - 2 * volatility)
            THEN (close_price - (sma_20 - 2 * volatility)) / ((sma_20 + 2 * volatility) - (sma_20 - 2 * volatility))
       END AS percent_b,
       source AS data_source, published_at
FROM metrics
"""

# Rows with a full n-row frame, stated in SQL; {n}, {k} and {sma} are filled in.
BOLLINGER_SQL_TEMPLATE = """
WITH framed AS (
  SELECT symbol, trade_date, close_price,
         count(*) OVER w AS window_size,
         avg(close_price) OVER w AS {sma},
         stddev_pop(close_price) OVER w AS volatility
  FROM published_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN {n_minus_1} PRECEDING AND CURRENT ROW)
)
SELECT symbol, trade_date, close_price, {sma}, volatility, CAST(window_size AS BIGINT) AS window_size,
       {sma} + {k} * volatility AS upper_band,
       {sma} - {k} * volatility AS lower_band,
       CASE WHEN volatility > 0 AND ({sma} + {k} * volatility) > ({sma} - {k} * volatility)
            THEN (close_price - ({sma} - {k} * volatility)) / (({sma} + {k} * volatility) - ({sma} - {k} * volatility))
       END AS percent_b
FROM framed WHERE window_size = {n}
"""


def bollinger_sql(n: int, k: float, sma: str) -> str:
    return BOLLINGER_SQL_TEMPLATE.format(n=n, n_minus_1=n - 1, k=float(k), sma=sma)


VOLATILITY_METRICS_SQL = bollinger_sql(20, 2.0, "sma_20")
BOLLINGER_CUSTOM_SQL = bollinger_sql(10, 1.5, "sma")

STAGING_VIEW_SQL = """
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
       source AS data_source, published_at
FROM published_bars
"""


def run_staging_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging model, exposed as a temporary view."""
    apply_job_settings(spark)
    return materialize_view(M.staging_view(tables.published_bars(spark, tables_dir)), STAGING_VIEW)


def run_volatility_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20-row Bollinger metrics model, exposed as a temporary view."""
    apply_job_settings(spark)
    staged = M.staging_view(tables.published_bars(spark, tables_dir))
    return materialize_view(M.volatility_metrics(staged), METRICS_VIEW)


def run_bollinger_custom(spark: SparkSession, tables_dir: str, n: int = 10,
                         k: float = 1.5) -> DataFrame:
    """Bollinger metrics with a chosen window length and band multiplier."""
    apply_job_settings(spark)
    return M.bollinger_metrics(tables.published_bars(spark, tables_dir), n=n, k=k, sma_name="sma")


def run_daily_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily snapshot mart, rebuilt in full as a stored table."""
    apply_job_settings(spark)
    snapshot = M.daily_snapshot(tables.published_bars(spark, tables_dir))
    return materialize_table(snapshot, f"{new_work_dir(spark, 'daily_snapshot')}/snapshot_bars")


def run_model_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model tests over staging, metrics and snapshot built from published bars."""
    apply_job_settings(spark)
    published = tables.published_bars(spark, tables_dir)
    return M.model_tests(published, M.daily_snapshot(published).columns)


REFRESH_COLUMNS = "model string, materialized string, row_count bigint, failed_tests bigint"


def refresh_models(spark: SparkSession, published: DataFrame, published_rows: int,
                   snapshot_path: str) -> DataFrame:
    """After a publish of ``published_rows`` rows: expose staging and metrics as views,
    rebuild the snapshot table in full, run the model tests, and report each model. When
    nothing was published, nothing is rebuilt and the report is empty."""
    if published_rows == 0:
        return spark.createDataFrame([], REFRESH_COLUMNS)
    staged = materialize_view(M.staging_view(published), STAGING_VIEW)
    metrics = materialize_view(M.volatility_metrics(staged), METRICS_VIEW)
    snapshot = materialize_table(M.daily_snapshot(published), snapshot_path)
    failed = M.model_tests(published, snapshot.columns).where(~F.col("passed")) \
        .groupBy("model").agg(F.count(F.lit(1)).alias("failed_tests"))
    counts = [(name, kind, df.count()) for name, kind, df in
              (("staging", "view", staged), ("metrics", "view", metrics), ("snapshot", "table", snapshot))]
    report = spark.createDataFrame(counts, "model string, materialized string, row_count bigint")
    return report.join(failed, "model", "left").select(
        "model", "materialized", "row_count",
        F.coalesce("failed_tests", F.lit(0)).cast("bigint").alias("failed_tests"))


def run_refresh_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the models after a publish of the whole published table."""
    apply_job_settings(spark)
    published = tables.published_bars(spark, tables_dir)
    folder = new_work_dir(spark, "refresh_models")
    return refresh_models(spark, published, published.count(), f"{folder}/snapshot_bars")


# ---- incremental snapshot refresh --------------------------------------------------------

# Calendar days read around a replaced window for frame context before falling back to the
# whole history of the symbols that need more.
CONTEXT_DAYS = 62


def snapshot_table(spark: SparkSession, path: str) -> BarTable:
    return BarTable(spark, path, "snapshot")


def _rows_near(bars: DataFrame, scope: Scope, n: int, before: bool) -> DataFrame:
    """Per symbol, the n rows just before (or after) the window, read from a bounded
    calendar range and widened to the symbol's whole history only where that range holds
    fewer than n rows."""
    if before:
        side = bars.where(F.col("trade_date") < F.lit(scope.start_date))
        near = side.where(F.col("trade_date") >= F.lit(scope.start_date - _dt.timedelta(days=CONTEXT_DAYS)))
        order = F.col("trade_date").desc()
    else:
        side = bars.where(F.col("trade_date") > F.lit(scope.end_date))
        near = side.where(F.col("trade_date") <= F.lit(scope.end_date + _dt.timedelta(days=CONTEXT_DAYS)))
        order = F.col("trade_date").asc()
    enough = near.groupBy("symbol").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= n) \
        .select("symbol")
    widened = side.join(enough, "symbol", "left_anti")
    candidates = near.join(enough, "symbol", "left_semi").unionByName(widened)
    w = Window.partitionBy("symbol").orderBy(order)
    return candidates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def refresh_snapshot(snapshot: BarTable, published_after: DataFrame, scope: Scope,
                     n: int = 20) -> None:
    """Refresh a stored snapshot after the published window ``scope`` (all symbols) was
    replaced. Recomputed rows: the new published rows in the window and, per symbol that has or
    had rows there, the n - 1 rows after it whose frames reach into it; the n - 1 rows before the
    window are read only as frame context. Stored rows of the window are removed first. Only the
    months holding those rows are rewritten."""
    in_window = published_after.where(scope.date_predicate())
    old_window = snapshot.read_scope(scope).select(*S.KEY)
    touched = in_window.select("symbol").union(old_window.select("symbol")).distinct()
    around = published_after.join(touched, "symbol", "left_semi")
    before = _rows_near(around, scope, n - 1, before=True)
    after = _rows_near(around, scope, n - 1, before=False)
    frame_input = before.unionByName(in_window).unionByName(after)
    recomputed = M.daily_snapshot(frame_input, n=n).join(
        before.select(*S.KEY), S.KEY, "left_anti")
    recomputed = recomputed.persist()
    try:
        cells = old_window.unionByName(recomputed.select(*S.KEY))
        months = {m for m in scope.months()}
        months |= {r[0] for r in recomputed.select(F.date_format("trade_date", "yyyy-MM")).distinct().collect()}
        snapshot.replace_cells(cells, recomputed, sorted(months))
    finally:
        recomputed.unpersist()


def run_incremental_snapshot_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the snapshot, replace the second quarter of 2024 in published from raw for all
    symbols, refresh the stored snapshot incrementally and return it."""
    from barline.plans.loading import PUBLISH_END, PUBLISH_START, open_tables, publish_scope
    apply_job_settings(spark)
    ws = open_tables(spark, tables_dir, "incremental_snapshot_refresh", ("published",))
    snap = snapshot_table(spark, f"{ws.folder}/snapshot_bars")
    snap.create(M.daily_snapshot(ws.published.read()), check=False)
    scope = Scope.of(PUBLISH_START, PUBLISH_END, None)
    publish_scope(ws.raw_rows(), ws.published, scope)
    refresh_snapshot(snap, ws.published.read(), scope)
    return snap.read()
