"""Report and check jobs over the stored bar tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators import analysis as A
from barline.operators import deliveries as D
from barline.operators import inspect as I
from barline.operators.backfill import backfill_windows
from barline.operators.backtest import band_trades
from barline.operators.correlation import commodity_correlation
from barline.operators.forecast import volatility_forecast
from barline.operators.models import daily_snapshot, violating_model_rows
from barline.operators.normalize import normalize_bars
from barline.operators.quality import RAW_SUITE, violating_rows
from barline.operators.scope import Scope, apply_scope
from barline.plans.loading import run_raw_load_deliveries
from barline.session import apply_job_settings
from barline.sources import tables

# The scope used by the scoped reports: the second quarter of 2024 for the hot symbol.
REPORT_START, REPORT_END, REPORT_SYMBOLS = "2024-04-01", "2024-06-28", ("HQX=F",)
FORECAST_FROM = dt.date(2024, 1, 1)


def run_rows_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per symbol."""
    apply_job_settings(spark)
    return I.rows_per_symbol(tables.raw_bars(spark, tables_dir))


def run_table_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and first and last trade date of the raw and published tables."""
    apply_job_settings(spark)
    return I.table_extent({"raw_bars": tables.raw_bars(spark, tables_dir),
                           "published_bars": tables.published_bars(spark, tables_dir)})


def run_scoped_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows inside the report scope, for the listed symbol and for all symbols."""
    apply_job_settings(spark)
    scopes = [Scope.of(REPORT_START, REPORT_END, REPORT_SYMBOLS),
              Scope.of(REPORT_START, REPORT_END, [])]
    return I.scoped_counts(tables.raw_bars(spark, tables_dir), scopes)


def run_expect_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw symbol belongs to the listed instruments."""
    apply_job_settings(spark)
    return I.expect_in_set(tables.raw_bars(spark, tables_dir), tables.instruments(spark, tables_dir))


def run_expect_symbols_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed, not delisted instruments that have no raw row."""
    apply_job_settings(spark)
    listed = tables.instruments(spark, tables_dir).where(F.col("delisted_on").isNull()) \
        .select("symbol", "commodity")
    return I.expect_symbols_present(tables.raw_bars(spark, tables_dir), listed)


def run_payload_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose stored payload disagrees with the row's columns."""
    apply_job_settings(spark)
    return I.payload_mismatches(tables.raw_bars(spark, tables_dir))


def run_missing_trading_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays inside each symbol's published history with no published bar."""
    apply_job_settings(spark)
    return I.missing_weekdays(tables.published_bars(spark, tables_dir))


def run_symbol_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest raw, published and delivered day per instrument, and raw rows awaiting
    publication."""
    apply_job_settings(spark)
    bars = normalize_bars(tables.vendor_bars(spark, tables_dir))
    valid = D.valid_deliveries(D.validate_deliveries(tables.deliveries(spark, tables_dir), bars))
    delivered = bars.join(valid.select("delivery_id"), "delivery_id", "left_semi")
    return I.symbol_freshness(tables.instruments(spark, tables_dir),
                              tables.raw_bars(spark, tables_dir),
                              tables.published_bars(spark, tables_dir), delivered)


def run_publish_preview_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What publishing the report window for all symbols would change."""
    apply_job_settings(spark)
    scope = Scope.of(REPORT_START, REPORT_END, [])
    return I.publish_diff(apply_scope(tables.raw_bars(spark, tables_dir), scope),
                          apply_scope(tables.published_bars(spark, tables_dir), scope))


def run_violating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that break a rule of the raw audit or a test of the models."""
    apply_job_settings(spark)
    return violating_rows(tables.raw_bars(spark, tables_dir), RAW_SUITE, "raw").unionByName(
        violating_model_rows(tables.published_bars(spark, tables_dir)))


def run_commodity_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly the daily returns of every two commodities move together."""
    apply_job_settings(spark)
    return commodity_correlation(tables.published_bars(spark, tables_dir),
                                 tables.instruments(spark, tables_dir))


ROWS_PER_SYMBOL_SQL = """
SELECT symbol, count(*)::BIGINT AS rows FROM raw_bars WHERE symbol IS NOT NULL GROUP BY symbol
"""

TABLE_EXTENT_SQL = """
SELECT 'raw_bars' AS table_name, count(*)::BIGINT AS rows, min(trade_date) AS first_date, max(trade_date) AS last_date FROM raw_bars
UNION ALL
SELECT 'published_bars', count(*)::BIGINT, min(trade_date), max(trade_date) FROM published_bars
"""

SCOPED_ROW_COUNT_SQL = """
SELECT DATE '2024-04-01' AS start_date, DATE '2024-06-28' AS end_date, ['HQX=F'] AS symbols,
       count(*)::BIGINT AS rows
FROM raw_bars WHERE trade_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-28' AND symbol IN ('HQX=F')
UNION ALL
SELECT DATE '2024-04-01', DATE '2024-06-28', []::VARCHAR[], count(*)::BIGINT
FROM raw_bars WHERE trade_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-28' AND symbol IS NOT NULL
"""

EXPECT_IN_SET_SQL = """
WITH flagged AS (
  SELECT r.symbol, r.symbol IS NOT NULL AND i.symbol IS NULL AS bad
  FROM raw_bars r LEFT JOIN (SELECT DISTINCT symbol FROM instruments) i ON r.symbol = i.symbol
)
SELECT count(*)::BIGINT AS element_count, count(*) FILTER (WHERE bad)::BIGINT AS unexpected_count,
       coalesce(list_sort(list(DISTINCT symbol) FILTER (WHERE bad)), []::VARCHAR[]) AS unexpected_symbols,
       count(*) FILTER (WHERE bad) = 0 AS success
FROM flagged
"""

EXPECT_SYMBOLS_PRESENT_SQL = """
SELECT symbol, commodity FROM instruments i
WHERE delisted_on IS NULL AND NOT EXISTS (SELECT 1 FROM raw_bars r WHERE r.symbol = i.symbol)
"""

MISSING_TRADING_DAYS_SQL = """
WITH span AS (SELECT symbol, min(trade_date) AS f, max(trade_date) AS l FROM published_bars GROUP BY symbol),
days AS (
  SELECT symbol, CAST(d AS DATE) AS trade_date
  FROM span, generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 DAY) g(d)
  WHERE isodow(d) <= 5
)
SELECT symbol, trade_date FROM days
WHERE NOT EXISTS (SELECT 1 FROM published_bars p WHERE p.symbol = days.symbol AND p.trade_date = days.trade_date)
"""

PUBLISH_PREVIEW_DIFF_SQL = """
WITH r AS (SELECT * FROM raw_bars WHERE trade_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-28' AND symbol IS NOT NULL),
p AS (SELECT * FROM published_bars WHERE trade_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-28' AND symbol IS NOT NULL),
j AS (
  SELECT coalesce(r.symbol, p.symbol) AS symbol, coalesce(r.trade_date, p.trade_date) AS trade_date,
         CASE WHEN p.symbol IS NULL THEN 'insert' WHEN r.symbol IS NULL THEN 'delete'
              WHEN r.open_price IS DISTINCT FROM p.open_price OR r.high_price IS DISTINCT FROM p.high_price
                OR r.low_price IS DISTINCT FROM p.low_price OR r.close_price IS DISTINCT FROM p.close_price
                OR r.volume IS DISTINCT FROM p.volume OR r.source IS DISTINCT FROM p.source THEN 'update' END AS change,
         p.close_price AS old_close, r.close_price AS new_close
  FROM r FULL OUTER JOIN p ON r.symbol = p.symbol AND r.trade_date = p.trade_date
)
SELECT * FROM j WHERE change IS NOT NULL
"""

COMMODITY_CORRELATION_SQL = """
WITH bars AS (
  SELECT commodity, trade_date, (close_price - open_price) / open_price * 100 AS pct
  FROM published_bars JOIN instruments USING (symbol) WHERE open_price > 0
), daily AS (
  SELECT commodity, trade_date, avg(pct) AS pct FROM bars WHERE isfinite(pct) GROUP BY ALL
)
SELECT a.commodity AS commodity_a, b.commodity AS commodity_b, count(*) AS days,
       CASE WHEN min(a.pct) < max(a.pct) AND min(b.pct) < max(b.pct) THEN corr(a.pct, b.pct) END
         AS correlation
FROM daily a JOIN daily b ON a.trade_date = b.trade_date AND a.commodity < b.commodity
GROUP BY ALL HAVING count(*) >= 2
"""


def run_backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windows to request again, judged on the raw table after all deliveries are loaded."""
    return backfill_windows(tables.instruments(spark, tables_dir),
                            run_raw_load_deliveries(spark, tables_dir))


def run_period_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and monthly bars of the published table."""
    apply_job_settings(spark)
    return A.period_bars(tables.published_bars(spark, tables_dir))


PERIOD_BARS_SQL = """
WITH periods AS (SELECT *, unnest(['week', 'month']) AS period FROM published_bars)
SELECT symbol, period, CAST(date_trunc(period, trade_date) AS DATE) AS start_date,
       arg_min(open_price, trade_date) FILTER (NOT isnan(open_price)) AS open_price,
       max(high_price) FILTER (NOT isnan(high_price)) AS high_price,
       min(low_price) FILTER (NOT isnan(low_price)) AS low_price,
       arg_max(close_price, trade_date) FILTER (NOT isnan(close_price)) AS close_price,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS days
FROM periods GROUP BY ALL
"""


def run_commodity_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily index of every commodity over the published history."""
    apply_job_settings(spark)
    return A.commodity_index(tables.published_bars(spark, tables_dir),
                             tables.instruments(spark, tables_dir))


COMMODITY_INDEX_SQL = """
WITH r AS (
  SELECT symbol, trade_date,
         close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS r
  FROM published_bars WHERE close_price > 0 AND isfinite(close_price)
), daily AS (
  SELECT commodity, trade_date, count(*) AS members, avg(r) AS daily_return
  FROM r JOIN instruments USING (symbol) WHERE r IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * product(1 + daily_return) OVER (PARTITION BY commodity ORDER BY trade_date)
          AS index_level
FROM daily
"""


def run_suspect_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bars that pass every audit rule and still look wrong."""
    apply_job_settings(spark)
    return A.suspect_bars(tables.raw_bars(spark, tables_dir))


SUSPECT_BARS_SQL = """
WITH sound AS (
  SELECT * FROM raw_bars
  WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND raw_payload IS NOT NULL
    AND close_price >= 0.01 AND NOT isnan(close_price) AND coalesce(volume, 0) >= 0
  QUALIFY count(*) OVER (PARTITION BY symbol, trade_date) = 1
), near AS (
  SELECT *, median(close_price) OVER w AS median_close, list(close_price) OVER w AS closes FROM sound
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
), known AS (
  SELECT *, CASE WHEN NOT isnan(open_price) THEN open_price END AS o,
         CASE WHEN NOT isnan(high_price) THEN high_price END AS h,
         CASE WHEN NOT isnan(low_price) THEN low_price END AS l
  FROM near
)
SELECT symbol, trade_date, 'range' AS reason, close_price, median_close FROM known
WHERE h < l OR o > h OR close_price > h OR o < l OR close_price < l
UNION ALL
SELECT symbol, trade_date, 'spike', close_price, median_close FROM known
WHERE abs(close_price - median_close) > 8 * list_aggregate(
  [abs(c - median_close) FOR c IN closes], 'median')
"""


def run_band_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade that the Bollinger bands would have made over the published history."""
    apply_job_settings(spark)
    return band_trades(daily_snapshot(tables.published_bars(spark, tables_dir)))


def run_volatility_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The volatility that each symbol will have 20 rows later, forecast from 2024 on with a model
    that learns from the years before."""
    apply_job_settings(spark)
    return volatility_forecast(daily_snapshot(tables.published_bars(spark, tables_dir)), FORECAST_FROM)
