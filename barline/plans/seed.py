"""Seeding the raw and published tables with synthetic bars for every instrument."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline import schemas as S
from barline.operators.scope import Scope
from barline.operators.synthetic import MIN_DAYS, synthetic_bars
from barline.plans.loading import Workspace, open_tables, publish_scope
from barline.sources.store import check_batch
from barline.session import apply_job_settings, run_timestamp, timestamp_literal
from barline.sources import tables

SEED_END, SEED_DAYS, SEED = _dt.date(2025, 1, 31), 45, 42


def seed_history(ws: Workspace, instruments: DataFrame, end_date: _dt.date = SEED_END,
                 days: int = SEED_DAYS, seed: int = SEED) -> DataFrame:
    """Replace each instrument's calendar window in raw with synthetic bars (payload with
    ``generated_at``), then publish the window for all symbols without an audit. Returns
    the seeded rows as stored in raw."""
    if days < MIN_DAYS:
        raise ValueError(f"days must be at least {MIN_DAYS}")
    now = run_timestamp()
    bars = synthetic_bars(instruments, end_date, days, seed,
                          generated_at=now.strftime("%Y-%m-%dT%H:%M:%S.%fZ"))
    rows = bars.withColumn("ingested_at", timestamp_literal(now)).select(*S.RAW_COLUMNS)
    window = rows.agg(F.min("trade_date").alias("a"), F.max("trade_date").alias("b")).first()
    if window.a is None:
        return rows
    scope = Scope.of(window.a, window.b, None)
    check_batch(rows, S.KEY, S.RAW_REQUIRED, scope)
    # Every instrument's window is replaced: the stored rows of those symbols in the window
    # are found with a semi join on the instrument list, never collected to the driver.
    replaced = ws.raw.read_scope(scope) \
        .join(instruments.select("symbol"), "symbol", "left_semi").select(*S.KEY)
    ws.raw.replace_cells(replaced, rows, scope.months())
    publish_scope(ws.raw, ws.published, scope, now)
    return ws.raw.read_scope(scope).where(F.col("source") == S.SEED_SOURCE)


def run_seed_sample_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed 45 weekdays to 2025-01-31 for every instrument, then publish them."""
    apply_job_settings(spark)
    ws = open_tables(spark, tables_dir, "seed_sample_history")
    seeded = seed_history(ws, tables.instruments(spark, tables_dir))
    return seeded.select("symbol", "trade_date", "open_price", "high_price", "low_price",
                         "close_price", "volume", "source")
