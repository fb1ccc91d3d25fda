"""Reproducible synthetic daily bars for load and quality testing.

Every draw is a hash of seed, symbol, day and purpose, so values never depend on how the rows
are partitioned. A symbol's closes are its typical price times a random walk of equal steps up
or down; the day's other prices divide a trading range laid around open and close.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline import schemas as S
from barline.functions.payload import payload_json

# Defaults for instruments whose typical level, daily deviation or volume is unknown.
DEFAULT_BASE_PRICE = 100.0
DEFAULT_DAILY_SIGMA = 0.02
DEFAULT_BASE_VOLUME = 100000
PRICE_FLOOR = 0.01
MIN_DAYS = 20


def calendar_days(end_date: _dt.date, count: int) -> Column:
    """Array of the latest ``count`` Mondays to Fridays up to ``end_date``, ascending;
    holidays count as trading days."""
    if count < 1:
        raise ValueError("count must be at least 1")
    start = end_date - _dt.timedelta(days=count // 5 * 7 + 7)
    weekdays = F.filter(F.sequence(F.lit(start), F.lit(end_date)), lambda d: F.weekday(d) < 5)
    return F.slice(weekdays, -count, count)


def trading_calendar(spark: SparkSession, end_date: _dt.date, count: int) -> DataFrame:
    """The calendar as a table of ``trade_date`` rows, ascending."""
    return spark.range(1).select(F.explode(calendar_days(end_date, count)).alias("trade_date"))


def _draw(seed: int, purpose: str) -> Column:
    """An even draw from -1 to 1 for each symbol, day and purpose."""
    bits = F.pmod(F.xxhash64(F.lit(purpose), F.lit(seed), "symbol", "trade_date"), F.lit(1 << 20))
    return bits / F.lit(float(1 << 19)) - 1


def synthetic_bars(instruments: DataFrame, end_date: _dt.date, days: int, seed: int = 42,
                   generated_at: str | None = None) -> DataFrame:
    """One bar per instrument and calendar day, as raw rows without ``ingested_at``.

    The walk is a running sum over one symbol's ``days`` rows; all else is per row."""
    days_of_symbol = Window.partitionBy("symbol").orderBy("trade_date")
    rows = instruments.select(
        "symbol", F.coalesce("base_price", F.lit(DEFAULT_BASE_PRICE)).alias("level"),
        F.coalesce("daily_sigma", F.lit(DEFAULT_DAILY_SIGMA)).alias("sigma"),
        F.coalesce("base_volume", F.lit(DEFAULT_BASE_VOLUME)).alias("usual_volume"),
        F.explode(calendar_days(end_date, days)).alias("trade_date"))
    steps = F.sum(F.signum(_draw(seed, "direction"))).over(days_of_symbol)

    def price(value: Column) -> Column:
        return F.round(F.greatest(value, F.lit(PRICE_FLOOR)), 4)

    rows = rows.withColumn("close_price", price(F.col("level") * F.exp(F.col("sigma") * steps)))
    before = F.lag("close_price", 1).over(days_of_symbol)
    rows = rows.withColumn("open_price", price(
        F.coalesce(before, "level") * F.exp(F.col("sigma") * _draw(seed, "gap") / 4)))
    # The range reaches past open and close by parts of a usual day's move.
    move = F.col("sigma") * F.col("close_price")
    rows = rows.withColumns({
        "high_price": F.round(F.greatest("open_price", "close_price")
                              + move * F.abs(_draw(seed, "above")), 4),
        "low_price": F.least("open_price", "close_price", price(
            F.least("open_price", "close_price") - move * F.abs(_draw(seed, "below")))),
        "volume": F.greatest(F.lit(1), F.round(
            F.col("usual_volume") * F.exp(_draw(seed, "volume") / 2))).cast("bigint"),
        "source": F.lit(S.SEED_SOURCE)})
    out = rows.select("symbol", "trade_date", "open_price", "high_price", "low_price",
                      "close_price", "volume", "source")
    extra = {"generated_at": F.lit(generated_at)} if generated_at else None
    return out.withColumn("raw_payload", payload_json(extra=extra))
