"""Trades by the Bollinger bands and forecasts of volatility."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barline.operators.backtest import band_trades
from barline.operators.forecast import volatility_forecast
from barline.operators.models import daily_snapshot
from barline.plans import reports as R
from barline.sources import tables
from tests.conftest import tables_dir

SNAPSHOT = "symbol string, trade_date date, close_price double, sma_20 double, percent_b double"


def trade_row_by_row(rows):
    """The trades of one symbol, made bar after bar."""
    trades, bought = [], None
    for i, (symbol, day, close, mean, percent) in enumerate(rows):
        if close is None or mean is None or close != close:
            continue
        if bought is None:
            if percent is not None and percent < 0:
                bought = i
        elif close >= mean:
            entry = rows[bought]
            gain = (close - entry[2]) / entry[2] * 100 if entry[2] > 0 else None
            trades.append((symbol, entry[1], day, entry[2], close, i - bought, gain))
            bought = None
    if bought is not None:
        trades.append((rows[bought][0], rows[bought][1], None, rows[bought][2], None, None, None))
    return trades


def test_trades_match_a_walk_over_made_up_bars(spark):
    rng = random.Random(5)
    rows, expected = [], []
    for symbol in ("A", "B", "C", "D"):
        bars = []
        for n in range(120):
            close = rng.choice([None, float("nan"), -1.0, 0.0, *range(1, 12)])
            mean = rng.choice([None, 5.0, 6.0, 7.0])
            low = close is not None and close == close and mean is not None and close < mean - 3
            bars.append((symbol, dt.date(2020, 1, 1) + dt.timedelta(days=2 * n),
                         None if close is None else float(close), mean, -0.1 if low else None))
        rows += bars
        expected += trade_row_by_row(bars)
    rng.shuffle(rows)
    found = band_trades(spark.createDataFrame(rows, SNAPSHOT)).collect()
    assert len(expected) > 40 and any(t[2] is None for t in expected)
    assert sorted(map(tuple, found), key=lambda t: t[:2]) == sorted(expected, key=lambda t: t[:2])


def test_trades_of_an_empty_snapshot(spark):
    assert band_trades(spark.createDataFrame([], SNAPSHOT)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trades_of_the_published_history(spark, scale):
    rows = (daily_snapshot(tables.published_bars(spark, tables_dir(scale)))
            .select("symbol", "trade_date", "close_price", "sma_20", "percent_b").collect())
    expected = [t for symbol in {r.symbol for r in rows} for t in trade_row_by_row(
        sorted((tuple(r) for r in rows if r.symbol == symbol), key=lambda r: r[1]))]
    found = R.run_band_backtest(spark, tables_dir(scale)).collect()
    assert expected
    assert {tuple(t) for t in found} == set(expected) and len(found) == len(expected)


def test_forecast_beats_the_present_volatility(spark, sf001):
    bars = tables.published_bars(spark, sf001).select("symbol", "trade_date", "close_price")
    found = R.run_volatility_forecast(spark, sf001).join(bars, ["symbol", "trade_date"]).toPandas()
    assert found.forecast.between(0, 1e300).all() and found.trade_date.min() >= dt.date(2024, 1, 1)
    known = found[found.actual.notna()]
    assert len(known) >= 500

    def error(guess: pd.Series) -> float:
        return ((guess - known.actual).abs() / known.close_price).mean()

    assert error(known.forecast) <= 0.9 * error(known.naive)


def test_forecast_ignores_later_bars(spark, sf001):
    day = dt.date(2024, 9, 2)
    bars = tables.published_bars(spark, sf001)
    later = F.when(F.col("trade_date") > F.lit(day), F.col("close_price") * 3).otherwise(F.col("close_price"))
    before, after = (
        volatility_forecast(daily_snapshot(b), dt.date(2024, 1, 1)).where(F.col("trade_date") <= F.lit(day))
        .toPandas().set_index(["symbol", "trade_date"]).forecast.sort_index()
        for b in (bars, bars.withColumn("close_price", later)))
    assert len(before)
    pd.testing.assert_series_equal(before, after)


def test_forecast_without_a_past(spark):
    """Made-up bars that start after the first day to forecast: nothing to learn from."""
    days = [(dt.date(2024, 2, 1) + dt.timedelta(days=n), 10.0 + n % 3) for n in range(30)]
    rows = [("A", day, close, 1.0 if n >= 19 else None) for n, (day, close) in enumerate(days)]
    rows += [("B", days[0][0], 5.0, float("nan"))]
    found = volatility_forecast(spark.createDataFrame(
        rows, "symbol string, trade_date date, close_price double, volatility double"),
        dt.date(2024, 1, 1)).collect()
    assert len(found) == 12
    assert all(r.forecast == (1.0 if r.symbol == "A" else 0.0) and r.actual is None for r in found)
