"""Trailing-row Bollinger metrics of close price.

A row's frame is itself and the ``n - 1`` rows before it within its symbol, ordered by
trade date: rows, not days, so gaps are not filled. Mean and population deviation use the
frame's non-NULL closes; the frame size counts every row, NULL closes included.

The window is partitioned by symbol. Bar tables hold one row per (symbol, trade_date), so a
partition holds at most one row per calendar day of the symbol's history; that bound keeps
every window task small however many symbols or deliveries the tables hold. All metrics
share one frame, so Catalyst plans a single Window node after one exchange on symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_window(n: int, symbol: str = "symbol", order: str = "trade_date"):
    if n < 1:
        raise ValueError("window length must be at least 1")
    return Window.partitionBy(symbol).orderBy(order).rowsBetween(-(n - 1), Window.currentRow)


def percent_b(close: Column, lower: Column, upper: Column, volatility: Column) -> Column:
    """Position of close inside the bands; NULL unless the bands have positive width.
    Not clamped to 0..1."""
    return F.when((volatility > 0) & (upper > lower), (close - lower) / (upper - lower))


def with_bollinger(df: DataFrame, n: int = 20, k: float = 2.0, close: str = "close_price",
                   symbol: str = "symbol", order: str = "trade_date", sma_name: str = "sma_20",
                   mask_partial: bool = True) -> DataFrame:
    """Add ``window_size``, ``<sma_name>``, ``volatility``, ``upper_band``, ``lower_band``
    and ``percent_b``. With ``mask_partial`` the five metrics are NULL where the frame
    holds fewer than ``n`` rows."""
    w = trailing_window(n, symbol, order)
    size = F.count(F.lit(1)).over(w)
    mean = F.avg(F.col(close)).over(w)
    dev = F.stddev_pop(F.col(close)).over(w)
    out = df.withColumns({"window_size": size, "_mean": mean, "_dev": dev})
    full = F.col("window_size") == F.lit(n)
    mean_c = F.when(full, F.col("_mean")) if mask_partial else F.col("_mean")
    dev_c = F.when(full, F.col("_dev")) if mask_partial else F.col("_dev")
    out = out.withColumns({sma_name: mean_c, "volatility": dev_c})
    upper = F.col(sma_name) + F.lit(float(k)) * F.col("volatility")
    lower = F.col(sma_name) - F.lit(float(k)) * F.col("volatility")
    out = out.withColumns({"upper_band": upper, "lower_band": lower})
    out = out.withColumn("percent_b", percent_b(F.col(close), F.col("lower_band"),
                                                F.col("upper_band"), F.col("volatility")))
    return out.drop("_mean", "_dev")
