"""Per-bar derived values of the snapshot mart and the model key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barline.functions.dates import iso_date


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def daily_range(high: Column | str = "high_price", low: Column | str = "low_price") -> Column:
    """High minus low; NULL when either is NULL."""
    return _col(high) - _col(low)


def daily_return_pct(open_: Column | str = "open_price",
                     close: Column | str = "close_price") -> Column:
    """Same-day open-to-close return in percent; NULL unless open is positive."""
    o, c = _col(open_), _col(close)
    return F.when(o > 0, (c - o) / o * 100)


def composite_key(symbol: Column | str = "symbol", day: Column | str = "trade_date") -> Column:
    """``symbol-yyyy-MM-dd``; NULL when either part is NULL."""
    return F.concat(_col(symbol), F.lit("-"), iso_date(_col(day)))
