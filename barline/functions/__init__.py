"""Column expressions: per-row logic that stays inside Spark's generated code."""

from barline.functions.bars import composite_key, daily_range, daily_return_pct
from barline.functions.dates import coerce_trade_date, iso_date, strict_iso_date, weekdays_between
from barline.functions.payload import payload_json
from barline.functions.values import coerce_price, coerce_volume

__all__ = [
    "coerce_price", "coerce_trade_date", "coerce_volume", "composite_key", "daily_range",
    "daily_return_pct", "iso_date", "payload_json", "strict_iso_date", "weekdays_between",
]
