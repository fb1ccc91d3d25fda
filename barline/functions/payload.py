"""The raw_payload JSON object of normalised bar values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barline.functions.dates import iso_date


def payload_json(symbol: str = "symbol", trade_date: str = "trade_date",
                 open_: str = "open_price", high: str = "high_price", low: str = "low_price",
                 close: str = "close_price", volume: str = "volume",
                 extra: dict[str, Column] | None = None) -> Column:
    """JSON object with members symbol, trade_date (yyyy-MM-dd), open, high, low, close,
    volume holding the normalised values. NULL members are written as ``null``.
    ``extra`` adds members after the fixed ones (seeded bars add ``generated_at``)."""
    members = [
        F.col(symbol).alias("symbol"),
        iso_date(trade_date).alias("trade_date"),
        F.col(open_).alias("open"),
        F.col(high).alias("high"),
        F.col(low).alias("low"),
        F.col(close).alias("close"),
        F.col(volume).alias("volume"),
    ]
    for name, value in (extra or {}).items():
        members.append(value.alias(name))
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})
