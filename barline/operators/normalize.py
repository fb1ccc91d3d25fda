"""Vendor bar lines to raw-table records.

One select and one filter, no shuffle: the day comes from ``bar_date`` or else the
zone-less ``bar_ts``; lines with neither are dropped while lines with NULL prices stay;
NaN prices become NULL; volume is truncated toward zero; the payload holds the normalised
values. ``delivery_id`` and ``symbol`` pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline import schemas as S
from barline.functions.dates import coerce_trade_date, strict_iso_date
from barline.functions.payload import payload_json
from barline.functions.values import coerce_price, coerce_volume

NORMALIZED_COLUMNS = ["delivery_id", "symbol", "trade_date", "open_price", "high_price",
                      "low_price", "close_price", "volume", "source", "raw_payload"]

# Vendor headers of the measures, and the landed column of each.
VENDOR_HEADERS = {"Open": "open", "High": "high", "Low": "low", "Close": "close",
                  "Adj Close": "adj_close", "Volume": "volume"}


def landed_columns(cell: Callable[[str], Column]) -> list[Column]:
    """Day and measures of a vendor line in the landed layout; ``cell`` gives the cell under a
    header. A cell that cannot be read becomes NULL and spoils nothing else. The time of day and
    the zone behind a ``Date`` do not count."""
    def day(header: str) -> Column:
        return strict_iso_date(F.regexp_replace(F.trim(cell(header).cast("string")), "[ T].*$", ""))

    return [day("Date").alias("bar_date"),
            F.when(day("Datetime").isNotNull(), cell("Datetime").try_cast("timestamp_ntz"))
            .alias("bar_ts"),
            *(cell(header).try_cast("double").alias(name) for header, name in VENDOR_HEADERS.items())]


def from_vendor_frame(df: DataFrame, symbol: str | None = None) -> DataFrame:
    """Bring a vendor-style frame (``Date`` or ``Datetime``, ``Open`` ... ``Volume``) into the
    landed line layout, discarding other columns. Missing measures become NULL."""
    def cell(header: str, otherwise: str | None = None) -> Column:
        name = next((n for n in (header, VENDOR_HEADERS.get(header)) if n in df.columns), None)
        return F.col(f"`{name}`") if name else F.lit(otherwise).cast("string")

    return df.select(cell("delivery_id").cast("bigint").alias("delivery_id"),
                     cell("symbol", symbol).alias("symbol"), *landed_columns(cell))


def normalize_bars(lines: DataFrame) -> DataFrame:
    """Landed vendor lines to normalised records (see module doc)."""
    day = coerce_trade_date("bar_date", "bar_ts")
    base = lines.select(
        F.col("delivery_id"), F.col("symbol"), day.alias("trade_date"),
        coerce_price("open").alias("open_price"),
        coerce_price("high").alias("high_price"),
        coerce_price("low").alias("low_price"),
        coerce_price("close").alias("close_price"),
        coerce_volume("volume").alias("volume"),
    ).where(F.col("trade_date").isNotNull())
    return base.withColumns({
        "source": F.lit(S.VENDOR_SOURCE),
        "raw_payload": payload_json(),
    }).select(*NORMALIZED_COLUMNS)


def with_record_defaults(records: DataFrame) -> DataFrame:
    """Fill columns a record batch lacks: measures become NULL, ``source`` the vendor tag
    and ``raw_payload`` an empty object. A ``source`` column that is present but NULL is
    kept as it is."""
    defaults = {
        "open_price": F.lit(None).cast("double"), "high_price": F.lit(None).cast("double"),
        "low_price": F.lit(None).cast("double"), "close_price": F.lit(None).cast("double"),
        "volume": F.lit(None).cast("bigint"), "source": F.lit(S.VENDOR_SOURCE),
        "raw_payload": F.lit("{}"),
    }
    missing = {k: v for k, v in defaults.items() if k not in records.columns}
    return records.withColumns(missing) if missing else records
