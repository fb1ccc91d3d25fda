"""Schemas and column lists of the bar tables, the vendor landing files and the models."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["symbol", "trade_date"]
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
MEASURE_COLUMNS = PRICE_COLUMNS + ["volume"]

# Tag written into `source` for bars loaded from vendor deliveries, and for seeded bars.
VENDOR_SOURCE = "yfinance"
SEED_SOURCE = "seed_sample_data"

RAW_COLUMNS = ["symbol", "trade_date", "open_price", "high_price", "low_price", "close_price",
               "volume", "source", "raw_payload", "ingested_at"]
PUBLISHED_COLUMNS = ["symbol", "trade_date", "open_price", "high_price", "low_price",
                     "close_price", "volume", "source", "published_at"]
STAGING_COLUMNS = ["symbol", "trade_date", "open_price", "high_price", "low_price",
                   "close_price", "volume", "data_source", "published_at"]
METRIC_COLUMNS = ["sma_20", "volatility", "upper_band", "lower_band", "percent_b"]
SNAPSHOT_COLUMNS = ["symbol", "trade_date", "open_price", "high_price", "low_price",
                    "close_price", "volume", "daily_range", "daily_return_pct", "sma_20",
                    "volatility", "upper_band", "lower_band", "percent_b", "data_source",
                    "published_at"]

# Columns a write must never leave NULL (besides the key).
RAW_REQUIRED = ["symbol", "trade_date", "source", "raw_payload", "ingested_at"]
PUBLISHED_REQUIRED = ["symbol", "trade_date", "source", "published_at"]

_BAR_FIELDS = [
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("source", T.StringType()),
]

RAW_SCHEMA = T.StructType(_BAR_FIELDS + [
    T.StructField("raw_payload", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PUBLISHED_SCHEMA = T.StructType(_BAR_FIELDS + [
    T.StructField("published_at", T.TimestampType()),
])

# One line of a landed vendor file. The day arrives in bar_date or bar_ts, per file.
VENDOR_BAR_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("bar_ts", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

# One manifest row per landed file: which symbol and window a run requested.
DELIVERY_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("commodity", T.StringType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("run_kind", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("file_uri", T.StringType()),
])

INSTRUMENT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("commodity", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("base_price", T.DoubleType()),
    T.StructField("daily_sigma", T.DoubleType()),
    T.StructField("base_volume", T.LongType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

# Normalised payload members, in the order they are written and compared.
PAYLOAD_MEMBERS = ["symbol", "trade_date", "open", "high", "low", "close", "volume"]

# Column defaults of the bar tables: source is the vendor tag unless given.
TABLE_DEFAULTS = {"source": VENDOR_SOURCE}

SNAPSHOT_SCHEMA = T.StructType(
    [f for f in PUBLISHED_SCHEMA.fields if f.name in ("symbol", "trade_date", "open_price",
                                                       "high_price", "low_price", "close_price",
                                                       "volume")]
    + [T.StructField(c, T.DoubleType()) for c in
       ["daily_range", "daily_return_pct", "sma_20", "volatility", "upper_band", "lower_band",
        "percent_b"]]
    + [T.StructField("data_source", T.StringType()), T.StructField("published_at", T.TimestampType())])

TABLE_SCHEMAS = {"raw": RAW_SCHEMA, "published": PUBLISHED_SCHEMA, "snapshot": SNAPSHOT_SCHEMA}
TABLE_REQUIRED = {"raw": RAW_REQUIRED, "published": PUBLISHED_REQUIRED,
                  "snapshot": ["symbol", "trade_date"]}
