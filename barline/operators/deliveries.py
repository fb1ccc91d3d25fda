"""The delivery manifest: window parsing, whole-delivery validation, load summaries and the
per-run scope envelope.

A delivery is one ``delivery_id`` of the manifest (identical repeated manifest rows count
once). Validation checks, in order: a usable window, unique trade dates among its bars,
and no bar outside its window. A rejected delivery changes no table; a valid delivery with
no bars still clears its window when loaded.

Bar statistics are computed in two aggregation steps, first per (delivery, day) and then
per delivery, so a day sent many times is pre-aggregated map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline.functions.dates import strict_iso_date, weekdays_between

REASON_BAD_WINDOW = "bad_window"
REASON_DUPLICATE_KEY = "duplicate_key"
REASON_OUT_OF_WINDOW = "out_of_window"


def distinct_deliveries(manifest: DataFrame) -> DataFrame:
    """One row per delivery_id; manifest copies share every value."""
    return manifest.dropDuplicates(["delivery_id"])


def parse_windows(manifest: DataFrame) -> DataFrame:
    """Add ``start_date``, ``end_date``, ``window_ok`` and ``weekdays`` to delivery rows."""
    start, end = strict_iso_date("window_start"), strict_iso_date("window_end")
    out = manifest.withColumns({"start_date": start, "end_date": end})
    ok = F.coalesce(F.col("start_date").isNotNull() & F.col("end_date").isNotNull() &
                    (F.col("end_date") >= F.col("start_date")), F.lit(False))
    out = out.withColumn("window_ok", ok)
    return out.withColumn("weekdays", F.when(F.col("window_ok"),
                                             weekdays_between("start_date", "end_date")))


def bar_stats(bars: DataFrame) -> DataFrame:
    """Per delivery: bar rows, whether a trade date repeats, first and last trade date."""
    per_day = bars.groupBy("delivery_id", "trade_date").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("delivery_id").agg(
        F.sum("n").cast("bigint").alias("bar_rows"),
        (F.max("n") > 1).alias("has_duplicate_day"),
        F.min("trade_date").alias("first_bar_date"),
        F.max("trade_date").alias("last_bar_date"),
    )


def marked_bar_stats(bars: DataFrame, mask: Column) -> DataFrame:
    """As ``bar_stats``, with the days of each delivery's bars and the ``mask`` of each bar in one
    array, ``marks``. Days sent many times are combined before the shuffle here as well."""
    per_delivery = bars.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("bar_rows"), F.collect_set(day_mark(mask)).alias("marks"),
        F.min("trade_date").alias("first_bar_date"), F.max("trade_date").alias("last_bar_date"))
    days = F.array_distinct(F.transform("marks", marked_day))
    return per_delivery.withColumn("has_duplicate_day", F.col("bar_rows") > F.size(days))


def day_mark(mask: Column) -> Column:
    """A row's ``trade_date`` and a mask of up to 16 bits in one bigint."""
    return F.shiftleft(F.unix_date("trade_date").cast("bigint"), 16).bitwiseOR(mask)


def marked_day(mark: Column) -> Column:
    """The day of a ``day_mark``, in days since 1970."""
    return F.shiftright(mark, 16)


def validate_deliveries(manifest: DataFrame, bars: DataFrame,
                        stats: DataFrame | None = None) -> DataFrame:
    """Every delivery with its parsed window, bar count and the first rejection reason
    (NULL when valid). ``bars`` are normalised bars carrying ``delivery_id``; ``stats`` are their
    ``bar_stats`` if these are at hand, whose further columns are kept."""
    parsed = parse_windows(distinct_deliveries(manifest))
    stats = bar_stats(bars) if stats is None else stats
    joined = parsed.join(stats, "delivery_id", "left")
    out_of_window = (F.col("first_bar_date") < F.col("start_date")) | \
        (F.col("last_bar_date") > F.col("end_date"))
    reason = (F.when(~F.col("window_ok"), F.lit(REASON_BAD_WINDOW))
              .when(F.coalesce(F.col("has_duplicate_day"), F.lit(False)), F.lit(REASON_DUPLICATE_KEY))
              .when(F.coalesce(out_of_window, F.lit(False)), F.lit(REASON_OUT_OF_WINDOW)))
    return joined.withColumns({
        "bar_rows": F.coalesce(F.col("bar_rows"), F.lit(0)).cast("bigint"),
        "reason": reason,
    }).drop("has_duplicate_day", "first_bar_date", "last_bar_date")


def rejections(validated: DataFrame) -> DataFrame:
    """Deliveries rejected whole, with the first reason that applies."""
    return validated.where(F.col("reason").isNotNull()).select(
        "delivery_id", "symbol", "reason", "bar_rows")


def valid_deliveries(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull())


def load_summary(validated: DataFrame) -> DataFrame:
    """Per valid delivery: commodity, symbol, window and rows it loads (0 included)."""
    return valid_deliveries(validated).select(
        "delivery_id", "run_id", "commodity", "symbol", "start_date", "end_date",
        F.col("bar_rows").alias("loaded_rows"), "landed_at")


def window_envelope(validated: DataFrame) -> DataFrame:
    """Per run with at least one valid delivery: latest landing of all its deliveries,
    earliest start and latest end of the valid ones, their sorted symbols, count and rows,
    and whether no delivery of the run was rejected."""
    valid = F.col("reason").isNull()
    per_run = validated.groupBy("run_id").agg(
        F.max("landed_at").alias("landed_at"),
        F.min(F.when(valid, F.col("start_date"))).alias("start_date"),
        F.max(F.when(valid, F.col("end_date"))).alias("end_date"),
        F.sort_array(F.collect_set(F.when(valid, F.col("symbol")))).alias("symbols"),
        F.count(F.when(valid, F.lit(1))).cast("bigint").alias("deliveries"),
        F.sum(F.when(valid, F.col("bar_rows"))).cast("bigint").alias("loaded_rows"),
        (F.count(F.when(~valid, F.lit(1))) == 0).alias("complete"),
    )
    return per_run.where(F.col("deliveries") > 0)


def delivery_bars(bars: DataFrame, valid: DataFrame) -> DataFrame:
    """Normalised bars of the given deliveries, with the delivery's landing time."""
    return bars.join(valid.select("delivery_id", "landed_at"), "delivery_id", "inner")
