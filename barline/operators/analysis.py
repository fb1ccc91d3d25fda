"""Longer bars, an index for each commodity, and bars that look wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barline import schemas as S

NEIGHBOURS = 5
SPIKE = 8


def _known(column: str) -> Column:
    return F.when(~F.isnan(column), F.col(column))


def period_bars(bars: DataFrame) -> DataFrame:
    """Weekly (Monday to Sunday) and monthly bars. NULL and NaN are passed over: the open is the
    first one known, the close the last."""
    periods = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("trade_date", p).alias("start_date"))
                        for p in ("week", "month")))

    def when_known(column: str) -> Column:
        return F.when(_known(column).isNotNull(), F.col("trade_date"))

    return (bars.select("*", F.inline(periods)).groupBy("symbol", "period", "start_date").agg(
        F.min_by("open_price", when_known("open_price")).alias("open_price"),
        F.max(_known("high_price")).alias("high_price"),
        F.min(_known("low_price")).alias("low_price"),
        F.max_by("close_price", when_known("close_price")).alias("close_price"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("days")))


def commodity_index(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each commodity's mean daily return over its instruments, and the index that starts at 100 and
    grows by it. Returns lead from one usable close of an instrument to the next."""
    close = F.col("close_price")
    usable = bars.where((close > 0) & (close < float("inf"))).join(
        instruments.select("symbol", "commodity"), "symbol")
    before = F.lag("close_price").over(Window.partitionBy("symbol").orderBy("trade_date"))
    daily = (usable.withColumn("r", close / before - 1).where("r is not null")
             .groupBy("commodity", "trade_date")
             .agg(F.count("r").alias("members"), F.avg("r").alias("daily_return")))
    so_far = Window.partitionBy("commodity").orderBy("trade_date")
    return daily.withColumn("index_level", 100 * F.exp(F.sum(F.log1p("daily_return")).over(so_far)))


def _median(values: Column) -> Column:
    """The median of a sorted array that is not empty."""
    n = F.size(values)
    return (F.get(values, ((n - 1) / 2).cast("int")) + F.get(values, (n / 2).cast("int"))) / 2


def suspect_bars(raw: DataFrame) -> DataFrame:
    """Bars that break no audit rule and still look wrong. ``range``: two known prices of the bar
    contradict each other. ``spike``: the close is further from the median close around it than SPIKE
    times the median distance there. Around a bar are NEIGHBOURS bars of its symbol on either side."""
    sound = raw.where("symbol is not null and trade_date is not null and raw_payload is not null "
                      "and close_price >= 0.01 and not isnan(close_price) "
                      "and coalesce(volume, 0) >= 0")
    alone = F.count(F.lit(1)).over(Window.partitionBy(*S.KEY)) == 1
    around = (Window.partitionBy("symbol").orderBy("trade_date")
              .rowsBetween(-NEIGHBOURS, NEIGHBOURS))
    closes = (sound.withColumn("_alone", alone).where("_alone")
              .withColumn("_near", F.sort_array(F.collect_list("close_price").over(around)))
              .withColumn("median_close", _median(F.col("_near")))
              .withColumn("_far", F.sort_array(F.transform(
                  "_near", lambda c: F.abs(c - F.col("median_close"))))))
    high, low, open_, close = (_known(f"{p}_price") for p in ("high", "low", "open", "close"))
    wrong = [high < low, open_ > high, close > high, open_ < low, close < low]
    reasons = F.array_compact(F.array(
        F.when(F.exists(F.array(*wrong), lambda w: F.coalesce(w, F.lit(False))), "range"),
        F.when(F.abs(close - F.col("median_close")) > SPIKE * _median(F.col("_far")), "spike")))
    return closes.select(*S.KEY, F.explode(reasons).alias("reason"), "close_price", "median_close")
