"""How the returns of commodities move together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.functions.bars import daily_return_pct


def commodity_returns(published: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each commodity's mean open-to-close return per day over its instruments' bars. Bars
    without a finite return and symbols that are no listed instrument are left out."""
    returns = (published.select("symbol", "trade_date", daily_return_pct().alias("return_pct"))
               .where(F.abs("return_pct") < float("inf")))
    return (returns.join(instruments.select("symbol", "commodity"), "symbol")
            .groupBy("commodity", "trade_date").agg(F.avg("return_pct").alias("return_pct")))


def commodity_correlation(published: DataFrame, instruments: DataFrame) -> DataFrame:
    """Pearson correlation of every two commodities over the days on which both have a return,
    at least two; NULL when one of them never changes on those days. Bars are reduced to a row per
    commodity and day before commodities meet."""
    daily = commodity_returns(published, instruments)
    a, b = (daily.select("trade_date", F.col("commodity").alias(f"commodity_{side}"),
                         F.col("return_pct").alias(side)) for side in "ab")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    corr = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    bounded = F.when(corr.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))
    return (a.join(b, "trade_date").where("commodity_a < commodity_b")
            .groupBy("commodity_a", "commodity_b")
            .agg(F.count(F.lit(1)).alias("days"), F.when(varies, bounded).alias("correlation"))
            .where("days >= 2"))
