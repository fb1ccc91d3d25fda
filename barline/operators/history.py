"""Versions of raw bars over time: what was known of a trading day at any past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline import schemas as S
from barline.operators.replay import window_cells

VERSIONED = ["open_price", "high_price", "low_price", "close_price", "volume", "source"]


def bar_versions(raw: DataFrame, valid: DataFrame, bars: DataFrame) -> DataFrame:
    """Every version that a (symbol, trade_date) had while the ``valid`` deliveries were applied
    to ``raw`` in landing order, each replacing its window.

    A delivery gives each day of its window a state: its bar, or none. A version begins where
    that state differs from the one before and lasts until the next change (``valid_to`` NULL:
    still current). Rows of ``raw`` are first versions without a delivery."""
    bar = F.struct(*VERSIONED).alias("bar")
    delivered = (window_cells(valid, carry=["landed_at"])
                 .join(bars.select("delivery_id", "trade_date", bar), ["delivery_id", "trade_date"], "left")
                 .select(*S.KEY, "delivery_id", F.col("landed_at").alias("valid_from"), "bar"))
    first = raw.select(*S.KEY, F.lit(None).cast("bigint").alias("delivery_id"),
                       F.lit(None).cast("timestamp").alias("valid_from"), bar)
    applied = Window.partitionBy(*S.KEY).orderBy(F.asc_nulls_first("valid_from"),
                                                 F.asc_nulls_first("delivery_id"))
    changes = (first.unionByName(delivered)
               .withColumn("before", F.lag("bar").over(applied))
               .where(~F.col("bar").eqNullSafe(F.col("before")))
               .withColumn("valid_to", F.lead("valid_from").over(applied)))
    return (changes.where(F.col("bar").isNotNull())
            .withColumn("version", F.row_number().over(applied).cast("bigint"))
            .select(*S.KEY, "version", "bar.*", "delivery_id", "valid_from", "valid_to"))
