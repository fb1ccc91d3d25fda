"""Trades that the Bollinger bands would have made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def band_trades(snapshot: DataFrame) -> DataFrame:
    """Buy at the first close below the lower band, sell at the next close at or above the mean.

    Each such close ends a stretch of its symbol's rows, whether anything was held or not. So a
    stretch holds one trade at most: from its first close below the band to its last row. A trade
    still open has no exit. NULL and NaN closes neither buy nor sell."""
    rows = Window.partitionBy("symbol").orderBy("trade_date")
    close = F.col("close_price")
    sells = F.coalesce((close >= F.col("sma_20")) & ~F.isnan(close), F.lit(False))
    day = F.struct("trade_date", "close_price", "row")
    stretches = (snapshot.select("symbol", "trade_date", "close_price", "percent_b", sells.alias("sells"))
                 .withColumns({"row": F.row_number().over(rows),
                               "sold": F.count_if("sells").over(rows)})
                 .withColumn("stretch", F.col("sold") - F.col("sells").cast("int"))
                 .groupBy("symbol", "stretch")
                 .agg(F.min_by(day, F.when(F.col("percent_b") < 0, F.col("trade_date"))).alias("buy"),
                      F.min_by(day, F.when(F.col("sells"), F.col("trade_date"))).alias("sell")))
    paid, got = F.col("buy.close_price"), F.col("sell.close_price")
    return stretches.where("buy is not null").select(
        "symbol", F.col("buy.trade_date").alias("entry_date"), F.col("sell.trade_date").alias("exit_date"),
        paid.alias("entry_close"), got.alias("exit_close"),
        (F.col("sell.row") - F.col("buy.row")).cast("bigint").alias("rows_held"),
        F.when(paid > 0, (got - paid) / paid * 100).alias("return_pct"))
