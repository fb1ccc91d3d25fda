"""Which windows to request again from the vendor, because bars are missing or unusable there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline import schemas as S


def backfill_windows(instruments: DataFrame, raw: DataFrame) -> DataFrame:
    """The longest windows of successive market days on which an instrument lacks a sound bar while
    it is listed. A market day is one on which ``raw`` has any bar; other days neither part a window
    nor count. A bar is unsound without a close of at least 0.01 or with a negative volume."""
    days = raw.select("trade_date").distinct()
    # One row for each day of the calendar, so this window stays small and fits a broadcast. The days
    # of the instruments do not: their number is unknown before they are spread out.
    numbered = F.broadcast(days.withColumn("at", F.row_number().over(Window.orderBy("trade_date"))))
    last = F.lit(days.agg(F.max("trade_date")).first()[0]).cast("date")
    tasks = int(instruments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = (instruments.repartition(tasks, "symbol")
              .withColumn("until", F.least("delisted_on", last)).where("listed_on <= until")
              .select("symbol", F.explode(F.sequence("listed_on", "until")).alias("trade_date")))
    sound = F.coalesce((F.col("close_price") >= 0.01) & ~F.isnan("close_price"), F.lit(False)) & \
        F.coalesce(F.col("volume") >= 0, F.lit(True))
    bars = raw.select(*S.KEY, sound.alias("sound"))
    needed = (listed.join(numbered, "trade_date").join(bars, S.KEY, "left")
              .where("sound is null or not sound"))
    run = F.col("at") - F.row_number().over(Window.partitionBy("symbol").orderBy("at"))
    return (needed.withColumn("run", run).groupBy("symbol", "run").agg(
        F.min("trade_date").alias("start_date"), F.max("trade_date").alias("end_date"),
        F.count_if(F.col("sound").isNull()).alias("missing_days"),
        F.count("sound").alias("unsound_days")).drop("run"))
