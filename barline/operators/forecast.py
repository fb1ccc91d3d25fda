"""Forecasts of a symbol's volatility over its next 20 rows.

Volatility is taken relative to the close, so that all symbols can share one model. A linear
regression on logarithms weighs what a row knows of its symbol: the volatility now, its mean over
longer spans, and the size of the daily moves. It learns from rows whose outcome was known before
the first day that is forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AHEAD = 20
SPANS = (60, 250)
LEAST = 1e-6
MOST = 1e6


def _log(ratio: Column) -> Column:
    """The logarithm of a ratio, kept finite; NULL and NaN count as the least ratio."""
    known = F.when(~F.isnan(ratio), ratio)
    return F.log(F.least(F.greatest(F.coalesce(known, F.lit(LEAST)), F.lit(LEAST)), F.lit(MOST)))


def _with_features(snapshot: DataFrame) -> tuple[DataFrame, list[str]]:
    """Snapshot rows with what each knows by its day, and with its outcome ``AHEAD`` rows later."""
    rows = Window.partitionBy("symbol").orderBy("trade_date")
    close = F.col("close_price")
    usable = (close > 0) & (close < float("inf"))
    ratio = F.col("volatility") / close
    known = snapshot.select("symbol", "trade_date", "close_price", "volatility").withColumns({
        "ratio": F.when(usable & ~F.isnan(ratio), ratio),
        "move": F.when(usable & (F.lag(close).over(rows) > 0), F.abs(F.log(close / F.lag(close).over(rows)))),
        "actual": F.lead("volatility", AHEAD).over(rows),
        "actual_date": F.lead("trade_date", AHEAD).over(rows)})
    features = {"log_now": _log(F.col("ratio"))}
    for span in (AHEAD, *SPANS):
        trailing = rows.rowsBetween(-(span - 1), 0)
        features[f"log_move_{span}"] = _log(F.avg("move").over(trailing))
        if span > AHEAD:
            features[f"log_ratio_{span}"] = _log(F.avg("ratio").over(trailing))
    return known.withColumns(features), list(features)


def volatility_forecast(snapshot: DataFrame, first_day: dt.date) -> DataFrame:
    """``naive`` (the volatility now), ``forecast`` and ``actual`` for each row from ``first_day`` on
    with a volatility and a positive close. With no earlier outcomes to learn from, the forecast is
    the volatility now, or 0 if that is not finite."""
    rows, features = _with_features(snapshot)
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(
        rows.where("volatility is not null and close_price > 0"))
    past = rows.where((F.col("actual_date") < F.lit(first_day)) & (F.col("actual") > 0)
                      & (F.col("ratio") > 0)).withColumn("label", _log(F.col("actual") / F.col("close_price")))
    now = rows.where(F.col("trade_date") >= F.lit(first_day))
    naive = F.when(F.abs("volatility") < float("inf"), F.col("volatility")).otherwise(0.0)
    if past.isEmpty():
        now = now.withColumn("forecast", naive)
    else:
        model = LinearRegression(regParam=1e-4, solver="normal").fit(past.select("features", "label"))
        now = model.transform(now).withColumn("guess", F.exp("prediction") * F.col("close_price"))
        now = now.withColumn("forecast", F.when(F.col("guess") < float("inf"), F.col("guess")).otherwise(naive))
    return now.select("symbol", "trade_date", F.col("volatility").alias("naive"), "forecast", "actual")
