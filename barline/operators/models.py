"""The three models over the published table: staging, volatility metrics, daily snapshot.

Each model is a pure ``DataFrame -> DataFrame`` function so models compose into one
Catalyst plan. The snapshot is built fused: bars keep their own 20-row metrics, blanked
where the frame is short, which equals the left join of bars to the metrics model (keys are
unique) with one scan and one exchange instead of two scans and three exchanges.
``snapshot_by_join`` keeps the join form as a cross-check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline import schemas as S
from barline.functions.bars import composite_key, daily_range, daily_return_pct
from barline.operators.indicators import with_bollinger
from barline.operators.quality import broken_tests

METRICS_OUTPUT = ["symbol", "trade_date", "close_price", "sma_20", "volatility", "window_size",
                  "upper_band", "lower_band", "percent_b"]


def staging_view(published: DataFrame) -> DataFrame:
    """Published bars unchanged, with ``source`` named ``data_source``."""
    return published.select(
        "symbol", "trade_date", "open_price", "high_price", "low_price", "close_price",
        "volume", F.col("source").alias("data_source"), "published_at")


def bollinger_metrics(bars: DataFrame, n: int = 20, k: float = 2.0,
                      sma_name: str = "sma_20") -> DataFrame:
    """Rows whose ``n``-row frame is full, with mean, population deviation, bands and
    percent_b. ``window_size`` is ``n`` on every output row."""
    narrowed = bars.select("symbol", "trade_date", "close_price")
    out = with_bollinger(narrowed, n=n, k=k, sma_name=sma_name, mask_partial=False)
    out = out.where(F.col("window_size") == F.lit(n))
    return out.select("symbol", "trade_date", "close_price", sma_name, "volatility",
                      F.col("window_size").cast("bigint").alias("window_size"),
                      "upper_band", "lower_band", "percent_b")


def volatility_metrics(bars: DataFrame) -> DataFrame:
    """The 20-row, two-deviation metrics model."""
    return bollinger_metrics(bars, 20, 2.0, "sma_20")


def daily_snapshot(published: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Every published bar with daily range, open-to-close return and n-row metrics
    (NULL while the frame is short)."""
    staged = staging_view(published)
    out = with_bollinger(staged, n=n, k=k, sma_name="sma_20", mask_partial=True)
    out = out.withColumns({"daily_range": daily_range(),
                           "daily_return_pct": daily_return_pct()})
    return out.select(*S.SNAPSHOT_COLUMNS)


def snapshot_by_join(published: DataFrame) -> DataFrame:
    """The snapshot as a left join of staged bars to the metrics model."""
    staged = staging_view(published)
    metrics = volatility_metrics(staged).select("symbol", "trade_date", *S.METRIC_COLUMNS)
    joined = staged.join(metrics, ["symbol", "trade_date"], "left")
    joined = joined.withColumns({"daily_range": daily_range(),
                                 "daily_return_pct": daily_return_pct()})
    return joined.select(*S.SNAPSHOT_COLUMNS)


# Columns each model must never leave NULL.
MODEL_NOT_NULL = {
    "staging": ["symbol", "trade_date", "close_price", "data_source", "published_at"],
    "metrics": ["symbol", "trade_date", "close_price", "sma_20", "volatility", "upper_band",
                "lower_band"],
    "snapshot": ["symbol", "trade_date", "close_price"],
}
KEY_TEXT = "symbol-trade_date"
MODEL_TEST_COLUMNS = ["model", "test", "column_name", "failures", "passed"]


def model_statistics(published: DataFrame, n: int = 20) -> DataFrame:
    """One row of counts behind every model test, from one scan and one window pass:
    staging and snapshot rows are the published rows, metric rows those with a full frame.
    The key text ``symbol-yyyy-MM-dd`` is injective (the date part has a fixed width), so
    grouping on (symbol, trade_date) counts the same duplicates while reusing the window's
    partitioning on symbol: no second exchange."""
    staged = staging_view(published)
    framed = with_bollinger(staged, n=n, mask_partial=False)
    metric = F.col("window_size") == F.lit(n)
    flags = {"_n": F.lit(1), "_m": metric.cast("int"),
             "_neg": (metric & (F.col("volatility") < 0)).cast("int")}
    for c in MODEL_NOT_NULL["staging"]:
        flags[f"_s_{c}"] = F.col(c).isNull().cast("int")
    for c in MODEL_NOT_NULL["metrics"]:
        flags[f"_m_{c}"] = (metric & F.col(c).isNull()).cast("int")
    keyed = framed.select("symbol", "trade_date", *[v.alias(k) for k, v in flags.items()])
    per_key = keyed.groupBy("symbol", "trade_date").agg(*[F.sum(k).alias(k) for k in flags])
    has_key = composite_key().isNotNull()
    return per_key.agg(
        *[F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias(k) for k in flags],
        F.count_if(has_key & (F.col("_n") > 1)).cast("bigint").alias("_dup_rows_key"),
        F.count_if(has_key & (F.col("_m") > 1)).cast("bigint").alias("_dup_metric_key"))


def model_tests(published: DataFrame, snapshot_columns: list[str] | None = None) -> DataFrame:
    """One row per model test: not_null per required column, unique key text, non-negative
    volatility, has_rows per model and the snapshot's metric columns."""
    stats = model_statistics(published)
    present = set(snapshot_columns if snapshot_columns is not None else S.SNAPSHOT_COLUMNS)
    missing = sum(1 for c in S.METRIC_COLUMNS if c not in present)
    tests = []
    for c in MODEL_NOT_NULL["staging"]:
        tests.append(("staging", "not_null", c, F.col(f"_s_{c}")))
    for c in MODEL_NOT_NULL["metrics"]:
        tests.append(("metrics", "not_null", c, F.col(f"_m_{c}")))
    for c in MODEL_NOT_NULL["snapshot"]:
        tests.append(("snapshot", "not_null", c, F.col(f"_s_{c}")))
    tests += [
        ("staging", "unique", KEY_TEXT, F.col("_dup_rows_key")),
        ("metrics", "unique", KEY_TEXT, F.col("_dup_metric_key")),
        ("snapshot", "unique", KEY_TEXT, F.col("_dup_rows_key")),
        ("metrics", "non_negative", "volatility", F.col("_neg")),
        ("staging", "has_rows", "*", F.when(F.col("_n") == 0, 1).otherwise(0)),
        ("metrics", "has_rows", "*", F.when(F.col("_m") == 0, 1).otherwise(0)),
        ("snapshot", "has_rows", "*", F.when(F.col("_n") == 0, 1).otherwise(0)),
        ("snapshot", "has_columns", "*", F.lit(missing)),
    ]
    structs = [F.struct(F.lit(m).alias("model"), F.lit(t).alias("test"), F.lit(c).alias("column_name"),
                        v.cast("bigint").alias("failures"), (v == 0).alias("passed"))
               for m, t, c, v in tests]
    return stats.select(F.inline(F.array(*structs)))


def violating_model_rows(published: DataFrame, n: int = 20) -> DataFrame:
    """The rows behind failed not_null, unique and non_negative model tests: one for each row and
    test it breaks, from one window pass. For unique, every row of a repeated key."""
    framed = with_bollinger(staging_view(published), n=n, mask_partial=False)
    metric = F.col("window_size") == F.lit(n)
    key = Window.partitionBy(*S.KEY)
    counted = framed.withColumns({"_rows": F.count(F.lit(1)).over(key),
                                  "_metric_rows": F.count_if(metric).over(key)})
    within = {"staging": F.lit(True), "metrics": metric, "snapshot": F.lit(True)}
    tests = [(model, "not_null", c, within[model] & F.col(c).isNull())
             for model, columns in MODEL_NOT_NULL.items() for c in columns]
    tests += [(model, "unique", KEY_TEXT, within[model] & composite_key().isNotNull() &
               (F.col("_metric_rows" if model == "metrics" else "_rows") > 1)) for model in within]
    tests.append(("metrics", "non_negative", "volatility", metric & (F.col("volatility") < 0)))
    return (counted.withColumn("_test", F.explode(broken_tests(tests)))
            .select("_test.model", "_test.test", "_test.column_name", *S.KEY, "close_price", "volume"))
