import datetime as dt

import pytest
from pyspark.sql import functions as F

from barline.operators.synthetic import synthetic_bars, trading_calendar
from barline.plans import seed as SD
from barline.plans import loading as L
from barline.sources import tables


def test_calendar(spark):
    days = [r.trade_date for r in trading_calendar(spark, dt.date(2025, 1, 31), 45).collect()]
    assert len(days) == 45 and days[0] == dt.date(2024, 12, 2) and days[-1] == dt.date(2025, 1, 31)
    assert all(d.weekday() < 5 for d in days) and days == sorted(days)
    with pytest.raises(ValueError):
        trading_calendar(spark, dt.date(2025, 1, 31), 0)


def test_synthetic_laws_and_partition_independence(spark, sf001):
    inst = tables.instruments(spark, sf001)
    a = synthetic_bars(inst, dt.date(2025, 1, 31), 45, 42).drop("raw_payload")
    b = synthetic_bars(inst.repartition(7), dt.date(2025, 1, 31), 45, 42).drop("raw_payload")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    broken = a.where(
        (F.col("low_price") > F.least("open_price", "close_price")) |
        (F.greatest("open_price", "close_price") > F.col("high_price")) |
        (F.col("low_price") < 0.01) | (F.col("volume") < 1) |
        (F.round("close_price", 4) != F.col("close_price")))
    assert broken.count() == 0
    assert a.count() == inst.count() * 45
    c = synthetic_bars(inst, dt.date(2025, 1, 31), 45, 7).drop("raw_payload")
    assert c.exceptAll(a).count() > 0


def test_seed_job(spark, sf001):
    got = SD.run_seed_sample_history(spark, sf001)
    assert got.columns == ["symbol", "trade_date", "open_price", "high_price", "low_price",
                           "close_price", "volume", "source"]
    n_inst = tables.instruments(spark, sf001).count()
    assert got.count() == 45 * n_inst
    assert got.groupBy("symbol", "trade_date").count().where("count > 1").count() == 0


def test_seed_replaces_and_publishes(spark, sf0001):
    ws = L.open_tables(spark, sf0001, "test_seed")
    inst = tables.instruments(spark, sf0001)
    seeded = SD.seed_history(ws, inst, dt.date(2025, 1, 31), 20, 42)
    window = (F.col("trade_date") >= "2025-01-06") & (F.col("trade_date") <= "2025-01-31")
    raw_in = ws.raw.read().where(window)
    assert raw_in.where(F.col("source") != "seed_sample_data").join(
        inst.select("symbol"), "symbol", "left_semi").count() == 0
    pub_in = ws.published.read().where(window)
    assert pub_in.count() == raw_in.count() == seeded.count()
    assert seeded.where(~F.col("raw_payload").contains("generated_at")).count() == 0
    with pytest.raises(ValueError):
        SD.seed_history(ws, inst, dt.date(2025, 1, 31), 19, 42)
