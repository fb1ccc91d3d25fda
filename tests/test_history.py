"""Looking back over runs, compared with applying them one after another."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barline import schemas as S
from barline.operators import quality as Q
from barline.operators.correlation import commodity_correlation
from barline.operators.history import bar_versions
from barline.operators.models import model_tests, violating_model_rows
from barline.operators.replay import payload_mark
from barline.plans import history, reports
from barline.plans.deliveries import run_normalize_vendor_bars
from barline.plans.loading import run_raw_load_deliveries
from barline.sources import tables
from tests.conftest import tables_dir
from tests.oracle import assert_frames_match, duckdb_frame
from tests.test_runs import KEY, _passes, sequential_runs

VALUES = S.PUBLISHED_COLUMNS[:-1]


def test_versions_follow_each_delivery(spark):
    """Day 1 is re-sent unchanged, revised, removed and brought back; day 2 only stays."""
    day = [dt.date(2024, 1, d) for d in (1, 2)]
    landed = [dt.datetime(2024, 2, d) for d in (1, 2, 3, 3, 5)]
    raw = spark.createDataFrame([("A", d, 1.0, None, 1.0, 5.0, 7, "s") for d in day],
                                "symbol string, trade_date date, open_price double, high_price double,"
                                "low_price double, close_price double, volume bigint, source string")
    valid = spark.createDataFrame([(i, "A", day[0], day[0], t) for i, t in enumerate(landed)],
                                  "delivery_id bigint, symbol string, start_date date, end_date date,"
                                  "landed_at timestamp")
    closes = {0: 5.0, 1: 6.0, 2: 8.0, 4: 8.0}
    bars = spark.createDataFrame(
        [(i, day[0], 1.0, None, 1.0, c, 7, "s") for i, c in closes.items()],
        "delivery_id bigint, trade_date date, open_price double, high_price double,"
        "low_price double, close_price double, volume bigint, source string")
    got = bar_versions(raw, valid, bars).orderBy("trade_date", "version").collect()
    assert [(r.trade_date, r.version, r.close_price, r.delivery_id, r.valid_from, r.valid_to)
            for r in got] == [
        (day[0], 1, 5.0, None, None, landed[1]), (day[0], 2, 6.0, 1, landed[1], landed[2]),
        (day[0], 3, 8.0, 2, landed[2], landed[3]), (day[0], 4, 8.0, 4, landed[4], None),
        (day[1], 1, 5.0, None, None, None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_current_versions_are_the_loaded_table(spark, scale):
    folder = tables_dir(scale)
    versions = history.run_raw_bar_history(spark, folder)
    assert versions.count() == versions.select(*KEY, "version").distinct().count()
    assert_frames_match(versions.where("valid_to is null").select(*VALUES).toPandas(),
                        run_raw_load_deliveries(spark, folder).select(*VALUES).toPandas(), KEY)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lineage_and_retries_equal_sequential(spark, scale):
    folder, failed = tables_dir(scale), []
    raw, published = sequential_runs(folder, run_normalize_vendor_bars(spark, folder).toPandas(), failed)
    source = ["run_id", "delivery_id"]
    lineage = history.run_published_lineage(spark, folder)
    assert_frames_match(lineage.select(*KEY, *source).toPandas(), published[[*KEY, *source]], KEY)
    assert lineage.where("(delivery_id is null) <> (file_uri is null)").isEmpty()

    for start, end, symbols in failed:
        def inside(t):
            return t.symbol.isin(symbols) & (t.trade_date >= start) & (t.trade_date <= end)
        if _passes(raw[inside(raw)]):
            published = pd.concat([published[~inside(published)], raw[inside(raw)]], ignore_index=True)
    assert failed
    assert_frames_match(history.run_retry_failed_runs(spark, folder).select(*VALUES).toPandas(),
                        published[VALUES], KEY)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_violating_rows_explain_the_counts(spark, scale):
    folder = tables_dir(scale)
    rows = reports.run_violating_rows(spark, folder).groupBy("model", "test", "column_name").count()
    got = {tuple(r)[:3]: r[3] for r in rows.collect()}
    audit = Q.evaluate(tables.raw_bars(spark, folder), Q.RAW_SUITE).where("rule_no > 2")
    expected = {("raw", r.rule, r.column_name): r.unexpected_count for r in audit.collect()}
    tests = model_tests(tables.published_bars(spark, folder)).where("test in ('not_null', 'non_negative')")
    expected |= {(r.model, r.test, r.column_name): r.failures for r in tests.collect()}
    assert {k: n for k, n in got.items() if k[1] != "unique"} == {k: n for k, n in expected.items() if n}


def test_every_row_of_a_repeated_key_is_listed(spark, sf0001):
    published = tables.published_bars(spark, sf0001)
    twice = published.unionByName(published.orderBy(*KEY).limit(1))
    found = violating_model_rows(twice).where("test = 'unique' and model = 'staging'")
    assert found.count() == 2
    raw = tables.raw_bars(spark, sf0001)
    repeated = Q.violating_rows(raw.unionByName(raw.orderBy(*KEY).limit(1)), Q.RAW_SUITE, "raw")
    assert repeated.where("test = 'compound_unique'").count() == 2


def test_commodity_correlation(spark, sf001):
    got = reports.run_commodity_correlation(spark, sf001).toPandas()
    assert len(got) and got.correlation.dropna().between(-1, 1).all()
    assert_frames_match(got, duckdb_frame(sf001, reports.COMMODITY_CORRELATION_SQL),
                        ["commodity_a", "commodity_b"])


def test_correlation_of_an_unchanging_return_is_null(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    rows = [(s, d, 1.0, c) for s, closes in {"A": [1, 2, 3], "B": [2, 2, 2], "C": [3, 2, 1]}.items()
            for d, c in zip(days, map(float, closes))]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, open_price double, close_price double")
    listed = spark.createDataFrame([(s, s.lower()) for s in "ABC"], "symbol string, commodity string")
    got = commodity_correlation(bars, listed).withColumn("r", F.round("correlation", 9)).collect()
    assert {(r.commodity_a, r.commodity_b): (r.days, r.r) for r in got} == {
        ("a", "b"): (3, None), ("a", "c"): (3, -1.0), ("b", "c"): (3, None)}


def test_payload_mark_keeps_only_whether_there_is_one(spark):
    rows = spark.createDataFrame([(1, "long text"), (2, ""), (3, None)], "id int, raw_payload string")
    assert {tuple(r) for r in rows.select("id", payload_mark()).collect()} == {(1, ""), (2, ""), (3, None)}
