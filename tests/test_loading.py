import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barline import schemas as S
from barline.operators import deliveries as D
from barline.operators.scope import Scope
from barline.plans import loading as L
from barline.plans.deliveries import run_normalize_vendor_bars, validated
from barline.sources.store import BarTable, WriteRejected
from tests.conftest import tables_dir
from tests.oracle import assert_frames_match

SCALES = ["sf0.01", "odd"]
KEY = ["symbol", "trade_date"]


def _pd(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def _sequential_load(raw, deliveries, bars, order):
    """Apply deliveries one at a time: the behaviour the closed form must equal."""
    raw = raw.copy()
    by_delivery = {k: g for k, g in bars.groupby("delivery_id")}
    for d in deliveries.sort_values(order).itertuples():
        inside = (raw["symbol"] == d.symbol) & (raw["trade_date"] >= d.start_date) & \
            (raw["trade_date"] <= d.end_date)
        raw = raw[~inside]
        g = by_delivery.get(d.delivery_id)
        if g is not None:
            add = g.drop(columns=["delivery_id"]).assign(symbol=d.symbol, ingested_at=d.landed_at)
            raw = pd.concat([raw, add[S.RAW_COLUMNS]], ignore_index=True)
    return raw.reset_index(drop=True)


def _tz_naive(df):
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_raw_load_deliveries_equals_sequential(spark, scale):
    folder = tables_dir(scale)
    v = validated(spark, folder)
    ok = D.valid_deliveries(v).select("delivery_id", "symbol", "start_date", "end_date",
                                      "landed_at").toPandas()
    bars = run_normalize_vendor_bars(spark, folder).toPandas()
    raw = _tz_naive(_pd(folder, "raw_bars"))
    expected = _sequential_load(raw, _tz_naive(ok), bars, ["landed_at", "delivery_id"])
    got = L.run_raw_load_deliveries(spark, folder).toPandas()
    assert_frames_match(got, expected[S.RAW_COLUMNS], KEY)


def test_load_is_idempotent_and_resumable(spark, sf001):
    validated_df, bars = L.valid_with_bars(spark, sf001)
    ws = L.open_tables(spark, sf001, "test_idempotent")
    valid = D.valid_deliveries(validated_df)
    L.load_deliveries(ws.raw, valid, bars)
    once = ws.raw.read().toPandas()
    L.load_deliveries(ws.raw, valid, bars)
    twice = ws.raw.read().toPandas()
    assert_frames_match(twice, once, KEY)


def test_replace_window_semantics(spark):
    ts = dt.datetime(2024, 1, 1)
    base = [(s, dt.date(2024, 5, d), 1.0, 1.0, 1.0, 1.0, 1, "yfinance", "{}", ts)
            for s in ("A", "O'X") for d in (1, 2, 3, 6)] + \
        [("A", dt.date(2024, 6, 3), 1.0, 1.0, 1.0, 1.0, 1, "yfinance", "{}", ts)]
    folder = f"{spark.sparkContext.getCheckpointDir()}/replace-semantics"
    table = BarTable(spark, folder, "raw")
    table.create(spark.createDataFrame(base, S.RAW_SCHEMA))
    scope = Scope.of("2024-05-01", "2024-05-31", ["O'X"])
    batch = spark.createDataFrame(
        [("O'X", dt.date(2024, 5, 2), 2.0, 2.0, 2.0, 2.0, 2, "yfinance", "{}", ts)], S.RAW_SCHEMA)
    assert table.replace_scope(scope, batch) == 1
    assert table.replace_scope(scope, batch) == 1
    rows = {(r.symbol, r.trade_date): r.close_price for r in table.read().collect()}
    assert rows[("O'X", dt.date(2024, 5, 2))] == 2.0
    assert ("O'X", dt.date(2024, 5, 1)) not in rows and len(rows) == 6
    # An empty batch clears a whole month partition.
    assert L.clear_raw_window(table, Scope.of("2024-06-01", "2024-06-30", ["A"])) == 0
    assert table.read().where(F.col("trade_date") >= "2024-06-01").count() == 0
    # A duplicate key, a NULL key or a row outside the window rejects the whole write.
    dup = batch.unionByName(batch)
    outside = spark.createDataFrame(
        [("O'X", dt.date(2024, 7, 2), 2.0, 2.0, 2.0, 2.0, 2, "yfinance", "{}", ts)], S.RAW_SCHEMA)
    null_key = spark.createDataFrame(
        [(None, dt.date(2024, 5, 2), 2.0, 2.0, 2.0, 2.0, 2, "yfinance", "{}", ts)], S.RAW_SCHEMA)
    before = sorted(table.read().collect())
    for bad in (dup, outside, null_key):
        with pytest.raises(WriteRejected):
            table.replace_scope(scope, bad)
    assert sorted(table.read().collect()) == before
    with pytest.raises(ValueError):
        Scope.of("2024-05-02", "2024-05-01")


@pytest.mark.parametrize("scale", SCALES)
def test_publish_jobs_brute_force(spark, scale):
    folder = tables_dir(scale)
    raw, pub = _tz_naive(_pd(folder, "raw_bars")), _tz_naive(_pd(folder, "published_bars"))
    start, end = dt.date(2024, 4, 1), dt.date(2024, 6, 28)
    for job, symbols in ((L.run_publish_symbols, ["HQX=F"]), (L.run_publish_all_symbols, None)):
        in_r = (raw.trade_date >= start) & (raw.trade_date <= end)
        in_p = (pub.trade_date >= start) & (pub.trade_date <= end)
        if symbols:
            in_r &= raw.symbol.isin(symbols)
            in_p &= pub.symbol.isin(symbols)
        got = job(spark, folder).toPandas()
        stamps = got.merge(raw[in_r][KEY], on=KEY)["published_at"].unique()
        assert len(stamps) <= 1
        exp = pd.concat([pub[~in_p], raw[in_r][S.PUBLISHED_COLUMNS[:-1]].assign(
            published_at=stamps[0] if len(stamps) else None)], ignore_index=True)
        assert_frames_match(got, exp[S.PUBLISHED_COLUMNS], KEY)
    rec = L.run_reconcile_counts(spark, folder).first()
    assert rec.agree and rec.raw_rows == rec.reported_rows == rec.published_rows


@pytest.mark.parametrize("scale", SCALES)
def test_clear_and_replace_jobs_brute_force(spark, scale):
    folder = tables_dir(scale)
    raw = _tz_naive(_pd(folder, "raw_bars"))
    inside = (raw.symbol == "HQX=F") & (raw.trade_date >= dt.date(2024, 6, 3)) & \
        (raw.trade_date <= dt.date(2024, 6, 28))
    assert_frames_match(L.run_raw_clear_window(spark, folder).toPandas(), raw[~inside], KEY)

    v = validated(spark, folder)
    choice = L.reload_choice(v, "HQX=F")
    got = L.run_raw_replace_window(spark, folder).toPandas()
    if choice is None:
        assert_frames_match(got, raw, KEY)
        return
    bars = run_normalize_vendor_bars(spark, folder).toPandas()
    batch = bars[bars.delivery_id == choice.delivery_id]
    outside = (batch.trade_date < choice.start_date) | (batch.trade_date > choice.end_date)
    if batch.trade_date.duplicated().any() or outside.any():
        assert_frames_match(got, raw, KEY)
        return
    inside = (raw.symbol == "HQX=F") & (raw.trade_date >= choice.start_date) & \
        (raw.trade_date <= choice.end_date)
    stamp = got.merge(batch[KEY].assign(symbol="HQX=F"), on=KEY)["ingested_at"].unique()
    assert len(stamp) <= 1
    exp = pd.concat([raw[~inside], batch.drop(columns=["delivery_id"]).assign(
        symbol="HQX=F", ingested_at=stamp[0] if len(stamp) else None)], ignore_index=True)
    assert_frames_match(got, exp[S.RAW_COLUMNS], KEY)


def test_ensure_tables(spark, sf0001):
    got = L.run_ensure_tables(spark, sf0001).toPandas()
    raw = got[got.table_name == "raw_bars"].sort_values("position")
    assert list(raw.column_name) == S.RAW_COLUMNS
    pub = got[got.table_name == "published_bars"].sort_values("position")
    assert list(pub.column_name) == S.PUBLISHED_COLUMNS
    req = set(got[got.required].column_name)
    assert req == {"symbol", "trade_date", "source", "raw_payload", "ingested_at", "published_at"}
    assert dict(zip(raw.column_name, raw.data_type))["volume"] == "bigint"
