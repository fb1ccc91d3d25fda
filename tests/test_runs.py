import datetime as dt
import pathlib
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barline import schemas as S
from barline.plans import ingest as IG
from barline.plans import loading as L
from barline.plans.deliveries import run_normalize_vendor_bars
from barline.plans.runs import apply_runs, publish_runs
from barline.operators import deliveries as D
from barline.operators import models as M
from barline.operators import quality as Q
from barline.operators.normalize import normalize_bars
from barline.operators.replay import BAR_VALUES, run_deciders, states_as_of
from barline.sources import tables
from barline.streaming.ingest import drain
from tests.conftest import tables_dir
from tests.oracle import assert_frames_match
from tests.test_checks_and_reports import _brute_validated

KEY = ["symbol", "trade_date"]


def _naive(df):
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return out


def _passes(scope_rows):
    if len(scope_rows) == 0:
        return False
    r = scope_rows
    if r["symbol"].isna().any() or r["trade_date"].isna().any() or r["close_price"].isna().any():
        return False
    if r["raw_payload"].isna().any() or (r["close_price"] < 0.01).any():
        return False
    if (r["volume"].dropna() < 0).any() or r.duplicated(KEY).any():
        return False
    return True


def sequential_runs(folder, bars, failed=None):
    """Write-audit-publish run by run, the behaviour the set-based job must equal. Rows also tell
    the run and delivery that they came from; ``failed`` collects the scopes that fail."""
    raw = _naive(pd.read_parquet(f"{folder}/raw_bars.parquet"))
    pub = _naive(pd.read_parquet(f"{folder}/published_bars.parquet"))
    val = _naive(_brute_validated(folder))
    by_delivery = {k: g for k, g in bars.groupby("delivery_id")}
    order = []
    for run_id, g in val.groupby("run_id"):
        if g["reason"].isna().any():
            order.append((g["landed_at"].max(), run_id))
    for run_landed, run_id in sorted(order):
        g = val[val.run_id == run_id].sort_values(["landed_at", "delivery_id"])
        ok = g[g["reason"].isna()]
        for d in ok.itertuples():
            inside = (raw.symbol == d.symbol) & (raw.trade_date >= d.start_date) & (raw.trade_date <= d.end_date)
            raw = raw[~inside]
            b = by_delivery.get(d.delivery_id)
            if b is not None:
                raw = pd.concat([raw, b.assign(symbol=d.symbol, ingested_at=d.landed_at)[
                    [*S.RAW_COLUMNS, "delivery_id"]]], ignore_index=True)
        if g["reason"].notna().any():
            continue
        start, end, symbols = ok.start_date.min(), ok.end_date.max(), set(ok.symbol)
        in_raw = raw.symbol.isin(symbols) & (raw.trade_date >= start) & (raw.trade_date <= end)
        if not _passes(raw[in_raw]):
            if failed is not None:
                failed.append((start, end, symbols))
            continue
        in_pub = pub.symbol.isin(symbols) & (pub.trade_date >= start) & (pub.trade_date <= end)
        new = raw[in_raw].reindex(columns=[*S.PUBLISHED_COLUMNS[:-1], "delivery_id"]).assign(
            published_at=run_landed, run_id=run_id)
        pub = pd.concat([pub[~in_pub], new], ignore_index=True)
    return raw.reset_index(drop=True), pub.reset_index(drop=True)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_apply_runs_equals_sequential(spark, scale):
    folder = tables_dir(scale)
    bars_pd = run_normalize_vendor_bars(spark, folder).toPandas()
    exp_raw, exp_pub = sequential_runs(folder, bars_pd)
    bars = run_normalize_vendor_bars(spark, folder)
    validated = D.validate_deliveries(tables.deliveries(spark, folder), bars)
    result = apply_runs(tables.raw_bars(spark, folder), tables.published_bars(spark, folder),
                        validated, bars)
    assert_frames_match(result.raw.toPandas(), exp_raw[S.RAW_COLUMNS], KEY)
    assert_frames_match(result.published.toPandas(), exp_pub[S.PUBLISHED_COLUMNS], KEY)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streamed_ingest_equals_sequential(spark, scale):
    folder = tables_dir(scale)
    bars_pd = run_normalize_vendor_bars(spark, folder).toPandas()
    _, exp_pub = sequential_runs(folder, bars_pd)
    got = IG.run_ingest_on_arrival(spark, folder).toPandas()
    assert_frames_match(got, exp_pub[S.PUBLISHED_COLUMNS], KEY)


def _ingestor(spark, folder, name):
    ws = L.open_tables(spark, folder, name)
    return ws, IG.folder_ingestor(ws)


def _arrive(spark, landing, name, rows):
    rows.coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")


def test_arrivals_in_any_order_equal_sequential(spark, sf0001, tmp_path):
    """Files arrive in three drains: newer runs before older ones, and the files of many runs
    apart from each other. A last drain finds nothing new."""
    ws, ingestor = _ingestor(spark, sf0001, "test_arrivals")
    part = 2 - F.pmod(F.xxhash64("delivery_id"), F.lit(3))
    for turn in range(3):
        for name in ("deliveries", "vendor_bars"):
            _arrive(spark, tmp_path, name, tables.read_table(spark, sf0001, name).where(part == turn))
        drain(ingestor, str(tmp_path))
    bars_pd = run_normalize_vendor_bars(spark, sf0001).toPandas()
    raw, published = sequential_runs(sf0001, bars_pd)
    assert_frames_match(ws.raw.read().toPandas(), raw[S.RAW_COLUMNS], KEY)
    assert_frames_match(ws.published.read().toPandas(), published[S.PUBLISHED_COLUMNS], KEY)
    whole = IG.run_run_outcomes(spark, sf0001)
    assert_frames_match(ingestor.processed_runs().select(*whole.columns).toPandas(),
                        whole.toPandas(), ["run_id"])
    assert ingestor.step() is False
    assert "raw_payload" not in ingestor.landed_bars(["2024-05"], 1).columns
    plan = ingestor.landed_bars(["2024-05"], 1)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*trade_month[^]]*2024-05", plan)


def test_bars_after_their_manifest_and_stop_after_commit(spark, sf0001, tmp_path, monkeypatch):
    """Bars that arrive a drain later than their manifest rows still count, and a step that
    stops between its commit and the table writes is finished by the next one."""
    ws, ingestor = _ingestor(spark, sf0001, "test_late_bars")
    few = F.col("run_id").isin([r[0] for r in tables.deliveries(spark, sf0001).select("run_id")
                                .distinct().orderBy("run_id").limit(12).collect()])
    chosen = tables.deliveries(spark, sf0001).where(few)
    lines = tables.vendor_bars(spark, sf0001).join(chosen.select("delivery_id").distinct(),
                                                   "delivery_id", "left_semi")
    lines = lines.select(*S.VENDOR_BAR_SCHEMA.fieldNames())
    _arrive(spark, tmp_path, "deliveries", chosen)
    _arrive(spark, tmp_path, "vendor_bars", lines.limit(0))
    drain(ingestor, str(tmp_path))
    _arrive(spark, tmp_path, "vendor_bars", lines)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ws.published, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            drain(ingestor, str(tmp_path))
    drain(IG.folder_ingestor(ws), str(tmp_path))
    bars = normalize_bars(lines)
    expected = apply_runs(tables.raw_bars(spark, sf0001), tables.published_bars(spark, sf0001),
                          D.validate_deliveries(chosen, bars), bars)
    assert_frames_match(ws.raw.read().toPandas(), expected.raw.toPandas(), KEY)
    assert_frames_match(ws.published.read().toPandas(), expected.published.toPandas(), KEY)


def test_streamed_snapshot_is_current(spark, sf0001):
    snapshot = IG.run_stream_daily_snapshot(spark, sf0001)
    full = M.daily_snapshot(IG.run_ingest_on_arrival(spark, sf0001))
    assert_frames_match(snapshot.select(*S.SNAPSHOT_COLUMNS).toPandas(),
                        full.select(*S.SNAPSHOT_COLUMNS).toPandas(), KEY)


def test_step_stores_prices_once(spark, sf0001):
    """Audits work on marks of the bars; a step copies only the bars that a table gets, and its
    results are those of applying the runs with every row at hand."""
    ws, ingestor = _ingestor(spark, sf0001, "test_prices_once")
    drain(ingestor, sf0001)
    stored = {p.name: spark.read.parquet(str(p)) for p in pathlib.Path(
        re.sub("^file:/*", "/", ingestor.state), "steps", "0").iterdir()}
    assert [name for name, rows in stored.items() if "close_price" in rows.columns] == ["delivered"]
    assert "raw_payload" not in stored["delivered"].columns
    bars = run_normalize_vendor_bars(spark, sf0001)
    expected = apply_runs(tables.raw_bars(spark, sf0001), tables.published_bars(spark, sf0001),
                          D.validate_deliveries(tables.deliveries(spark, sf0001), bars), bars)
    assert_frames_match(ws.raw.read().toPandas(), expected.raw.toPandas(), KEY)
    assert_frames_match(ingestor.audit_results().toPandas(), expected.audits.toPandas(),
                        ["run_id", "rule_no"])


def test_repeated_raw_rows_fail_the_audit_from_marks(spark):
    """Made-up rows: the second of three days is in raw twice, once without a close."""
    rows = spark.createDataFrame([("A", 1, 5.0), ("A", 2, 5.0), ("A", 2, None), ("A", 3, 0.0)],
                                 "symbol string, day int, close_price double").selectExpr(
        "7L run_id", "symbol", "make_date(1969, 5, day) trade_date", "close_price", "1L volume",
        "'{}' raw_payload")
    groups = rows.select("run_id").distinct()
    keys = rows.groupBy("run_id", *KEY).agg(
        F.collect_list(D.day_mark(Q.rule_mask(rows, Q.RAW_SUITE))).alias("marks"))
    assert {r[0] for r in keys.select(F.date_from_unix_date(
        D.marked_day(F.col("marks")[0]).cast("int"))).collect()} == {dt.date(1969, 5, d) for d in (1, 2, 3)}
    got = Q.evaluate_masks(keys, "marks", Q.RAW_SUITE, S.RAW_COLUMNS, ["run_id"], groups)
    whole = Q.evaluate(rows, Q.RAW_SUITE, table_columns=S.RAW_COLUMNS, group=["run_id"], groups=groups)
    assert_frames_match(got.toPandas(), whole.toPandas(), ["run_id", "rule_no"])
    assert {r.rule_no: r.unexpected_count for r in got.collect() if not r.success} == {5: 1, 7: 1, 9: 2}


def test_failures_are_those_of_runs_that_did_not_pass(spark, sf0001):
    outcomes = IG.run_run_outcomes(spark, sf0001).toPandas()
    failures = IG.run_audit_failures(spark, sf0001).toPandas()
    assert outcomes["run_id"].is_unique
    assert set(outcomes["run_id"]) == set(tables.deliveries(spark, sf0001).toPandas()["run_id"])
    failed = outcomes[outcomes["complete"] & outcomes["passed"].eq(False)]
    assert set(failures["run_id"]) == set(failed["run_id"])
    assert ((outcomes["published_rows"] > 0) == outcomes["passed"].eq(True)).all()


def test_states_carry_no_payload(spark):
    """Made-up run: one delivery sends the first of two days; raw keeps its bar of neither day."""
    day = [dt.date(2024, 5, d) for d in (2, 3)]
    landed = dt.datetime(2024, 5, 4)
    runs = spark.createDataFrame([(7, landed, True, day[0], day[1])], "run_id bigint, landed_at timestamp,"
                                 "complete boolean, start_date date, end_date date")
    valid = spark.createDataFrame([(7, "A", landed, 1, day[0], day[1])], "run_id bigint, symbol string,"
                                  "landed_at timestamp, delivery_id bigint, start_date date, end_date date")
    values = (1.0, 1.0, 1.0, 1.0, 5, "s", "{}")
    columns = ", ".join(f"{c} {t}" for c, t in zip(BAR_VALUES, ["double"] * 4 + ["bigint"] + ["string"] * 2))
    bars = spark.createDataFrame([(1, day[0], *values)], f"delivery_id bigint, trade_date date, {columns}")
    raw = spark.createDataFrame([("A", d, *values) for d in day], f"symbol string, trade_date date, {columns}")
    states = states_as_of(raw, bars, run_deciders(runs, valid))
    assert [(r.query_id, r.trade_date, r.delivery_id, r.raw_payload) for r in states.collect()] == [
        (7, day[0], 1, "")]


def test_published_cells_can_be_stored(spark):
    """Three results need the cells, so a job can store them instead of finding them three times."""
    published = spark.createDataFrame([], S.PUBLISHED_SCHEMA)
    states = published.drop("published_at").selectExpr("1L query_id", "1L delivery_id", "*")
    passing = spark.createDataFrame([], "run_id bigint, landed_at timestamp, symbols array<string>,"
                                    "start_date date, end_date date")
    stored = []
    publish_runs(published, states, passing, lambda df, name: stored.append(df.columns) or df)
    assert stored == [[*KEY, "query_id", "published_at"]]
