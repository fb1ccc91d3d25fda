import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barline import schemas as S
from barline.plans import audits as A
from barline.plans import deliveries as DP
from barline.plans import reports as R
from tests.conftest import tables_dir
from tests.oracle import assert_frames_match, duckdb_frame

SCALES = ["sf0.01", "odd"]

SQL_CASES = [
    (R.run_rows_per_symbol, R.ROWS_PER_SYMBOL_SQL, ["symbol"]),
    (R.run_table_extent, R.TABLE_EXTENT_SQL, ["table_name"]),
    (R.run_scoped_row_count, R.SCOPED_ROW_COUNT_SQL, ["rows"]),
    (R.run_expect_in_set, R.EXPECT_IN_SET_SQL, ["element_count"]),
    (R.run_expect_symbols_present, R.EXPECT_SYMBOLS_PRESENT_SQL, ["symbol"]),
    (R.run_missing_trading_days, R.MISSING_TRADING_DAYS_SQL, ["symbol", "trade_date"]),
    (R.run_publish_preview_diff, R.PUBLISH_PREVIEW_DIFF_SQL, ["symbol", "trade_date"]),
    (A.run_audit_full_table, A.AUDIT_FULL_TABLE_SQL, ["rule_no"]),
    (A.run_audit_scoped, A.AUDIT_SCOPED_SQL, ["rule_no"]),
    (DP.run_delivery_window_parse, DP.DELIVERY_WINDOW_PARSE_SQL, ["delivery_id"]),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, scale, job, sql, key):
    folder = tables_dir(scale)
    assert_frames_match(job(spark, folder).toPandas(), duckdb_frame(folder, sql), key)


def _pd(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def _brute_normalized(folder):
    v = _pd(folder, "vendor_bars")
    day = v["bar_date"].where(v["bar_date"].notna(), pd.to_datetime(v["bar_ts"]).dt.date)
    v = v.assign(trade_date=day)
    v = v[v["trade_date"].notna()].copy()
    vol = v["volume"]
    v["volume_n"] = vol.map(lambda x: None if pd.isna(x) else int(x))
    return v


def _brute_validated(folder):
    d = _pd(folder, "deliveries").drop_duplicates("delivery_id")
    bars = _brute_normalized(folder)

    def parse(text):
        t = text.strip(" \t")
        if len(t) != 10 or t[4] != "-" or t[7] != "-" or not (t[:4] + t[5:7] + t[8:]).isdigit():
            return None
        try:
            return dt.date.fromisoformat(t)
        except ValueError:
            return None

    out = []
    by = {k: g for k, g in bars.groupby("delivery_id")}
    for r in d.itertuples():
        s, e = parse(r.window_start), parse(r.window_end)
        g = by.get(r.delivery_id)
        n = 0 if g is None else len(g)
        reason = None
        if s is None or e is None or e < s:
            reason = "bad_window"
        elif g is not None and g["trade_date"].duplicated().any():
            reason = "duplicate_key"
        elif g is not None and ((g["trade_date"] < s) | (g["trade_date"] > e)).any():
            reason = "out_of_window"
        out.append((r.delivery_id, r.run_id, r.symbol, r.commodity, s, e, n, reason, r.landed_at))
    return pd.DataFrame(out, columns=["delivery_id", "run_id", "symbol", "commodity", "start_date",
                                      "end_date", "bar_rows", "reason", "landed_at"])


@pytest.mark.parametrize("scale", SCALES)
def test_rejections_and_summary_brute_force(spark, scale):
    folder = tables_dir(scale)
    exp = _brute_validated(folder)
    rej = DP.run_delivery_rejections(spark, folder).toPandas()
    e_rej = exp[exp["reason"].notna()][["delivery_id", "symbol", "reason", "bar_rows"]]
    assert_frames_match(rej, e_rej.reset_index(drop=True), ["delivery_id"])
    summ = DP.run_load_summary(spark, folder).toPandas()
    e_sum = exp[exp["reason"].isna()].rename(columns={"bar_rows": "loaded_rows"})[
        ["delivery_id", "run_id", "commodity", "symbol", "start_date", "end_date", "loaded_rows",
         "landed_at"]]
    assert_frames_match(summ, e_sum.reset_index(drop=True), ["delivery_id"])


@pytest.mark.parametrize("scale", SCALES)
def test_window_envelope_brute_force(spark, scale):
    folder = tables_dir(scale)
    exp = _brute_validated(folder)
    rows = []
    for run_id, g in exp.groupby("run_id"):
        ok = g[g["reason"].isna()]
        if ok.empty:
            continue
        rows.append((run_id, g["landed_at"].max(), ok["start_date"].min(), ok["end_date"].max(),
                     tuple(sorted(set(ok["symbol"]))), len(ok), int(ok["bar_rows"].sum()),
                     bool(g["reason"].isna().all())))
    e = pd.DataFrame(rows, columns=["run_id", "landed_at", "start_date", "end_date", "symbols",
                                    "deliveries", "loaded_rows", "complete"])
    assert_frames_match(DP.run_window_envelope(spark, folder).toPandas(), e, ["run_id"])


@pytest.mark.parametrize("scale", SCALES)
def test_normalize_and_key_repetition_brute_force(spark, scale):
    folder = tables_dir(scale)
    exp = _brute_normalized(folder)
    got = DP.run_normalize_vendor_bars(spark, folder)
    assert got.columns == ["delivery_id", "symbol", "trade_date", "open_price", "high_price",
                           "low_price", "close_price", "volume", "source", "raw_payload"]
    g = got.toPandas()
    assert len(g) == len(exp)
    assert g["volume"].isna().sum() == exp["volume_n"].isna().sum()
    assert g["close_price"].isna().sum() == exp["close"].isna().sum()
    payload = json.loads(g["raw_payload"].iloc[0])
    assert list(payload) == S.PAYLOAD_MEMBERS
    counts = exp.groupby(["symbol", "trade_date"]).size()
    row = DP.run_compound_unique_check(spark, folder).first()
    assert row.rows == len(exp)
    assert row.distinct_keys == len(counts)
    assert row.duplicated_keys == int((counts > 1).sum())
    assert row.duplicated_rows == int(counts[counts > 1].sum())


def test_normalize_coercion(spark):
    from barline.operators.normalize import normalize_bars
    rows = [(1, "A", dt.date(2024, 1, 2), None, float("nan"), 2.0, 1.0, 1.5, 1.4, 7.9),
            (1, "A", None, dt.datetime(2024, 1, 3, 23, 30), 1.0, 2.0, 1.0, float("nan"), 1.4, -2.5),
            (1, "A", None, None, 1.0, 2.0, 1.0, 1.5, 1.4, 3.0)]
    out = normalize_bars(spark.createDataFrame(rows, S.VENDOR_BAR_SCHEMA)).orderBy("trade_date").collect()
    assert len(out) == 2
    assert out[0].volume == 7 and out[0].open_price is None
    assert out[1].trade_date == dt.date(2024, 1, 3) and out[1].volume == -2
    assert json.loads(out[1].raw_payload)["close"] is None


@pytest.mark.parametrize("scale", SCALES)
def test_vendor_revisions_brute_force(spark, scale):
    folder = tables_dir(scale)
    val = _brute_validated(folder)
    ok = val[val["reason"].isna()][["delivery_id", "landed_at"]]
    bars = _brute_normalized(folder).merge(ok, on="delivery_id")
    rows = []
    for (sym, day), g in bars.groupby(["symbol", "trade_date"]):
        if g["delivery_id"].nunique() < 2:
            continue
        closes = g["close"]
        values = set(closes.dropna()) | ({None} if closes.isna().any() else set())
        if len(values) <= 1:
            continue
        g = g.sort_values(["landed_at", "delivery_id"])
        f, l = g["close"].iloc[0], g["close"].iloc[-1]
        rows.append((sym, day, g["delivery_id"].nunique(), closes.dropna().nunique(),
                     None if pd.isna(f) else f, None if pd.isna(l) else l))
    e = pd.DataFrame(rows, columns=["symbol", "trade_date", "deliveries", "distinct_closes",
                                    "first_close", "last_close"])
    assert_frames_match(DP.run_vendor_revisions(spark, folder).toPandas(), e, ["symbol", "trade_date"])


@pytest.mark.parametrize("scale", SCALES)
def test_empty_delivery_impact_and_freshness(spark, scale):
    folder = tables_dir(scale)
    val = _brute_validated(folder)
    raw, pub = _pd(folder, "raw_bars"), _pd(folder, "published_bars")
    empty = val[val["reason"].isna() & (val["bar_rows"] == 0)]
    rows = []
    for r in empty.itertuples():
        def n(t):
            return int(((t["symbol"] == r.symbol) & (t["trade_date"] >= r.start_date) &
                        (t["trade_date"] <= r.end_date)).sum())
        rows.append((r.delivery_id, r.symbol, r.start_date, r.end_date, n(raw), n(pub)))
    e = pd.DataFrame(rows, columns=["delivery_id", "symbol", "start_date", "end_date", "raw_rows",
                                    "published_rows"])
    assert_frames_match(DP.run_empty_delivery_impact(spark, folder).toPandas(), e, ["delivery_id"])

    ok_ids = set(val[val["reason"].isna()]["delivery_id"])
    bars = _brute_normalized(folder)
    bars = bars[bars["delivery_id"].isin(ok_ids)]
    rows = []
    for s in _pd(folder, "instruments")["symbol"]:
        rs, ps, ds = raw[raw.symbol == s], pub[pub.symbol == s], bars[bars.symbol == s]
        lp = ps["trade_date"].max() if len(ps) else None
        un = len(rs) if lp is None else int((rs["trade_date"] > lp).sum())
        rows.append((s, rs["trade_date"].max() if len(rs) else None, lp,
                     ds["trade_date"].max() if len(ds) else None, un))
    e = pd.DataFrame(rows, columns=["symbol", "last_raw_date", "last_published_date",
                                    "last_delivered_date", "unpublished_rows"])
    assert_frames_match(R.run_symbol_freshness(spark, folder).toPandas(), e, ["symbol"])


@pytest.mark.parametrize("scale", SCALES)
def test_payload_consistency_on_tables(spark, scale):
    got = R.run_payload_consistency(spark, tables_dir(scale))
    assert got.columns == ["symbol", "trade_date", "mismatched"]
    got.count()


@pytest.mark.parametrize("scale", SCALES)
def test_audit_every_run_brute_force(spark, scale):
    import bisect
    folder = tables_dir(scale)
    val = _brute_validated(folder)
    raw = _pd(folder, "raw_bars")
    bars = DP.run_normalize_vendor_bars(spark, folder).toPandas()
    ok = val[val["reason"].isna()]
    cover = {}
    for d in ok.itertuples():
        for day in pd.date_range(d.start_date, d.end_date).date:
            cover.setdefault((d.symbol, day), []).append((d.landed_at, d.delivery_id))
    for v in cover.values():
        v.sort()
    bar_at = {(r.delivery_id, r.trade_date): r for r in bars.itertuples()}
    raw_at = {(r.symbol, r.trade_date): r for r in raw.itertuples()}
    rows = []
    for run_id, g in val.groupby("run_id"):
        good = g[g["reason"].isna()]
        if good.empty or g["reason"].notna().any():
            continue
        t = g["landed_at"].max()
        symbols = sorted(set(good["symbol"]))
        state = []
        for s in symbols:
            for day in pd.date_range(good["start_date"].min(), good["end_date"].max()).date:
                lst = cover.get((s, day), [])
                i = bisect.bisect_right(lst, (t, 2 ** 63))
                if i:
                    b = bar_at.get((lst[i - 1][1], day))
                    if b is not None:
                        state.append((b.close_price, b.volume, b.raw_payload))
                else:
                    r = raw_at.get((s, day))
                    if r is not None:
                        state.append((r.close_price, r.volume, r.raw_payload))
        n = len(state)
        close = [c for c, _, _ in state]
        counts = [0, 0 if n > 0 else 1, 0, 0, sum(pd.isna(c) for c in close),
                  sum(p is None for _, _, p in state),
                  sum((not pd.isna(c)) and (c < 0.01) for c in close),
                  sum((not pd.isna(v)) and v < 0 for _, v, _ in state), 0, 0]
        for no, c in enumerate(counts, start=1):
            rows.append((run_id, no, n, c))
    exp = pd.DataFrame(rows, columns=["run_id", "rule_no", "element_count", "unexpected_count"])
    got = A.run_audit_every_run(spark, folder).toPandas()
    assert list(got.columns) == ["run_id", "rule_no", "rule", "column_name", "element_count",
                                 "unexpected_count", "success"]
    assert_frames_match(got[["run_id", "rule_no", "element_count", "unexpected_count"]], exp,
                        ["run_id", "rule_no"])


def test_audit_counts_missing_and_extra_columns(spark, sf0001, tmp_path):
    from barline.plans import audits
    from barline.sources import tables

    altered = tables.raw_bars(spark, sf0001).drop("source").withColumn("note", F.lit("x"))
    altered.write.parquet(str(tmp_path / "raw_bars.parquet"))
    for job in (audits.run_audit_full_table, audits.run_audit_scoped):
        rule = job(spark, str(tmp_path)).where("rule_no = 1").first()
        assert (rule.unexpected_count, rule.success) == (2, False)


def test_volume_keeps_the_whole_bigint_range(spark):
    from barline.functions.values import coerce_volume

    df = spark.createDataFrame([(9.21e18,), (1e19,), (float("nan"),), (-2.5,), (None,)], "v double")
    assert [r[0] for r in df.select(coerce_volume("v")).collect()] == [
        9210000000000000000, None, None, -2, None]
