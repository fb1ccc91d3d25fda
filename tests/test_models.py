import contextlib
import io
import datetime as dt

import pytest
from pyspark.sql import functions as F

from barline import schemas as S
from barline.operators import models as M
from barline.plans import models as P
from tests.oracle import assert_frames_match, duckdb_frame


def _bars(spark, symbol, closes, start=dt.date(2024, 1, 1), step=1, opens=None):
    rows = []
    for i, c in enumerate(closes):
        o = opens[i] if opens else c
        rows.append((symbol, start + dt.timedelta(days=i * step), o, c, c, c, 100, "yfinance",
                     dt.datetime(2024, 6, 1)))
    return spark.createDataFrame(rows, S.PUBLISHED_SCHEMA)


def _last(df):
    return df.orderBy(F.col("trade_date").desc()).first()


def test_ramp(spark):
    snap = M.daily_snapshot(_bars(spark, "R", [float(i) for i in range(1, 21)]))
    r = _last(snap)
    assert r.sma_20 == pytest.approx(10.5)
    assert r.volatility == pytest.approx(5.766281, abs=1e-6)
    assert r.upper_band == pytest.approx(22.032563, abs=1e-6)
    assert r.lower_band == pytest.approx(-1.032563, abs=1e-6)
    assert r.percent_b == pytest.approx(0.911877, abs=1e-6)
    assert snap.where(F.col("sma_20").isNull()).count() == 19


def test_spike(spark):
    r = _last(M.daily_snapshot(_bars(spark, "S", [100.0] * 19 + [120.0])))
    assert r.sma_20 == pytest.approx(101.0)
    assert r.volatility == pytest.approx(4.358899, abs=1e-6)
    assert r.percent_b == pytest.approx(1.589725, abs=1e-6)


def test_flat_and_nearly_flat(spark):
    assert _last(M.daily_snapshot(_bars(spark, "F", [5.0] * 20))).percent_b is None
    r = _last(M.daily_snapshot(_bars(spark, "N", [2040.0] * 19 + [2040.0000000000002])))
    assert r.percent_b is None


def test_short_series_and_gaps(spark):
    short = _bars(spark, "T", [1.0] * 19)
    assert M.volatility_metrics(short).count() == 0
    assert M.daily_snapshot(short).where(F.col("sma_20").isNotNull()).count() == 0
    gappy = _bars(spark, "G", [float(i) for i in range(20)], step=3)
    assert M.volatility_metrics(gappy).count() == 1


def test_null_close_counts_in_frame(spark):
    closes = [None] + [float(i) for i in range(1, 20)]
    r = _last(M.volatility_metrics(_bars(spark, "Z", closes)))
    assert r.window_size == 20
    assert r.sma_20 == pytest.approx(10.0)


def test_bad_open_gives_null_return(spark):
    df = _bars(spark, "O", [1.0, 2.0, 3.0], opens=[0.0, -1.0, None])
    assert M.daily_snapshot(df).where(F.col("daily_return_pct").isNotNull()).count() == 0


def test_fused_equals_join(spark, sf001):
    from barline.sources import tables
    pub = tables.published_bars(spark, sf001)
    fused, joined = M.daily_snapshot(pub), M.snapshot_by_join(pub)
    assert fused.exceptAll(joined).count() == 0 and joined.exceptAll(fused).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_models_match_sql(spark, scale):
    from tests.conftest import tables_dir
    folder = tables_dir(scale)
    cases = [
        (P.run_daily_snapshot, P.DAILY_SNAPSHOT_SQL),
        (P.run_volatility_metrics, P.VOLATILITY_METRICS_SQL),
        (P.run_staging_view, P.STAGING_VIEW_SQL),
        (P.run_bollinger_custom, P.BOLLINGER_CUSTOM_SQL),
    ]
    for job, sql in cases:
        assert_frames_match(job(spark, folder).toPandas(), duckdb_frame(folder, sql),
                            ["symbol", "trade_date"])


def test_snapshot_plan_has_one_exchange(spark, sf001):
    from barline.sources import tables
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        M.daily_snapshot(tables.published_bars(spark, sf001)).explain()
    plan = buf.getvalue()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Scan parquet") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


MODEL_TESTS_SQL = """
WITH s AS (SELECT *, count(*) OVER w AS n FROM published_bars
           WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
m AS (SELECT *, stddev_pop(close_price) OVER w AS vol, avg(close_price) OVER w AS sma FROM published_bars
      WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT (SELECT count(*) FROM published_bars) AS rows,
       (SELECT count(*) FROM s WHERE n = 20) AS metric_rows,
       (SELECT count(*) FROM published_bars WHERE close_price IS NULL) AS null_close,
       (SELECT count(*) FROM m JOIN s USING (symbol, trade_date) WHERE s.n = 20 AND m.sma IS NULL) AS null_sma
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_model_tests_and_refresh(spark, scale):
    from tests.conftest import tables_dir
    folder = tables_dir(scale)
    got = {(r.model, r.test, r.column_name): r for r in P.run_model_tests(spark, folder).collect()}
    assert len(got) == 23
    exp = duckdb_frame(folder, MODEL_TESTS_SQL).iloc[0]
    assert got[("staging", "not_null", "close_price")].failures == exp.null_close
    assert got[("metrics", "not_null", "sma_20")].failures == exp.null_sma
    assert got[("metrics", "unique", "symbol-trade_date")].passed
    assert got[("snapshot", "has_columns", "*")].failures == 0
    assert got[("metrics", "has_rows", "*")].failures == (1 if exp.metric_rows == 0 else 0)
    report = {r.model: r for r in P.run_refresh_models(spark, folder).collect()}
    assert report["staging"].row_count == report["snapshot"].row_count == exp.rows
    assert report["metrics"].row_count == exp.metric_rows
    assert report["metrics"].materialized == "view" and report["snapshot"].materialized == "table"
    failed = sum(1 for k, r in got.items() if k[0] == "staging" and not r.passed)
    assert report["staging"].failed_tests == failed
    published = spark.read.parquet(f"{folder}/published_bars.parquet")
    assert P.refresh_models(spark, published, 0, "unused").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incremental_refresh_equals_full_rebuild(spark, scale):
    from tests.conftest import tables_dir
    from barline.plans import loading as L
    from barline.operators.scope import Scope
    folder = tables_dir(scale)
    got = P.run_incremental_snapshot_refresh(spark, folder)
    ws = L.open_tables(spark, folder, "test_incremental_reference")
    scope = Scope.of(L.PUBLISH_START, L.PUBLISH_END, None)
    L.publish_scope(ws.raw, ws.published, scope)
    full = M.daily_snapshot(ws.published.read())
    cols = [c for c in S.SNAPSHOT_COLUMNS if c != "published_at"]
    assert_frames_match(got.select(*cols).toPandas(), full.select(*cols).toPandas(),
                        ["symbol", "trade_date"])
    stamps = got.where(scope.date_predicate()).select("published_at").distinct().count()
    assert stamps <= 1
