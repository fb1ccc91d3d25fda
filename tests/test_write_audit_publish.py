"""One run's load, audit and publish on small made-up tables, with stops in between."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barline import schemas as S
from barline.operators import deliveries as D
from barline.operators.normalize import normalize_bars
from barline.operators.scope import Scope
from barline.plans import loading as L
from barline.session import new_work_dir
from barline.sources.store import BarTable

LANDED = dt.datetime(2024, 6, 3, 6)
OLD = dt.datetime(2024, 1, 1)
MAY = [dt.date(2024, 5, d) for d in (29, 30, 31)] + [dt.date(2024, 6, 3)]
# Made-up deliveries: run 1 is sound, run 2 has a missing close, and one file of run 3 repeats a day.
FILES = {10: (1, "A", [5.0, 6.0, None, 8.0]), 20: (2, "B", [5.0, float("nan"), 7.0, 8.0]),
         30: (3, "A", [1.0, 2.0, 3.0, 4.0]), 31: (3, "C", [1.0, 2.0, 3.0, 4.0])}


@pytest.fixture(scope="module")
def landed(spark):
    manifest = [{"delivery_id": i, "run_id": run, "symbol": symbol, "commodity": "gold",
                 "window_start": "2024-05-29", "window_end": "2024-06-03", "run_kind": "scheduled",
                 "landed_at": LANDED, "file_uri": f"f{i}"} for i, (run, symbol, _) in FILES.items()]
    lines = [{"delivery_id": i, "symbol": symbol, "bar_date": day, "close": close, "open": 1.0,
              "high": 2.0, "low": 0.5, "volume": 10.0}
             for i, (_, symbol, closes) in FILES.items() for day, close in zip(MAY, closes)
             if close is not None]
    lines.append({**lines[-1], "close": 9.0})
    bars = normalize_bars(spark.createDataFrame(lines, S.VENDOR_BAR_SCHEMA))
    return D.validate_deliveries(spark.createDataFrame(manifest, S.DELIVERY_SCHEMA), bars), bars


@pytest.fixture
def stored(spark):
    """Both tables with a bar of 1.0 for A, B and C on each day, and one far away."""
    days = [*MAY, dt.date(2020, 2, 3)]
    raw = [(s, d, 1.0, 1.0, 1.0, 1.0, 1, "yfinance", "{}", OLD) for s in "ABC" for d in days]
    folder = new_work_dir(spark, "test-runs")
    tables = BarTable(spark, f"{folder}/raw", "raw"), BarTable(spark, f"{folder}/published", "published")
    tables[0].create(spark.createDataFrame(raw, S.RAW_SCHEMA))
    tables[1].create(tables[0].read().withColumn("published_at", F.lit(OLD)))
    return tables


def closes(table, symbol):
    rows = table.read().where(F.col("symbol") == symbol).orderBy("trade_date").collect()
    return [r["close_price"] for r in rows]


def test_sound_run_is_published(stored, landed):
    raw, published = stored
    outcome = L.write_audit_publish(raw, published, *landed, 1)
    assert outcome.published_rows == 3 and not outcome.failed_rules
    for table in stored:  # the day that the file lacks is gone
        assert closes(table, "A") == [1.0, 5.0, 6.0, 8.0]
        assert closes(table, "B") == closes(table, "C") == [1.0] * 5


def test_failed_audit_keeps_raw_and_stops(stored, landed):
    raw, published = stored
    outcome = L.write_audit_publish(raw, published, *landed, 2)
    assert outcome.failed_rules == [(5, "not_null", "close_price")] and outcome.published_rows == 0
    assert outcome.audit.where("not success").count() == 1
    assert closes(raw, "B") == [1.0, 5.0, None, 7.0, 8.0]
    assert closes(published, "B") == [1.0] * 5 and published.version() == 0


def test_rejected_delivery_loads_the_others_only(stored, landed):
    raw, published = stored
    outcome = L.write_audit_publish(raw, published, *landed, 3)
    assert outcome.rejected == [31] and outcome.audit is None
    assert closes(raw, "A") == [1.0, 1.0, 2.0, 3.0, 4.0]
    assert closes(raw, "C") == [1.0] * 5 and published.version() == 0


@pytest.mark.parametrize("where", ["stage", "commit"])
@pytest.mark.parametrize("which", [0, 1])
def test_stopped_run_goes_on_where_it_stopped(stored, landed, monkeypatch, where, which):
    """Whether a write stops before or after its files are complete, readers see the old table,
    and the next call does only what is missing."""
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(stored[which], where, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            L.write_audit_publish(*stored, *landed, 1)
    assert closes(stored[which], "A") == [1.0] * 5
    assert [t.version() for t in stored] == [which, 0]
    for _ in range(2):
        assert L.write_audit_publish(*stored, *landed, 1).published_rows == 3
        assert [t.version() for t in stored] == [1, 1]
    assert closes(stored[0], "A") == closes(stored[1], "A") == [1.0, 5.0, 6.0, 8.0]


def test_replacement_writes_only_touched_months(spark, stored, tmp_path):
    """A table that adopts a dataset reads it in place, but for the months written since."""
    stored[0].read().write.parquet(str(tmp_path / "bars"))
    table = BarTable(spark, new_work_dir(spark, "test-adopted"), "raw").adopt(str(tmp_path / "bars"))
    L.clear_raw_window(table, Scope.of("2024-05-30", "2024-05-31", ["A"]))
    files = [f.split("/")[-2] for f in table.read().inputFiles() if "/data/write=" in f]
    assert set(files) == {"trade_month=2024-05"}
    assert closes(table, "A") == [1.0] * 3 and closes(table, "B") == [1.0] * 5
    assert table.read_scope(Scope.of("2024-05-01", "2024-05-31")).count() == 7
    assert table.read_scope(Scope.of("2024-06-01", "2024-07-31", ["A", "C"])).count() == 2
    L.clear_raw_window(table, Scope.of("2024-05-01", "2024-05-31"))
    assert table.read().count() == 6
    assert table.read_scope(Scope.of("2024-05-01", "2024-05-31")).count() == 0
    inside = table.read_scope(Scope.of("2024-05-01", "2024-05-31")).inputFiles()
    assert not inside


def test_missing_table_is_not_an_empty_one(spark, tmp_path):
    table = BarTable(spark, str(tmp_path / "none"), "raw")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.ensure() and table.read().count() == 0 and not table.ensure()
