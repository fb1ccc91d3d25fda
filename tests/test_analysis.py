"""Longer bars, indexes, suspect bars, backfill windows, withdrawals and vendor text files."""

import datetime as dt
import itertools

import pandas as pd
import pytest
from barline.operators.backfill import backfill_windows
from barline.plans import reports as R
from barline.plans.loading import valid_with_bars
from tests.conftest import tables_dir
from tests.oracle import assert_frames_match, duckdb_frame

KEY = ["symbol", "trade_date"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, key", [
    (R.run_period_bars, R.PERIOD_BARS_SQL, ["symbol", "period", "start_date"]),
    (R.run_commodity_index, R.COMMODITY_INDEX_SQL, ["commodity", "trade_date"]),
    (R.run_suspect_bars, R.SUSPECT_BARS_SQL, [*KEY, "reason"])])
def test_analysis_matches_sql(spark, scale, job, sql, key):
    expected = duckdb_frame(tables_dir(scale), sql)
    assert len(expected)
    assert_frames_match(job(spark, tables_dir(scale)).toPandas(), expected, key)


def test_backfill_windows(spark):
    """Made-up bars: A lacks a day, has an unsound one beside it and a negative volume at the end."""
    day = [dt.date(2024, 5, d) for d in (2, 3, 6, 7, 8)]
    bars = [("A", day[0], 5.0, 1), ("A", day[2], 0.001, 1), ("A", day[3], 5.0, None),
            ("A", day[4], 5.0, -1), *(("B", d, 5.0, 1) for d in day)]
    raw = spark.createDataFrame(bars, "symbol string, trade_date date, close_price double, volume bigint")
    listed = spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), None), ("B", day[0], None), ("C", day[1], day[3]),
         ("D", dt.date(2024, 6, 1), None)], "symbol string, listed_on date, delisted_on date")
    got = sorted(tuple(r) for r in backfill_windows(listed, raw).collect())
    assert got == [("A", day[1], day[2], 1, 1), ("A", day[4], day[4], 0, 1), ("C", day[1], day[3], 3, 0)]
