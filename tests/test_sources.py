import datetime as dt
import tempfile
from barline.operators.normalize import with_record_defaults


def test_record_defaults(spark):
    df = spark.createDataFrame([("A", dt.date(2024, 1, 2), 1.0)], "symbol string, trade_date date, close_price double")
    out = with_record_defaults(df).first()
    assert out.source == "yfinance" and out.raw_payload == "{}" and out.volume is None
    kept = spark.createDataFrame([("A", None)], "symbol string, source string")
    assert with_record_defaults(kept).first().source is None
