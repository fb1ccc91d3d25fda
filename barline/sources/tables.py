"""Readers for the bar tables, the delivery manifest, vendor bar lines and instruments.

Tables live as Parquet under one folder, ``<folder>/<name>.parquet``. Every reader applies
the library's schema so column types are fixed whatever the writer inferred, and Catalyst
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barline import schemas as S

_SCHEMAS = {
    "instruments": S.INSTRUMENT_SCHEMA,
    "deliveries": S.DELIVERY_SCHEMA,
    "vendor_bars": S.VENDOR_BAR_SCHEMA,
    "raw_bars": S.RAW_SCHEMA,
    "published_bars": S.PUBLISHED_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of a folder with its fixed schema."""
    path = table_path(folder, name)
    schema = _SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stored_columns(spark: SparkSession, folder: str, name: str) -> list[str]:
    """The columns that a table's files really have, whatever its fixed schema says."""
    return spark.read.parquet(table_path(folder, name)).columns


def raw_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_bars")


def published_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "published_bars")


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deliveries")


def vendor_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vendor_bars")


def instruments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "instruments")

