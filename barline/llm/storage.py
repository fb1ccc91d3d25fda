"""Intermediate tables in the session's shared folder, which every executor can read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.session import new_work_dir


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a result once and read it back: later steps neither repeat its work nor depend
    on an executor that may be lost."""
    path = new_work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one job, each removed when the job no longer needs it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(self.spark, name)
        df.write.option("compression", "zstd").parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._made.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this object wrote; nothing may read them afterwards."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path
        for table in tables:
            for made, path in self._made:
                if made is table:
                    where = hadoop(path)
                    where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
        self._made = [m for m in self._made if all(m[0] is not t for t in tables)]


def computed(column: Column) -> Column:
    """A column that is computed once for each row. Spark would repeat its expression inside a
    lambda for every element there; it does not move one through this generator."""
    return F.explode(F.array(column))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
