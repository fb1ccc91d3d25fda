"""Versioned Parquet bar tables, one part for each month, with scoped window replacement.

The rows of a month lie in a folder of their own. A small pointer file tells, for each month, which
folder holds it now. A replacement writes the touched months anew (what survives, plus the new rows)
beside the old ones and then adds the next pointer file, so readers see all of it or nothing, and a
job that stops midway has changed nothing. Months without a touched row are never copied.

A table can adopt an existing Parquet dataset: its rows are read where they are until their month
is first rewritten. The dataset and older folders are not deleted, so readers can finish.

Before anything is written the batch is checked for duplicate or NULL keys, NULL required columns
and rows outside the window; any hit rejects the whole write. A write can carry a tag; whoever
repeats a stopped job asks ``committed`` whether that step is already done. Allow one writer per
table at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline import schemas as S
from barline.operators.scope import Scope, apply_scope

MONTH = "trade_month"


class WriteRejected(ValueError):
    """A batch broke a key, NULL or window constraint; nothing was written."""


def month_of(day: str = "trade_date"):
    return F.date_format(F.col(day), "yyyy-MM")


def check_batch(batch: DataFrame, key: list[str], required: list[str],
                window: Scope | None = None) -> int:
    """Reject a batch with a duplicate key, a NULL key part or required value, or a row
    outside ``window``; returns the batch's row count. One job: counts are taken per key
    (combined map-side) and then summed."""
    flags = {f"null_{c}": F.col(c).isNull().cast("int") for c in dict.fromkeys(key + required)}
    if window is not None:
        flags["outside_window"] = (~F.coalesce(window.predicate(), F.lit(False))).cast("int")
    per_key = batch.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"),
                                      *[F.sum(v).alias(k) for k, v in flags.items()])
    counts = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
                         F.count_if(F.col("_n") > 1).alias("duplicate_key"),
                         *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in flags]).first().asDict()
    rows = int(counts.pop("_rows"))
    hits = {k: v for k, v in counts.items() if v}
    if hits:
        raise WriteRejected(f"write rejected: {hits}")
    return rows


class BarTable:
    """A bar table at ``path``, ``kind`` being ``"raw"``, ``"published"`` or ``"snapshot"``."""

    def __init__(self, spark: SparkSession, path: str, kind: str):
        if kind not in S.TABLE_SCHEMAS:
            raise ValueError(f"unknown table kind {kind!r}")
        self.spark, self.path, self.kind = spark, path.rstrip("/"), kind
        self.schema: T.StructType = S.TABLE_SCHEMAS[kind]
        self.columns = self.schema.fieldNames()
        self.required = S.TABLE_REQUIRED[kind]

    # ---- pointer files -----------------------------------------------------------------------
    def _hadoop(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _pointers(self) -> list[str]:
        """Names of all pointer files, ``<version>-<tag>.json``, oldest first."""
        folder, files = self._hadoop("versions")
        if not files.exists(folder):
            return []
        return sorted(n for n in (f.getPath().getName() for f in files.listStatus(folder))
                      if n.endswith(".json"))

    def _pointer(self, name: str) -> dict:
        path, files = self._hadoop(f"versions/{name}")
        stream = files.open(path)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _current(self) -> dict:
        names = self._pointers()
        if not names:
            raise FileNotFoundError(f"no bar table at {self.path}")
        return self._pointer(names[-1])

    def _point(self, adopted: str | None, months: dict[str, str | None], rows: int | None,
               tag: str) -> None:
        """Add the next pointer file: written under another name, then renamed."""
        names = self._pointers()
        number = int(names[-1].split("-")[0]) + 1 if names else 0
        draft, files = self._hadoop(f"versions/{uuid.uuid4().hex}.draft")
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(
            {"adopted": adopted, "months": months, "rows": rows}).encode()))
        stream.close()
        if not files.rename(draft, self._hadoop(f"versions/{number:08d}-{tag}.json")[0]):
            raise OSError(f"could not switch {self.path} to version {number}")

    def exists(self) -> bool:
        return bool(self._pointers())

    def version(self) -> int:
        """The number of the table's current version, from 0."""
        return int(self._pointers()[-1].split("-")[0])

    def committed(self, tag: str) -> dict | None:
        """What the last write with this tag recorded (``rows``), or None if there was none."""
        names = [n for n in self._pointers() if n.split("-", 1)[1] == f"{tag}.json"]
        return self._pointer(names[-1]) if names else None

    # ---- reading -------------------------------------------------------------------------------
    def _written(self, months: dict[str, str | None]) -> DataFrame:
        paths = [f"{self.path}/data/write={w}/{MONTH}={m}" for m, w in sorted(months.items()) if w]
        schema = T.StructType([*self.schema.fields, T.StructField("write", T.StringType()),
                               T.StructField(MONTH, T.StringType())])
        if not paths:
            return self.spark.createDataFrame([], schema).drop("write")
        return (self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
                .parquet(*paths).drop("write"))

    def read_stored(self, months: Iterable[str] | None = None) -> DataFrame:
        """Rows with the month column, of the given months or all. Only folders of these months are
        listed, and an adopted dataset gets a filter on the days that they span."""
        now = self._current()
        wanted = None if months is None else sorted(set(months))
        written = {m: w for m, w in now["months"].items() if wanted is None or m in wanted}
        rows = self._written(written)
        if now["adopted"] is None or (wanted is not None and len(written) == len(wanted)):
            return rows
        first = self.spark.read.schema(self.schema).parquet(now["adopted"]).select(*self.columns)
        if wanted is not None:
            first = first.where(
                F.col("trade_date").between(F.lit(f"{wanted[0]}-01").cast("date"),
                                            F.last_day(F.lit(f"{wanted[-1]}-01").cast("date")))
                & month_of().isin(wanted))
        if written:
            first = first.where(~F.coalesce(month_of().isin(list(written)), F.lit(False)))
        first = first.withColumn(MONTH, month_of())
        return first.unionByName(rows) if any(written.values()) else first

    def read(self) -> DataFrame:
        """The table's rows and columns, month column hidden."""
        return self.read_stored().select(*self.columns)

    def read_scope(self, scope: Scope) -> DataFrame:
        """The table's rows in a scope, from the scope's months alone."""
        return apply_scope(self.read_stored(scope.months()), scope).select(*self.columns)

    # ---- writing -------------------------------------------------------------------------------
    def stage(self, rows: DataFrame, late: dict[str, Column] | None = None) -> tuple[str, list[str]]:
        """Write whole months without making them visible. Returns the name of the write and the
        months that have rows. Large months are split over several tasks, small ones share one.
        ``late`` has columns to work out, from any columns of ``rows``, after the rows are dealt."""
        write = uuid.uuid4().hex
        more = [c for c in rows.columns if c not in self.columns] if late else []
        (rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema], *more,
                     month_of().alias(MONTH))
         .hint("rebalance", MONTH).sortWithinPartitions(MONTH, "symbol", "trade_date")
         .withColumns(late or {}).select(*self.columns, MONTH)
         .write.partitionBy(MONTH).option("compression", "zstd").parquet(f"{self.path}/data/write={write}"))
        folder, files = self._hadoop(f"data/write={write}")
        names = (f.getPath().getName() for f in files.listStatus(folder))
        return write, sorted(n.split("=")[1] for n in names if n.startswith(f"{MONTH}="))

    def commit(self, write: str, filled: list[str], months: Iterable[str], tag: str = "write",
               rows: int | None = None) -> None:
        """Let ``months`` be what ``write`` holds of them; those without rows there become empty."""
        now = self._current()
        switched = {m: write if m in set(filled) else None for m in months}
        self._point(now["adopted"], now["months"] | switched, rows, tag)

    def adopt(self, dataset: str) -> BarTable:
        """Start the table with the rows of a Parquet dataset, which stay where they are."""
        self._point(dataset, {}, None, "adopt")
        return self

    def create(self, rows: DataFrame | None = None, check: bool = True) -> None:
        """Write the table in full (a new table, or a full rebuild)."""
        if rows is None:
            self._point(None, {}, 0, "create")
            return
        if check:
            check_batch(rows, S.KEY, self.required)
        write, filled = self.stage(rows)
        self._point(None, dict.fromkeys(filled, write), None, "create")

    def ensure(self) -> bool:
        """Create the table empty when absent. Returns True when it was created."""
        if self.exists():
            return False
        self.create()
        return True

    def replace_scope(self, scope: Scope, batch: DataFrame, tag: str = "write") -> int:
        """Remove every row in ``scope`` and insert ``batch``; returns rows inserted.
        The batch must lie inside the scope and have unique, non-NULL keys."""
        batch = batch.select(*self.columns)
        count = check_batch(batch, S.KEY, self.required, scope)
        months = scope.months()
        survivors = self.read_stored(months).where(~F.coalesce(scope.predicate(), F.lit(False)))
        self.commit(*self.stage(survivors.select(*self.columns).unionByName(batch)), months, tag, count)
        return count

    def replace_cells(self, cells: DataFrame, batch: DataFrame, months: list[str],
                      tag: str = "write") -> None:
        """Remove the rows whose ``(symbol, trade_date)`` is in ``cells`` and insert
        ``batch``, rewriting ``months`` (which must hold every cell and batch row)."""
        survivors = self.read_stored(months).select(*self.columns).join(
            cells.select(*S.KEY).distinct(), S.KEY, "left_anti")
        self.commit(*self.stage(survivors.unionByName(batch.select(*self.columns))), months, tag)
