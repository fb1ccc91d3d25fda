"""Streaming write-audit-publish of landed deliveries.

Manifest rows and vendor bar lines arrive as two streams. Each micro-batch is stored as an
arrival of its own, in a folder named by its batch number, so a replayed batch replaces itself.
A step then brings the raw and published tables up to date with everything that has arrived.

The tables always equal the result of applying the runs one after another, in the order of
their landing, to the tables as they were at first, whatever the order of arrival: a late file
of a run, or a whole run that arrives after a newer one, takes its proper place. A step
therefore starts from the first tables (``base_raw``, ``base_published``) and recomputes only
the (symbol, month) cells that its new deliveries can change:

- raw changes in the months of the new deliveries' windows;
- runs whose scope meets one of those cells are audited again, and so is every run with a new
  delivery; the published rows of their scopes may change.

Bar lines are stored by month, with a small list of the months that each delivery's lines touch,
so a step reads only the months that its deliveries need.

A step stages the new months of both tables and its run reports, commits by writing its mark,
and only then switches the tables to the staged months. If it stops before the mark, the next step
does its work; if it stops after it, the next step first switches what was staged. Both are
idempotent. One ingestor at a time may work on a state folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline import schemas as S
from barline.operators import deliveries as D
from barline.operators.normalize import normalize_bars
from barline.plans.runs import RUN_REPORT_SCHEMA, late_payload, tables_after_runs
from barline.sources.store import MONTH, BarTable, month_of

# Without the payload, which repeats the values and is written when they are loaded.
NORMALIZED_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()), T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()), T.StructField("low_price", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()), T.StructField("volume", T.LongType()),
    T.StructField("source", T.StringType()),
])
AUDIT_SCHEMA = ("run_id bigint, rule_no int, rule string, column_name string, "
                "element_count bigint, unexpected_count bigint, success boolean")
MARK_SCHEMA = ("step bigint, manifest_arrival bigint, bars_arrival bigint, "
               "raw struct<write: string, filled: array<string>, months: array<string>>, "
               "published struct<write: string, filled: array<string>, months: array<string>>, "
               "published_rows bigint")
SEEN_SCHEMA = f"delivery_id bigint, {MONTH} string"
CELL = ["symbol", MONTH]
USED_OF_MANIFEST = ["delivery_id", "run_id", "symbol", "window_start", "window_end", "landed_at"]


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """A streaming read of ``<folder>/<name>.parquet`` with a fixed schema, whether that is a
    directory of part files or a single file inside the folder."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    listing = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    single_file = len(listing) == 1 and listing[0].path.rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(schema)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def run_cells(manifest: DataFrame) -> DataFrame:
    """The (symbol, month) cells that each run's scope can hold: every symbol with a usable
    window, over the months from the run's first day to its last."""
    usable = D.parse_windows(manifest).where("window_ok")
    runs = usable.groupBy("run_id").agg(F.collect_set("symbol").alias("symbols"),
                                        F.min("start_date").alias("start_date"),
                                        F.max("end_date").alias("end_date"))
    return _months(runs.withColumn("symbol", F.explode("symbols"))).select("run_id", *CELL)


def _with(schema: str | T.StructType, more: str) -> T.StructType:
    """A schema with further columns, here those that folder names hold."""
    first = T.DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return T.StructType(first.fields + T.DataType.fromDDL(more).fields)


def _month_list(rows: DataFrame) -> list[str]:
    """The distinct months of some rows, which the calendar bounds."""
    return sorted(r[0] for r in rows.select(MONTH).distinct().collect())


def _months(windows: DataFrame) -> DataFrame:
    first = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"),
                       F.expr("interval 1 month"))
    return windows.withColumn("_first", F.explode(first)).withColumn(MONTH, month_of("_first"))


class RunIngestor:
    """Keeps a raw and a published ``BarTable`` current from streamed deliveries.

    ``base_raw`` and ``base_published`` are the rows that the two tables had before the first
    step; they must stay readable and unchanged. ``on_publish`` is called with the number of
    published rows written whenever a step changed published months, before the step counts as
    applied, so it is called again after a stop."""

    def __init__(self, spark: SparkSession, state_dir: str, raw: BarTable, published: BarTable,
                 base_raw: DataFrame, base_published: DataFrame,
                 on_publish: Callable[[int], None] | None = None):
        self.spark, self.state = spark, state_dir.rstrip("/")
        self.raw, self.published, self.on_publish = raw, published, on_publish
        self.base_raw, self.base_published = base_raw, base_published
        for name, schema in (("marks", MARK_SCHEMA), ("applied", "step bigint"),
                             ("runs", f"{RUN_REPORT_SCHEMA}, step bigint"),
                             ("run_audits", f"{AUDIT_SCHEMA}, step bigint"),
                             ("manifest", S.DELIVERY_SCHEMA), ("bars", NORMALIZED_SCHEMA),
                             ("bar_months", SEEN_SCHEMA)):
            # An empty part, so that a table can be read before anything has arrived.
            part = {"manifest": "arrival=-1", "bar_months": "arrival=-1",
                    "bars": f"arrival=-1/{MONTH}=none"}.get(name, "part=-1")
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(
                f"{self.state}/{name}/{part}")

    # ---- arrivals --------------------------------------------------------------------------
    def _land(self, rows: DataFrame, name: str, keep: Callable[[DataFrame, int], None],
              trigger: dict | None):
        return (rows.writeStream.foreachBatch(keep)
                .option("checkpointLocation", f"{self.state}/checkpoints/{name}")
                .trigger(**(trigger or {"availableNow": True})).start())

    def land_manifest(self, manifest: DataFrame, trigger: dict | None = None):
        """Start the stream that stores arriving manifest rows."""
        def keep(batch: DataFrame, number: int) -> None:
            batch.write.mode("overwrite").option("compression", "zstd").parquet(
                f"{self.state}/manifest/arrival={number}")

        return self._land(manifest.select(*S.DELIVERY_SCHEMA.fieldNames()), "manifest", keep, trigger)

    def land_bars(self, lines: DataFrame, trigger: dict | None = None):
        """Start the stream that normalises and stores arriving bar lines by month."""
        def keep(batch: DataFrame, number: int) -> None:
            (batch.withColumn(MONTH, month_of()).hint("rebalance", MONTH).write.mode("overwrite")
             .option("partitionOverwriteMode", "static").option("compression", "zstd").partitionBy(MONTH)
             .parquet(f"{self.state}/bars/arrival={number}"))
            stored = self._bars().where(F.col("arrival") == number)
            (stored.select("delivery_id", MONTH).distinct().write.mode("overwrite")
             .parquet(f"{self.state}/bar_months/arrival={number}"))

        return self._land(normalize_bars(lines).select(*NORMALIZED_SCHEMA.fieldNames()), "bars", keep,
                          trigger)

    def _arrived(self, name: str, schema: str | T.StructType) -> DataFrame:
        return self.spark.read.schema(_with(schema, "arrival bigint")).parquet(f"{self.state}/{name}")

    def _bars(self) -> DataFrame:
        return self._arrived("bars", _with(NORMALIZED_SCHEMA, f"{MONTH} string"))

    def landed_bars(self, months: Iterable[str], upto: int) -> DataFrame:
        """The stored bar lines of some months, as of an arrival. Other months are not read."""
        return (self._bars().where(F.col(MONTH).isin(list(months)) & (F.col("arrival") <= upto))
                .select(*NORMALIZED_SCHEMA.fieldNames()))

    # ---- committed state -------------------------------------------------------------------
    def _read(self, name: str, schema: str) -> DataFrame:
        columns = T.DataType.fromDDL(schema).fieldNames()
        return self.spark.read.schema(schema).parquet(f"{self.state}/{name}").select(*columns)

    def _last_mark(self):
        return self._read("marks", MARK_SCHEMA).orderBy(F.desc("step")).first()

    def _latest(self, name: str, schema: str) -> DataFrame:
        """Rows of each run from the last committed step that audited it."""
        mark = self._last_mark()
        rows = self._read(name, f"{schema}, step bigint").where(
            F.col("step") <= (mark.step if mark else -1))
        last = rows.groupBy("run_id").agg(F.max("step").alias("step"))
        return rows.join(last, ["run_id", "step"], "left_semi").drop("step")

    def processed_runs(self) -> DataFrame:
        """How each run ended: one row per run."""
        return self._latest("runs", RUN_REPORT_SCHEMA)

    def audit_results(self) -> DataFrame:
        """The audit results of every complete run."""
        complete = self.processed_runs().where("complete").select("run_id")
        return self._latest("run_audits", AUDIT_SCHEMA).join(complete, "run_id", "left_semi")

    # ---- processing ------------------------------------------------------------------------
    def step(self) -> bool:
        """Bring both tables up to date with all arrivals; False when nothing was new."""
        mark = self._last_mark()
        if mark is not None:
            self._apply(mark)
        arrived = self._arrived("manifest", S.DELIVERY_SCHEMA)
        seen = self._arrived("bar_months", SEEN_SCHEMA)
        upto = [t.agg(F.max("arrival")).first()[0] for t in (arrived, seen)]
        upto = [-1 if a is None else a for a in upto]
        done = [mark.manifest_arrival, mark.bars_arrival] if mark else [-1, -1]
        if upto == done:
            return False
        arrived, seen = (t.where(F.col("arrival") <= n) for t, n in zip((arrived, seen), upto))
        fresh = (arrived.where(F.col("arrival") > done[0]).select("delivery_id")
                 .union(seen.where(F.col("arrival") > done[1]).select("delivery_id")).distinct())
        number = mark.step + 1 if mark else 0
        self._stage(number, upto, arrived.select(*USED_OF_MANIFEST), seen.drop("arrival"), fresh)
        self._apply(self._last_mark())
        return True

    def _stage(self, number: int, upto: list[int], manifest: DataFrame, seen: DataFrame,
               fresh: DataFrame) -> None:
        def keep(df: DataFrame, name: str) -> DataFrame:
            path = f"{self.state}/steps/{number}/{name}"
            df.write.mode("overwrite").option("compression", "zstd").parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)

        if number == 0:
            # Every delivery is new, and the tables still have their first rows.
            after = tables_after_runs(self.base_raw, self.base_published, manifest,
                                      self.landed_bars(_month_list(seen), upto[1]), keep)
            reports, audits = keep(after.runs, "reports"), after.audits
            raw_cells = _months(D.parse_windows(manifest).where("window_ok")).select(MONTH)
            published_cells = _months(reports.where("passed")).select(MONTH)
        else:
            manifest = keep(D.distinct_deliveries(manifest), "manifest")
            new = keep(manifest.join(fresh, "delivery_id", "left_semi"), "new")
            cells = keep(run_cells(manifest), "cells")
            raw_cells = keep(_months(D.parse_windows(new).where("window_ok")).select(*CELL).distinct(),
                             "raw_cells")
            changed = keep(cells.join(raw_cells, CELL, "left_semi").select("run_id")
                           .union(new.select("run_id")).distinct(), "changed")
            published_cells = keep(cells.join(changed, "run_id", "left_semi").select(*CELL).distinct(),
                                   "published_cells")
            # Any run over these cells may have published them last. Its audit needs every
            # delivery that meets its scope.
            deciding = cells.join(published_cells, CELL, "left_semi").select("run_id").distinct()
            needed = keep(cells.join(deciding, "run_id", "left_semi").select(*CELL).distinct(), "needed")
            meeting = (_months(D.parse_windows(manifest).where("window_ok"))
                       .join(needed, CELL, "left_semi").select("run_id")
                       .union(changed).distinct())
            todo = keep(manifest.join(meeting, "run_id", "left_semi"), "todo")
            months = _month_list(seen.join(todo.select("delivery_id"), "delivery_id", "left_semi"))
            bars = keep(self.landed_bars(months, upto[1])
                        .join(todo.select("delivery_id"), "delivery_id", "left_semi"), "bars")
            after = tables_after_runs(self._within(self.base_raw, needed),
                                      self._within(self.base_published, needed), todo, bars, keep)
            reports = keep(after.runs.join(changed, "run_id", "left_semi"), "reports")
            audits = after.audits.join(changed, "run_id", "left_semi")
        raw = self._stage_months(self.raw, after.raw, raw_cells, {"raw_payload": late_payload()})
        published = self._stage_months(self.published, after.published, published_cells)
        for name, rows in (("runs", reports), ("run_audits", audits)):
            (rows.withColumn("step", F.lit(number).cast("bigint"))
             .write.mode("overwrite").parquet(f"{self.state}/{name}/part={number}"))
        rows = reports.agg(F.coalesce(F.sum("published_rows"), F.lit(0))).first()[0]
        self.spark.createDataFrame(
            [(number, *upto, raw, published, rows)], MARK_SCHEMA) \
            .write.mode("overwrite").parquet(f"{self.state}/marks/part={number}")

    @staticmethod
    def _within(rows: DataFrame, cells: DataFrame) -> DataFrame:
        span = cells.agg(F.min(MONTH).alias("first"), F.max(MONTH).alias("last")).first()
        first, last = (F.to_date(F.lit(m), "yyyy-MM") for m in span)
        return (rows.where(F.col("trade_date").between(first, F.last_day(last)))
                .withColumn(MONTH, month_of()).join(cells, CELL, "left_semi").drop(MONTH))

    def _stage_months(self, table: BarTable, after: DataFrame, cells: DataFrame,
                      late: dict[str, Column] | None = None) -> tuple[str, list[str], list[str]]:
        """Stage the months of ``cells`` in full: those cells from ``after``, the others as they
        are; all from ``after`` if ``cells`` are whole months. Returns the name of the write, the
        months with rows, and all months."""
        months = _month_list(cells)
        if "symbol" not in cells.columns:
            rows = after.where(month_of().isin(months))
        else:
            others = table.read_stored(months).join(cells, CELL, "left_anti").select(*table.columns)
            rows = self._within(after, cells).unionByName(others, allowMissingColumns=True)
        return *table.stage(rows, late), months

    def _apply(self, mark) -> None:
        """Switch the tables to a committed step's staged months, unless that is done."""
        if not self._read("applied", "step bigint").where(F.col("step") == mark.step).isEmpty():
            return
        for table, staged in ((self.raw, mark.raw), (self.published, mark.published)):
            tag = f"step-{staged.write}"
            if staged.months and table.committed(tag) is None:
                table.commit(staged.write, staged.filled, staged.months, tag)
        if mark.published.months and self.on_publish is not None:
            self.on_publish(mark.published_rows)
        self.spark.createDataFrame([(mark.step,)], "step bigint").write.mode("overwrite") \
            .parquet(f"{self.state}/applied/part={mark.step}")


def drain(ingestor: RunIngestor, tables_dir: str) -> None:
    """Process everything that has landed under ``tables_dir``. The manifest is read first, so
    the bars of every delivery it names, which land before or with it, are there to be read."""
    spark = ingestor.spark
    manifest = stream_table(spark, tables_dir, "deliveries", S.DELIVERY_SCHEMA)
    ingestor.land_manifest(manifest).awaitTermination()
    bars = stream_table(spark, tables_dir, "vendor_bars", S.VENDOR_BAR_SCHEMA)
    ingestor.land_bars(bars).awaitTermination()
    ingestor.step()
