"""Loading and publishing: window replacement in the raw table, delivery loads, publishing
scopes, and one run's write-audit-publish.

The stored tables are ``BarTable`` datasets. Job functions taking ``(spark, tables_dir)`` start
bar tables in a work folder that adopt the folder's raw and published rows: these are read where
they are, and only the months that a job touches are written. The given folder is never changed.

Jobs that take a ``folder`` keep their tables and progress there. Given the same folder again, a
job that was stopped goes on after its last finished step, and a finished one changes nothing.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barline import schemas as S
from barline.operators import deliveries as D
from barline.operators import quality as Q
from barline.operators.normalize import normalize_bars, with_record_defaults
from barline.operators.replay import apply_deliveries
from barline.operators.scope import Scope, apply_scope
from barline.plans.audits import gate_scoped
from barline.session import apply_job_settings, new_work_dir, run_timestamp, timestamp_literal
from barline.sources import tables
from barline.sources.store import BarTable, WriteRejected, check_batch, month_of

log = logging.getLogger(__name__)

# The window the publish jobs use: the second quarter of 2024.
PUBLISH_START, PUBLISH_END = "2024-04-01", "2024-06-28"
PUBLISH_SYMBOLS = ("HQX=F",)
# The manual clear clears the hot symbol's last month of raw history.
CLEAR_SYMBOL, CLEAR_START, CLEAR_END = "HQX=F", "2024-06-03", "2024-06-28"
# The manual reload reloads the hot symbol from its valid delivery with the most bars.
RELOAD_SYMBOL = "HQX=F"


@dataclasses.dataclass
class Workspace:
    """The tables that a job changes. A table that it only reads comes from the given folder."""
    spark: SparkSession
    tables_dir: str
    folder: str
    raw: BarTable | None = None
    published: BarTable | None = None

    def raw_rows(self) -> DataFrame:
        return self.raw.read() if self.raw is not None else tables.raw_bars(self.spark, self.tables_dir)

    def published_rows(self) -> DataFrame:
        if self.published is not None:
            return self.published.read()
        return tables.published_bars(self.spark, self.tables_dir)


def open_tables(spark: SparkSession, tables_dir: str, name: str,
                changed: tuple[str, ...] = ("raw", "published"),
                folder: str | None = None) -> Workspace:
    """Bar tables in ``folder`` (or a fresh one, named after the job) for the tables that the job
    changes. They start with the rows of ``tables_dir``, of which none is copied."""
    unknown = set(changed) - {"raw", "published"}
    if unknown:
        raise ValueError(f"unknown tables: {sorted(unknown)}")
    ws = Workspace(spark, tables_dir, folder or new_work_dir(spark, name))
    for kind in changed:
        table = BarTable(spark, f"{ws.folder}/{kind}_bars", kind)
        if not table.exists():
            table.adopt(tables.table_path(tables_dir, f"{kind}_bars"))
        setattr(ws, kind, table)
    return ws


# ---- raw window replacement -------------------------------------------------------------

def replace_raw_window(raw: BarTable, scope: Scope, batch: DataFrame,
                       ingested_at: _dt.datetime | None = None) -> int:
    """Replace one symbol's window with normalised bars; returns rows inserted. A repeated
    or NULL key, or a bar outside the window, rejects the whole write (``WriteRejected``)."""
    stamp = timestamp_literal(ingested_at or run_timestamp())
    rows = with_record_defaults(batch).withColumn("ingested_at", stamp)
    return raw.replace_scope(scope, rows.select(*S.RAW_COLUMNS))


def clear_raw_window(raw: BarTable, scope: Scope) -> int:
    """An empty batch: remove the window's rows; returns 0."""
    empty = raw.spark.createDataFrame([], S.RAW_SCHEMA)
    return raw.replace_scope(scope, empty)


# ---- delivery loads ---------------------------------------------------------------------

def load_deliveries(raw: BarTable, valid: DataFrame, bars: DataFrame,
                    order: tuple = ("landed_at",), tag: str = "load") -> None:
    """Apply valid deliveries to the raw table in ``order`` (ties by delivery_id), each
    replacing its symbol's window. They take effect together or, if the job stops, not at all;
    a load whose ``tag`` the table already has is left out."""
    if raw.committed(tag) is not None:
        return
    _, deciding, inserted = apply_deliveries(raw.read(), valid, bars, order=order)
    deciding = deciding.persist()
    try:
        months = [r[0] for r in deciding.select(month_of().alias("m")).distinct().collect()]
        raw.replace_cells(deciding, inserted, sorted(months), tag)
    finally:
        deciding.unpersist()


def valid_with_bars(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    bars = normalize_bars(tables.vendor_bars(spark, tables_dir))
    validated = D.validate_deliveries(tables.deliveries(spark, tables_dir), bars)
    return validated, bars


# ---- publishing -------------------------------------------------------------------------

def publish_rows(raw_scope: DataFrame, published_at: Column) -> DataFrame:
    """Raw rows as published rows: without payload and ingestion time, with one
    ``published_at`` for the whole publish."""
    return raw_scope.select(*S.PUBLISHED_COLUMNS[:-1], published_at.alias("published_at"))


def publish_scope(raw: BarTable | DataFrame, published: BarTable, scope: Scope,
                  published_at: _dt.datetime | None = None, tag: str = "publish") -> int:
    """Replace the published rows in scope with the raw rows in scope (``raw`` a table or
    its rows); returns their count. No audit is checked here; ``write_audit_publish`` is
    the gated path."""
    stamp = timestamp_literal(published_at or run_timestamp())
    raw_rows = raw.read_scope(scope) if isinstance(raw, BarTable) else apply_scope(raw, scope)
    return published.replace_scope(scope, publish_rows(raw_rows, stamp), tag)


# ---- one run's write-audit-publish ------------------------------------------------------

@dataclasses.dataclass
class RunOutcome:
    run_id: int
    loaded: bool
    rejected: list[int]
    audit: DataFrame | None
    failed_rules: list[tuple]
    published_rows: int
    scope: Scope | None


def write_audit_publish(raw: BarTable, published: BarTable, validated: DataFrame,
                        bars: DataFrame, run_id: int,
                        published_at: _dt.datetime | None = None) -> RunOutcome:
    """Load the run's valid deliveries into raw, audit the run's scope on the written raw
    table, and publish that scope only if every rule passes. A rejected delivery stops the
    run after the others are loaded; a failed rule stops it before publishing. Raw keeps
    the loaded rows either way.

    Both tables remember the run: called again after a stop, only the steps that are missing
    are done, and a run that has published publishes nothing more."""
    spark = raw.spark
    run = validated.where(F.col("run_id") == F.lit(run_id)).persist()
    try:
        summary = run.agg(
            F.collect_list(F.when(F.col("reason").isNotNull(), F.col("delivery_id"))).alias("rejected"),
            F.min(F.when(F.col("reason").isNull(), F.col("start_date"))).alias("start"),
            F.max(F.when(F.col("reason").isNull(), F.col("end_date"))).alias("end"),
            F.sort_array(F.collect_set(F.when(F.col("reason").isNull(), F.col("symbol")))).alias("symbols"),
        ).first()
        valid = D.valid_deliveries(run)
        if summary.start is not None:
            load_deliveries(raw, valid, bars, tag=f"load-{run_id}")
    finally:
        run.unpersist()
    rejected = sorted(summary.rejected or [])
    if summary.start is None:
        return RunOutcome(run_id, False, rejected, None, [], 0, None)
    if rejected:
        log.warning("run %s stopped: rejected deliveries %s", run_id, rejected)
        return RunOutcome(run_id, True, rejected, None, [], 0, None)
    scope = Scope.of(summary.start, summary.end, list(summary.symbols))
    done = published.committed(f"publish-{run_id}")
    if done is not None:
        return RunOutcome(run_id, True, [], None, [], done["rows"], scope)
    try:
        results = gate_scoped(spark, raw.read_scope(scope), scope, f"run:{run_id}")
    except Q.AuditFailed as failure:
        log.warning("run %s stopped before publishing: %s", run_id, failure)
        return RunOutcome(run_id, True, [], failure.results, failure.failed, 0, scope)
    count = publish_scope(raw, published, scope, published_at, tag=f"publish-{run_id}")
    return RunOutcome(run_id, True, [], results, [], count, scope)


# ---- jobs over a folder of tables ---------------------------------------------------------

def run_raw_clear_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clear the hot symbol's last raw month, as for an empty vendor response."""
    apply_job_settings(spark)
    ws = open_tables(spark, tables_dir, "raw_clear_window", ("raw",))
    clear_raw_window(ws.raw, Scope.of(CLEAR_START, CLEAR_END, [CLEAR_SYMBOL]))
    return ws.raw.read()


def reload_choice(validated: DataFrame, symbol: str):
    """The symbol's valid delivery with the most bars (latest landing, then id, on ties)."""
    return validated.where((F.col("symbol") == symbol) & F.col("reason").isNull()) \
        .orderBy(F.col("bar_rows").desc(), F.col("landed_at").desc(), F.col("delivery_id").desc()) \
        .select("delivery_id", "start_date", "end_date").first()


def run_raw_replace_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload one symbol's window from one delivery, as a manual reload does. The batch is
    the delivery's normalised bars; a repeated key or out-of-window bar rejects it."""
    apply_job_settings(spark)
    validated, bars = valid_with_bars(spark, tables_dir)
    choice = reload_choice(validated, RELOAD_SYMBOL)
    ws = open_tables(spark, tables_dir, "raw_replace_window", ("raw",))
    if choice is None:
        return ws.raw.read()
    scope = Scope.of(choice.start_date, choice.end_date, [RELOAD_SYMBOL])
    batch = bars.where(F.col("delivery_id") == F.lit(choice.delivery_id)) \
        .withColumn("symbol", F.lit(RELOAD_SYMBOL))
    try:
        replace_raw_window(ws.raw, scope, batch)
    except WriteRejected as rejected:
        log.warning("reload rejected, raw unchanged: %s", rejected)
    return ws.raw.read()


def run_raw_load_deliveries(spark: SparkSession, tables_dir: str,
                            folder: str | None = None) -> DataFrame:
    """Apply every valid delivery to the raw table in landing order."""
    apply_job_settings(spark)
    validated, bars = valid_with_bars(spark, tables_dir)
    ws = open_tables(spark, tables_dir, "raw_load_deliveries", ("raw",), folder)
    load_deliveries(ws.raw, D.valid_deliveries(validated), bars)
    return ws.raw.read()


def run_publish_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the hot symbol's second quarter of 2024 from raw."""
    apply_job_settings(spark)
    ws = open_tables(spark, tables_dir, "publish_symbols", ("published",))
    publish_scope(ws.raw_rows(), ws.published, Scope.of(PUBLISH_START, PUBLISH_END, PUBLISH_SYMBOLS))
    return ws.published.read()


def run_publish_all_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the second quarter of 2024 for every symbol from raw."""
    apply_job_settings(spark)
    ws = open_tables(spark, tables_dir, "publish_all_symbols", ("published",))
    publish_scope(ws.raw_rows(), ws.published, Scope.of(PUBLISH_START, PUBLISH_END, None))
    return ws.published.read()


def run_reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the hot symbol's quarter, then compare raw rows, the reported count and the
    published rows inside the scope."""
    apply_job_settings(spark)
    ws = open_tables(spark, tables_dir, "reconcile_counts", ("published",))
    scope = Scope.of(PUBLISH_START, PUBLISH_END, PUBLISH_SYMBOLS)
    reported = publish_scope(ws.raw_rows(), ws.published, scope)
    raw_n = apply_scope(ws.raw_rows(), scope).agg(F.count(F.lit(1)).alias("raw_rows"))
    pub_n = ws.published.read_scope(scope).agg(F.count(F.lit(1)).alias("published_rows"))
    both = raw_n.unionByName(pub_n, allowMissingColumns=True).agg(
        F.max("raw_rows").cast("bigint").alias("raw_rows"),
        F.max("published_rows").cast("bigint").alias("published_rows"))
    out = both.select("raw_rows", F.lit(reported).cast("bigint").alias("reported_rows"),
                      "published_rows")
    return out.withColumn("agree", (F.col("raw_rows") == F.col("reported_rows")) &
                          (F.col("reported_rows") == F.col("published_rows")))


def pick_run(validated: DataFrame) -> int | None:
    """The latest complete run by landing time, then run_id."""
    env = D.window_envelope(validated).where(F.col("complete"))
    row = env.orderBy(F.col("landed_at").desc(), F.col("run_id").desc()).select("run_id").first()
    return None if row is None else row.run_id


def run_write_audit_publish(spark: SparkSession, tables_dir: str,
                            folder: str | None = None) -> DataFrame:
    """Write-audit-publish of the latest complete run; returns the published table."""
    apply_job_settings(spark)
    validated, bars = valid_with_bars(spark, tables_dir)
    ws = open_tables(spark, tables_dir, "write_audit_publish", folder=folder)
    run_id = pick_run(validated)
    if run_id is not None:
        write_audit_publish(ws.raw, ws.published, validated, bars, run_id)
    return ws.published.read()


def ensure_bar_tables(spark: SparkSession, folder: str) -> tuple[BarTable, BarTable, list[str]]:
    """Create the typed raw and published tables under ``folder`` when absent, keeping any
    existing rows. Returns the tables and the names of those created."""
    raw = BarTable(spark, f"{folder}/raw_bars", "raw")
    published = BarTable(spark, f"{folder}/published_bars", "published")
    created = [t.path for t in (raw, published) if t.ensure()]
    return raw, published, created


def describe_tables(spark: SparkSession, named: dict[str, BarTable]) -> DataFrame:
    """One row per column of each table: position, type and whether it is required."""
    rows = []
    for name, table in named.items():
        schema = table.read().schema
        for pos, field in enumerate(schema.fields, start=1):
            rows.append((name, field.name, pos, field.dataType.simpleString(),
                         field.name in S.TABLE_REQUIRED[table.kind]))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, "
                                       "data_type string, required boolean")


def run_ensure_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create both tables in an empty folder, then ensure those that hold the folder's rows and
    check that they stay at their version; report the columns."""
    apply_job_settings(spark)
    empty_folder = new_work_dir(spark, "ensure_tables_new")
    raw_new, pub_new, created = ensure_bar_tables(spark, empty_folder)
    if len(created) != 2:
        raise RuntimeError("tables were expected to be created in an empty folder")
    ws = open_tables(spark, tables_dir, "ensure_tables_existing")
    _, _, created_again = ensure_bar_tables(spark, ws.folder)
    if created_again or ws.raw.version() or ws.published.version():
        raise RuntimeError("ensuring existing tables changed them")
    first = describe_tables(spark, {"raw_bars": raw_new, "published_bars": pub_new})
    second = describe_tables(spark, {"raw_bars": ws.raw, "published_bars": ws.published})
    if first.exceptAll(second).count() or second.exceptAll(first).count():
        raise RuntimeError("created and existing tables differ in their columns")
    return second


__all__ = [
    "BarTable", "RunOutcome", "WriteRejected", "check_batch", "clear_raw_window",
    "ensure_bar_tables", "load_deliveries", "open_tables", "publish_scope",
    "replace_raw_window", "write_audit_publish",
]
