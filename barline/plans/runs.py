"""Many runs of write-audit-publish applied at once, with the result of running them one
after another.

Runs are ordered by their latest landing time, then run_id; within a run, deliveries by
landing time, then delivery_id. Running them in that order means:

- raw: the closed form of ``operators.replay`` with that global delivery order (loading
  never depends on audit outcomes);
- audits: each complete run's scope on the raw table as of the end of that run, found for
  all runs together with the as-of window of ``operators.replay``;
- published: for each (symbol, day) in the scope of at least one passing run, the last
  such run decides, with the raw row as of that run (absent when raw has none) and that
  run's ``published_at``; every other published row keeps its values.

A run with a rejected delivery loads its other deliveries and publishes nothing; a run
whose audit fails publishes nothing; neither blocks later runs.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline import schemas as S
from barline.functions.payload import payload_json
from barline.operators import deliveries as D
from barline.operators import quality as Q
from barline.operators.replay import (BAR_VALUES, deciding_deliveries, delivered_rows, run_days,
                                      run_deciders, scope_cells, states_as_of, window_cells)


RUN_REPORT_SCHEMA = ("run_id bigint, landed_at timestamp, start_date date, end_date date, "
                     "symbols array<string>, complete boolean, passed boolean, "
                     "published_rows bigint, published_at timestamp")


@dataclasses.dataclass
class RunsResult:
    raw: DataFrame            # the raw table after every run
    published: DataFrame      # the published table after every run
    audits: DataFrame         # run_id plus the ten rule results, per complete run
    runs: DataFrame           # how every run ended, columns as in RUN_REPORT_SCHEMA
    raw_cells: DataFrame      # (symbol, trade_date) cells whose raw row was replaced
    published_cells: DataFrame  # cells whose published row was replaced, and the run_id that did
    published_from: DataFrame   # run_id and delivery_id of each row that a run published
    states: DataFrame         # each complete run's scope as raw held it when the run ended
    passing: DataFrame        # the runs that passed their audit, in the order of ``t``


def run_positions(validated: DataFrame) -> DataFrame:
    """Runs with at least one valid delivery, with their order position ``t``."""
    env = D.window_envelope(validated)
    return env.withColumn("t", F.struct(F.col("landed_at").alias("run_landed"),
                                        F.col("run_id").alias("run_order")))


def publish_runs(published: DataFrame, states: DataFrame, passing: DataFrame,
                 keep=lambda df, name: df) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Publish the scopes of ``passing`` runs one after another. Returns the published table, the
    cells that they replaced with the run that did so last, and the rows that those runs put there.
    ``keep`` may store the cells, which all three need."""
    last_run = (scope_cells(passing, F.col("landed_at")).groupBy(*S.KEY)
                .agg(F.max(F.struct("t", "query_id")).alias("_last"))
                .select(*S.KEY, F.col("_last.query_id").alias("query_id"),
                        F.col("_last.t").alias("published_at")))
    last_run = keep(last_run, "published_cells_of_runs").hint("merge")
    replaced = states.join(last_run, ["query_id", *S.KEY], "inner")
    after = published.join(last_run.select(*S.KEY), S.KEY, "left_anti").unionByName(
        replaced.select(*S.PUBLISHED_COLUMNS[:-1], "published_at"))
    return after, last_run.select(*S.KEY, F.col("query_id").alias("run_id")), replaced


def _verdict(audits: DataFrame) -> DataFrame:
    """Whether each audited run passed, and how many rows its scope had."""
    return audits.groupBy("run_id").agg(F.min(F.col("success").cast("int")).alias("_ok"),
                                        F.max("element_count").alias("_rows"))


def _report(validated: DataFrame, runs: DataFrame, verdict: DataFrame) -> DataFrame:
    """How every run ended, columns as in RUN_REPORT_SCHEMA."""
    ended = validated.groupBy("run_id").agg(
        F.max("landed_at").alias("landed_at"),
        F.every(F.col("reason").isNull()).alias("complete"))
    return ended.join(runs.select("run_id", "start_date", "end_date", "symbols"), "run_id", "left") \
        .join(verdict, "run_id", "left").select(
        "run_id", "landed_at", "start_date", "end_date", "symbols", "complete",
        (F.col("_ok") == 1).alias("passed"),
        F.when(F.col("_ok") == 1, F.col("_rows")).otherwise(0).cast("bigint").alias("published_rows"),
        F.when(F.col("_ok") == 1, F.col("landed_at")).alias("published_at"))


@dataclasses.dataclass
class TablesAfter:
    raw: DataFrame        # the raw table after every run, see ``late_payload``
    published: DataFrame  # the published table after every run
    audits: DataFrame     # as in RunsResult
    runs: DataFrame       # as in RunsResult


def late_payload() -> Column:
    """The payload of ``TablesAfter.raw``: delivered rows get theirs, which repeats their values,
    only when they are written, so that it is not moved."""
    return F.when(F.col("delivered"), payload_json("line_symbol")).otherwise(F.col("raw_payload"))


def tables_after_runs(raw: DataFrame, published: DataFrame, manifest: DataFrame, bars: DataFrame,
                      keep: Callable[[DataFrame, str], DataFrame]) -> TablesAfter:
    """The tables that ``apply_runs`` gives, for large tables: runs are audited on marks of their
    bars, and the bars themselves are moved once, when it is known which of them the tables get.
    ``keep`` stores an intermediate result."""
    # Scope cells are built from each run's own symbols, so the in-set rule counts 0 rows.
    suite = list(Q.RAW_SUITE) + [Q.in_set_rule(())]
    # A delivered row has its delivery's symbol, and always a payload.
    audited = bars.withColumns({"symbol": F.lit(""), "raw_payload": F.lit("")})
    stats = D.marked_bar_stats(audited, Q.rule_mask(audited, suite))
    validated = keep(D.validate_deliveries(manifest, bars, stats).select(
        "delivery_id", "run_id", "symbol", "start_date", "end_date", "landed_at", "bar_rows", "reason",
        F.coalesce("marks", F.array().cast("array<bigint>")).alias("marks")), "run_deliveries")
    runs, valid = run_positions(validated), D.valid_deliveries(validated)

    month = F.trunc("trade_date", "month").alias("month")
    first = raw.where("symbol is not null and trade_date is not null").groupBy("symbol", month).agg(
        F.collect_list(D.day_mark(Q.rule_mask(raw, suite))).alias("marks"))
    states = run_days(runs.withColumn("asked", F.col("complete")), valid, first).where("asked")
    audits = keep(Q.evaluate_masks(
        states.select("run_id", F.coalesce("state.marks", F.array().cast("array<bigint>")).alias("marks")),
        "marks", suite, S.RAW_COLUMNS, ["run_id"], runs.where("complete").select("run_id")), "run_audits")
    verdict = _verdict(audits)

    passed = runs.join(verdict.select("run_id", (F.col("_ok") == 1).alias("asked")), "run_id", "left")
    end = F.struct("landed_at", "run_id", F.col("state.delivery_id").alias("delivery_id"),
                   F.col("state.landed_at").alias("ingested_at"))
    days = run_days(passed, valid.withColumn("marks", F.array().cast("array<bigint>"))) \
        .groupBy("symbol", "month", "trade_date") \
        .agg(F.max(end).alias("loaded"), F.max(F.when(F.col("asked"), end)).alias("published"))
    days = keep(days.select(
        *S.KEY, F.col("loaded.delivery_id").alias("loaded_from"), "loaded.ingested_at",
        F.col("published").isNotNull().alias("is_published"),
        F.col("published.delivery_id").alias("published_from"),
        F.col("published.landed_at").alias("published_at")), "run_days")

    wanted = days.withColumn("delivery_id", F.explode(F.array_distinct(F.array_compact(
        F.array("loaded_from", "published_from"))))).select(
        *S.KEY, "delivery_id", "ingested_at", "published_at",
        F.col("delivery_id").eqNullSafe(F.col("loaded_from")).alias("to_raw"),
        F.col("delivery_id").eqNullSafe(F.col("published_from")).alias("to_published"))
    values = [c for c in BAR_VALUES if c != "raw_payload"]
    delivered = keep(bars.select("delivery_id", "trade_date", F.col("symbol").alias("line_symbol"), *values)
                     .join(wanted, ["delivery_id", "trade_date"]).drop("delivery_id"), "delivered")

    # The days of a month fit the bits of one number, so little is moved to find the replaced rows.
    bit = F.expr("shiftleft(1L, day(trade_date))")
    months = days.groupBy("symbol", month).agg(
        F.bit_or(F.when(F.col("loaded_from").isNotNull(), bit)).alias("loaded"),
        F.bit_or(F.when(F.col("is_published"), bit)).alias("published"))

    def untouched(rows: DataFrame, by: str) -> DataFrame:
        hit = F.col("_days").bitwiseAND(bit) != 0
        return (rows.withColumn("month", month)
                .join(months.select("symbol", "month", F.col(by).alias("_days")), ["symbol", "month"], "left")
                .where(~F.coalesce(hit, F.lit(False))).select(*rows.columns))

    raw_after = untouched(raw, "loaded") \
        .withColumns({"delivered": F.lit(False), "line_symbol": F.lit(None).cast("string")}) \
        .unionByName(delivered.where("to_raw").select(
            *S.KEY, *values, "ingested_at", "line_symbol", F.lit(None).cast("string").alias("raw_payload"),
            F.lit(True).alias("delivered")))
    replaced = days.where("is_published")
    from_first = raw.select(*S.KEY, *values).join(
        replaced.where("published_from is null").select(*S.KEY, "published_at"), S.KEY)
    published_after = untouched(published, "published") \
        .unionByName(delivered.where("to_published").select(*S.PUBLISHED_COLUMNS)) \
        .unionByName(from_first.select(*S.PUBLISHED_COLUMNS))
    return TablesAfter(raw_after, published_after, audits, _report(validated, runs, verdict))


def apply_runs(raw: DataFrame, published: DataFrame, validated: DataFrame, bars: DataFrame,
               materialize=None) -> RunsResult:
    """Apply every run of ``validated`` in order to ``raw`` and ``published``.

    ``materialize`` (DataFrame, name) -> DataFrame may store an intermediate result to cut
    lineage; the per-run states feed both the audits and the publish. Without it, large tables are
    shuffled again for each use."""
    keep = materialize or (lambda df, name: df)
    validated = keep(validated.select("delivery_id", "run_id", "symbol", "start_date", "end_date",
                                      "landed_at", "bar_rows", "reason"), "run_deliveries")
    runs = run_positions(validated)
    valid = D.valid_deliveries(validated).join(runs.select("run_id", "t"), "run_id", "inner")
    cells = window_cells(valid, carry=["t", "landed_at"])

    deciding = deciding_deliveries(cells, ["t", "landed_at"])
    stamps = valid.select("delivery_id", F.col("landed_at").alias("ingested_at"))
    raw_after = raw.join(deciding.select(*S.KEY), S.KEY, "left_anti") \
        .unionByName(delivered_rows(bars, deciding, stamps))

    complete = runs.where(F.col("complete"))
    states = keep(states_as_of(raw, bars, run_deciders(runs, valid)), "run_states")
    # Scope cells are built from each run's own symbols, so the in-set rule counts 0 rows.
    suite = list(Q.RAW_SUITE) + [Q.in_set_rule(())]
    audits = keep(Q.evaluate(states.withColumnRenamed("query_id", "run_id"), suite,
                             table_columns=S.RAW_COLUMNS, group=["run_id"],
                             groups=complete.select("run_id")), "run_audits")
    verdict = _verdict(audits)
    passing = complete.join(verdict.where(F.col("_ok") == 1).select("run_id"), "run_id", "left_semi")
    published_after, published_cells, replaced = publish_runs(published, states, passing, keep)

    return RunsResult(raw_after, published_after, audits, _report(validated, runs, verdict), deciding.select(*S.KEY),
                      published_cells,
                      replaced.select(*S.KEY, F.col("query_id").alias("run_id"), "delivery_id"),
                      states, passing)
