"""Declarative data-quality rules over bar tables and models.

A rule suite is an ordered list of ``Rule`` values. ``evaluate`` runs the whole suite in
one two-level aggregation: the first level groups by the compound key (so the uniqueness
rule and every row rule are partially aggregated map-side, and a key repeated many times
never reaches one task whole), the second sums the partial counts. The result is one row
per rule: ``rule_no, rule, column_name, element_count, unexpected_count, success``.
No rule has a tolerance: one unexpected row fails it.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline import schemas as S

RESULT_COLUMNS = ["rule_no", "rule", "column_name", "element_count", "unexpected_count",
                  "success"]


class AuditFailed(RuntimeError):
    """Raised to stop a run when at least one rule failed. ``results`` has every rule's result."""

    def __init__(self, failed: list[tuple[int, str, str | None]], results: DataFrame | None = None):
        self.failed, self.results = failed, results
        names = ", ".join(f"{no}:{rule}({col or '*'})" for no, rule, col in failed)
        super().__init__(f"audit failed: {names}")


@dataclasses.dataclass(frozen=True)
class Rule:
    rule_no: int
    rule: str  # column_set | row_count | not_null | min_value | compound_unique | in_set
    column: str | None = None
    value: object = None  # min bound, row-count floor, column set or value set


# The rules that each row keeps or breaks by itself.
ROW_RULES = ("not_null", "min_value", "in_set")

# The stored suite for the raw table, in its order: exact column set, more than 0 rows,
# four required columns, two lower bounds, and the compound key.
RAW_SUITE: tuple[Rule, ...] = (
    Rule(1, "column_set", None, tuple(S.RAW_COLUMNS)),
    Rule(2, "row_count", None, 0),
    Rule(3, "not_null", "symbol"),
    Rule(4, "not_null", "trade_date"),
    Rule(5, "not_null", "close_price"),
    Rule(6, "not_null", "raw_payload"),
    Rule(7, "min_value", "close_price", 0.01),
    Rule(8, "min_value", "volume", 0),
    Rule(9, "compound_unique", "symbol,trade_date"),
)


def in_set_rule(values: Sequence[str], rule_no: int = 10, column: str = "symbol") -> Rule:
    return Rule(rule_no, "in_set", column, tuple(values))


def _is_fractional(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))


def _row_rule_flag(df: DataFrame, rule: Rule) -> Column | None:
    """1 for an unexpected row under a row-level rule, else 0."""
    c = F.col(rule.column) if rule.column else None
    if rule.rule == "not_null":
        bad = c.isNull()
    elif rule.rule == "min_value":
        bad = c < F.lit(rule.value)
        if _is_fractional(df, rule.column):
            bad = bad | F.isnan(c)
    elif rule.rule == "in_set":
        bad = c.isNotNull() & ~c.isin(list(rule.value)) if rule.value else F.lit(False)
    else:
        return None
    return F.when(F.coalesce(bad, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def evaluate(df: DataFrame, suite: Sequence[Rule], table_columns: Sequence[str] | None = None,
             key: Sequence[str] = ("symbol", "trade_date"), group: Sequence[str] = (),
             groups: DataFrame | None = None) -> DataFrame:
    """Evaluate ``suite`` on ``df``; ``group`` columns (for example ``run_id``) evaluate the
    suite once per group and lead the output, and ``groups`` lists every group to report
    (a group with no rows still gets results). ``table_columns`` are the columns the
    column-set rule inspects (the table's, even when ``df`` is a scope)."""
    cols = list(table_columns if table_columns is not None else df.columns)
    group = list(group)
    key = list(key)
    row_rules = [r for r in suite if _row_rule_flag(df, r) is not None]
    partial = [F.count(F.lit(1)).alias("_n")] + [
        F.sum(_row_rule_flag(df, r)).alias(f"_r{r.rule_no}") for r in row_rules]
    level1 = df.groupBy(*group, *key).agg(*partial)
    all_null_key = F.lit(True)
    for k in key:
        all_null_key = all_null_key & F.col(k).isNull()
    return _results(level1, suite, cols, ~all_null_key, group, groups)


def rule_mask(df: DataFrame, suite: Sequence[Rule]) -> Column:
    """The row-level rules that a row breaks, as a bigint with the bit at each one's number set."""
    flags = {r.rule_no: _row_rule_flag(df, r) for r in suite}
    return functools.reduce(Column.bitwiseOR, (
        F.shiftleft(flag.cast("bigint"), no) for no, flag in flags.items() if flag is not None))


def evaluate_masks(keys: DataFrame, masks: str, suite: Sequence[Rule], table_columns: Sequence[str],
                   group: Sequence[str], groups: DataFrame) -> DataFrame:
    """As ``evaluate``, from one row for each group and key, whose column ``masks`` is an array with
    the ``rule_mask`` of every row of that key."""
    def broken(no: int) -> Column:
        return F.size(F.filter(masks, lambda m: m.bitwiseAND(F.lit(1 << no)) != 0))

    counts = keys.select(*group, F.size(masks).alias("_n"), *[
        broken(r.rule_no).alias(f"_r{r.rule_no}") for r in suite if r.rule in ROW_RULES])
    return _results(counts, suite, table_columns, F.lit(True), list(group), groups)


def _results(level1: DataFrame, suite: Sequence[Rule], cols: Sequence[str], has_key: Column,
             group: list[str], groups: DataFrame | None) -> DataFrame:
    """One row per rule and group, from the counts of each key."""
    row_rules = [r for r in suite if r.rule in ROW_RULES]
    dup_rows = F.when((F.col("_n") > 1) & has_key, F.col("_n")).otherwise(F.lit(0))
    level2 = level1.groupBy(*group).agg(
        F.sum("_n").alias("_rows"), F.sum(dup_rows).alias("_dup"),
        *[F.sum(f"_r{r.rule_no}").alias(f"_r{r.rule_no}") for r in row_rules])
    if groups is not None and group:
        level2 = groups.select(*group).join(level2, group, "left")
    # A group (or a whole input) with no rows yields zero counts.
    level2 = level2.select(*group, *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                     for c in level2.columns if c not in group])
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    structs = []
    for r in suite:
        if r.rule == "column_set":
            expected = set(r.value)
            mismatch = len(expected - set(cols)) + len(set(cols) - expected)
            unexpected = F.lit(mismatch)
        elif r.rule == "row_count":
            unexpected = F.when(rows > F.lit(r.value), F.lit(0)).otherwise(F.lit(1))
        elif r.rule == "compound_unique":
            unexpected = F.col("_dup")
        else:
            unexpected = F.col(f"_r{r.rule_no}")
        unexpected = F.coalesce(unexpected, F.lit(0)).cast("bigint")
        structs.append(F.struct(
            F.lit(r.rule_no).cast("int").alias("rule_no"), F.lit(r.rule).alias("rule"),
            F.lit(r.column).cast("string").alias("column_name"), rows.alias("element_count"),
            unexpected.alias("unexpected_count"), (unexpected == 0).alias("success")))
    return level2.select(*group, F.inline(F.array(*structs)))


def raise_on_failures(results: DataFrame) -> DataFrame:
    """Stop the run when any rule failed, naming the failed rules; else return results.
    Collects only the failed result rows (at most one per rule and group)."""
    failed = results.where(~F.col("success")).select("rule_no", "rule", "column_name") \
        .orderBy("rule_no").collect()
    if failed:
        raise AuditFailed([(r.rule_no, r.rule, r.column_name) for r in failed], results)
    return results


def broken_tests(tests: Sequence[tuple[str, str, str, Column]]) -> Column:
    """The tests (model, test, column_name, whether the row breaks it) that a row breaks."""
    return F.filter(F.array(*(
        F.struct(F.lit(model).alias("model"), F.lit(test).alias("test"),
                 F.lit(column).alias("column_name"), F.coalesce(broken, F.lit(False)).alias("broken"))
        for model, test, column, broken in tests)), lambda t: t["broken"])


def violating_rows(df: DataFrame, suite: Sequence[Rule], model: str) -> DataFrame:
    """The rows behind the unexpected counts of ``evaluate``: one for each row and rule it breaks.
    Rules on the whole table have no such rows."""
    key = Window.partitionBy(*S.KEY)
    has_key = F.col("symbol").isNotNull() | F.col("trade_date").isNotNull()
    tests = []
    for rule in suite:
        flag = _row_rule_flag(df, rule)
        if rule.rule == "compound_unique":
            flag = F.when(has_key & (F.col("_same_key") > 1), 1).otherwise(0)
        if flag is not None:
            tests.append((model, rule.rule, rule.column, flag == 1))
    return (df.withColumn("_same_key", F.count(F.lit(1)).over(key))
            .withColumn("_test", F.explode(broken_tests(tests)))
            .select("_test.model", "_test.test", "_test.column_name", *S.KEY, "close_price", "volume"))
