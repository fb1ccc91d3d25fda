"""Applying deliveries to the raw table, in closed form and as of any point in time.

Applying valid deliveries one after another, each replacing its symbol's window, is the
same as this: for every (symbol, day) inside at least one applied window, the last such
delivery decides; the row exists exactly when that delivery has a bar for the day, with
that bar's values. Rows outside every applied window keep all their values.

So a whole batch of deliveries is applied with one aggregation instead of a loop:

1. expand every valid window to its calendar days (``cells``: bounded by the calendar
   span of each window, and keyed by (symbol, day), so a symbol with many deliveries is
   spread over as many keys as it has days);
2. keep the last delivery per cell (a max over an order struct, combined map-side);
3. equi-join the deciding deliveries to their bars on (delivery_id, trade_date), and
   anti-join the raw table on (symbol, trade_date).

Days spread out from windows are many more than Spark expects from the size of the manifest, so
they carry a hint that keeps them from being broadcast.

For the state of the raw table as of many points in time at once (every run of a day's
schedule), the as-of pick uses a window over each (symbol, day): coverage rows and
query rows are sorted together by time, and each query row takes the last delivery seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barline import schemas as S
from barline.functions.payload import payload_json
from barline.operators.deliveries import marked_day

BAR_VALUES = ["open_price", "high_price", "low_price", "close_price", "volume", "source",
              "raw_payload"]


def payload_mark() -> Column:
    """Empty text where a row has a payload, which is most of its size; enough to audit it."""
    return F.when(F.col("raw_payload").isNotNull(), F.lit("")).alias("raw_payload")


def window_cells(valid: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per calendar day of each valid delivery's window."""
    return valid.select("delivery_id", "symbol", *carry,
                        F.explode(F.sequence("start_date", "end_date")).alias("trade_date"))


def deciding_deliveries(cells: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Per (symbol, trade_date): the delivery last in ``order`` (ties by delivery_id)."""
    last = F.max(F.struct(*order, F.col("delivery_id").alias("_id")))
    return cells.groupBy(*S.KEY).agg(last.alias("_last")) \
        .select(*S.KEY, F.col("_last._id").alias("delivery_id")).hint("merge")


def delivered_rows(bars: DataFrame, deciding: DataFrame, stamps: DataFrame) -> DataFrame:
    """Bars of the deciding delivery of each cell, as raw rows. ``stamps`` gives each
    delivery's ``ingested_at``. The payload, which repeats a normalised bar's values, is written
    after the joins, so that they do not move it."""
    values = [c for c in BAR_VALUES if c != "raw_payload"]
    picked = bars.select("delivery_id", "trade_date", F.col("symbol").alias("line_symbol"), *values) \
        .join(deciding, ["delivery_id", "trade_date"], "inner") \
        .join(stamps.select("delivery_id", "ingested_at"), "delivery_id", "inner")
    return picked.withColumn("raw_payload", payload_json("line_symbol")).select(*S.RAW_COLUMNS)


def apply_deliveries(raw: DataFrame, valid: DataFrame, bars: DataFrame,
                     order: Sequence[Column | str] = ("landed_at",),
                     ingested_at: Column | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The raw table after applying ``valid`` deliveries in ``order``.

    ``valid`` has delivery_id, symbol, start_date, end_date and the order columns; ``bars``
    are normalised bars with delivery_id. Inserted rows carry ``ingested_at`` (default the
    delivery's landed_at, one value per delivery). Returns (result, deciding, inserted)."""
    cells = window_cells(valid, carry=[c for c in _names(order) if c not in ("delivery_id", "symbol")])
    deciding = deciding_deliveries(cells, order)
    stamp = ingested_at if ingested_at is not None else F.col("landed_at")
    stamps = valid.select("delivery_id", stamp.cast("timestamp").alias("ingested_at"))
    inserted = delivered_rows(bars, deciding, stamps)
    kept = raw.join(deciding.select(*S.KEY), S.KEY, "left_anti")
    return kept.unionByName(inserted), deciding, inserted


def _names(order: Sequence[Column | str]) -> list[str]:
    return [o for o in order if isinstance(o, str)]


def as_of_deciders(coverage: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query cell, the last covering delivery at or before the query's time.

    ``coverage``: symbol, trade_date, delivery_id, t (delivery time), tie (delivery order
    within equal t). ``queries``: query_id, symbol, trade_date, t. A delivery at exactly the
    query's time counts: at equal t coverage sorts before queries. Returns query_id, symbol,
    trade_date, delivery_id (NULL when no delivery covers the cell by then)."""
    tie_type = coverage.schema["tie"].dataType
    cov = coverage.select(*S.KEY, F.col("t"), F.lit(0).alias("kind"), F.col("tie"),
                          F.col("delivery_id"), F.lit(None).cast("bigint").alias("query_id"))
    qry = queries.select(*S.KEY, F.col("t"), F.lit(1).alias("kind"), F.lit(None).cast(tie_type).alias("tie"),
                         F.lit(None).cast("bigint").alias("delivery_id"), F.col("query_id"))
    w = Window.partitionBy(*S.KEY).orderBy("t", "kind", "tie") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = cov.unionByName(qry).withColumn("_decider", F.last("delivery_id", ignorenulls=True).over(w))
    return both.where(F.col("kind") == 1).select(
        "query_id", *S.KEY, F.col("_decider").alias("delivery_id"))


def run_deciders(runs: DataFrame, valid: DataFrame) -> DataFrame:
    """For each (symbol, day) in the scope of a complete run, the last delivery that covered it when
    the run ended (NULL without one): query_id, symbol, trade_date, delivery_id.

    ``runs`` are applied in the order of landed_at, then run_id, and ``valid`` deliveries within
    their run by landed_at, then delivery_id. A run's scope holds the windows of its deliveries, so
    one row stands both for what the run loads on a day and for what it asks about it."""
    file = F.struct("landed_at", "delivery_id", "start_date", "end_date")
    files = valid.groupBy("run_id", "symbol").agg(F.sort_array(F.collect_list(file)).alias("files"))
    covering = F.filter("files", lambda f: F.col("trade_date").between(f["start_date"], f["end_date"]))
    days = (runs.select("run_id", "landed_at", "complete", "start_date", "end_date")
            .join(files, "run_id")
            .withColumn("trade_date", F.explode(F.sequence("start_date", "end_date")))
            .withColumn("covering", covering)
            .select(F.col("run_id").alias("query_id"), "landed_at", "complete", *S.KEY,
                    F.get("covering", F.size("covering") - 1)["delivery_id"].alias("delivery_id")))
    applied = Window.partitionBy(*S.KEY).orderBy("landed_at", "query_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("delivery_id", F.last("delivery_id", ignorenulls=True).over(applied))
            .where("complete").select("query_id", *S.KEY, "delivery_id").hint("merge"))


def states_as_of(raw: DataFrame, bars: DataFrame, deciders: DataFrame) -> DataFrame:
    """Raw rows of each query cell as of its time: the deciding delivery's bar when one
    covers the cell, else the original raw row with a NULL ``delivery_id`` (either may be
    absent). The payload is only marked."""
    marked = [payload_mark() if c == "raw_payload" else c for c in BAR_VALUES]
    # Both kinds of rows are looked up in one join, so that the deciders are made once.
    rows = bars.select("delivery_id", F.lit(None).cast("string").alias("raw_symbol"), "trade_date", *marked) \
        .where("delivery_id is not null") \
        .unionByName(raw.where("symbol is not null").select(
            F.lit(None).cast("bigint").alias("delivery_id"), F.col("symbol").alias("raw_symbol"),
            "trade_date", *marked)).alias("rows")
    asked = deciders.withColumn("raw_symbol", F.when(F.col("delivery_id").isNull(), F.col("symbol"))) \
        .hint("merge").alias("asked")
    same = [F.col(f"asked.{c}").eqNullSafe(F.col(f"rows.{c}")) for c in ("delivery_id", "raw_symbol")]
    return asked.join(rows, [*same, F.col("asked.trade_date") == F.col("rows.trade_date")]) \
        .select("query_id", "symbol", "asked.trade_date", "asked.delivery_id", *BAR_VALUES)


def run_days(runs: DataFrame, valid: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Every (symbol, day) in the scope of every run, with what decides it when the run ends.

    ``runs`` have run_id, landed_at, start_date, end_date and ``asked``, which is passed on;
    ``valid`` deliveries have ``marks``, the ``day_mark`` of each bar; ``raw`` has the marks of the rows
    that were there first, by symbol and ``month`` (its first day). The order is that of
    ``run_deciders``. ``state`` has the last delivery that covered the day (NULL without one), its
    landed_at, and the marks of the rows that raw then holds; it is NULL if there is nothing.

    Scopes are dealt by symbol and month and only then spread out into days, which are many more."""
    file = F.struct("landed_at", "delivery_id", "start_date", "end_date", "marks")
    files = (valid.repartition("run_id").groupBy("run_id", "symbol")
             .agg(F.sort_array(F.collect_list(file)).alias("files")))
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"),
                        F.expr("interval 1 month"))
    within = F.filter("files", lambda f: (f["start_date"] <= F.col("end_date")) &
                      (f["end_date"] >= F.col("start_date")))
    scopes = (runs.select("run_id", "landed_at", "asked", "start_date", "end_date").join(files, "run_id")
              .withColumn("month", F.explode(months))
              .withColumns({"start_date": F.greatest("start_date", "month"),
                            "end_date": F.least("end_date", F.last_day("month"))})
              .withColumn("files", F.transform(within, lambda f: f.withField("marks", F.filter(
                  f["marks"], lambda m: marked_day(m).between(F.unix_date("start_date"),
                                                              F.unix_date("end_date")))))))
    if raw is not None:
        first = F.struct(F.lit(None).cast("timestamp").alias("landed_at"),
                         F.lit(None).cast("bigint").alias("delivery_id"),
                         F.col("month").alias("start_date"), F.last_day("month").alias("end_date"), "marks")
        scopes = scopes.unionByName(
            raw.select("symbol", "month", F.col("month").alias("start_date"),
                       F.last_day("month").alias("end_date"), F.array(first).alias("files")),
            allowMissingColumns=True)
    covering = F.filter("files", lambda f: F.col("trade_date").between(f["start_date"], f["end_date"]))
    so_far = Window.partitionBy("symbol", "month", "trade_date").orderBy("landed_at", "run_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.col("last")
    state = F.when(last.isNotNull(), F.struct(
        last["delivery_id"].alias("delivery_id"), last["landed_at"].alias("landed_at"),
        F.filter(last["marks"], lambda m: marked_day(m) == F.unix_date("trade_date")).alias("marks")))
    return (scopes.repartition("symbol", "month")
            .withColumn("trade_date", F.explode(F.sequence("start_date", "end_date")))
            .withColumn("covering", covering)
            .withColumn("last", F.get("covering", F.size("covering") - 1))
            .select("run_id", "landed_at", "asked", "symbol", "month", "trade_date", state.alias("state"))
            .withColumn("state", F.last("state", ignorenulls=True).over(so_far))
            .where("run_id is not null"))


def scope_cells(runs: DataFrame, time: Column) -> DataFrame:
    """Every (symbol, day) of each run's scope: its symbols by its inclusive window."""
    return runs.select(F.col("run_id").alias("query_id"), time.alias("t"),
                       F.explode("symbols").alias("symbol"), "start_date", "end_date") \
        .select("query_id", "t", "symbol",
                F.explode(F.sequence("start_date", "end_date")).alias("trade_date"))
