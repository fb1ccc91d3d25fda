"""Removal of runs of lines that stand earlier in the corpus.

A run is RUN consecutive lines, or fewer that hold WORDS words together: a long line counts by
itself, a short and common one only with its neighbours. Of every run the line with the least
hash is its fingerprint (the rightmost of equal ones), so equal runs are sure to share it.
Where a fingerprint occurs again, the match is extended both ways to all runs that hold the
line there, and these are compared. Lines of a run that began before, in an earlier document or
higher up in the same one, are removed; the first occurrence stays.

Runs of blank lines alone are left as they are. NULL texts stay NULL, and texts that hold no run
stay unchanged. Rows that repeat a ``doc_id`` count as one document. Other columns are passed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.storage import computed, documents, stored

RUN = 3
WORDS = 50


def _lines(text: str = "text") -> Column:
    return F.split(F.col(text), "\n", -1)


def line_runs(docs: DataFrame, run: int = RUN, words: int = WORDS) -> DataFrame:
    """Every run of lines: ``doc_id``, ``start``, its ``size`` in lines, its ``hash``, and the
    ``place`` and hash (``line``) of its fingerprint."""
    hashed = (docs.where("text is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), _lines().alias("lines"))
              .select("doc_id", F.transform("lines", lambda x, i: F.struct(
                  F.xxhash64(x).alias("hash"), (-i).alias("back"),
                  (F.trim(x) != "").alias("filled"),
                  F.regexp_count(x, F.lit(r"[^ \t-\r]+")).alias("words"))).alias("lines")))

    def stretches(size: int) -> Column:
        starts = F.when(F.size("lines") >= size, F.sequence(F.lit(0), F.size("lines") - size))
        own = F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.struct(
            i.alias("start"), F.slice("lines", i + 1, size).alias("own")))
        if size == run:
            return F.filter(own, lambda r: F.exists(r["own"]["filled"], lambda f: f))
        return F.filter(own, lambda r: F.aggregate(
            r["own"]["words"], F.lit(0), lambda a, b: a + b) >= words)

    runs = F.concat(*(stretches(size) for size in range(1, run + 1)))
    return (hashed.select("doc_id", F.explode(F.transform(runs, lambda r: F.struct(
        r["start"].alias("start"), F.size(r["own"]).alias("size"),
        F.xxhash64(r["own"]["hash"]).alias("hash"), F.array_min(r["own"]).alias("least"))))
        .alias("r"))
        .select("doc_id", "r.start", "r.size", "r.hash", F.col("r.least.hash").alias("line"),
                (-F.col("r.least.back")).alias("place")))


def repeated_lines(spark: SparkSession, docs: DataFrame, run: int = RUN,
                   words: int = WORDS) -> DataFrame:
    """Per document, the numbers of its ``repeated`` lines, from 0."""
    runs = stored(spark, line_runs(docs, run, words), "line-runs")
    again = (runs.groupBy("line")
             .agg(F.min(F.struct("doc_id", "place")).alias("a"),
                  F.max(F.struct("doc_id", "place")).alias("b")).where("a < b").select("line"))
    matches = runs.join(again, "line").select("doc_id", "start", "size", "hash")
    first = (matches.groupBy("hash")
             .agg(F.min(F.struct("doc_id", "start")).alias("first"),
                  F.max(F.struct("doc_id", "start")).alias("last")).where("first < last"))
    later = (matches.join(first.select("hash", "first"), "hash")
             .where(F.struct("doc_id", "start") > F.col("first")))
    covered = F.flatten(F.transform(F.collect_set(F.struct("start", "size")), lambda r: F.sequence(
        r["start"], r["start"] + r["size"] - 1)))
    return later.groupBy("doc_id").agg(F.array_distinct(covered).alias("repeated"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, run: int = RUN,
                          words: int = WORDS) -> DataFrame:
    """The documents with what is left of their ``text``, and ``n_lines`` and ``n_removed``."""
    removed = repeated_lines(spark, docs, run, words).withColumnsRenamed(
        {"doc_id": "_id", "repeated": "_repeated"})
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_repeated")
    kept = F.array_join(F.transform(left, lambda i: F.col("_lines")[i]), "\n")
    found = F.col("_repeated").isNotNull()
    return (docs.join(removed, docs["doc_id"].cast("long") == removed["_id"], "left")
            .select("*", computed(_lines()).alias("_lines"))
            .withColumns({"n_lines": F.coalesce(F.size("_lines"), F.lit(0)),
                          "n_removed": F.when(found, F.size("_repeated")).otherwise(0),
                          "text": F.when(found, kept).otherwise(F.col("text"))})
            .drop("_id", "_repeated", "_lines"))


def run_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated runs of lines from all documents."""
    return remove_repeated_lines(spark, documents(spark, folder)).select(
        "doc_id", "n_lines", "n_removed", "text")
