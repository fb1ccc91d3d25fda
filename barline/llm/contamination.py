"""Benchmark passages in documents, by spaced seeds.

A seed is the hash of some words of a span; the mask says which count, and the others may
differ. Documents and benchmark items that share a seed are laid over each other there, and
the words around it are compared: PASSAGE neighbouring words of the item (all, if it has
fewer) of which SHARE stand in place make a leak. Replaced words so do not hide a passage:
wherever they stand, one of the masks fits between them.

NULL and empty texts hold and are no passages, nor are items of fewer than SHORTEST words.
Repeated items or documents give one row for each pair of ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.licences import plain_words
from barline.llm.storage import computed, documents, stored

MASKS = ("11111", "111011", "11010011")
SHORTEST = 8
PASSAGE = 20
SHARE = 0.8
#: A benchmark of up to so many seeds (24 bytes each) is sent to every executor.
SENT_SEEDS = 1_000_000


def _seed_rows(texts: DataFrame, key: str, shortest: int = 1) -> DataFrame:
    """Rows (key, size, place, seed) of all spans of all texts of at least ``shortest`` words;
    ``size`` is the number of words of the text."""
    def seed(number: int, mask: str) -> Column:
        used = (F.get("w", F.col("place") + at) for at, u in enumerate(mask) if u == "1")
        return F.when(F.col("place") + len(mask) <= F.size("w"), F.xxhash64(F.lit(number), *used))

    # Places become rows before they are hashed: Spark compiles this, but not lambdas.
    places = F.when(F.size("w") >= shortest, F.sequence(F.lit(0), F.size("w") - 1))
    return (texts.select(key, F.transform(plain_words(), lambda w: F.xxhash64(w)).alias("w"))
            .select(key, "w", F.explode(places).alias("place"))
            .select(key, F.size("w").alias("size"), "place", F.explode(F.array(*(seed(*m) for m in enumerate(MASKS))))
                    .alias("seed"))
            .where("seed is not null"))


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` with the best overlap: ``first_word`` in the
    document where the item would begin, and ``matched``, the share of words in place."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select("item_id", "text").where("text is not null")
    seeds = stored(spark, _seed_rows(items, "item_id", SHORTEST)
                   .withColumnRenamed("place", "item_place"), "benchmark-seeds")
    if seeds.count() <= SENT_SEEDS:
        seeds = F.broadcast(seeds)
    hits = (_seed_rows(docs, "doc_id").drop("size").join(seeds, "seed").groupBy("doc_id")
            .agg(F.collect_set(F.struct("item_id", (F.col("place") - F.col("item_place"))
                                        .alias("shift"), "size")).alias("hits")))
    hits = stored(spark, hits, "benchmark-hits")
    # Each hit takes along only the words that the item would cover, not the whole text.
    under = F.transform("hits", lambda h: F.struct(
        h["item_id"].alias("item_id"), h["shift"].alias("shift"), F.slice(
            "words", F.greatest(h["shift"], F.lit(0)) + 1, h["size"]).alias("words")))
    words = (docs.join(hits, "doc_id").select("doc_id", "hits", computed(plain_words()).alias("words"))
             .select("doc_id", F.explode(under).alias("hit")))
    item_words = items.select("item_id", plain_words().alias("item"))
    place = F.least("shift", F.lit(0))
    laid = (words.select("doc_id", "hit.*").join(item_words, "item_id")
            .select("doc_id", "item_id", "shift", F.transform("item", lambda w, i: F.coalesce(
                (F.when(i + place >= 0, F.get("words", i + place)) == w).cast("int"), F.lit(0)))
                .alias("same"), F.size("item").alias("size")))
    width = F.least(F.lit(PASSAGE), F.col("size"))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.col("size") - width + 1),
        lambda i: F.aggregate(F.slice("same", i, width), F.lit(0), lambda a, b: a + b))) / width
    return (laid.select("doc_id", "item_id", "shift", best.alias("matched"))
            .where(F.col("matched") >= SHARE).groupBy("doc_id", "item_id")
            .agg(F.max_by("shift", F.struct("matched", -F.col("shift"))).cast("long")
                 .alias("first_word"), F.max("matched").alias("matched")))


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents that hold passages of the benchmark."""
    return find_leaks(spark, documents(spark, folder),
                      spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
