"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns the documents that it keeps;
the last returns the sequences. Every stage works on all that the one before kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm import contamination, cotraining, line_runs, near_duplicates, packing
from barline.llm.storage import documents, stored

LIKENESS_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the co-trained classifier takes for junk or toxic."""
    labels = cotraining.good_labels(spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    model = cotraining.train(spark, docs, labels)
    return docs.where(cotraining.score_documents(docs, model) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that stand earlier; a document of which nothing is left goes."""
    cut = line_runs.remove_repeated_lines(spark, docs)
    left = cut.where((F.col("n_removed") == 0) | (F.trim(F.translate("text", "\n", " ")) != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    groups = near_duplicates.near_duplicates(spark, docs, LIKENESS_PERCENT)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    leaks = contamination.find_leaks(spark, docs, benchmark)
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack into sequences of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.sequences(packing.pack(spark, docs, path, end_id=2))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each result written and read again."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
