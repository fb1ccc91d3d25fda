"""Removal of word passages that an earlier document already has.

A passage is a run of ``width`` words. Level by level: windows of half the width are compared
first, and of those only the minima that every full window is sure to hold. Where one of them
stands in several documents, and nowhere else, windows of twice the length are compared. A
word goes if such a window covers it and also starts in a document with a smaller ``doc_id``.
Windows are judged on the input, not on what is left.

NULL and empty texts have no words and lose none; texts shorter than ``width`` stay whole.
Rows that repeat a ``doc_id`` are the same document and do not remove each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.storage import Scratch, documents
from barline.llm.words import hash_words, mix, slices, window_hashes

WIDTH = 50


def window_minima(values: np.ndarray, span: int) -> np.ndarray:
    """Mark the least value of every ``span`` neighbours, all equal ones included."""
    if len(values) < span:
        return np.zeros(len(values), bool)
    least, size = values, 1
    while size < span:
        step = min(size, span - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    # A value is marked if it is the minimum of any window that it is in.
    edge = np.zeros(span - 1, values.dtype)
    most = np.concatenate((edge, least, edge))
    size = 1
    while size < span:
        step = min(size, span - size)
        most = np.maximum(most[:-step], most[step:])
        size += step
    return values == most


def _by_text(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    words, starts = hash_words(texts)
    for i in range(len(texts)):
        yield i, words[starts[i]:starts[i + 1]]


def _anchors(width: int):
    half = width // 2

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                owners, hashes, places = [], [], []
                for i, words in _by_text(rows.column("text")):
                    if len(words) >= width:
                        short = mix(window_hashes(words, half))
                        at = np.flatnonzero(window_minima(short, width - half + 1))
                        owners.append(np.full(len(at), i))
                        hashes.append(short[at])
                        places.append(at)
                if owners:
                    yield pa.RecordBatch.from_arrays([
                        rows.column("doc_id").take(pa.array(np.concatenate(owners))),
                        pa.array(np.concatenate(hashes).view(np.int64)),
                        pa.array(np.concatenate(places).astype(np.int32))],
                        ["doc_id", "hash", "place"])
    return select


def _windows(width: int):
    half = width // 2

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                anchors = rows.column("places").to_pylist()
                for i, words in _by_text(rows.column("text")):
                    long = mix(window_hashes(words, width))
                    edge = np.zeros(len(long) + 1, np.int64)
                    at = np.array(anchors[i])
                    np.add.at(edge, np.clip(at - (width - half), 0, len(long)), 1)
                    np.add.at(edge, np.clip(at + 1, 0, len(long)), -1)
                    at = np.flatnonzero(np.cumsum(edge[:-1]))
                    yield pa.RecordBatch.from_arrays([
                        rows.column("doc_id").take(pa.array(np.full(len(at), i))),
                        pa.array(long[at].view(np.int64)),
                        pa.array(window_hashes(words, half)[at].astype(np.uint32).view(np.int32)),
                        pa.array(at.astype(np.int32))], ["doc_id", "hash", "check", "place"])
    return extend


def repeated_windows(spark: SparkSession, docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document, the ``starts`` of its windows that an earlier document also has."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scratch = Scratch(spark)
    anchors = scratch.store(docs.mapInArrow(
        _anchors(width), "doc_id bigint, hash bigint, place int"), "anchors")
    shared = (anchors.groupBy("hash").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
              .where("a < b").select("hash"))
    places = (anchors.join(shared, "hash").groupBy("doc_id")
              .agg(F.collect_list("place").alias("places")))
    windows = scratch.store(docs.join(places, "doc_id").mapInArrow(
        _windows(width), "doc_id bigint, hash bigint, check int, place int"), "windows")
    scratch.drop(anchors)
    first = (windows.groupBy("hash", "check")
             .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").select("hash", "check", "first"))
    starts = scratch.store(
        windows.join(first, ["hash", "check"]).where("first < doc_id")
        .groupBy("doc_id").agg(F.collect_list("place").alias("starts")), "repeated")
    scratch.drop(windows)
    return starts


def remove_repeated(spark: SparkSession, docs: DataFrame, width: int = WIDTH,
                    digest: bool = False) -> DataFrame:
    """Documents without their repeated passages: ``n_words``, ``n_removed`` and ``kept``,
    the words left joined by one blank, or with ``digest`` its SHA-256."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                total, removed, kept = [], [], []
                texts = rows.column("text").fill_null("").cast(pa.binary()).to_pylist()
                for text, starts in zip(texts, rows.column("starts").to_pylist()):
                    words = text.split()  # of bytes: at ASCII white space alone
                    total.append(len(words))
                    if starts:
                        edge = np.zeros(len(words) + 1, np.int64)
                        np.add.at(edge, starts, 1)
                        np.add.at(edge, np.array(starts) + width, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                    removed.append(total[-1] - len(words))
                    left = b" ".join(words)
                    kept.append(hashlib.sha256(left).hexdigest() if digest else left.decode())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(total, pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.join(repeated_windows(spark, docs, width), "doc_id", "left").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words that earlier documents have, over all documents."""
    return (remove_repeated(spark, documents(spark, folder), digest=True)
            .withColumnRenamed("kept", "kept_sha256"))
