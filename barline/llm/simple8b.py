"""Token files in Simple-8b coding.

A file row is a segment of whole documents in ascending ``doc_id``. Its ids are coded in
blocks of BLOCK ids. Each 64-bit word has a 4-bit selector and as many ids as fit in its 60
payload bits under one width. An id of more than 60 bits has selector 0 and stands in the
segment's escape list at the place that the payload names. ``block_words`` tells at which
word each block begins, so that any block is decoded alone and all its words at once.

NULL texts count as empty: such a document has only its end id. Repeated documents are coded
each for itself; an empty table gives empty files. Rows without a ``doc_id`` come first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline.llm.storage import documents
from barline.llm.tokens import piece_tokenizer
from barline.llm.words import slices
from barline.session import new_work_dir

BLOCK = 1024
#: Ids in a word by selector; the width of each is 60 bits over that number.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
FILE_SCHEMA = ("part int, segment int, doc_ids array<bigint>, n_tokens array<bigint>, "
               "words binary, block_words array<int>, escapes binary")


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code unsigned 64-bit values. Returns words, the first word of each block, escapes."""
    values = values.astype(np.uint64)
    n = len(values)
    choice = np.zeros(n, np.int64)
    for selector in range(len(COUNTS) - 1, 0, -1):
        count = int(COUNTS[selector])
        wide = (values >> np.uint64(60 // count)) != 0
        seen = np.concatenate(([0], np.cumsum(wide)))
        fits = seen[np.minimum(np.arange(n) + count, n)] == seen[:-1]
        choice[fits] = selector
    # All blocks are walked side by side, one word of each at a step.
    at = np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    block = np.arange(len(at))
    places, owners = [], []
    while len(at):
        places.append(at)
        owners.append(block)
        at = at + COUNTS[choice[at]]
        left = at < ends[block]
        at, block = at[left], block[left]
    if not places:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.uint64)
    place, owner = np.concatenate(places), np.concatenate(owners)
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    picked = choice[place]
    words = picked.astype(np.uint64) << np.uint64(60)
    escaped = np.flatnonzero(picked == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    padded = np.concatenate((values, np.zeros(60, np.uint64)))
    for selector in range(1, len(COUNTS)):
        rows = np.flatnonzero(picked == selector)
        for slot in range(int(COUNTS[selector])):
            source = place[rows] + slot
            inside = source < ends[owner[rows]]
            shift = np.uint64(slot * (60 // int(COUNTS[selector])))
            words[rows] |= np.where(inside, padded[source], np.uint64(0)) << shift
    return words, np.searchsorted(owner, np.arange(len(ends))).astype(np.int32), \
        values[place[escaped]]


def decode(words: np.ndarray, block_words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values behind ``encode``'s three arrays."""
    out = np.zeros(n, np.uint64)
    picked = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[picked]
    before = np.cumsum(counts) - counts
    sizes = np.diff(np.concatenate((block_words, [len(words)])))
    owner = np.repeat(np.arange(len(block_words)), sizes)
    place = before - before[block_words][owner] + owner * BLOCK if n else before
    ends = np.minimum((owner + 1) * BLOCK, n)
    payload = words & np.uint64((1 << 60) - 1)
    rows = np.flatnonzero(picked == 0)
    out[place[rows]] = escapes[payload[rows].astype(np.int64)]
    for selector in range(1, len(COUNTS)):
        rows = np.flatnonzero(picked == selector)
        width = 60 // int(COUNTS[selector])
        for slot in range(int(COUNTS[selector])):
            target = place[rows] + slot
            inside = target < ends[rows]
            value = payload[rows] >> np.uint64(slot * width)
            out[target[inside]] = value[inside] & np.uint64((1 << width) - 1)
    return out


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int) -> str:
    """Tokenise documents and write their ids in ascending ``doc_id`` order; returns the
    folder. The texts are dealt out by ranges of ``doc_id``, so each file is one range."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coder, part, segment = piece_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text"):
                texts = rows.column("text").fill_null("").to_pylist()
                ids, starts = coder.encode(texts, end_id)
                words, block_words, escapes = encode(ids)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([segment], pa.int32()),
                    pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.diff(starts)], pa.list_(pa.int64())),
                    pa.array([words.astype("<u8").tobytes()], pa.binary()),
                    pa.array([block_words], pa.list_(pa.int32())),
                    pa.array([escapes.astype("<u8").tobytes()], pa.binary()),
                ], ["part", "segment", "doc_ids", "n_tokens", "words", "block_words", "escapes"])
                segment += 1

    folder = new_work_dir(spark, "tokens")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(code, FILE_SCHEMA).write.option("compression", "none").parquet(folder))
    return folder


def read_token_files(spark: SparkSession, folder: str, digest: bool = False) -> DataFrame:
    """Decode token files: one row per document with ``start`` (ids of all documents before
    it), ``n_tokens`` and its ids, or with ``digest`` only their CRC-32 as 32-bit integers."""
    files = spark.read.schema(FILE_SCHEMA).parquet(folder)
    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    # One row for each file: its size depends on the number of files, not of documents.
    sizes = files.groupBy("part").agg(F.sum(total).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    inside = (Window.partitionBy("part").orderBy("segment")
              .rowsBetween(Window.unboundedPreceding, -1))
    places = (files.select("part", "segment", total.alias("size")).join(firsts, "part")
              .select("part", "segment",
                      (F.col("first") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
                      .alias("start")))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                lengths = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(lengths)
                ids = decode(np.frombuffer(row["words"], "<u8"), np.array(row["block_words"], int),
                             np.frombuffer(row["escapes"], "<u8"), int(ends[-1])).astype("<u4")
                parts = [ids[e - n:e] for e, n in zip(ends, lengths)]
                last = (pa.array([zlib.crc32(p) for p in parts], pa.int64()) if digest
                        else pa.array(parts, pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths),
                     pa.array(lengths), last], ["doc_id", "start", "n_tokens", "ids"])

    kind = "bigint" if digest else "array<bigint>"
    return (files.join(places, ["part", "segment"])
            .mapInArrow(expand, f"doc_id bigint, start bigint, n_tokens bigint, ids {kind}"))


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report what each document reads back as."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(spark, documents(spark, folder), path, end_id=2)
    return read_token_files(spark, files, digest=True).withColumnRenamed("ids", "ids_crc32")
