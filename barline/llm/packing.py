"""Packing of token pieces into sequences by minimum bin slack.

Pieces of one length are alike, so the packing needs only how many pieces each length has: a
table of at most ``capacity`` rows, however large the corpus. For each sequence the longest
length that is left is set, and a subset-sum over bit sets finds what fills the rest best.
That combination is then taken as often as the counts allow. The pieces, numbered within
their length, look up their place in the resulting plan.

NULL texts count as empty: such a document is its end id alone. Repeated rows are packed each
for itself, and an empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline.llm.storage import documents, stored
from barline.llm.tokens import piece_tokenizer
from barline.llm.words import slices

CAPACITY = 1024
PIECE_SCHEMA = ("doc_id bigint, piece int, start bigint, length bigint, ids binary, "
                "part int, place bigint")


def best_fill(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, at most as many of each as counted, whose sum comes closest to ``room``."""
    steps, reach = [], 1
    limit = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            wider = (reach | reach << length) & limit
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Rows (length, first place, pieces per sequence, first sequence, offset, sequences):
    which sequences take the pieces of a length from a place on."""
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        fill = [longest, *best_fill({n: c for n, c in left.items() if c}, capacity - longest)]
        left[longest] += 1
        each = {n: fill.count(n) for n in sorted(set(fill), reverse=True)}
        times = min(left[n] // k for n, k in each.items())
        offset = 0
        for length, k in each.items():
            plan.append((length, used[length], k, sequence, offset, times))
            used[length] += k * times
            offset += k * length
            left[length] -= k * times
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids. Only longer documents are cut; their
    first piece takes the remainder. ``place`` numbers a task's pieces of one length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coder, part = piece_tokenizer(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, starts = coder.encode(rows.column("text").fill_null("").to_pylist(), end_id)
                ids = ids.astype("<u4")
                lengths = np.diff(starts)
                pieces = -(-lengths // capacity)
                row = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                stop = lengths[row] - (pieces[row] - 1 - piece) * capacity
                start = np.maximum(stop - capacity, 0)
                size = stop - start
                order = np.argsort(size, kind="stable")
                groups, first, count = np.unique(size[order], return_index=True,
                                                 return_counts=True)
                place = np.empty(len(size), np.int64)
                place[order] = (np.arange(len(size)) - np.repeat(first, count)
                                + np.repeat(seen[groups], count))
                seen[groups] += count
                begin = starts[row] + start
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id").take(pa.array(row)).cast(pa.int64()),
                    pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size),
                    pa.array([ids[a:a + n].tobytes() for a, n in zip(begin, size)], pa.binary()),
                    pa.array(np.full(len(row), part, np.int32)), pa.array(place),
                ], ["doc_id", "piece", "start", "length", "ids", "part", "place"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int,
         capacity: int = CAPACITY) -> DataFrame:
    """Every piece with its ids (little-endian 32-bit), ``sequence_id`` and ``offset``."""
    pieces = stored(spark, tokenized_pieces(docs, tokenizer, end_id, capacity), "pieces")
    groups = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n"))
              .collect()}  # one row for each length, so at most ``capacity``
    plan = np.array(plan_sequences(counts, capacity), np.int64).reshape(-1, 6)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    before = (Window.partitionBy("length").orderBy("part")
              .rowsBetween(Window.unboundedPreceding, -1))
    firsts = groups.select("length", "part",
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_length = {int(n): np.flatnonzero(plan[:, 0] == n) for n in np.unique(plan[:, 0])}
        for batch in batches:
            length = batch.column("length").to_numpy()
            place = batch.column("place").to_numpy()
            row = np.zeros(len(length), np.int64)
            for n in np.unique(length):
                own, mine = by_length[int(n)], length == n
                row[mine] = own[np.searchsorted(plan[own, 1], place[mine], side="right") - 1]
            _, first, each, sequence, offset, _ = plan[row].T
            nth = place - first
            at = {"sequence_id": pa.array(sequence + nth // each),
                  "offset": pa.array(offset + nth % each * length)}
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids")),
                 *at.values()], ["doc_id", "piece", "start", "length", "ids", *at])

    return (pieces.join(firsts, ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids",
                    (F.col("place") + F.col("first")).alias("place"))
            .mapInArrow(locate, "doc_id bigint, piece int, start bigint, length bigint, "
                                "ids binary, sequence_id bigint, offset bigint"))


def sequences(packed: DataFrame) -> DataFrame:
    """Whole sequences: their ids in order, and the documents in them. A sequence is bounded
    by the capacity, so its group is small."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("length"))
            .select("sequence_id", "length", F.col("parts.doc_id").alias("doc_ids"),
                    F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
                    .alias("ids")))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens and report where each piece lies."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (pack(spark, documents(spark, folder), path, end_id=2)
            .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                    "sequence_id", "offset"))
