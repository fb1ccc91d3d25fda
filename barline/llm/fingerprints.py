"""Document fingerprints by winnowing.

Every run of GRAM code points is hashed, and of every WINDOW neighbouring hashes the least is
kept, the rightmost if several are equal, with its position. Two texts that share a passage
of GRAM + WINDOW - 1 code points are therefore sure to share a hash. WINDOW is small so that
this holds for short texts too.

NULL texts count as empty and have an empty fingerprint; a text shorter than GRAM is one gram.
Two empty fingerprints are alike (1), an empty and another one are not (0).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.storage import documents
from barline.llm.words import mix, slices, window_hashes

GRAM = 16
WINDOW = 8
SPAN = 1 << 20


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes (32 bits) of a text and their positions, in order."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    gram = min(gram, len(codes))
    hashes, places = [], []
    count = len(codes) - gram + 1
    for at in range(0, max(1, count - window + 1), SPAN):
        part = codes[at:at + SPAN + window + gram - 2].astype(np.uint64) + np.uint64(1)
        grams = mix(window_hashes(part, gram)) >> np.uint64(32)
        # The place, counted down, stands below the hash: a tie falls to the rightmost.
        down = np.arange(len(grams), 0, -1, dtype=np.uint64)
        least, size = grams << np.uint64(32) | down, 1
        span = min(window, len(grams))
        while size < span:
            step = min(size, span - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        least = least[np.concatenate(([True], least[1:] != least[:-1]))]
        hashes.append((least >> np.uint64(32)).astype(np.uint32))
        places.append(at + len(grams) - (least & np.uint64(0xFFFFFFFF)).astype(np.int64))
    place, first = np.unique(np.concatenate(places), return_index=True)
    return np.concatenate(hashes)[first], place


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Twice the number of shared distinct hashes over the number of both."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) + len(b):
        return 1.0
    both = np.sort(np.concatenate((a, b)))
    return 2.0 * int((both[1:] == both[:-1]).sum()) / len(both)


def fingerprint_documents(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Documents' fingerprints: ``hashes`` (32-bit values as bigint) and ``positions``."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                found = [winnow(t or "", gram, window) for t in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"),
                    pa.array([h.astype(np.int64) for h, _ in found], pa.list_(pa.int64())),
                    pa.array([p for _, p in found], pa.list_(pa.int64()))],
                    ["doc_id", "hashes", "positions"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        select, "doc_id bigint, hashes array<bigint>, positions array<bigint>")


def beside_next(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents dealt out by ranges of ``doc_id`` and sorted, so that each stands before the
    next one. The first of a range is sent to the range before it as well, and the first of
    all also to the end (``role`` 1: only there as a neighbour)."""
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.min("doc_id"), F.percentile_approx(
        "doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10000)).first()
    least, cuts = found[0], sorted({c for c in found[1] or [] if c > found[0]})

    @F.pandas_udf("int")
    def range_of(ids):
        return ids.fillna(-1 << 63).astype("int64").map(
            lambda i: int(np.searchsorted(cuts, i, side="right"))).astype("int32")

    own = docs.withColumn("part", range_of("doc_id"))
    head = F.col("doc_id").isin(cuts) if cuts else F.lit(False)
    ends = F.filter(F.array(
        F.struct(F.col("part").alias("part"), F.lit(0).alias("role")),
        F.when(head, F.struct((F.col("part") - 1).alias("part"), F.lit(1).alias("role"))),
        F.when(F.col("doc_id") == F.lit(least),
               F.struct(F.lit(len(cuts)).alias("part"), F.lit(2).alias("role")))),
        lambda x: x.isNotNull())
    return (own.select("doc_id", "text", F.explode(ends).alias("at"))
            .select("doc_id", "text", "at.role", "at.part")
            .repartitionById(len(cuts) + 1, "part")
            .sortWithinPartitions("role", "doc_id", "text"))


def fingerprint_edits(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprint each text, the text with its second half replaced by the beginning of the
    next document, and compare it with that and with the next document."""

    def row(doc_id, text: str, mine: np.ndarray, after: str, other: np.ndarray) -> tuple:
        n = len(text)
        edited = text[:n - n // 2] + after[:n // 2]
        changed = winnow(edited)[0]
        return (doc_id, n, hashlib.sha256(edited.encode()).hexdigest(),
                mine.astype(">u4").tobytes().hex(), changed.astype(">u4").tobytes().hex(),
                likeness(mine, changed), likeness(mine, other))

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(),
             pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = None, None
        neighbours = []

        def told(done: list) -> pa.RecordBatch:
            columns = zip(*done) if done else [[] for _ in names]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for rows in slices(batch, "text"):
                done = []
                for doc_id, text, role in zip(*(rows.column(c).to_pylist()
                                                for c in ("doc_id", "text", "role"))):
                    text = text or ""
                    if role:
                        neighbours.append((role, text))
                        continue
                    mine = winnow(text)[0]
                    if waiting:
                        done.append(row(*waiting, text, mine))
                    waiting = (doc_id, text, mine)
                yield told(done)
        if waiting:
            held = neighbours[0][1] if neighbours else waiting[1]
            yield told([row(*waiting, held, winnow(held)[0])])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return beside_next(spark, docs).mapInArrow(
        compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and its edited text, and compare neighbours."""
    return fingerprint_edits(spark, documents(spark, folder))
