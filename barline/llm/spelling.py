"""Spelling variants: words that one inserted, deleted or replaced letter parts from another.

Every word is cut into parts of FREE letters (an eighth of the word, if that is more). Two words
one edit apart agree in all but one part, so words are grouped by what stands around each part,
and only within such a group are they compared. There the remaining letters are the rows of a
padded matrix of code points; blocks of rows are laid against each other, and a pair is one edit
apart if its common prefix and suffix together reach the longer length minus one. A group has no
more words than FREE + 1 letters can spell, whatever the size of the corpus, and each pair is
counted in one group only, that of the part in which its common prefix ends.

A variant's form is the near word with the largest count (the first in code-point order among
equals), if it is TIMES as common as the variant. NULL words are left out, repeated ones add up.
NULL texts have no words, and an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.storage import stored

SHORTEST = 7
LEAST = 2
TIMES = 10
FREE = 3
BLOCK = 32
#: So many pairs of blocks are compared at a time.
TILES = 512
LETTERS = r"A-Za-zÀ-ÿ"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every run of letters of at least ``shortest``, with A-Z in lower case: ``doc_id``, ``word``."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.translate("word", UPPER, UPPER.lower()).alias("word"))


def common_words(words: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """Distinct words of at least ``shortest`` letters with their count ``n``, from ``least`` up."""
    return (words.where(F.char_length("word") >= shortest).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))


def _surroundings(words: DataFrame, shortest: int) -> DataFrame:
    """A row for each part of each word: what stands around it (``frame``), and the letters there
    (``middle``). Words also join the parts of words that are one letter shorter: ``size`` is the
    length of the shorter ones, ``free`` that of the part, and ``last`` marks a word's last part."""
    length = F.char_length("word")
    width = F.greatest(F.lit(FREE), F.ceil(F.col("size") / 8).cast("int"))
    sizes = F.filter(F.array(length - 1, length), lambda s: s >= shortest)
    stop = F.least(F.col("at") + F.col("width"), F.col("size"))
    return (words.select("word", "n", F.explode(sizes).alias("size"))
            .select("*", width.alias("width"))
            .select("*", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.col("width")))
                    .alias("at"))
            .select("word", "n", (stop - F.col("at")).alias("free"),
                    (stop == F.col("size")).alias("last"),
                    F.concat_ws(" ", "size", "at", F.expr("left(word, at)"),
                                F.right("word", F.col("size") - stop)).alias("frame"),
                    F.substring("word", F.col("at") + 1, length - F.col("size") + stop
                                - F.col("at")).alias("middle")))


class Rows(NamedTuple):
    """Words of some groups, sorted by group. ``letters`` and ``tails`` are their middles read from
    either end, as code points padded with zeros."""

    letters: np.ndarray
    tails: np.ndarray
    sizes: np.ndarray
    group: np.ndarray
    last: np.ndarray

    def each(self, change: Callable[[np.ndarray], np.ndarray]) -> Rows:
        return Rows(*(change(values) for values in self))


def matrix_rows(middles: pa.Array, width: int, group: np.ndarray, last: np.ndarray) -> Rows:
    sizes = pc.utf8_length(middles).to_numpy().astype(np.int64)
    letters = np.zeros((len(sizes), width), np.uint32)
    letters[np.arange(width) < sizes[:, None]] = np.frombuffer(
        "".join(middles.to_pylist()).encode("utf-32-le"), "<u4")
    tails = np.take_along_axis(letters, np.maximum(sizes[:, None] - 1 - np.arange(width), 0), 1)
    return Rows(letters, tails, sizes, group, last)


def one_edit(a: Rows, b: Rows, free: int) -> np.ndarray:
    """Lay blocks of words against blocks: which pairs of a group are one edit apart, if the shorter
    word has ``free`` letters here and the common prefix ends before the part does."""
    sizes, others = a.sizes[:, :, None], b.sizes[:, None, :]
    shorter, longer = np.minimum(sizes, others), np.maximum(sizes, others)
    common = np.zeros((2, *shorter.shape), np.int32)
    for total, mine, theirs in zip(common, (a.letters, a.tails), (b.letters, b.tails)):
        same = shorter > 0
        for k in range(mine.shape[2]):
            same = same & (mine[:, :, None, k] == theirs[:, None, :, k]) & (k < shorter)
            total += same
    prefix, suffix = common
    return ((a.group[:, :, None] == b.group[:, None, :]) & (shorter == free)
            & ((longer > shorter) | (prefix < shorter)) & (prefix + suffix >= longer - 1)
            & ((prefix < free) | a.last[:, :, None]))


def near_in_groups(rows: Rows, free: int) -> tuple[np.ndarray, np.ndarray]:
    """How many rows of its group each row is one edit from, and the first of these (the number of
    rows, if none). Blocks are compared with themselves, with the next, and so on while the group
    at the end of one still begins the other."""
    total = len(rows.sizes)
    blocks = -(-total // BLOCK)

    def tiled(values: np.ndarray) -> np.ndarray:
        padding = np.zeros((blocks * BLOCK - total, *values.shape[1:]), values.dtype)
        return np.concatenate((values, padding)).reshape(blocks, BLOCK, *values.shape[1:])

    rows = rows.each(tiled)
    count, best = np.zeros((blocks, BLOCK), np.int64), np.full((blocks, BLOCK), total)
    apart, left = 0, np.arange(blocks)
    while len(left):
        for at in range(0, len(left), TILES):
            i = left[at:at + TILES]
            j = i + apart
            near = one_edit(rows.each(lambda v: v[i]), rows.each(lambda v: v[j]), free)
            sides = ((i, j, near), (j, i, near.transpose(0, 2, 1)))
            for own, other, pairs in sides if apart else sides[:1]:
                count[own] += pairs.sum(axis=2)
                first = other[:, None] * BLOCK + pairs.argmax(axis=2)
                best[own] = np.minimum(best[own], np.where(pairs.any(axis=2), first, total))
        apart += 1
        left = left[left + apart < blocks]
        left = left[rows.group[left, -1] == rows.group[left + apart, 0]]
    return count.ravel()[:total], best.ravel()[:total]


def compare_groups(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Compare the words of whole groups, sorted by ``frame`` and falling count."""
    frame = table.column("frame").combine_chunks()
    new = np.concatenate(([True], pc.not_equal(frame[1:], frame[:-1]).to_numpy(False)))
    alone = new & np.concatenate((new[1:], [True]))
    group, free = np.cumsum(new), table.column("free").to_numpy()
    for width in np.unique(free[~alone]):
        at = np.flatnonzero(~alone & (free == width))
        part = table.take(pa.array(at))
        rows = matrix_rows(part.column("middle").combine_chunks(), int(width) + 1, group[at],
                           part.column("last").to_numpy())
        count, best = near_in_groups(rows, int(width))
        found = np.flatnonzero(count)
        best = part.take(pa.array(best[found]))
        yield from pa.table({
            "word": part.column("word").take(pa.array(found)), "n_near": pa.array(count[found]),
            "best": best.column("word"), "best_n": best.column("n")}).to_batches()


def near_words(words: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """For words that have near words: their number ``n_near``, and of the most common one its
    count ``best_n`` and itself (``best``)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            if table.num_rows:  # the last group may go on in the next batch
                frame = table.column("frame")
                whole = pc.index(frame, frame[-1]).as_py()
                if whole:
                    yield from compare_groups(table.slice(0, whole))
                held = table.slice(whole)
        if held:
            yield from compare_groups(held)

    found = (_surroundings(words, shortest).repartition("frame")
             .sortWithinPartitions("frame", F.desc("n"), "word")
             .mapInArrow(search, "word string, n_near bigint, best string, best_n bigint"))
    most = F.min(F.struct((-F.col("best_n")).alias("minus"), "best"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), most.alias("most"))
            .select("word", "n_near", "most.best", (-F.col("most.minus")).alias("best_n")))


def spelling_variants(spark: SparkSession, words: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """For distinct words with their count ``n``: ``form``, ``form_n`` and ``n_near``, and ``root``,
    the end of the chain of forms (the word itself, if it has none)."""
    words = stored(spark, words.where("word is not null").groupBy("word")
                   .agg(F.sum("n").alias("n")), "words")
    form = F.col("best_n") >= TIMES * F.col("n")
    table = stored(spark, words.join(near_words(words, shortest), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(form, F.col("best")).alias("form"), F.when(form, F.col("best_n")).alias("form_n")),
        "forms")
    roots = table.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is TIMES as common as the last, so chains are short; every join doubles the reach.
    longest = math.log(max(2, table.agg(F.max("n")).first()[0] or 0), TIMES)
    for _ in range(math.ceil(math.log2(max(1.0, longest)))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(spark, roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "roots")
    return table.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
