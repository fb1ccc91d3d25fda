"""Near-duplicate documents: MinHash candidates with sequential Bayesian verification.

Documents with the same set of word shingles form a class, and one of each class goes on.
Banded MinHash signatures propose candidates. Each is compared a batch of signature values at
a time and dropped as soon as the posterior probability that its similarity reaches the
threshold falls under MISS. The full shingle sets confirm what is left. Inside a bucket,
documents are first compared with a few centres, so a large group of copies costs no pairs. The
last centre is the document with the commonest shingles: texts that each differ from one original
in a few words are less like one another than like that original.
Documents of buckets that then still hold several components are compared across components
where they share one of their rarest shingles, as links must: many documents around one common
passage meet in a bucket, but that passage is not rare.

NULL, empty and blank texts have no shingles and are linked with nothing; a text with fewer
words than a shingle is one shingle. Rows that repeat a ``doc_id`` count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline.llm.storage import Scratch, documents, stored
from barline.llm.words import hash_words, mix, slices, window_hashes

SHINGLE = 5
PERCENT = 85
BANDS, ROWS = 32, 6
BATCH = 32
MISS = 1e-6
CENTRES = 2
_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    words, starts = hash_words(texts, lower=True)
    for a, b in zip(starts[:-1], starts[1:]):
        width = min(SHINGLE, b - a)
        yield np.unique(mix(window_hashes(words[a:b], width))) if width else words[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least value of the set under each of BANDS * ROWS hash functions."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        np.minimum(least, (shingles[at:at + 512, None] * _FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def least_matches(percent: int) -> np.ndarray:
    """For each number of compared batches, the fewest equal values with which a similarity
    of ``percent`` still has a posterior probability of MISS, under a uniform prior."""
    grid = (np.arange(4000) + 0.5) / 4000
    needed = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        shape = m * np.log(grid) + (n - m) * np.log1p(-grid)
        weight = np.exp(shape - shape.max(axis=1, keepdims=True))
        above = weight[:, grid >= percent / 100].sum(axis=1) / weight.sum(axis=1)
        needed.append(int(np.argmax(above >= MISS)))
    return np.array(needed)


def band_keys(signs: np.ndarray) -> np.ndarray:
    """For each signature, a row of ``signs``, one key for each of its bands."""
    rows = signs.reshape(-1, BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(ROWS):
        key = mix(key * np.uint64(31) + rows[:, :, i])
    return key


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    """One list of 64-bit values for each part."""
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(parts).view(np.int64))


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text", 1 << 20):
            sizes, keys, checks, bands = [], [], [], []
            for s in shingle_sets(rows.column("text")):
                sizes.append(len(s))
                keys.append(np.uint64(s.sum(dtype=np.uint64)).astype(np.int64))
                checks.append(np.uint64(mix(s).sum(dtype=np.uint64)).astype(np.int64))
                bands.append(band_keys(signature(s))[0] if len(s) else s)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(checks, pa.int64()), _lists(bands)],
                ["doc_id", "n_shingles", "key", "check", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text", 1 << 20):
            found = list(shingle_sets(rows.column("text")))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([signature(s).tobytes() for s in found], pa.binary()),
                 _lists(found)], ["doc_id", "signature", "shingles"])


def _likely(percent: int):
    needed = least_matches(percent)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32)
                    .reshape(-1, BANDS * ROWS) for c in ("signature_a", "signature_b"))
            alive, equal = np.arange(len(a)), np.zeros(len(a), np.int64)
            for i, least in enumerate(needed):
                part = slice(i * BATCH, (i + 1) * BATCH)
                equal[alive] += (a[alive, part] == b[alive, part]).sum(axis=1)
                alive = alive[equal[alive] >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))
    return prune


def alike(percent: int) -> Column:
    """Whether ``shingles_a`` and ``shingles_b`` share ``percent`` of their union."""
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return shared * (100 + percent) >= (F.size("shingles_a") + F.size("shingles_b")) * percent


def typical_centres(buckets: DataFrame, singles: DataFrame) -> DataFrame:
    """For each bucket of ``buckets`` (bucket, doc_id), the document whose shingles, rows of
    ``singles`` (doc_id, shingle), are in the most documents."""
    counts = singles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarity = singles.join(counts, "shingle").groupBy("doc_id").agg(F.avg(1 / F.col("n")).alias("rarity"))
    return (buckets.join(rarity, "doc_id").groupBy("bucket")
            .agg(F.min(F.struct("rarity", "doc_id"))["doc_id"].alias("centre")))


def rare_meetings(spark: SparkSession, singles: DataFrame, members: DataFrame,
                  percent: int) -> DataFrame:
    """Pairs (a, b) of ``members`` (doc_id, component_id, n_shingles) from different components
    that may be links; ``singles`` has their shingles (doc_id, shingle). A link shares ``percent`` of either set, so with all shingles in one
    order, one of the first of each set, as many as may differ and one more, is common to both,
    and behind the first common one enough are left in both sets to reach the threshold. The
    order begins with shingles of one component alone, which need no comparison, and goes on from
    rare to frequent."""
    own = singles.join(members, "doc_id")
    spread = (own.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"),
                                         F.min("component_id").alias("x"),
                                         F.max("component_id").alias("y"))
              .where("x < y").select("shingle", "n"))
    differ = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)
    alone = F.col("n_shingles") - F.size("common")
    rare = stored(spark, own.join(spread, "shingle")
                  .groupBy("doc_id", "component_id", "n_shingles")
                  .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
                  .withColumn("first", (differ + 1 - alone).cast("int")).where("first > 0")
                  .select("doc_id", "component_id", "n_shingles", alone.alias("alone"),
                          F.posexplode(F.slice("common", F.lit(1), F.col("first"))["shingle"])
                          .alias("at", "shingle"))
                  .withColumn("left", F.col("n_shingles") - F.col("alone") - F.col("at"))
                  .drop("alone", "at"), "rare-shingles")
    a, b = (rare.withColumnsRenamed({c: f"{c}_{side}" for c in rare.columns}) for side in "ab")
    enough = (F.least("left_a", "left_b") * (100 + percent)
              >= (F.col("n_shingles_a") + F.col("n_shingles_b")) * percent)
    return (a.join(b, (F.col("shingle_a") == F.col("shingle_b"))
                   & (F.col("component_id_a") < F.col("component_id_b")) & enough)
            .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")))


def components(spark: SparkSession, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each ``doc_id`` of ``nodes`` with the least one that ``links`` (a, b) lead to. Labels
    pass along links and then to their own label, until none falls."""
    both = stored(spark, links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(spark, both.groupBy(F.col("a").alias("doc_id"))
                    .agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = (both.join(labels.select(F.col("doc_id").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("doc_id")).agg(F.min("label").alias("near")))
        step = labels.join(near, "doc_id").select(
            "doc_id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        ends = labels.select(F.col("doc_id").alias("label"), F.col("label").alias("end"))
        new = stored(spark, step.join(ends, "label", "left").select(
            "doc_id", "old", F.least("label", "end").alias("label")), "labels")
        labels = new.drop("old")
        if new.where("label < old").isEmpty():
            return (nodes.join(labels, "doc_id", "left")
                    .select("doc_id", F.coalesce("label", "doc_id").alias("component_id")))


def several_components(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows (bucket, doc_id, component_id) of buckets with more than one component. Buckets of
    two documents are settled: their only pair was compared with the first centre."""
    member = buckets.join(groups, "doc_id")
    mixed = (member.groupBy("bucket").agg(F.min("component_id").alias("x"),
                                          F.max("component_id").alias("y"),
                                          F.count(F.lit(1)).alias("n"))
             .where("x < y and n > 2").select("bucket"))
    return member.join(mixed, "bucket").select("bucket", "doc_id", "component_id")


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Every document with ``n_shingles``, its ``component_id`` and whether it is ``kept``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scratch = Scratch(spark)
    profiles = stored(spark, docs.mapInArrow(
        _profile, "doc_id bigint, n_shingles bigint, key bigint, check bigint, "
                  "bands array<bigint>"), "profiles")
    same = ["n_shingles", "key", "check"]
    classes = stored(spark, profiles.where("n_shingles > 0").groupBy(*same)
                     .agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands")),
                     "classes")
    chosen = classes.select(F.col("first").alias("doc_id")).distinct()
    buckets = scratch.store(
        classes.select(F.col("first").alias("doc_id"), F.explode("bands").alias("bucket"))
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("bucket")))
        .where("n > 1").drop("n"), "buckets")
    # Texts are long: they are looked up once, for the documents that share a bucket.
    met = scratch.store(buckets.select("doc_id").distinct(), "met")
    sets = scratch.store(docs.join(met, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                         .mapInArrow(_sets, "doc_id bigint, signature binary, "
                                            "shingles array<bigint>"), "sets")
    scratch.drop(met)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are links, by signatures first and then by full sets."""
        def with_both(pairs: DataFrame, known: DataFrame, column: str) -> DataFrame:
            for name in "ab":
                pairs = pairs.join(known.select(F.col("doc_id").alias(name),
                                                F.col(column).alias(f"{column}_{name}")), name)
            return pairs

        likely = scratch.store(with_both(pairs.distinct(), sets, "signature")
                               .mapInArrow(_likely(percent), "a bigint, b bigint"), "likely")
        needed = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        links = stored(spark, with_both(likely, sets.join(needed, "doc_id", "left_semi"), "shingles")
                       .where(alike(percent)).select("a", "b"), "confirmed")
        scratch.drop(likely)
        return links

    def ordered(a: str, b: str) -> list:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    pairs = None
    for turn in range(CENTRES):
        order = F.struct(F.xxhash64("doc_id", F.lit(turn)), "doc_id")
        centre = buckets.groupBy("bucket").agg(F.min(order)["doc_id"].alias("centre"))
        star = (buckets.join(centre, "bucket").where("doc_id <> centre")
                .select(*ordered("doc_id", "centre")))
        pairs = star if pairs is None else pairs.union(star)
    links = confirmed(pairs)
    groups = stored(spark, components(spark, chosen, links), "groups")
    unsettled = scratch.store(several_components(buckets, groups), "unsettled")
    scratch.drop(buckets)
    singles = scratch.store(
        sets.join(unsettled.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", F.explode("shingles").alias("shingle")), "single-shingles")
    star = (unsettled.join(typical_centres(unsettled, singles), "bucket")
            .where("doc_id <> centre").select(*ordered("doc_id", "centre")))
    links = stored(spark, links.union(confirmed(star)), "star-links")
    groups = stored(spark, components(spark, chosen, links), "groups")
    rest = (several_components(unsettled.select("bucket", "doc_id"), groups)
            .select("doc_id", "component_id").distinct()
            .join(classes.select(F.col("first").alias("doc_id"), "n_shingles")
                  .dropDuplicates(["doc_id"]), "doc_id"))
    across = (rare_meetings(spark, singles, stored(spark, rest, "open"), percent)
              .select(*ordered("a", "b")))
    links = links.union(confirmed(across))
    scratch.drop(unsettled, singles, sets)
    groups = components(spark, chosen, links)
    ends = classes.drop("bands").join(groups.withColumnRenamed("doc_id", "first"), "first")
    return (profiles.drop("bands").join(ends, same, "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose sets of five-word shingles are 85 % alike."""
    return near_duplicates(spark, documents(spark, folder))
