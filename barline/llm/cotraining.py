"""Document quality by co-training of two views.

One classifier sees the text: style figures and the presence of telling words and word stems.
The other sees the page's metadata: source, language and length. Both learn from labelled
documents. In each round, each labels the unlabelled documents that it is sure of for the
other. At the end both are calibrated on labelled documents kept out of training and combined
there, and the result scores every document.

Training uses at most LABELLED labelled documents, chosen by a hash of their id; this bounds what
the session's driver holds. All unlabelled documents take part: their features are stored once in
short form, and in each round every task sums what its confident documents add to the next step of
either classifier. Together they weigh as much as the labelled ones, however many they are.
Scoring covers all rows and whole texts. NULL texts
count as empty, NULL metadata as a value of its own, and rows with a NULL label as unlabelled.
Without labels of both kinds nothing is learnt and every document scores 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.storage import documents, stored
from barline.llm.words import hash_words, slices, text_buffers

LABELLED = 8000
ROUNDS = 3
SURE = 0.97
TELLING = 600
STEM = 4
_COLUMNS = ["text", "source", "lang"]
_SHORT = ["style", "words", "page"]


def _present(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct words and stems, as hashes."""
    words, starts = hash_words(texts, lower=True)
    stems, _ = hash_words(texts, lower=True, stem=STEM)
    return [np.unique(np.concatenate((words[a:b], stems[a:b] + np.uint64(1))))
            for a, b in zip(starts[:-1], starts[1:])]


def _style(texts: pa.Array, present: list[np.ndarray]) -> np.ndarray:
    """Shares of capitals, digits, symbols and blanks, and how varied the words are."""
    data, offsets = text_buffers(texts)
    blank = (data == 32) | (data == 10)
    kinds = [(data >= 65) & (data <= 90), (data >= 48) & (data <= 57),
             (data > 32) & (data < 48) | (data > 57) & (data < 65) | (data > 122) & (data < 128),
             blank]
    size = np.maximum(np.diff(offsets), 1)
    sums = [np.diff(np.concatenate(([0], np.cumsum(k)))[offsets]) / size for k in kinds]
    varied = np.array([len(p) for p in present]) / (2 * (sums[3] * size + 1))
    return np.column_stack((*sums, np.minimum(varied, 1), np.log1p(size) / 10))


def _metadata(source: pa.Array, lang: pa.Array, texts: pa.Array) -> np.ndarray:
    """One column for each of 32 sources, 16 languages and 16 lengths, by hash."""
    import zlib

    size = np.diff(text_buffers(texts)[1])
    out = np.zeros((len(texts), 64))
    for i, (s, g, n) in enumerate(zip(source.to_pylist(), lang.to_pylist(), size)):
        out[i, zlib.crc32(str(s).encode()) % 32] = 1
        out[i, 32 + zlib.crc32(str(g).encode()) % 16] = 1
        out[i, 48 + min(int(n).bit_length(), 15)] = 1
    return out


def _step_sums(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The curvature and slope of the logistic loss at weights ``w``, summed over the rows."""
    x = np.column_stack((x, np.ones(len(x))))
    p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    return (x * (p * (1 - p) + 1e-6)[:, None]).T @ x, x.T @ (p - y)


def _step(w: np.ndarray, curve: np.ndarray, slope: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """The weights after a Newton step; the last one is the constant, which is hardly held back."""
    pull = np.append(np.full(len(w) - 1, ridge), 1e-6)
    return w - np.linalg.solve(curve + np.diag(pull), slope + pull * w)


def _fit(x: np.ndarray, y: np.ndarray, steps: int = 8) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        w = _step(w, *_step_sums(x, y, w))
    return w


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


def text_view(texts: pa.Array, telling: np.ndarray) -> np.ndarray:
    """The features of the text classifier: style, and which telling words occur."""
    present = _present(texts)
    words = np.array([np.isin(telling, p, assume_unique=True) for p in present])
    return np.column_stack((_style(texts, present), words.reshape(len(present), len(telling))))


@dataclass
class QualityModel:
    """The words that count, the weights of both views, and how they combine."""
    telling: np.ndarray
    text: np.ndarray
    page: np.ndarray
    both: np.ndarray

    def score(self, rows: pa.RecordBatch) -> np.ndarray:
        texts = rows.column("text").fill_null("")
        views = (_logit(text_view(texts, self.telling), self.text),
                 _logit(_metadata(rows.column("source"), rows.column("lang"), texts), self.page))
        return 1 / (1 + np.exp(-_logit(np.column_stack(views), self.both)))


def _short_features(docs: DataFrame, telling: np.ndarray) -> DataFrame:
    """Both views of every document, small enough to be shuffled in place of its text: style as
    bytes of 32-bit numbers, what occurs or not as bits."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                texts = rows.column("text").fill_null("")
                text = text_view(texts, telling)
                style = text[:, :text.shape[1] - len(telling)]
                page = _metadata(rows.column("source"), rows.column("lang"), texts)
                views = (style.astype("<f4"), np.packbits(text[:, style.shape[1]:] > 0, axis=1),
                         np.packbits(page > 0, axis=1))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *(pa.array([v.tobytes() for v in view], pa.binary())
                                              for view in views)], ["doc_id", *_SHORT])
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(features, f"doc_id {doc_id}, " + ", ".join(f"{c} binary" for c in _SHORT))


def _views(batch: pa.RecordBatch, telling: int) -> list[np.ndarray]:
    """The text and page views of rows made by ``_short_features``."""
    style, words, page = (np.frombuffer(b"".join(batch.column(c).to_pylist()), kind)
                          .reshape(batch.num_rows, -1)
                          for c, kind in zip(_SHORT, ("<f4", np.uint8, np.uint8)))
    return [np.column_stack((style, np.unpackbits(words, axis=1, count=telling))).astype(float),
            np.unpackbits(page, axis=1).astype(float)]


def _lessons(features: DataFrame, telling: int, weights: list[np.ndarray],
             scales: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """What all documents of which one view is sure teach the other: curvature and slope of its
    loss, and their number. Each task sends one row for each view."""
    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [[np.zeros((len(w), len(w))), np.zeros(len(w)), 0] for w in weights]
        for batch in batches:
            if not batch.num_rows:
                continue
            views = _views(batch, telling)
            for mine in (0, 1):
                good = _logit(_logit(views[mine], weights[mine])[:, None], scales[mine])
                sure = np.abs(good) >= np.log(SURE / (1 - SURE))
                other = 1 - mine
                curve, slope = _step_sums(views[other][sure], good[sure] > 0, weights[other])
                sums[other][0] += curve
                sums[other][1] += slope
                sums[other][2] += int(sure.sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array([0, 1]), pa.array([np.append(np.append(c, s), n) for c, s, n in sums],
                                        pa.list_(pa.float64()))], ["view", "sums"])

    @F.pandas_udf("array<double>")
    def add_up(sums: pd.Series) -> np.ndarray:
        return np.sum(np.stack(sums.to_list()), axis=0)

    rows = (features.mapInArrow(teach, "view bigint, sums array<double>")
            .groupBy("view").agg(add_up("sums").alias("sums")).orderBy("view").collect())
    found = []
    for row, w in zip(rows, weights):
        sums, k = np.array(row["sums"]), len(w)
        found.append((sums[:k * k].reshape(k, k), sums[k * k:-1], int(sums[-1])))
    return found


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame, labelled: int = LABELLED,
          rounds: int = ROUNDS) -> QualityModel | None:
    """Co-train on labelled documents: ``labels`` has doc_id and ``good`` (boolean)."""
    docs = docs.select("doc_id", *_COLUMNS)
    known = labels.where("good is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    table = (docs.join(F.broadcast(chosen), "doc_id")
             .select("good", *_COLUMNS).mapInArrow(_features, _FEATURES)).toArrow()
    good = np.array([int(g) for g in table["good"].to_pylist()])
    if not {0, 1} <= set(good.tolist()):
        return None
    present = [np.frombuffer(p, np.uint64) for p in table["present"].to_pylist()]
    page = np.array(table["page"].to_pylist())
    style = np.array(table["style"].to_pylist())
    held = np.arange(len(good)) % 5 == 0
    telling = _telling(present, good, ~held)
    text = np.column_stack((style, np.array([np.isin(telling, p) for p in present])))
    views = [text, page]
    weights = [_fit(v[~held], good[~held]) for v in views]
    if rounds:
        # Texts stay where they are: labelled documents are left out once their features are made.
        # Labels can be as many as documents, too many to broadcast.
        features = stored(spark, _short_features(docs, telling)
                          .join(known.hint("merge"), "doc_id", "left_anti").select(*_SHORT), "features")
    for _ in range(rounds):
        scales = [_fit(_logit(v, w)[held, None], good[held]) for v, w in zip(views, weights)]
        lessons = _lessons(features, len(telling), weights, scales)
        for i, (curve, slope, n) in enumerate(lessons):
            own = _step_sums(views[i][~held], good[~held], weights[i])
            weight = min(1.0, (~held).sum() / max(n, 1))
            weights[i] = _step(weights[i], own[0] + weight * curve, own[1] + weight * slope)
    both = np.column_stack([_logit(v, w) for v, w in zip(views, weights)])
    return QualityModel(telling, *weights, _fit(both[held], good[held]))


_FEATURES = "good boolean, present binary, style array<double>, page array<double>"


def _features(batches):
    for batch in batches:
        for rows in slices(batch, "text"):
            texts = rows.column("text").fill_null("")
            present = _present(texts)
            yield pa.RecordBatch.from_arrays([
                rows.column("good"), pa.array([p.tobytes() for p in present], pa.binary()),
                pa.array(list(_style(texts, present)), pa.list_(pa.float64())),
                pa.array(list(_metadata(rows.column("source"), rows.column("lang"), texts)),
                         pa.list_(pa.float64()))], ["good", "present", "style", "page"])


def _telling(present: list[np.ndarray], good: np.ndarray, learn: np.ndarray) -> np.ndarray:
    """The words whose presence differs most, in standard deviations, between the labels."""
    every = np.concatenate([present[i] for i in np.flatnonzero(learn)])
    words, count = np.unique(every, return_counts=True)
    bad = np.concatenate([present[i] for i in np.flatnonzero(learn & (good == 0))])
    among = np.zeros(len(words))
    found, times = np.unique(bad, return_counts=True)
    among[np.searchsorted(words, found)] = times
    share = (good[learn] == 0).mean()
    unlike = np.abs(among - count * share) / np.sqrt(count * share * (1 - share) + 1)
    return np.sort(words[np.argsort(-unlike, kind="stable")[:TELLING]])


def score_documents(docs: DataFrame, model: QualityModel | None) -> Column:
    """The probability that a document is good, as a column over text, source and lang."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def score(text: pa.Array, source: pa.Array, lang: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text, source, lang], _COLUMNS)
        parts = [model.score(rows) for rows in slices(batch, "text")]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(*(docs[c].cast("string") for c in _COLUMNS))


def good_labels(labels: DataFrame) -> DataFrame:
    """A document is good if its quality is 1 and it is not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents and tell which are kept."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = train(spark, docs, good_labels(labels))
    return (docs.select("doc_id", score_documents(docs, model).alias("score"))
            .withColumn("kept", F.col("score") >= 0.5))
