"""Whitening of embedding vectors: uncorrelated components of unit variance.

Entries become whole numbers first (SCALE steps for a unit, moved by SHIFT), so counts and sums
are exact whatever the order of tasks. The covariance is summed from centred vectors; only one
matrix of it for each task is shuffled. Its leading components are found on Spark's driver, where
the matrix has as many rows as a vector has entries, and go out with the projection.

Left out are vectors that are NULL or empty, hold an entry that is NULL, not finite or beyond
LARGEST, or have another length than most (the longer of two equally common ones). Repeated rows
count each for itself. Components without variance are left out, so a table of equal vectors, or
an empty one, gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.eigen import leading_components

SCALE, SHIFT = 1024, 100_000
LARGEST = 2.0 ** 30
COMPONENTS = 8


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Usable vectors in whole numbers: ``vec_id`` and ``x``."""
    entries = F.col(column).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))
    whole = F.transform(entries, lambda c: F.floor(c * SCALE) + SHIFT)
    found = (vectors.select("vec_id", F.when((F.size(column) > 0) & usable, whole).alias("x"))
             .where("x is not null"))
    lengths = found.groupBy(F.size("x").alias("size")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    return found.where(F.size("x") == (most["size"] if most else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times the distance from the mean, exact; Python's numbers where long ones end."""
    if n * int(np.abs(x).max(initial=0)) >= 1 << 62:
        x, sums = x.astype(object), sums.astype(object)
    return n * x - sums


def squares(distance: np.ndarray) -> list[int | None]:
    """The exact sum of squares of each row; None where it is no long."""
    most = int(np.abs(distance).max(initial=0))
    if most * most * distance.shape[1] >= 1 << 63:
        distance = distance.astype(object)
    return [int(s) if s < 1 << 63 else None for s in (distance * distance).sum(axis=1)]


def scatter(vectors: DataFrame, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of ``y`` times ``y``, where ``y`` is the projected vector."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                y = project(_matrix(batch))
                total = total + y.T @ y
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))],
                ["line", "entries"])

    @F.pandas_udf("array<double>")
    def add_up(lines: pd.Series) -> np.ndarray:
        return np.sum(np.stack(lines.to_list()), axis=0)

    parts = vectors.select("x").mapInArrow(products, "line bigint, entries array<double>")
    lines = parts.groupBy("line").agg(add_up("entries").alias("entries")).collect()
    return np.array([r["entries"] for r in sorted(lines)], float)


def whiten(vectors: DataFrame, components: int = COMPONENTS, column: str = "embedding") -> DataFrame:
    """One row for each usable vector and leading component, numbered from 1: ``whitened`` is its
    coordinate, ``explained`` the component's share of all variance. ``deviation`` tells how far
    the vector lies from the mean, and ``identity_error`` how far the whitened coordinates of all
    vectors are from being uncorrelated with unit variance."""
    whole = whole_vectors(vectors, column)
    sums = [r["sum"] for r in whole.select(F.posexplode("x").alias("at", "c")).groupBy("at")
            .agg(F.sum("c").alias("sum")).orderBy("at").collect()]  # one for each dimension
    n, sums = whole.count(), np.array(sums, np.int64)

    def deviations(x: np.ndarray) -> np.ndarray:
        return centred(x, n, sums).astype(float) / n

    covariance = scatter(whole, deviations) / max(n, 1)
    values, axes = leading_components(covariance, components)
    explained = values / (np.trace(covariance) if len(values) else 1)
    projection = (axes / np.sqrt(values)[:, None]).T
    error = None
    if len(values):
        spread = scatter(whole, lambda x: deviations(x) @ projection) / n
        error = float(np.abs(spread - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not k or not batch.num_rows:
                continue
            x, rows = _matrix(batch), batch.num_rows
            distance = squares(centred(x, n, sums))
            each = pa.array(np.repeat(np.arange(rows), k))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(each),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, n)),
                pa.array(distance, pa.int64()).take(each),
                pa.array((deviations(x) @ projection).ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * k, error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(
        project, "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                 "explained double, identity_error double")


def run_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings."""
    return whiten(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
