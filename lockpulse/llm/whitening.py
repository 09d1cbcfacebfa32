"""Whitening of embeddings by shifted Cholesky QR.

Whitened vectors have mean 0, and as their covariance the identity. The way there avoids the covariance itself, which
would square the errors of vectors far from the origin. The centred vectors, taken as the rows of a matrix A, are
factored into Q R instead, where Q has orthonormal columns: a pass over all vectors adds up the products A'A, whose
Cholesky factor R turns A into A / R by a triangular solve. The first pass shifts the diagonal so that it has a factor
at all; its Q is only roughly orthonormal, so further passes do the same to Q, and their factors multiply up to R. The
singular vectors of R are the principal components.

Executors hold one batch of vectors and one square of products. Only sums of such squares, whose size follows from the
vectors' length and not from their number, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType, StructField, StructType

#: Orthonormal enough: the largest error of a product of two columns.
EXACT = 1e-13
PASSES = 6


def is_complete(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    return F.col(vector).isNotNull() & ~F.exists(vector, bad)


@dataclass(frozen=True)
class Whitening:
    """How to whiten a vector, learned from ``count`` vectors whose entries add up to ``sums``.

    Column ``k`` of ``directions`` is the component with the ``k``-th largest of ``variances``; ``explained`` is
    its share of the whole variance. There are no components if no two vectors differ.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return centred(rows, self.count, self.sums) @ self.directions / np.sqrt(self.variances)


def centred(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Each row less the mean; whole numbers are subtracted before anything is rounded."""
    return (rows * count - sums) / count if rows.dtype == np.int64 else rows - sums / count


def squares(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The vectors of a batch as the rows of an array, of 64-bit integers if they are integers."""
    flat = batch.column(0).flatten()
    return flat.cast(pa.int64() if pa.types.is_integer(flat.type) else pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)


def added_up(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: DataType) -> np.ndarray:
    """The sum over all batches of the flat array that ``measure`` makes of their rows; Spark adds the parts of the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = measure(squares(batch, width))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([total])})

    parts = vectors.mapInArrow(run, StructType([StructField("part", ArrayType(kind))])).select(F.posexplode("part").alias("at", "x"))
    sums = parts.groupBy("at").agg(F.sum("x").alias("x")).toPandas().sort_values("at")
    return sums["x"].to_numpy()


def cholesky(products: np.ndarray, shift: float, least: float) -> np.ndarray:
    """The upper triangle R with R'R = ``products`` plus ``shift`` on the diagonal.

    A column that depends on those before it, with less than the share ``least`` of its own, gets a row of zeros.
    """
    left = products + shift * np.eye(len(products))
    size = np.diag(left).copy()
    out = np.zeros_like(left)
    for j in range(len(left)):
        if left[j, j] > least * size[j]:
            out[j, j:] = left[j, j:] / np.sqrt(left[j, j])
            left[j + 1 :, j + 1 :] -= np.outer(out[j, j + 1 :], out[j, j + 1 :])
    return out


def divided(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The rows Q with Q ``factor`` = ``rows``, by a triangular solve; columns without a pivot become 0."""
    out = np.zeros_like(rows)
    for j in np.flatnonzero(np.diag(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def usable(df: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The complete vectors of the most common length, of equals the greatest, and that length."""
    whole = df.where(is_complete(vector) & (F.size(vector) > 0))
    sizes = whole.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = sizes["width"] if sizes else 0
    return whole.where(F.size(vector) == width), width


def fit(df: DataFrame, vector: str = "embedding", components: int = 32) -> Whitening | None:
    """Learn from all complete vectors; None if there are none.

    Vectors of another length than most are left out. At most ``components`` components are kept, and none along which
    the vectors don't differ. ``df`` is read once for each pass, some five times.
    """
    known, width = usable(df, vector)
    if not width:
        return None
    vectors = known.select(vector)
    whole = df.schema[vector].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    found = added_up(vectors, width, lambda rows: np.append(rows.sum(0), len(rows)), LongType() if whole else DoubleType())
    count, sums = int(found[-1]), found[:-1]
    factors: list[np.ndarray] = []

    def products(rows: np.ndarray) -> np.ndarray:
        q = centred(rows, count, sums)
        for factor in factors:
            q = divided(q, factor)
        return (q.T @ q).ravel()

    for turn in range(PASSES):
        gram = added_up(vectors, width, products, DoubleType()).reshape(width, width)
        if turn and np.abs(gram - np.diag(np.diag(factors[-1]) != 0)).max() < EXACT * width:
            break
        shift = 0.0 if turn else 11 * (count * width + width * (width + 1)) * 2.0**-53 * np.trace(gram)
        factors.append(cholesky(gram, shift, 1e-13 if turn else 0.0))
    whole_factor = np.linalg.multi_dot([*factors[::-1], np.eye(width)])
    _, spread, directions = np.linalg.svd(whole_factor)
    kept = min(components, int(np.count_nonzero(spread > spread[0] * 1e-13)))
    variances = spread**2 / count
    return Whitening(count, sums, directions[:kept].T, variances[:kept], variances[:kept] / max(variances.sum(), 1e-300))


def error(df: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """How far the covariance of all whitened vectors is from the identity, in its worst entry."""
    known, width = usable(df, vector)
    kept = len(model.variances)
    if not kept:
        return 0.0

    def products(rows: np.ndarray) -> np.ndarray:
        white = model(rows)
        return np.append(white.sum(0), (white.T @ white).ravel())

    found = added_up(known.select(vector), width, products, DoubleType()) / model.count
    return float(np.abs(found[kept:].reshape(kept, kept) - np.outer(found[:kept], found[:kept]) - np.eye(kept)).max())


def whiten(df: DataFrame, model: Whitening | None, vector: str = "embedding") -> DataFrame:
    """Add ``whitened``, one number for each component, and drop the rows that ``fit`` leaves out."""
    if model is None:
        return df.where("false").withColumn("whitened", F.lit(None).cast("array<double>"))
    rows = df.where(is_complete(vector) & (F.size(vector) == len(model.sums)))
    kept = [c for c in df.columns if c != "whitened"]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = shared.value(squares(batch.select([vector]), len(shared.value.sums)))
            ends = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
            made = pa.ListArray.from_arrays(ends, pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), made], names=[*kept, "whitened"])

    return rows.select(*[f"`{c}`" for c in kept]).mapInArrow(run, StructType([*(df.schema[c] for c in kept), StructField("whitened", ArrayType(DoubleType()))]))
