"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that stays distributed.  Each step takes a few
directions W, works out X W and then X'(X W) where the rows are, and adds the small results up; so
one pass over the rows serves both products.  The left vectors are kept as combinations of X's
columns, which lets both sides be reorthogonalised in full without storing anything per row.
The singular values of the small band matrix left over give the deviations, and its right vectors the
components.  Directions are taken in blocks, so that components of equal deviation are all found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import written

#: Directions of one pass, beyond the components asked for.
EXTRA_DIRECTIONS = 4
#: What is weaker than this share of the strongest direction is rounding error.
NEGLIGIBLE = 1e-13


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector holds finite numbers only and has the most common length."""
    number = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    whole = vectors.where(F.coalesce((F.size(column) > 0) & F.forall(column, number), F.lit(False)))
    lengths = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(column) == (lengths["length"] if lengths else 0))


def as_rows(column: pa.Array) -> np.ndarray:
    """A batch of equally long vectors as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
    """The sum over all rows of an array that ``of_batch`` works out for a batch of vectors.

    Each task adds up its own batches; what reaches the driver has the size of one such array.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_batch(as_rows(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "part"])

    found = vectors.mapInArrow(parts, f"place long, part {'long' if kind is np.int64 else 'double'}")
    return np.array([total for _, total in sorted(found.groupBy("place").agg(F.sum("part")).collect())], kind)


def beyond(directions: np.ndarray, basis: np.ndarray, least: float) -> np.ndarray:
    """An orthonormal basis of the directions' part outside an orthonormal ``basis``, weaker ones than ``least`` left out."""
    for _ in range(2):
        directions = directions - basis @ (basis.T @ directions)
    left, strength, _ = np.linalg.svd(directions, full_matrices=False)
    left = left[:, strength > least]
    return np.linalg.qr(left - basis @ (basis.T @ left))[0]


def principal_components(vectors: DataFrame, mean: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal directions of greatest deviation, one per column, and the singular values of X.

    Gives fewer than ``count`` if the vectors deviate in fewer directions.
    """
    size = len(mean)

    def products(w: np.ndarray) -> np.ndarray:
        def of_batch(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ w)

        return summed(vectors, of_batch).reshape(w.shape)

    # The right vectors found so far; left ones are the columns of X @ left, and back is X' times them.
    right, left, back = np.zeros((3, size, 0))
    start = np.random.default_rng(0).standard_normal((size, min(size, count + EXTRA_DIRECTIONS)))
    newest, strongest = beyond(start, right, 0.0), 0.0
    while True:
        right = np.hstack([right, newest])
        w, image = newest, products(newest)
        for _ in range(2):
            seen = left.T @ image
            w, image = w - left @ seen, image - back @ seen
        power, turn = np.linalg.eigh((w.T @ image + image.T @ w) / 2)
        strongest = max(strongest, power[-1])
        strong = power > NEGLIGIBLE * strongest
        turn = turn[:, strong] / np.sqrt(power[strong])
        left, back = np.hstack([left, w @ turn]), np.hstack([back, image @ turn])
        if not left.shape[1]:
            return left, np.zeros(0)
        inner, singular, outer = np.linalg.svd(back.T @ right, full_matrices=False)
        rest = back - right @ (right.T @ back)
        missed = np.linalg.norm(rest @ inner[:, :count], axis=0).max()
        newest = beyond(rest, right, NEGLIGIBLE * np.sqrt(strongest))
        if right.shape[1] == size or not newest.shape[1] or (len(singular) >= count and missed <= NEGLIGIBLE * singular[0]):
            kept = singular[:count] > np.sqrt(NEGLIGIBLE) * singular[0]
            return right @ outer.T[:, :count][:, kept], singular[:count][kept]


def whiten(vectors: DataFrame, column: str = "vector", count: int = 4) -> DataFrame:
    """Every usable vector on the first ``count`` components, scaled to unit deviation.

    ``vectors`` holds whole numbers in ``column``; each distinct vector counts once for the mean and
    the components.  Adds one row per component: ``component`` from 1, ``whitened``, ``explained``
    (the component's share of the total variance), the number ``n`` of distinct vectors,
    ``deviation`` (the squared distance of n times the vector from the sum of all, exact; null beyond
    a long) and ``identity_error``, how far the covariance of the whitened vectors is from the
    identity.  Components without deviation are left out; if there are none, ``component``,
    ``whitened`` and ``explained`` are null.  Null vectors, those with nulls and those of an
    uncommon length are left out, and an empty table gives no rows.
    """
    usable = usable_vectors(vectors, column)
    fit = written(usable.select(column).distinct(), "distinct-vectors")
    n = fit.count()
    sums = summed(fit, lambda rows: rows.sum(axis=0), np.int64)
    mean = sums / max(n, 1)
    directions, singular = principal_components(fit, mean, count) if n else (np.zeros((0, 0)), np.zeros(0))
    scaled = directions * (np.sqrt(n) / singular)
    k = len(singular)

    def spread(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        white = centred @ scaled
        return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0), [np.square(centred).sum()]])

    spreads = summed(fit, spread) if k else np.ones(1)
    centre = spreads[k * k:-1] / max(n, 1)
    error = float(np.abs(spreads[:k * k].reshape(k, k) / max(n, 1) - np.outer(centre, centre) - np.eye(k)).max(initial=0.0))
    explained = np.square(singular) / spreads[-1]

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def place(batch: pa.Array) -> pa.Array:
        rows = as_rows(batch) if len(batch) else np.zeros((0, len(sums)), np.int64)
        most = (n * float(np.abs(rows).max(initial=0)) + float(np.abs(sums).max(initial=0))) ** 2 * len(sums)
        exact = rows if most < 2**63 else rows.astype(object)
        deviations = [int(d) if d < 2**63 else None for d in np.square(n * exact - sums).sum(axis=1)]
        return pa.StructArray.from_arrays(
            [pa.array(deviations, pa.int64()), pa.array(list((rows - mean) @ scaled), pa.list_(pa.float64()))], ["deviation", "whitened"])

    placed = usable.withColumn("_placed", place(column))
    shares = F.array(*map(F.lit, explained.tolist())).cast("array<double>")
    each = placed.select("*", F.posexplode_outer("_placed.whitened").alias("_number", "whitened"))
    return each.select(
        *(F.col(c) for c in vectors.columns), (F.col("_number") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
        F.col("_placed.deviation").alias("deviation"), "whitened", F.get(shares, F.col("_number")).alias("explained"), F.lit(error).alias("identity_error"))
