"""Whitening of vectors: leading principal components scaled to unit variance.

The covariance is summed up in tasks; only its entries, one per pair of dimensions,
reach the driver. Its leading eigenvalues are then found by slicing the spectrum. For
any shift, the signs of the LDL' factors of the shifted matrix tell how many
eigenvalues lie above it, so bisection isolates the next one, Rayleigh quotient
iteration closes in on it, and two more counts prove which number it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import bound_batches, saved

#: Eigenvalues below this share of the largest possible one count as zero, and closer ones as equal.
PRECISION = 1e-12
_ROWS = 4096


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than ``shift``: the number
    of positive factors D in LDL' of the shifted matrix. A pivot is a diagonal entry,
    or two rows with opposite signs in D where the diagonal is too small."""
    rest, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diagonal(rest))
        aside = np.abs(rest)
        np.fill_diagonal(aside, 0)
        row, column = np.unravel_index(aside.argmax(), aside.shape)
        at = int(diagonal.argmax())
        if diagonal[at] >= 0.64 * aside[row, column]:
            if not diagonal[at]:
                break  # only zeros are left
            positive += int(rest[at, at] > 0)
            pivot = [at]
        else:
            positive += 1
            pivot = [row, column]
        kept = np.delete(np.arange(len(rest)), pivot)
        across = rest[np.ix_(kept, pivot)]
        rest = rest[np.ix_(kept, kept)] - across @ np.linalg.solve(rest[np.ix_(pivot, pivot)], across.T)
    return positive


def _refined(matrix: np.ndarray, shift: float, found: list[np.ndarray], size: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, at right angles to those found."""
    others = np.array(found).reshape(-1, len(matrix))
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    for step in range(50):
        vector -= others.T @ (others @ vector)
        vector -= others.T @ (others @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 1e-15 * len(matrix) * size:
            break
        if step > 2:  # close enough for cubic convergence
            shift = value
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # exactly an eigenvalue: step aside a little
            shift += PRECISION * size
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    return value, vector


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance matrix, falling, and their unit
    vectors as rows; fewer if the others are zero. Equal eigenvalues get any vectors
    at right angles to each other."""
    size = float(np.abs(matrix).sum(axis=1).max(initial=0))
    values, vectors = [], []
    least = PRECISION * size
    available = count_above(matrix, least) if size else 0
    for number in range(1, min(k, available) + 1):
        low, high = least, size * (1 + PRECISION)
        while True:
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            low, high = (middle, high) if above >= number else (low, middle)
            if high - low > 0.1 * high and high - low > least:
                continue
            value, vector = _refined(matrix, (low + high) / 2, vectors, size)
            right = (count_above(matrix, value - least) >= number > count_above(matrix, value + least))
            if right or high - low <= least:
                break
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(-1, len(matrix))


def whole_vectors(vectors: DataFrame, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """(vec_id, x): every component c as the whole number floor(scale * c) + offset.

    Vectors that are NULL or hold a NULL or non-finite component are left out, and
    shorter ones are filled up with zeros. Repeated rows stay; other columns are ignored.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False)))
    whole = vectors.where(F.col("embedding").isNotNull() & finite)
    width = whole.agg(F.max(F.size("embedding"))).first()[0] or 0
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + offset)
    fill = F.array_repeat(F.lit(offset).cast("long"), F.lit(width) - F.size("embedding"))
    return whole.select("vec_id", F.concat(x, fill).alias("x"))


def _matrix(x: pa.Array) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Covariance of the vectors' distances from their mean, each multiplied by ``turn``."""
    schema = pa.schema([("row", pa.int32()), ("column", pa.int32()), ("value", pa.float64())])
    rows, columns = np.triu_indices(turn.shape[1])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((turn.shape[1],) * 2)
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                x = (n * _matrix(batch.column("x").slice(first, _ROWS)) - sums) / n @ turn
                total += x.T @ x
        yield pa.record_batch([pa.array(rows, pa.int32()), pa.array(columns, pa.int32()), total[rows, columns]],
                              schema=schema)

    parts = vectors.select("x").mapInArrow(add_up, "row int, column int, value double")
    out = np.zeros((turn.shape[1],) * 2)
    for row, column, value in parts.groupBy("row", "column").agg(F.sum("value")).collect():
        out[row, column] = out[column, row] = value / n
    return out


def _deviations(distances: np.ndarray) -> list[int | None]:
    """Sums of squares of whole numbers, None where one does not fit 64 bits."""
    largest = float(np.abs(distances).max(initial=0))
    if largest**2 * distances.shape[1] < 2.0**62:
        return (distances**2).sum(axis=1).tolist()
    return [x if x < 2**63 else None for x in (distances.astype(object)**2).sum(axis=1).tolist()]


def whiten(vectors: DataFrame, k: int = 16) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for every
    row and each of up to ``k`` leading components, numbered from 1.

    Takes (vec_id, x) from ``whole_vectors``. The fit counts each of the ``n`` distinct
    vectors once. ``whitened`` is the distance from their mean along the component, in
    standard deviations, ``explained`` the component's share of the whole variance, and
    ``identity_error`` how far the covariance of all whitened components is from the
    identity. ``deviation`` is the squared distance from the mean times n squared, or
    NULL where that does not fit a long. Components without variance are left out, so
    a table with fewer than two distinct vectors gives no rows.
    """
    bound_batches(vectors.sparkSession)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = saved(vectors.select(F.col("vec_id").cast("long"), "x"), "whitening-vectors")
    fitted = saved(vectors.groupBy("x").agg(F.lit(1)).select("x"), "whitening-fit")
    n = fitted.count()
    nothing = vectors.sparkSession.createDataFrame([], schema)
    if n < 2:
        return nothing
    totals = dict(fitted.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())
    sums = np.array([totals[i] for i in range(len(totals))], np.int64)
    covariance = _covariance(fitted, n, sums, np.eye(len(sums)))
    values, components = leading_components(covariance, k)
    if not len(values):
        return nothing
    turn = components.T / np.sqrt(values)
    error = float(np.abs(_covariance(fitted, n, sums, turn) - np.eye(len(values))).max())
    explained = values / np.trace(covariance)
    names = [field.split()[0] for field in schema.split(", ")]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.slice(first, _ROWS)
                distances = n * _matrix(part.column("x")) - sums
                each = np.repeat(np.arange(len(part)), len(values))
                yield pa.record_batch([
                    part.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(part))),
                    pa.array(np.full(len(each), n)),
                    pa.array(_deviations(distances), pa.int64()).take(pa.array(each)),
                    pa.array((distances / n @ turn).ravel()),
                    pa.array(np.tile(explained, len(part))),
                    pa.array(np.full(len(each), error))], names=names)

    return vectors.mapInArrow(project, schema)
