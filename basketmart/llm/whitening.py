"""Whitening of vectors by shifted CholeskyQR.

The principal components come from a QR decomposition of the centred vectors,
not from their covariance.  Each pass over the vectors sums the Gram matrix of
the rows as orthogonalised so far; its Cholesky factor makes them more
orthogonal.  The first factor is shifted, so that rounding can't break it.  The
product of the factors is R, and a singular value decomposition of this small
matrix gives the components.  A pass sends one Gram matrix from every partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmart.llm.common import arrow_batch
from basketmart.session import fresh_folder

PASSES = 3
_EPSILON = np.finfo(float).eps
_LARGEST = np.iinfo(np.int64).max


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _scaled_deviations(vectors: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums``, exactly; Python integers take over where 64 bits could overflow."""
    x = _matrix(vectors)
    if n * float(np.abs(x).max(initial=0)) + float(np.abs(sums).max(initial=0)) > _LARGEST / 2:
        x, sums = x.astype(object), sums.astype(object)
    return n * x - sums


def _centred(vectors: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    return _scaled_deviations(vectors, n, sums).astype(float) / n


def _solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``factor``, by substitution."""
    solved = np.zeros_like(rows)
    for column in range(len(factor)):
        known = solved[:, :column] @ factor[:column, column]
        solved[:, column] = (rows[:, column] - known) / factor[column, column]
    return solved


def _gram(vectors: DataFrame, change: partial, size: int) -> np.ndarray:
    """Sum of ``q.T @ q`` over all rows, with ``q`` the rows after ``change``."""

    def partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = change(batch.column("vector"))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["gram"])

    parts = vectors.select("vector").mapInArrow(partial_gram, "gram binary").rdd.map(lambda row: np.frombuffer(row.gram))
    return parts.treeAggregate(np.zeros(size * size), np.add, np.add).reshape(size, size)


def _triangular_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The Cholesky factor of ``gram`` with the least tried shift of its diagonal that lets it exist."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, _EPSILON * np.trace(gram))


def _orthogonalised(vectors: pa.Array, n: int, sums: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    rows = _centred(vectors, n, sums)
    for factor in factors:
        rows = _solve(rows, factor)
    return rows


def _whitened(vectors: pa.Array, n: int, sums: np.ndarray, scaled: np.ndarray) -> np.ndarray:
    return _centred(vectors, n, sums) @ scaled


def principal_components(fit: DataFrame, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors (columns) of the covariance of ``fit.vector``, divisor ``n``.

    Directions in which the vectors do not vary are left out.
    """
    size, factors, upper = len(sums), [], np.eye(len(sums))
    for step in range(PASSES):
        gram = _gram(fit, partial(_orthogonalised, n=n, sums=sums, factors=list(factors)), size)
        if not gram.any():
            return np.zeros(0), np.zeros((size, 0))
        shift = 11 * size * (size + 1) * _EPSILON * np.trace(gram) if step == 0 else 0.0
        factors.append(_triangular_factor(gram, shift))
        upper = factors[-1] @ upper
    _, lengths, directions = np.linalg.svd(upper)
    varying = lengths > lengths[0] * 1e-7
    return lengths[varying] ** 2 / n, directions[varying].T


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project every vector on the principal components, each scaled to variance 1.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of whole numbers.  The
    mean and the components are those of the distinct vectors, so copies have
    no weight of their own.  One row per input row and component, numbered from 1:

    - ``n``: distinct vectors,
    - ``deviation``: sum over dimensions of ``(n * x - sum)**2``, null if 64 bits can't hold it,
    - ``whitened``: the scaled projection; its sign is arbitrary, but the same for all rows,
    - ``explained``: the component's share of the total variance,
    - ``identity_error``: largest absolute difference between the covariance of ``whitened``
      over the distinct vectors and the identity matrix.

    Null and empty vectors, and those holding nulls, give no rows; nor do
    vectors of another length than the most frequent (the longest, on a tie).
    Repeated rows each give their own.  Directions without variance are no
    components, so a table of equal vectors gives an empty result.
    """
    spark = vectors.sparkSession
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where(usable)
    lengths = vectors.groupBy(F.size("vector").alias("length")).count()
    frequent = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    size = frequent["length"] if frequent else 1
    vectors = vectors.where(F.size("vector") == size)

    folder = fresh_folder(spark, "distinct-vectors")
    vectors.select("vector").distinct().write.parquet(folder)
    fit = spark.read.schema("vector array<long>").parquet(folder)
    totals = fit.agg(F.count("*"), *[F.sum(F.col("vector")[i].cast("decimal(38,0)")) for i in range(size)]).first()
    n, sums = totals[0], np.array([int(total or 0) for total in totals[1:]])
    values, directions = principal_components(fit, n, sums)
    explained = values / values.sum()
    values, directions, explained = values[:components], directions[:, :components], explained[:components]
    scaled = directions / np.sqrt(values)
    kept = len(values)
    covariance = _gram(fit, partial(_whitened, n=n, sums=sums, scaled=scaled), kept) / n if kept else np.zeros((1, 1))
    error = float(np.abs(covariance - np.eye(len(covariance))).max())

    schema = pa.schema(
        [("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64())]
        + [(name, pa.float64()) for name in ("whitened", "explained", "identity_error")]
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, column = batch.num_rows, batch.column("vector")
            apart = _scaled_deviations(column, n, sums)
            if float((apart.astype(float) ** 2).sum(axis=1).max(initial=0)) > _LARGEST / 2:
                apart = apart.astype(object)
            squares = [s if s <= _LARGEST else None for s in (apart**2).sum(axis=1).tolist()]
            deviation = pa.array(squares, pa.int64()).take(pa.array(np.repeat(np.arange(rows), kept)))
            yield arrow_batch(
                schema,
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), kept))),
                    np.tile(np.arange(1, kept + 1, dtype=np.int32), rows),
                    np.full(rows * kept, n),
                    deviation,
                    _whitened(column, n, sums, scaled).reshape(-1),
                    np.tile(explained, rows),
                    np.full(rows * kept, error),
                ],
            )

    spark_type = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return vectors.mapInArrow(project, spark_type)
