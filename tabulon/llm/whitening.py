"""Whiten embeddings: rotate them onto their principal components and scale those to variance 1.

The centred scatter matrix is summed over the distinct vectors in one pass. Its
pivoted Cholesky factor is then made orthogonal by one-sided Jacobi rotations:
the squared lengths of the rotated columns are the eigenvalues, the columns
themselves the components. Both steps work on a matrix of dimension by
dimension, whatever the number of vectors; everything else runs in Spark tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.vector_search import padded, scaled_codes
from tabulon.session import table_path
from tabulon.sources.readers import table_file

COMPONENTS = 4
# Pivots below this share of the largest count as zero: rounding, not variance.
RANK_TOLERANCE = 1e-12
_LONG = 2**63


def pivoted_cholesky(scatter: np.ndarray, tolerance: float = RANK_TOLERANCE) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == scatter``; one column per unit of rank.

    The row with the largest remaining diagonal is eliminated next, so small
    pivots come last and a singular matrix just ends early. Sorted by pivot,
    the rows of the factor form a lower triangle.
    """
    rest = np.array(scatter, float)
    columns: list[np.ndarray] = []
    first = rest.diagonal().max(initial=0.0)
    while len(columns) < len(rest):
        at = int(np.argmax(rest.diagonal()))
        pivot = rest[at, at]
        if pivot <= tolerance * first:
            break
        column = rest[:, at] / np.sqrt(pivot)
        rest -= np.outer(column, column)
        rest[at, :] = rest[:, at] = 0.0
        columns.append(column)
    return np.stack(columns, 1) if columns else np.zeros((len(rest), 0))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns of ``factor`` until all are orthogonal, longest first.

    Each round pairs every column with one other, as in a round-robin
    tournament, and rotates all pairs at once.
    """
    work = np.array(factor, float)
    if work.shape[1] % 2:
        work = np.column_stack((work, np.zeros(len(work))))
    n = work.shape[1]
    seats = np.arange(n)
    turned = n > 1
    while turned:
        turned = False
        for _ in range(n - 1):
            left, right = seats[: n // 2], seats[: n // 2 - 1 : -1]
            a, b = work[:, left], work[:, right]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            turn = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            if turn.any():
                turned = True
                lean = (bb - aa)[turn] / (2 * ab[turn])
                tangent = np.where(lean < 0, -1.0, 1.0) / (np.abs(lean) + np.hypot(1, lean))
                cosine = 1 / np.hypot(1, tangent)
                sine = tangent * cosine
                x, y = a[:, turn], b[:, turn]
                work[:, left[turn]], work[:, right[turn]] = cosine * x - sine * y, sine * x + cosine * y
            seats = np.concatenate((seats[:1], seats[-1:], seats[1:-1]))
    work = work[:, np.argsort(-(work * work).sum(0), kind="stable")]
    return work[:, : factor.shape[1]]


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``scatter`` above zero, largest first, and their unit eigenvectors as columns."""
    turned = orthogonal_columns(pivoted_cholesky(scatter))
    values = (turned * turned).sum(0)
    return values, turned / np.sqrt(values)


def _matrix(codes: pa.ListArray) -> np.ndarray:
    return codes.flatten().to_numpy(zero_copy_only=False).reshape(len(codes), -1)


def _centred(codes: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``codes`` less the mean, rounded once."""
    most = max(abs(int(codes.min(initial=0))), abs(int(codes.max(initial=0))))
    if n * most + max(map(abs, sums), default=0) < _LONG:
        return (n * codes - np.array(sums, np.int64)) / n
    return ((n * codes.astype(object) - np.array(sums, object)) / n).astype(float)


def _deviations(codes: np.ndarray, n: int, sums: list[int]) -> np.ma.MaskedArray:
    """Squared lengths of ``n * codes - sums``; masked where a 64-bit integer can't hold it.

    Integers wrap around, so a result that fits is exact whatever its parts were.
    """
    wrapped = np.array([(s + _LONG) % (2 * _LONG) - _LONG for s in sums], np.int64)
    exact = ((np.int64(n) * codes - wrapped) ** 2).sum(1)
    rough = ((_centred(codes, n, sums) * n) ** 2).sum(1)
    return np.ma.masked_array(exact, (rough >= 1.001 * _LONG) | (exact < 0))


def _summed(fit: DataFrame, part, width: int) -> np.ndarray:
    """Sum over all tasks of the matrix (``width`` columns) that ``part`` makes of each batch of ``fit``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(_matrix(b.column(0))) for b in batches if len(b)), np.zeros(()))
        if total.ndim:
            cell = np.arange(total.size, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel())], ["cell", "value"])

    cells = fit.mapInArrow(partial, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    out = np.zeros(max((c for c, _ in cells), default=-1) + 1)
    for cell, value in cells:
        out[cell] = value
    return out.reshape(-1, width)


def column_sums(fit: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors in ``fit(codes)`` and their exact sum per dimension."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if len(batch):
                codes = _matrix(batch.column(0))
                # The halves of 64-bit integers add up without overflow.
                high, low = (codes >> 32).sum(0), (codes & 0xFFFFFFFF).sum(0)
                n, total = n + len(codes), total + high.astype(object) * 2**32 + low.astype(object)
        if n:
            sums = pa.array([Decimal(int(x)) for x in total], pa.decimal128(38, 0))
            place, count = pa.array(range(len(total)), pa.int32()), pa.array([n] * len(total), pa.int64())
            yield pa.RecordBatch.from_arrays([place, count, sums], ["place", "n", "total"])

    parts = fit.mapInArrow(partial, "place int, n long, total decimal(38,0)")
    rows = sorted(parts.groupBy("place").agg(F.sum("n"), F.sum("total")).collect())
    return (rows[0][1] if rows else 0), [int(total) for _, _, total in rows]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of ``vectors(id, codes)`` on their first principal components.

    ``codes`` holds integers; rows where it is NULL take no part, shorter
    vectors count as padded with zeros. Mean and covariance are those of the
    distinct vectors, so copies carry no extra weight. Output, one row per
    vector and component: ``id``, ``component`` (from 1, by falling variance),
    ``n`` (distinct vectors), ``deviation`` (squared distance from the mean,
    times n squared; NULL beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the
    covariance of the result is from the identity matrix). Only components with
    a variance above zero exist: equal vectors give no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("id", "codes").where(F.col("codes").isNotNull())
    width = vectors.agg(F.max(F.size("codes"))).first()[0]
    vectors = vectors.withColumn("codes", padded(F.col("codes"), width))
    path = table_path(spark, f"whitening-{uuid.uuid4().hex}")
    vectors.select("codes").distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    n, sums = column_sums(fit)

    def scatter_of(codes: np.ndarray) -> np.ndarray:
        centred = _centred(codes, n, sums)
        return centred.T @ centred

    scatter = _summed(fit, scatter_of, max(1, len(sums))) if sums else np.zeros((0, 0))
    values, axes = principal_components(scatter)
    values, axes = values[:components] / max(n, 1), axes[:, :components]
    kept = len(values)
    explained = values * n / max(np.trace(scatter), np.finfo(float).tiny)
    scaled = axes / np.sqrt(values)

    def spread(codes: np.ndarray) -> np.ndarray:
        # The mean is known to be zero but for rounding, which the last row shows.
        white = _centred(codes, n, sums) @ scaled
        return np.vstack((white.T @ white, white.sum(0)))

    error = 0.0
    if kept:
        moments = _summed(fit, spread, kept) / n
        covariance = moments[:-1] - np.outer(moments[-1], moments[-1])
        error = float(np.abs(covariance - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = len(batch)
            if not rows or not kept:
                continue
            codes = _matrix(batch.column(1))
            deviations = _deviations(codes, n, sums)
            repeat = pa.array(np.repeat(np.arange(rows), kept))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(repeat),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * kept, n, np.int64)),
                    pa.array(deviations.data, mask=deviations.mask).take(repeat),
                    pa.array((_centred(codes, n, sums) @ scaled).ravel()),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * kept, error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(
        project,
        f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, in steps of 1/256, on their four main components."""
    table = spark.read.parquet(table_file(data_dir, "embeddings"))
    vectors = table.select(F.col("vec_id").alias("id"), scaled_codes(F.col("embedding"), 256).alias("codes"))
    return whiten(vectors).withColumnRenamed("id", "vec_id")
