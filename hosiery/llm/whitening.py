"""Whitening of embeddings: uncorrelated components of equal variance.

All statistics are sums of whole numbers, so they are exact and do not depend on how the
rows are spread over tasks. The covariance has as many rows as a vector has entries,
however many vectors there are; its main components come from ``contour``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hosiery.llm.contour import largest_eigenpairs
from hosiery.llm.store import saved

COMPONENTS = 16
STEPS = 64


def in_steps(vector: Column, steps: int = STEPS) -> Column:
    """Entries counted in whole steps of ``1 / steps``, downwards. Entries that are null or not
    finite become null."""
    return F.transform(vector.cast("array<double>"), lambda c: F.when(F.abs(c) < float("inf"), F.floor(c * steps)))


def _entries(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), size)


def _summed(vectors: DataFrame, size: int, places: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sums over all vectors of the ``places`` numbers that ``part`` gives for some of them."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(_entries(batch.column("vector"), size)) for batch in batches if batch.num_rows), np.zeros(places, dtype=np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(places)), pa.array(total)], ["place", "value"])
    own = "long" if kind.startswith("decimal") else kind
    rows = (vectors.select("vector").mapInArrow(of, f"place long, value {own}").groupBy("place")
            .agg(F.sum(F.col("value").cast(kind)).alias("value")).collect())  # one row for each place
    sums = dict(rows)
    return [sums.get(place, 0) for place in range(places)]


def _products(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Products of all pairs of centred entries, exact as long as these stay below 2 ** 26."""
    def part(entries: np.ndarray) -> np.ndarray:
        near = (entries - centre).astype(np.float64)
        rows = max(1, int(2**53 / max(1.0, np.abs(near).max() ** 2)))
        return sum((near[i : i + rows].T @ near[i : i + rows]).astype(np.int64) for i in range(0, len(near), rows)).ravel()
    return part


def _whitened(batches: Iterator[pa.RecordBatch], n: int, centre: np.ndarray, rest: np.ndarray, onto: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = sum(r * r for r in rest.tolist())
    for batch in batches:
        near = _entries(batch.column("vector"), len(centre)) - centre
        squares, mixed = (near * near).sum(axis=1).tolist(), (near @ rest).tolist()
        # The sum of (n * entry - sum of all entries) squared, in numbers of any length.
        far = [n * n * a - 2 * n * b + total for a, b in zip(squares, mixed)]
        rows = np.repeat(np.arange(len(near)), onto.shape[1])
        yield pa.RecordBatch.from_arrays([
            batch.column("id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, onto.shape[1] + 1, dtype=np.int32), len(near))),
            pa.array([f if f < 1 << 63 else None for f in far], pa.int64()).take(pa.array(rows)),
            pa.array(((near - rest / n) @ onto).ravel())], ["id", "component", "deviation", "whitened"])


def whiten(embeddings: DataFrame, most: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Project vectors of whole numbers (see ``in_steps``) on their main components.

    Mean and covariance are those of the different vectors, so copies do not count more.
    Components are the eigenvectors of the largest eigenvalues, at most ``most`` and none
    without variance. Returns for each vector and component: the id, ``component`` (from 1),
    ``n`` (different vectors), ``deviation`` (``n * n`` times the squared distance from the mean,
    null where a long cannot hold it), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (how far the covariance of ``whitened`` is from the identity, at most).

    Rows whose vector is null, empty or has a null entry are left out, and so are those of
    another length than most vectors have (of lengths equally common, the longest). Without two
    different vectors the result is empty. Ids may repeat or be null; other columns are not read.
    """
    spark = embeddings.sparkSession
    rows = saved(embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<long>").alias("vector"))
                 .where(F.forall("vector", lambda c: c.isNotNull()) & (F.size("vector") > 0)))
    id_type = rows.schema["id"].dataType.simpleString()
    shape = [f"`{id_column}` {id_type}", "component int", "n long", "deviation long", "whitened double", "explained double", "identity_error double"]
    common = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], ", ".join(shape))
    size = common["size"]
    rows = rows.where(F.size("vector") == size)
    fit = saved(rows.select("vector").distinct())
    n = fit.count()
    sums = _summed(fit, size, size, lambda entries: entries.sum(axis=0), "decimal(38,0)")
    centre = np.array([int(s) // n for s in sums], dtype=np.int64)
    rest = [int(s) % n for s in sums]
    products = [int(p) for p in _summed(fit, size, size * size, _products(centre), "decimal(38,0)")]
    covariance = np.array([(n * products[i * size + j] - rest[i] * rest[j]) / (n * n) for i in range(size) for j in range(size)]).reshape(size, size)
    values, vectors = largest_eigenpairs(covariance, most)
    if not len(values):
        return spark.createDataFrame([], ", ".join(shape))
    onto, rest, count = vectors / np.sqrt(values), np.array(rest, dtype=np.int64), len(values)

    def moments(entries: np.ndarray) -> np.ndarray:
        found = (entries - centre - rest / n) @ onto
        return np.concatenate([found.sum(axis=0), (found.T @ found).ravel()])
    found = np.array(_summed(fit, size, count + count * count, moments, "double")) / n
    error = np.abs(found[count:].reshape(count, count) - np.outer(found[:count], found[:count]) - np.eye(count)).max()

    explained = F.element_at(F.array(*[F.lit(float(share)) for share in values / np.trace(covariance)]), F.col("component"))
    return rows.mapInArrow(lambda batches: _whitened(batches, n, centre, rest, onto), f"id {id_type}, component int, deviation long, whitened double").select(
        F.col("id").alias(id_column), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(float(error)).alias("identity_error"))
