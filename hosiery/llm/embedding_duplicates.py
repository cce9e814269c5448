"""Near-duplicate vectors by cosine similarity.

Vectors are compared tile by tile. A tile's product is taken over components
rounded to 8-bit integers; the length of each vector's rounding error bounds how
far the rounded cosine can be from the true one, so only pairs that the bound
cannot rule out are computed again in double precision. Equal vectors are one
member from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hosiery.llm.groups import components, runs_of_rows
from hosiery.llm.store import saved, table

TILE_VECTORS = 4096
_STRIP = 512


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of unit length as small integers, their steps, and the length of what
    rounding lost."""
    steps = np.maximum(np.abs(unit).max(axis=1), 1e-300) / 127
    whole = np.rint(unit / steps[:, None]).astype(np.int8)
    return whole, steps, np.linalg.norm(unit - whole * steps[:, None], axis=1) + 1e-12


def linked_pairs(a: np.ndarray, b: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and ``b``, both of unit length, with a cosine of at least ``least``."""
    (ints_a, steps_a, lost_a), (ints_b, steps_b, lost_b) = quantised(a), quantised(b)
    # Sums of products of 8-bit integers are exact in these types.
    exact = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64
    right = ints_b.T.astype(exact)
    for start in range(0, len(a), _STRIP):
        part = slice(start, start + _STRIP)
        product = ints_a[part].astype(exact) @ right
        # |cos - rounded| <= lost_a * (1 + lost_b) + lost_b, so this is the smallest product that may belong to a link.
        room = lost_a[part, None] * (1 + lost_b.max()) + lost_b[None, :]
        rows, columns = np.nonzero(product >= ((least - 1e-5 - room) / (steps_a[part, None] * steps_b)).astype(exact))
        rows += start
        for low in range(0, len(rows), 1 << 18):
            i, j = rows[low : low + (1 << 18)], columns[low : low + (1 << 18)]
            near = np.einsum("ij,ij->i", a[i], b[j]) >= least
            yield i[near], j[near]


def _lowest_linked(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups that pairs connect; a group's label is its lowest member."""
    i, j = np.concatenate([i, np.arange(len(labels))]), np.concatenate([j, labels])
    while True:
        low = np.minimum(labels[i], labels[j])
        new = labels.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _compare(least: float):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs_of_rows(batches, ["size", "tile_a", "tile_b"]):
            order = np.lexsort((tile.column("id").to_numpy(), tile.column("block").to_numpy()))
            ids, copies, block = (tile.column(c).to_numpy()[order] for c in ("id", "copies", "block"))
            unit = tile.column("vector").flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)[order]
            unit /= np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            one = tile.column("tile_a")[0].as_py() == tile.column("tile_b")[0].as_py()
            split = 0 if one else int((block == block[0]).sum())
            links, labels = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
            for i, j in linked_pairs(unit[: split or len(ids)], unit[split:], least) if one or split < len(ids) else ():
                j = j + split
                i, j = i[i != j], j[i != j]
                np.add.at(links, i, copies[j])
                if not one:
                    np.add.at(links, j, copies[i])
                labels = _lowest_linked(labels, i, j)
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(ids[labels[some]])], ["id", "links", "root"])
    return of


def embedding_duplicates(embeddings: DataFrame, least: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Group vectors whose cosine, in double precision, is ``least`` or more.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (the id is its
    component's). Other columns are not read.

    Vectors that are null, empty, all zero, or hold a null, NaN or infinite
    component link with nothing, and so do vectors of different lengths. A row with a
    null id counts as a link of its copies but is never kept.
    """
    source = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists("vector", lambda x: x != 0), F.lit(False))
    source = source.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = saved(source.where("vector is not null").groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
                     .where("first_id is not null"))
    sizes = distinct.groupBy(F.size("vector").alias("size")).agg(F.ceil(F.count("*") / TILE_VECTORS).cast("int").alias("tiles"))
    tiled = (distinct.withColumn("size", F.size("vector")).join(F.broadcast(sizes), "size")  # one row per vector length
             .withColumn("block", F.pmod(F.xxhash64("first_id"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
             .select("size", F.least("block", "other").alias("tile_a"), F.greatest("block", "other").alias("tile_b"), "block",
                     F.col("first_id").alias("id"), "copies", "vector"))
    found = saved(tiled.repartition("size", "tile_a", "tile_b").sortWithinPartitions("size", "tile_a", "tile_b")
                  .mapInArrow(_compare(least), "id long, links long, root long"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (distinct.join(links.withColumnRenamed("id", "first_id"), "first_id", "left")
              .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left"))
    return (source.join(groups, "vector", "left").select(
        F.col("id").alias(id_column),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("root", "first_id", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False))))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table at a cosine of 0.95."""
    return embedding_duplicates(table(spark, data_dir, "embeddings"))
