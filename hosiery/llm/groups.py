"""Connected components over links, and groups of consecutive Arrow rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hosiery.llm.store import saved


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id can reach.

    ``links`` has two id columns of one type, ``a`` and ``b``. Returns
    ``(node, root)`` for every node that reaches a smaller one; all others are
    their own root. Links with a null or with itself count for nothing.

    Alternates two steps until nothing changes: first every larger neighbour of
    a node links to the node's smallest neighbour, then every smaller one does.
    Both take a minimum per node, which combines before the shuffle, so a node
    with very many links is no burden on one task.
    """
    now = saved(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                .where("a is not null and b is not null and a != b").distinct())
    seen = _fingerprint(now)
    while True:
        both = now.select(F.col("node").alias("at"), F.col("root").alias("to")).unionAll(
            now.select(F.col("root").alias("at"), F.col("node").alias("to")))
        least = both.groupBy("at").agg(F.least(F.min("to"), F.col("at")).alias("least"))
        large = both.join(least, "at").where("to > at").select(
            F.col("to").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root != least").select(
            F.col("root").alias("node"), F.col("least").alias("root"))
        now = saved(small.unionAll(least).distinct())
        before, seen = seen, _fingerprint(now)
        if before == seen:
            return now


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def runs_of_rows(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """One batch for each run of rows with equal integer ``keys``, from sorted batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows - 1, dtype=bool)
        for column in columns:
            change |= column[1:] != column[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        if held and any(held[-1].column(k)[held[-1].num_rows - 1].as_py() != column[0] for k, column in zip(keys, columns)):
            yield pa.concat_batches(held)
            held = []
        for first, last in zip(cuts[:-1], cuts[1:]):
            if first:
                yield pa.concat_batches(held) if len(held) > 1 else held[0]
                held = []
            held.append(batch.slice(first, last - first))
    if held:
        yield pa.concat_batches(held)
