"""Running aggregates per key that stay balanced when one key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task; if a key holds a third of all rows, that task holds a third of the
work. Here rows are range-partitioned on (key, order) instead, so a hot key's
rows are spread over several contiguous chunks. Each chunk computes its local
running aggregate, and a key that continues from earlier chunks adds the
totals of those chunks. Only keys that cross a chunk boundary need that
correction; at most one key crosses each boundary, so the correction table
has fewer than two rows per chunk and is broadcast with a proven bound.

The chunk of every row is written down once: the range-partitioned rows are
checkpointed to the cluster's checkpoint folder with their chunk number as a
column, so the local scan and the chunk totals read identical chunks (two
separate range shuffles could sample different bounds) and the lineage above
is cut.

Where there are many keys, most of them small, only the large ones need cutting. A sample shows
where, and the chunk of a row then follows from its key and order alone. So rows are
shuffled once, straight to the task of their chunk, not in one order first.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_scan_chunk"
_CUTS = "_scan_cuts"
_PLACE = "_scan_place"
SAMPLED_PER_CHUNK = 50


def _chunks(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _cuts(rows: DataFrame, key: str, order: list[str], chunks: int) -> DataFrame:
    """Where to cut the rows of large keys: per such key the first places, in ``order``, of its further chunks."""
    wanted = SAMPLED_PER_CHUNK * chunks
    sample = rows.select(key, F.struct(*order).alias(_PLACE)).sample(min(1.0, wanted / max(rows.count(), 1)), seed=0)
    nth = F.row_number().over(Window.orderBy(key, _PLACE))  # one task, for as many rows as are wanted
    return (sample.withColumn("_nth", nth).where(F.col("_nth") % SAMPLED_PER_CHUNK == 0)
            .groupBy(key).agg(F.sort_array(F.collect_list(_PLACE)).alias(_CUTS)))


def _passed(cuts: Column, place: Column, most: int) -> Column:
    """How many of the sorted ``cuts``, of which there are about ``most``, lie at or before ``place``: a binary search."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range((2 * most).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step - 1) <= place, at + step).otherwise(at))


def _in_one_order(df: DataFrame, key: str, order: list[str], chunks: int) -> tuple[DataFrame, DataFrame]:
    """The rows with their chunk, and those among them whose keys may have several chunks: here, all."""
    ranged = (df.repartitionByRange(chunks, F.col(key), *[F.col(c) for c in order])
              .withColumn(_CHUNK, F.spark_partition_id())
              .checkpoint(eager=True))
    return ranged, ranged


def _large_keys_cut(df: DataFrame, key: str, order: list[str], chunks: int) -> tuple[DataFrame, DataFrame]:
    """``_in_one_order`` for many keys. There are at most about as many cuts as chunks, so they are broadcast."""
    rows = df.checkpoint(eager=True)
    cuts = _cuts(rows, key, order, chunks).checkpoint(eager=True)
    chunk = F.when(F.col(_CUTS).isNotNull(), _passed(F.col(_CUTS), F.col(_PLACE), chunks)).otherwise(0)
    placed = rows.withColumn(_PLACE, F.struct(*order)).join(F.broadcast(cuts), key, "left").withColumn(_CHUNK, chunk)
    return placed.drop(_CUTS, _PLACE), placed.where(F.col(_CUTS).isNotNull())


def running_aggregate(df: DataFrame, key: str, order: list[str], measures: dict[str, str],
                      how: str = "sum", include_current: bool = True,
                      partitions: int | None = None, many_keys: bool = False) -> DataFrame:
    """Adds, for every row, the aggregate of each measure over the rows of the
    same ``key`` that come before it in ``order`` (and the row itself when
    ``include_current``).

    ``measures`` maps output column -> input column. ``how`` is 'sum', 'max' or
    'last' (the last value that is not null).
    Exclusive aggregates are null where no earlier row exists. ``order`` must
    be unique within a key so the result is deterministic. ``many_keys`` shuffles rows
    once instead of twice; it suits keys most of which have few rows.
    """
    if how not in ("sum", "max", "last"):
        raise ValueError("how must be 'sum', 'max' or 'last'")
    agg = {"sum": F.sum, "max": F.max, "last": lambda c: F.last(c, ignorenulls=True)}[how]
    total = agg if how != "last" else lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order)))
    rows, of_several = (_large_keys_cut if many_keys else _in_one_order)(df, key, order, _chunks(df, partitions))

    frame_end = Window.currentRow if include_current else -1
    w = (Window.partitionBy(_CHUNK, key).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, frame_end))
    local = rows.select("*", *[agg(src).over(w).alias(f"_local_{out}")
                               for out, src in measures.items()])

    chunk_totals = of_several.groupBy(_CHUNK, key).agg(
        *[total(src).alias(f"_total_{out}") for out, src in measures.items()])
    spanning = (chunk_totals.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(key))
    before = Window.partitionBy(key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = (chunk_totals.join(spanning, key, "left_semi")
             .select(_CHUNK, key, *[agg(f"_total_{out}").over(before).alias(f"_carry_{out}")
                                    for out in measures]))

    joined = local.join(F.broadcast(carry), [_CHUNK, key], "left")
    outputs = []
    for out in measures:
        loc, car = F.col(f"_local_{out}"), F.col(f"_carry_{out}")
        if how == "sum":
            value = F.when(loc.isNull() & car.isNull(), F.lit(None)).otherwise(
                F.coalesce(loc, F.lit(0)) + F.coalesce(car, F.lit(0)))
        elif how == "max":
            value = F.greatest(loc, car)
        else:
            value = F.coalesce(loc, car)
        outputs.append(value.alias(out))
    return joined.select(*df.columns, *outputs)


@dataclass(frozen=True)
class Fold:
    """A computation over a key's rows in order, as column expressions.

    ``step`` takes the value so far and a row (a struct) to the next value. ``merge`` takes the
    values of two adjoining stretches of rows, each folded from ``start``, to that of both
    together. ``result`` is what to report of the last value. All values have the type of ``start``.
    """

    start: Column
    step: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    result: Callable[[Column], Column] = lambda value: value


STRETCH_BITS = 16


def fold_by_key(df: DataFrame, key: str, order: list[str], fold: Fold, output: str = "result",
                partitions: int | None = None) -> DataFrame:
    """One row per ``key`` with the number of its ``rows`` and what ``fold`` makes of them in ``order``.

    Rows are sorted by key and order over all tasks and cut into stretches of at most
    65,536, which are folded each on their own. So a hot key's rows are spread over many tasks,
    and only the values of its stretches meet in one.
    """
    place = F.shiftright(F.monotonically_increasing_id(), STRETCH_BITS)
    columns = order + [c for c in df.columns if c not in order]
    sorted_rows = df.repartitionByRange(_chunks(df, partitions), key, *order).sortWithinPartitions(key, *order)
    stretches = (sorted_rows.select(key, F.struct(*columns).alias("_row"), place.alias("_stretch")).groupBy(key, "_stretch")
                 .agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
                 .select(key, "_stretch", F.size("_rows").alias("_n"), F.aggregate("_rows", fold.start, lambda value, row: fold.step(value, row)).alias("_value")))
    values = F.transform(F.sort_array(F.collect_list(F.struct("_stretch", "_value"))), lambda s: s["_value"])
    return (stretches.groupBy(key).agg(F.sum("_n").alias("rows"), values.alias("_values"))
            .select(key, "rows", fold.result(F.aggregate("_values", fold.start, lambda a, b: fold.merge(a, b))).alias(output)))
