"""State a continuous job keeps between micro-batches.

Each micro-batch reads the versions its predecessor wrote and writes new
versions numbered by the batch id. A batch that runs again after a failure
(Structured Streaming re-runs the last uncommitted batch id) reads the same
earlier versions and overwrites its own, so every message counts exactly
once however often a batch is retried, and a restart from the checkpoint
resumes where the last committed batch stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hosiery.operators.latest import latest_by_key
from hosiery.sinks.tables import VersionedTable

APPLIED = "applied_offsets"
STRETCH = 100_000


class BatchState:
    """The versioned tables of one job below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def previous(self, name: str, batch_id: int) -> DataFrame | None:
        return self.table(name).read(before=batch_id)

    def latest(self, name: str) -> DataFrame | None:
        return self.table(name).read()

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        self.table(name).write(df, batch_id)


def new_messages(batch: DataFrame, state: BatchState, batch_id: int, once: bool = True) -> DataFrame:
    """The batch's messages not applied before, and records them: each ``once``, or with
    their copies, for jobs that drop copies from narrower rows than whole messages.

    Landed files may arrive out of offset order, so what was applied is kept as
    ranges of offsets: one per topic partition once all its files are there.
    """
    fresh = batch.dropDuplicates(["topic", "partition", "offset"]) if once else batch
    applied = state.previous(APPLIED, batch_id)
    if applied is not None:
        spans = applied.withColumnsRenamed({"topic": "_topic", "partition": "_partition"})
        fresh = fresh.join(spans, (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
                           & F.col("offset").between(F.col("first"), F.col("last")), "left_anti")
    own = fresh.select("topic", "partition", F.col("offset").alias("first"), F.col("offset").alias("last"))
    # First within stretches of offsets, so no task sorts a whole partition.
    own = _joined_ranges(own.withColumn("_stretch", F.floor(F.col("first") / STRETCH)), ["topic", "partition", "_stretch"])
    state.write(APPLIED, _joined_ranges(own if applied is None else own.unionByName(applied), ["topic", "partition"]), batch_id)
    return fresh


def _joined_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Ranges that touch or overlap become one."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = ranges.withColumn("_opens", F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int"))
    return (opened.withColumn("_range", F.sum("_opens").over(order)).groupBy(*keys, "_range")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")).select("topic", "partition", "first", "last"))


def add_totals(previous: DataFrame | None, delta: DataFrame, keys: list[str],
               sums: list[str]) -> DataFrame:
    """Adds a batch's per-key sums to the running totals."""
    if previous is None:
        return delta
    both = previous.select(*keys, *sums).unionByName(delta.select(*keys, *sums))
    return both.groupBy(*keys).agg(*[F.sum(s).alias(s) for s in sums])


def keep_latest(previous: DataFrame | None, updates: DataFrame, keys: list[str],
                order: list[str]) -> DataFrame:
    """Per key the row with the largest order among stored and new rows."""
    both = updates if previous is None else previous.unionByName(updates.select(*previous.columns))
    return latest_by_key(both, keys, order).select(*both.columns)
