"""Tables that streaming aggregates keep current.

Spark holds the aggregates in its own streaming state and hands over, with every
micro-batch, the rows that changed. These go to a plain Parquet folder ``batch=<id>``, so a
batch that runs again after a failure replaces its own rows and no others. The folders
together are the table's update stream; the last update of each key is the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hosiery.operators.latest import latest_by_key

BATCH = "batch"


def keep_updates(rows: DataFrame, root: str, table: str, trigger: dict | None = None,
                 prepare: Callable[[DataFrame], DataFrame] | None = None, parts: tuple[str, ...] = (),
                 then: Callable[[int], None] | None = None) -> StreamingQuery:
    """Starts a query that writes what each micro-batch of ``rows`` changes to ``table``
    below ``root``, after ``prepare`` where given, and in subfolders by the columns ``parts``.
    ``then`` is called with the number of each batch that is written.

    ``trigger`` defaults to processing all available input and stopping; pass
    ``{"processingTime": "30 seconds"}`` to run continuously."""
    def write(changed: DataFrame, batch_id: int) -> None:
        changed = prepare(changed) if prepare else changed
        changed.write.mode("overwrite").partitionBy(*parts).parquet(f"{root}/{table}/{BATCH}={batch_id}")
        if then:
            then(batch_id)
    return (rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def updates(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """All updates so far with their ``batch``, or None before the first micro-batch."""
    try:
        return spark.read.option("basePath", f"{root}/{table}").parquet(f"{root}/{table}/{BATCH}=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current(spark: SparkSession, root: str, table: str, keys: list[str]) -> DataFrame | None:
    """The table: per key the row that was updated last."""
    rows = updates(spark, root, table)
    return None if rows is None else latest_by_key(rows, keys, [BATCH]).drop(BATCH)
