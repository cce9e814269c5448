"""Versioned Parquet tables with keyed upserts.

Parquet has no upsert, and a job must never overwrite files it is reading.
A table here is a folder of immutable versions: each write produces
``v=<n>/`` next to the versions before it, then appends ``n`` to the table's
commit log (``_log/``, itself a small Parquet table). Readers take the
highest committed version. Writing version ``n`` again (a retried batch)
rewrites that version from the same inputs, so retries are idempotent.

A version holds the whole table, so writes cost O(table). That suits
dimensions and totals.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hosiery.operators.latest import latest_by_key

_LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType(), False)])


def read_existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # an unreadable table is not an empty one
        return None


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def _log(self) -> DataFrame | None:
        return read_existing(self.spark, f"{self.path}/_log", _LOG_SCHEMA)

    def latest_version(self, before: int | None = None) -> int | None:
        """Highest committed version (below ``before`` when given)."""
        log = self._log()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("version") < before)
        row = log.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def read(self, version: int | None = None, before: int | None = None) -> DataFrame | None:
        v = version if version is not None else self.latest_version(before)
        if v is None:
            return None
        return self.spark.read.parquet(self._version_path(v))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self._version_path(version))
        self.spark.createDataFrame([(version,)], _LOG_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{self.path}/_log")

    def next_version(self) -> int:
        v = self.latest_version()
        return 0 if v is None else v + 1


def merge_latest(existing: DataFrame | None, updates: DataFrame, keys: list[str],
                 order: list[str]) -> DataFrame:
    """Upsert by key where the row with the largest ``order`` wins, whether
    it is already stored or new. Order columns are stored with the rows so a
    late-arriving older message never replaces a newer one, and applying the
    same updates twice changes nothing. A delete is stored as a row with a
    delete flag (so an older update cannot bring the key back); readers drop
    flagged rows."""
    combined = updates if existing is None else existing.unionByName(updates)
    winners = latest_by_key(combined, keys, order)
    return winners.select(*combined.columns)
