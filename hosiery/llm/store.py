"""Tables that a job writes on its way, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hosiery.session import fresh_run_dir, table_path


def saved(frame: DataFrame) -> DataFrame:
    """Write ``frame`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: what follows survives a lost executor without computing
    ``frame`` again, and several consumers share one computation.
    """
    path = fresh_run_dir(frame.sparkSession, "llm")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
