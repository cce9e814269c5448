"""Topic readers.

A topic's messages carry ``topic, partition, offset, timestamp, key, value``.
They come either from a live broker (Spark's Kafka source) or from a landed
table of the same columns written by an at-least-once landing job, where one
message may appear twice. ``(topic, partition, offset)`` names a message; the
readers here give every message once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hosiery.schemas import MESSAGE_SCHEMA

MESSAGE_ID = ["topic", "partition", "offset"]
ORDER = ["timestamp", "partition", "offset"]


def read_landed(spark: SparkSession, path: str, min_splits: int | None = None) -> DataFrame:
    """Batch read of a landed topic table (Parquet) with the fixed message schema.

    A table landed as a few large row groups scans in few tasks, while parsing
    message text is the costly step of every job. For such a table, ``min_splits``
    spreads the rows over that many tasks, hashed on the message id so that the
    later removal of landed copies needs no shuffle of its own.
    """
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return df.repartition(min_splits, *MESSAGE_ID) if min_splits else df


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: str,
               starting_offsets: str = "earliest", stream: bool = True,
               options: dict[str, str] | None = None) -> DataFrame:
    """Messages from a broker, shaped like a landed table.

    Needs the Spark Kafka connector on the classpath. ``topics`` is a
    comma-separated subscription list. Each start replays from
    ``starting_offsets`` unless a checkpoint holds saved progress.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))


def read_landed_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed topic folder (or a single Parquet file).

    New files that appear in the folder are picked up in later micro-batches.
    """
    clean = path.rstrip("/")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if clean.endswith(".parquet") and "/" in clean:
        # A file, not a folder: stream it through a glob rooted at its folder.
        folder = clean.rsplit("/", 1)[0]
        return reader.option("basePath", folder).parquet(clean + "*")
    return reader.parquet(clean)
