"""Stored hourly tables: summaries that answer any span of hours, and totals that are
refreshed only where new messages fall."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hosiery.operators.latest import latest_by_key
from hosiery.plans import inputs
from hosiery.plans.windows import HOUR, window_totals
from hosiery.session import fresh_run_dir
from hosiery.sinks.tables import read_existing
from hosiery.sources import sales
from hosiery.sources.topics import MESSAGE_ID

SKETCH_BITS = 12  # 4,096 registers: a standard error of about 1.6 %


def hour_of(ts: str) -> Column:
    """Whole hours since the Unix epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(HOUR * 1_000_000)).cast("long")


def _start(hour: Column) -> Column:
    return F.timestamp_seconds(hour * HOUR)


def write_customer_sketches(facts: DataFrame, path: str) -> None:
    """One row per hour with sales: ``hour`` and a mergeable sketch of its customers' names."""
    # Sketches skip empty texts, but an empty name is a name.
    name = F.concat(F.lit("="), F.col("customer_name"))
    facts.groupBy(hour_of("ts").alias("hour")).agg(F.hll_sketch_agg(name, SKETCH_BITS).alias("sketch")).write.parquet(path)


def customers_over(sketches: DataFrame, hours: int) -> DataFrame:
    """Different customers in the ``hours`` up to the end of each hour that has sales, from the sketches alone."""
    reached = sketches.select("sketch", F.explode(F.sequence("hour", F.col("hour") + (hours - 1))).alias("hour"))
    merged = reached.join(sketches.select("hour"), "hour", "left_semi").groupBy("hour").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))
    return merged.select(_start(F.col("hour") + (1 - hours)).alias("window_start"), _start(F.col("hour") + 1).alias("window_end"), "customers")


def active_customers(spark: SparkSession, data_dir: str, hours: int = 24, output: str | None = None) -> DataFrame:
    """How many different customers bought in the day up to each hour (or another span of ``hours``),
    within about 2 %. The hourly summaries are stored in ``output`` and answer other spans too."""
    path = output or fresh_run_dir(spark, "customer_sketches")
    write_customer_sketches(inputs.sale_facts(spark, data_dir), path)
    return customers_over(spark.read.parquet(path), hours)


def write_hours(messages: DataFrame, path: str) -> None:
    """Add the totals of all hours in ``messages`` to the stored ones, numbered above them. Nothing stored is
    changed or removed."""
    held = read_existing(messages.sparkSession, path, T.StructType().add("written", "long"))
    last = held.agg(F.max("written")).first()[0] if held is not None else None
    totals = window_totals(sales.sale_facts(messages), HOUR)
    totals.withColumn("written", F.lit((last or 0) + 1).cast("long")).write.mode("append").parquet(path)


def stored_hours(spark: SparkSession, path: str) -> DataFrame:
    """The totals of each hour as they were written last."""
    return latest_by_key(spark.read.parquet(path), ["window_start"], ["written"]).drop("written")


def refresh_hours(landed: DataFrame, batch: DataFrame, path: str) -> DataFrame:
    """Bring the stored hourly totals up to date with ``batch``, part of the ``landed`` messages.

    The hours that its sales fall in are computed anew from all landed messages, so
    a batch may be brought in again. Returns these hours."""
    touched = sales.sale_facts(batch).select(hour_of("ts").alias("hour")).distinct().checkpoint()
    first, last = touched.agg(F.min("hour"), F.max("hour")).first()
    if first is not None:
        near = landed.where(F.col("timestamp").between(_start(F.lit(first)), _start(F.lit(last + 1))))
        write_hours(near.withColumn("hour", hour_of("timestamp")).join(touched, "hour", "left_semi").drop("hour"), path)
    return touched


def refresh_hourly_totals(spark: SparkSession, data_dir: str, share: str = "0.1", output: str | None = None) -> DataFrame:
    """Hourly totals stored from the older messages, then refreshed with the last ``share`` of each
    partition's offsets. ``refreshed`` tells which hours that wrote again."""
    path = output or fresh_run_dir(spark, "hourly_totals")
    landed = inputs.sale_messages(spark, data_dir)
    ends = landed.groupBy(*MESSAGE_ID[:2]).agg((F.max("offset") + 1).alias("end"))
    split = landed.join(F.broadcast(ends), MESSAGE_ID[:2])  # one row per topic partition
    newer = F.col("offset") >= F.lit(1 - Decimal(share)) * F.col("end")
    write_hours(split.where(~newer).drop("end"), path)
    touched = refresh_hours(landed, split.where(newer).drop("end"), path)
    stored = stored_hours(spark, path).withColumn("hour", hour_of("window_start")).join(touched.withColumn("refreshed", F.lit(True)), "hour", "left")
    return stored.select("window_start", "window_end", "sales", "revenue", "expense", "profit", F.coalesce("refreshed", F.lit(False)).alias("refreshed"))
