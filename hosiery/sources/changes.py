"""Change events of the shop database (supplier and sock tables).

Each message is an envelope ``{"schema":…, "payload":{"before", "after",
"source", "op", "ts_ms"}}``. ``op`` is r (snapshot), c (create), u (update) or
d (delete, after-image null); a delete is followed by a tombstone whose value
is null. Change topics are keyed by id, so all messages of one id sit in one
partition and their offsets order them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hosiery.functions import json_types as J
from hosiery.operators.latest import latest_by_key
from hosiery.schemas import SOCK_ENVELOPE, SUPPLIER_ENVELOPE, SUPPLIER_IMAGE, SOCK_IMAGE

SUPPLIER_TOPIC = "shopdb.public.supplier"
SUPPLIER_FIELDS = [f.name for f in SUPPLIER_IMAGE.fields if f.name != "id"]
SOCK_FIELDS = [f.name for f in SOCK_IMAGE.fields if f.name != "id"]


def change_events(messages: DataFrame, envelope, fields: list[str], dedupe: bool = True) -> DataFrame:
    """Every change message once, tombstones included, as typed columns.

    Columns: partition, offset, ts, op, snapshot, id, has_after, is_tombstone,
    *fields (from the after-image). ``id`` comes from the after-image, else
    the before-image, else the message key. ``is_tombstone`` marks messages that
    say nothing about the row: an empty value, or one that is neither a readable
    after-image nor a delete.
    """
    distinct = messages.dropDuplicates(["topic", "partition", "offset"]) if dedupe else messages
    parsed = distinct.select(
        "partition", "offset", F.col("timestamp").alias("ts"), "key", "value",
        F.from_json("value", envelope).alias("_e"), F.spark_partition_id().alias(J.PIN))
    after = F.col("_e.payload.after")
    return parsed.select(
        "partition", "offset", "ts",
        F.col("_e.payload.op").alias("op"),
        F.col("_e.payload.source.snapshot").alias("snapshot"),
        F.coalesce(after["id"], F.col("_e.payload.before.id"),
                   F.get_json_object("key", "$.id")).alias("id"),
        after.isNotNull().alias("has_after"),
        (after.isNull() & ~F.col("_e.payload.op").eqNullSafe("d")).alias("is_tombstone"),
        *[after[f].alias(f) for f in fields],
        J.PIN)


def after_images(events: DataFrame, fields: list[str]) -> DataFrame:
    """Messages whose payload has a non-null after-image; deletes and
    tombstones give no row. Re-sent events give one row per message."""
    return J.keep(events, F.col("has_after")).select(
        "partition", "offset", "ts", "op", "id", *fields)


def row_events(events: DataFrame) -> DataFrame:
    """Events that write or delete a row."""
    return J.keep(events, ~F.col("is_tombstone") & F.col("id").isNotNull())


def current_rows(events: DataFrame, fields: list[str]) -> DataFrame:
    """The table as the change stream leaves it: per id the last message by
    offset among non-tombstones; ids whose last event is a delete are absent.
    Snapshot, create and update events are all writes."""
    last = latest_by_key(row_events(events), ["id"], ["offset", "partition"], ["has_after", *fields])
    return last.where(F.col("has_after")).select("id", *fields)


def latest_images(events: DataFrame, fields: list[str]) -> DataFrame:
    """Per id the after-image with the largest offset; a later delete does
    not remove it (the last known version of a row)."""
    images = J.keep(events, F.col("has_after"))
    return latest_by_key(images, ["id"], ["offset", "partition"], fields)


def supplier_events(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    return change_events(messages, SUPPLIER_ENVELOPE, SUPPLIER_FIELDS, dedupe)


def sock_events(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    return change_events(messages, SOCK_ENVELOPE, SOCK_FIELDS, dedupe)


def summarize_suppliers(events_or_summaries: DataFrame) -> DataFrame:
    """Per supplier id what the supplier reports need from its change stream:
    ``last`` (has_after, name of the last non-tombstone event by offset),
    ``first`` (its first message in (timestamp, partition, offset) order) and
    ``image`` (name of its latest after-image). Summaries merge with the same
    function, so a stream folds each batch into the stored summary."""
    df = events_or_summaries
    if "summary" not in df.columns:
        live = J.keep(df, ~F.col("is_tombstone") & F.col("id").isNotNull())
        df = live.select(
            "id",
            F.struct("offset", "partition").alias("last_pos"),
            F.struct("has_after", "name").alias("last"),
            F.struct("ts", "partition", "offset").alias("first"),
            F.when(F.col("has_after"), F.struct("offset", "partition")).alias("image_pos"),
            F.when(F.col("has_after"), F.struct("name")).alias("image"),
            F.lit(True).alias("summary"))
    merged = df.groupBy("id").agg(
        F.max_by("last", "last_pos").alias("last"), F.max("last_pos").alias("last_pos"),
        F.min("first").alias("first"),
        F.max_by("image", "image_pos").alias("image"), F.max("image_pos").alias("image_pos"))
    return merged.withColumn("summary", F.lit(True))


def current_from_summary(summary: DataFrame) -> DataFrame:
    """The supplier table (id, name) from a summary: deleted ids absent."""
    return summary.where(F.col("last.has_after")).select("id", F.col("last.name").alias("name"))
