"""Supplier reports: the supplier table from its change stream, the supplier
list, name histories, and profit by supplier.

Sales name their supplier through the embedded sock snapshot
(``sock.supplier_id``), so supplier totals need no join with the sock table;
names come from the supplier change stream and are attached after
aggregation, when there is one row per supplier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hosiery.functions import json_types as J
from hosiery.operators.history import version_history
from hosiery.operators.joins import interval_join
from hosiery.operators.ranking import top_one
from hosiery.operators.scan import running_aggregate
from hosiery.operators.strings import ordered_join
from hosiery.plans import inputs
from hosiery.sources import changes

ORDER = ["ts", "partition", "offset"]
JOIN_SECONDS = 30


def supplier_after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplier change message with a non-null after-image, unwrapped."""
    return changes.after_images(inputs.supplier_events(spark, data_dir), changes.SUPPLIER_FIELDS)


def load_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplier table after applying every change event: upserts by id,
    and deletes remove the row."""
    return changes.current_rows(inputs.supplier_events(spark, data_dir), changes.SUPPLIER_FIELDS)


def supplier_names(events: DataFrame) -> DataFrame:
    """(supplier_id, name) of each supplier's latest after-image; a later
    delete keeps the last known name."""
    return (changes.latest_images(events, ["name"])
            .select(F.col("id").alias("supplier_id"), "name"))


def current_supplier_list(events: DataFrame) -> DataFrame:
    """Current suppliers' names joined with ', ' in order of each supplier's
    first message; null names left out; one row, none when empty."""
    current = changes.current_rows(events, ["name"])
    first = (J.keep(events, ~F.col("is_tombstone") & F.col("id").isNotNull())
             .groupBy("id").agg(F.min(F.struct(*ORDER)).alias("_first")))
    listed = current.join(first, "id").select(
        "name", F.col("_first.ts").alias("first_ts"),
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"))
    return ordered_join(listed, "name", ["first_ts", "first_partition", "first_offset"],
                        output="suppliers")


def list_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_supplier_list(inputs.supplier_events(spark, data_dir))


def supplier_list_from_summary(summary: DataFrame) -> DataFrame:
    """The supplier list from a supplier summary (see
    ``changes.summarize_suppliers``), as a continuous job keeps it."""
    listed = summary.where(F.col("last.has_after") & F.col("last.name").isNotNull()).select(
        F.col("last.name").alias("name"), F.col("first.ts").alias("first_ts"),
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"))
    return ordered_join(listed, "name", ["first_ts", "first_partition", "first_offset"],
                        output="suppliers")


def names_from_summary(summary: DataFrame) -> DataFrame:
    """(supplier_id, name) of each supplier's latest after-image."""
    return summary.where(F.col("image").isNotNull()).select(
        F.col("id").alias("supplier_id"), F.col("image.name").alias("name"))


def supplier_list_as_coded(events: DataFrame) -> DataFrame:
    """Every after-image name in arrival order, renames and re-sent events
    included, joined with ', '."""
    images = J.keep(events, F.col("has_after")).select(*ORDER, "name")
    return ordered_join(images, "name", ORDER, output="suppliers")


def list_suppliers_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return supplier_list_as_coded(inputs.supplier_events(spark, data_dir))


def supplier_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplier's name versions with the span each was in force; a
    delete ends the version it finds."""
    events = inputs.supplier_events(spark, data_dir)
    live = J.keep(events, ~F.col("is_tombstone") & F.col("id").isNotNull())
    images = live.where("has_after").select("id", "offset", "ts", "name")
    deletes = live.where(~F.col("has_after")).select("id", "offset", "ts")
    hist = version_history(images, deletes, "id", "offset", "ts", ["name"])
    return hist.select(F.col("id").alias("supplier_id"), "version", "name",
                       "valid_from", "valid_to")


# ---------------------------------------------------------------- profit

def supplier_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("supplier_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("expense").alias("expense"),
        F.sum("profit").alias("profit"))


def supplier_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, expense and profit per supplier with its current name."""
    totals = supplier_totals(inputs.sale_facts(spark, data_dir))
    names = supplier_names(inputs.supplier_events(spark, data_dir))
    return totals.join(names, "supplier_id", "left").select(
        "supplier_id", "name", "revenue", "expense", "profit")


def top_supplier(facts: DataFrame, events: DataFrame) -> DataFrame:
    """The supplier with the largest total profit (ties to the smallest id),
    its last known name (null when unknown) and that profit."""
    best = top_one(supplier_totals(facts), "profit", "supplier_id")
    return best.join(supplier_names(events), "supplier_id", "left").select(
        "supplier_id", "name", "profit")


def top_profit_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_supplier(inputs.sale_facts(spark, data_dir), inputs.supplier_events(spark, data_dir))


def sale_change_pairs(facts: DataFrame, events: DataFrame, seconds: int = JOIN_SECONDS) -> DataFrame:
    """Sales paired with change events of their supplier (non-null
    after-image) at most ``seconds`` apart either way, bounds included."""
    sales = facts.select(
        F.col("partition").alias("sale_partition"), F.col("offset").alias("sale_offset"),
        "supplier_id", F.col("ts").alias("sale_ts"))
    images = J.keep(events, F.col("has_after")).select(
        F.col("partition").alias("change_partition"), F.col("offset").alias("change_offset"),
        F.col("id").alias("change_supplier_id"), "name", F.col("ts").alias("change_ts"))
    pairs = interval_join(sales, images, "supplier_id", "sale_ts", "change_ts", seconds,
                          right_key="change_supplier_id")
    return pairs.select("sale_partition", "sale_offset", "change_partition", "change_offset",
                        "supplier_id", "name", "sale_ts", "change_ts")


def supplier_sale_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_change_pairs(inputs.sale_facts(spark, data_dir),
                             inputs.supplier_events(spark, data_dir))


def top_supplier_as_coded(facts: DataFrame, events: DataFrame) -> DataFrame:
    """The live job's answer: among sale/change pairs within 30 seconds, the
    pair with the latest sale, then the latest change message; the change's
    name with that sale's running supplier profit."""
    pairs = sale_change_pairs(facts, events)
    pick = F.max_by(
        F.struct("supplier_id", "name", "sale_ts", "sale_partition", "sale_offset"),
        F.struct("sale_ts", "sale_partition", "sale_offset",
                 "change_ts", "change_partition", "change_offset"))
    best = pairs.agg(pick.alias("b"), F.count(F.lit(1)).alias("_n")).where("_n > 0").select(
        F.col("b.supplier_id").alias("supplier_id"), F.col("b.name").alias("name"),
        F.struct(F.col("b.sale_ts").alias("ts"), F.col("b.sale_partition").alias("partition"),
                 F.col("b.sale_offset").alias("offset")).alias("cutoff")).checkpoint()
    # One row: the running profit is a filtered sum over that supplier's sales.
    upto = (facts.select("supplier_id", "profit", F.struct(*ORDER).alias("_order"))
            .join(F.broadcast(best), "supplier_id")
            .where(F.col("_order") <= F.col("cutoff"))
            .groupBy("supplier_id").agg(F.sum("profit").alias("profit")))
    return best.join(upto, "supplier_id").select("name", "profit")


def top_profit_supplier_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    # The narrow sale columns are written once and read by both passes.
    facts = inputs.sale_facts(spark, data_dir).select(
        "partition", "offset", "ts", "supplier_id", "profit").checkpoint()
    return top_supplier_as_coded(facts, inputs.supplier_events(spark, data_dir))


def running_supplier_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with its supplier's profit so far in (timestamp, partition,
    offset) order: the update stream the top-supplier answer consumes."""
    f = inputs.sale_facts(spark, data_dir).select("partition", "offset", "ts", "supplier_id",
                                                   "profit")
    run = running_aggregate(f, "supplier_id", ORDER, {"running_profit": "profit"})
    return run.select("partition", "offset", "supplier_id", "running_profit")
