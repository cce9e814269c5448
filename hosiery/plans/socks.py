"""Sock reports from the sock change stream: the sock table, price histories,
and checks of sales against the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hosiery.functions import json_types as J
from hosiery.operators.history import version_history, with_version_in_force
from hosiery.operators.latest import latest_by_key
from hosiery.operators.scan import running_aggregate
from hosiery.plans import inputs
from hosiery.sources import changes

ORDER = ["ts", "partition", "offset"]


def sock_after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sock change message with a non-null after-image, as the customer
    side reads the sock table."""
    return changes.after_images(inputs.sock_events(spark, data_dir), changes.SOCK_FIELDS)


def list_socks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sock table as the change stream leaves it; deleted socks absent."""
    return changes.current_rows(inputs.sock_events(spark, data_dir), changes.SOCK_FIELDS)


def sock_versions(events: DataFrame) -> DataFrame:
    """Each sock's stored versions (price, type, supplier) with their spans."""
    live = J.keep(events, ~F.col("is_tombstone") & F.col("id").isNotNull())
    images = live.where("has_after").select("id", "offset", "ts", *changes.SOCK_FIELDS)
    deletes = live.where(~F.col("has_after")).select("id", "offset", "ts")
    return version_history(images, deletes, "id", "offset", "ts", changes.SOCK_FIELDS).withColumnRenamed("id", "sock_id")


def price_history(events: DataFrame) -> DataFrame:
    return sock_versions(events).select("sock_id", "version", "price", "type", "valid_from", "valid_to")


def sock_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_history(inputs.sock_events(spark, data_dir))


def snapshot_price_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose embedded sock price differs from the table's price in
    force at the sale's time, or whose sock had no version in force."""
    facts = inputs.sale_facts(spark, data_dir).select(
        "partition", "offset", "ts", "sock_id", F.col("unit_cost").alias("sale_price"))
    versions = price_history(inputs.sock_events(spark, data_dir)).select(
        "sock_id", "version", F.col("price").alias("table_price"), F.lit(True).alias("known"), "valid_from", "valid_to")
    matched = with_version_in_force(facts, "sock_id", "ts", versions, ["table_price", "known"])
    differs = F.col("known").isNull() | (F.col("table_price").isNotNull() & (F.col("table_price") != F.col("sale_price")))
    return matched.where(differs).select("partition", "offset", "sock_id", "sale_price", "table_price")


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose sock is not in the sock table or whose supplier is not a
    current supplier. The lookups run on the distinct (sock, supplier) pairs
    of the sales, so a hot sock is looked up once; only orphan pairs are
    joined back to the sales."""
    # The narrow sale columns are written once: the lookups and the join back
    # both read them, and parsing the message text is the costly part.
    facts = inputs.sale_facts(spark, data_dir).select(
        "partition", "offset", "sale_id", "sock_id", "supplier_id").checkpoint()
    socks = changes.current_rows(inputs.sock_events(spark, data_dir), []).select(
        F.col("id").alias("sock_id"), F.lit(True).alias("_sock_known"))
    suppliers = changes.current_rows(inputs.supplier_events(spark, data_dir), []).select(
        F.col("id").alias("supplier_id"), F.lit(True).alias("_supplier_known"))
    pairs = facts.select("sock_id", "supplier_id").distinct()
    flagged = (pairs.join(socks, "sock_id", "left").join(suppliers, "supplier_id", "left")
               .select("sock_id", "supplier_id",
                       F.when(F.col("_sock_known").isNull() & F.col("_supplier_known").isNull(),
                              F.lit("both"))
                       .when(F.col("_sock_known").isNull(), F.lit("sock"))
                       .when(F.col("_supplier_known").isNull(), F.lit("supplier"))
                       .alias("missing"))
               .where(F.col("missing").isNotNull()))
    return facts.join(flagged, ["sock_id", "supplier_id"]).select(
        "partition", "offset", "sale_id", "sock_id", "supplier_id", "missing")


def table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier and sock rows that existed when change capture began (op r)."""
    def snap(events, table, fields):
        rows = J.keep(events, (F.col("op") == "r") & F.col("has_after"))
        last = latest_by_key(rows, ["id"], ["offset", "partition"], fields)
        return last.select(F.lit(table).alias("source_table"), "id", *fields)
    sup = snap(inputs.supplier_events(spark, data_dir), "supplier", changes.SUPPLIER_FIELDS)
    sock = snap(inputs.sock_events(spark, data_dir), "sock", changes.SOCK_FIELDS)
    return sup.unionByName(sock, allowMissingColumns=True).select(
        "source_table", "id", "name", "price", "type", "supplier_id")


def running_sock_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with its sock's revenue, expense and profit so far in
    (timestamp, partition, offset) order: the update stream of the per-sock
    totals."""
    f = inputs.sale_facts(spark, data_dir).select(
        "partition", "offset", "ts", "sock_id", "revenue", "expense", "profit")
    run = running_aggregate(f, "sock_id", ORDER, {
        "running_revenue": "revenue", "running_expense": "expense", "running_profit": "profit"})
    return run.select("partition", "offset", "sock_id", "running_revenue", "running_expense",
                      "running_profit")


def supplier_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier how many of its socks' stored prices changed, how often and by
    how much. A change counts for the supplier of the new version; versions without
    a price are passed over."""
    before = F.last("price", ignorenulls=True).over(
        Window.partitionBy("sock_id").orderBy("version").rowsBetween(Window.unboundedPreceding, -1))
    change = sock_versions(inputs.sock_events(spark, data_dir)).select("supplier_id", "sock_id", (F.col("price") - before).alias("change"))
    change = change.withColumn("change", F.when(F.col("change") != 0, F.col("change")))
    socks = change.where("supplier_id is not null").groupBy("supplier_id", "sock_id").agg(
        F.count("change").alias("changes"), F.sum("change").alias("sum"), F.max("change").alias("most"), F.min("change").alias("least"))
    return socks.groupBy("supplier_id").agg(
        F.count("*").alias("socks"), F.sum("changes").alias("changes"), F.count_if(F.col("changes") > 0).alias("socks_changed"),
        F.try_divide(F.sum("sum"), F.sum("changes")).alias("mean_change"),
        F.max(F.when(F.col("most") > 0, F.col("most"))).alias("largest_rise"),
        F.min(F.when(F.col("least") < 0, F.col("least"))).alias("largest_cut"))
