"""The shop's supplier, sock and purchase tables as stored tables: merging new
messages into them, and publishing their rows for other systems.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hosiery.plans import inputs
from hosiery.plans.ingest import persist_sales
from hosiery.plans.purchases import load_purchases, load_socks
from hosiery.plans.socks import list_socks
from hosiery.schemas import SOCK_TYPES
from hosiery.session import fresh_run_dir
from hosiery.sinks.messages import as_messages, schema_tagged, write_topic_folder
from hosiery.sources import changes, orders
from hosiery.streaming.state import BatchState, keep_latest

# What the schemas of shop messages say about fields besides their type.
_UUID = {"name": "io.debezium.data.Uuid", "version": 1}
FIELD_MEANINGS = {"id": _UUID, "sock_id": _UUID, "supplier_id": _UUID,
                  "type": {"name": "io.debezium.data.Enum", "version": 1, "parameters": {"allowed": ",".join(SOCK_TYPES)}}}


def merge_suppliers(state: BatchState, messages: DataFrame, version: int) -> DataFrame:
    """Fold supplier change events into version ``version`` of the table
    ``supplier`` and return the stored summary it follows from. Only a delete event
    removes a supplier, and no event undoes one with a larger offset."""
    summary = changes.summarize_suppliers(changes.supplier_events(messages, dedupe=False))
    previous = state.previous("supplier_summary", version)
    if previous is not None:
        summary = changes.summarize_suppliers(previous.unionByName(summary))
    state.write("supplier_summary", summary, version)
    stored = state.table("supplier_summary").read(version)
    state.write("supplier", changes.current_from_summary(stored), version)
    return stored


def merge_orders(state: BatchState, messages: DataFrame, version: int) -> None:
    """Fold the purchasing app's messages into version ``version`` of the tables
    ``sock`` and ``purchase``: per id the payload last in (timestamp, partition,
    offset) stays, whichever batch brought it. Malformed messages are left out. Each
    table parses the messages of its own topic only."""
    def payloads(topic: str) -> DataFrame:
        return orders.order_payloads(messages.where(F.col("topic") == topic), dedupe=False)
    socks = keep_latest(state.previous("sock_latest", version), orders.sock_payloads(payloads(orders.SOCK_TOPIC)), ["id"], orders.ORDER)
    state.write("sock_latest", socks, version)
    buys = keep_latest(state.previous("purchase_latest", version), orders.purchase_payloads(payloads(orders.PURCHASE_TOPIC)), ["id"], orders.ORDER)
    state.write("purchase_latest", buys, version)
    state.write("sock", orders.conform_socks(state.table("sock_latest").read(version)), version)
    state.write("purchase", state.table("purchase_latest").read(version).select("id", "sock_id", "quantity"), version)


def upsert_shop_tables(spark: SparkSession, data_dir: str, output: str | None = None,
                       since: str = "2026-03-09T00:00:00Z") -> DataFrame:
    """Fill the three tables with the messages stamped before ``since``, then merge
    the later ones into them. Returns the rows of all three, told apart by
    ``table_name``. The tables are the same wherever ``since`` cuts."""
    state = BatchState(spark, output or fresh_run_dir(spark, "shop_tables"))
    later = F.col("timestamp") >= F.lit(since).cast("timestamp")
    for version, part in enumerate([~later, later]):
        merge_suppliers(state, inputs.supplier_messages(spark, data_dir).where(part), version)
        merge_orders(state, inputs.order_messages(spark, data_dir).where(part), version)
    tables = [state.latest(name).select(F.lit(name).alias("table_name"), "*") for name in ("supplier", "sock", "purchase")]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def publish_shop_tables(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Append one schema-tagged message per stored sale, sock and purchase to the
    topics ``sale``, ``sock`` and ``purchase`` (topic folders here), keyed by id, for
    table sinks that upsert them. Returns (topic, key, value). The order messages are
    parsed once for both of their tables."""
    root = output or fresh_run_dir(spark, "shop_messages")
    payloads = inputs.order_payloads(spark, data_dir).drop("schema_name", "pair_price").checkpoint()
    tables = {
        "sale": (persist_sales(spark, data_dir), ("id",)),
        "sock": (load_socks(spark, data_dir, payloads).withColumn("price", F.col("price").cast("double")), ("id", "supplier_id")),
        "purchase": (load_purchases(spark, data_dir, payloads), ("id", "sock_id")),
    }
    for topic, (rows, required) in tables.items():
        tagged = schema_tagged(rows, f"shopdb.public.{topic}.Value", key="id", required=required, meanings=FIELD_MEANINGS)
        write_topic_folder(as_messages(tagged, topic, key="key"), f"{root}/{topic}")
    return spark.read.schema("topic string, key string, value string").parquet(*[f"{root}/{topic}" for topic in tables])


def sock_differences(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """Socks (id, price, type, supplier_id) on which two tables disagree: ``not_stored`` where only
    ``sent`` has the id, ``not_sent`` where only ``stored`` has it, else ``differs``. Two nulls are equal."""
    fields = ["price", "type", "supplier_id"]
    sides = [rows.select(F.col("id").alias("sock_id"), F.struct(*fields).alias(side)) for rows, side in ((sent, "sent"), (stored, "stored"))]
    problem = (F.when(F.col("stored").isNull(), "not_stored").when(F.col("sent").isNull(), "not_sent")
               .when(~F.col("sent").eqNullSafe(F.col("stored")), "differs"))
    return sides[0].join(sides[1], "sock_id", "full").withColumn("problem", problem).where("problem is not null").select(
        "sock_id", "problem", *[F.col(side)[field].alias(f"{side}_{field}") for field in fields for side in ("sent", "stored")])


def reconcile_sock_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Socks that the purchasing app sent but the database lacks or holds differently, and
    socks it holds that were never sent."""
    return sock_differences(load_socks(spark, data_dir), list_socks(spark, data_dir))
