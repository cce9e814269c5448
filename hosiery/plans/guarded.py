"""A load of the shop's tables that goes ahead only if the messages are sound enough."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hosiery.plans import ingest, inputs
from hosiery.session import fresh_run_dir
from hosiery.sinks.tables import VersionedTable
from hosiery.sources import changes, orders, sales
from hosiery.sources.topics import MESSAGE_ID

COUNTS_SCHEMA = "topic string, messages long, malformed long, share double, within_limit boolean, loaded boolean"


def counted(rows: DataFrame, malformed: Column, topics: tuple[str, ...]) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """Store ``rows`` and count each topic's messages and malformed ones while they are written.

    Returns the stored rows and the two counts per topic. A topic without messages has none."""
    seen, path = Observation(), fresh_run_dir(rows.sparkSession, "guarded_load")
    of_topic = [F.col("topic") == topic for topic in topics]
    bad = F.coalesce(malformed, F.lit(True))
    rows.observe(seen, *[F.count_if(t).alias(f"messages_{i}") for i, t in enumerate(of_topic)],
                 *[F.count_if(t & bad).alias(f"malformed_{i}") for i, t in enumerate(of_topic)]).write.parquet(path)
    found = seen.get
    return (rows.sparkSession.read.schema(rows.schema).parquet(path),
            {t: (found[f"messages_{i}"], found[f"malformed_{i}"]) for i, t in enumerate(topics) if found[f"messages_{i}"]})


def guarded_load(spark: SparkSession, data_dir: str, root: str, limit: float) -> DataFrame:
    """Write the tables ``sale``, ``sock``, ``purchase`` and ``supplier`` below ``root`` from all
    landed messages if no topic has a larger share of malformed ones than ``limit``; else leave all
    four as they are.

    Messages are read and parsed once: the counts come with the pass that stores the parsed
    rows, and the tables are built from those. Returns one row per topic with its counts and
    whether the tables were written."""
    sale_rows, counts = counted(
        sales.classify_sale_messages(inputs.sale_messages(spark, data_dir)).drop("value").dropDuplicates(MESSAGE_ID),
        F.col("reason").isNotNull(), (ingest.SALE_TOPIC,))
    order_rows, more = counted(
        inputs.order_payloads(spark, data_dir), ~orders.is_row(), (orders.SOCK_TOPIC, orders.PURCHASE_TOPIC))
    counts |= more
    supplier_rows, more = counted(
        inputs.supplier_messages(spark, data_dir).dropDuplicates(MESSAGE_ID),
        F.col("value").isNotNull() & ~ingest.is_readable(F.col("value")), (changes.SUPPLIER_TOPIC,))
    counts |= more
    within = {topic: malformed / messages <= limit for topic, (messages, malformed) in counts.items()}
    loaded = all(within.values())
    if loaded:
        tables = {
            "sale": ingest.latest_sales(sale_rows),
            "sock": orders.sock_rows(order_rows),
            "purchase": orders.purchase_rows(order_rows),
            "supplier": changes.current_rows(changes.supplier_events(supplier_rows, dedupe=False), changes.SUPPLIER_FIELDS),
        }
        for name, rows in tables.items():
            table = VersionedTable(spark, f"{root}/{name}")
            table.write(rows, table.next_version())
    return spark.createDataFrame(
        [(topic, messages, malformed, malformed / messages, within[topic], loaded)
         for topic, (messages, malformed) in counts.items()], COUNTS_SCHEMA)


def guarded_shop_load(spark: SparkSession, data_dir: str, limit: float = 0.01, output: str | None = None) -> DataFrame:
    """``guarded_load`` into ``output``, by default a new folder below the checkpoint root."""
    return guarded_load(spark, data_dir, output or fresh_run_dir(spark, "guarded_shop"), limit)
