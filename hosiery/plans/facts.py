"""The sales fact table: stored sales as they looked when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hosiery.operators.history import with_version_in_force
from hosiery.operators.latest import latest_by_key
from hosiery.plans import inputs
from hosiery.plans.socks import sock_price_history
from hosiery.plans.suppliers import supplier_name_history
from hosiery.session import fresh_run_dir
from hosiery.sources import sales

ORDER = ["ts", "partition", "offset"]
FACTS = ["sale_id", "sold_at", "customer_name", "sock_id", "type", "supplier_id", "supplier_name", "table_price", "quantity",
         "revenue", "expense", "profit"]


def stored_sale_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sale id, from the message that the sale table keeps. Landed copies of a
    message fall together with it, so they need no removal of their own."""
    facts = sales.sale_facts(inputs.sale_messages(spark, data_dir), dedupe=False)
    return latest_by_key(facts, ["sale_id"], ORDER, ["ts", "customer_name", "sock_id", "type", "supplier_id", "quantity", "revenue", "expense", "profit"])


def sale_facts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each stored sale with its measures, and the sock's stored price and the supplier's name in
    force when it was sold, so that later changes leave old sales as they are. A sale whose sock or
    supplier had no version then stays, with nulls. Written to ``output``."""
    path = output or fresh_run_dir(spark, "sale_facts")
    stored = stored_sale_facts(spark, data_dir).withColumnRenamed("ts", "sold_at")
    priced = with_version_in_force(stored, "sock_id", "sold_at", sock_price_history(spark, data_dir), ["price"])
    named = with_version_in_force(priced, "supplier_id", "sold_at", supplier_name_history(spark, data_dir), ["name"])
    named.withColumnsRenamed({"price": "table_price", "name": "supplier_name"}).select(FACTS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
