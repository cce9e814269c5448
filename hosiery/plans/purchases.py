"""Purchasing reports: the sock and purchase tables from the purchasing
app's messages, purchase costs, average spend and stock on hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hosiery.operators.latest import latest_by_key
from hosiery.operators.scan import running_aggregate
from hosiery.plans import inputs
from hosiery.sources import orders


def ingest_order_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages unwrapped to the fields their schemas declare."""
    return orders.declared_payloads(inputs.order_payloads(spark, data_dir)).select(
        "topic", "partition", "offset", "ts", "schema_name", "id", "price", "type",
        "supplier_id", "sock_id", "quantity")


def load_socks(spark: SparkSession, data_dir: str, payloads: DataFrame | None = None) -> DataFrame:
    """The sock table: latest version per sock, price stored whole. Callers that
    have the folder's order messages parsed already pass them as ``payloads``."""
    return orders.sock_rows(inputs.order_payloads(spark, data_dir) if payloads is None else payloads)


def load_purchases(spark: SparkSession, data_dir: str, payloads: DataFrame | None = None) -> DataFrame:
    """The purchase table: latest payload per purchase id. ``payloads`` as in ``load_socks``."""
    return orders.purchase_rows(inputs.order_payloads(spark, data_dir) if payloads is None else payloads)


def costs(payloads: DataFrame) -> DataFrame:
    """Each purchase of a known sock with its type, stored price and cost
    (price x quantity, a null quantity read as 0; null when price is null)."""
    return costs_of(orders.purchase_rows(payloads), orders.sock_rows(payloads))


def costs_of(purchases: DataFrame, sock_table: DataFrame) -> DataFrame:
    """Purchase costs from the purchase and sock tables."""
    socks = sock_table.select(F.col("id").alias("sock_id"), "type", "price", "supplier_id")
    quantity = F.coalesce(F.col("quantity"), F.lit(0).cast("bigint"))
    return purchases.join(socks, "sock_id").select(
        F.col("id").alias("purchase_id"), "sock_id", "type", "price",
        quantity.alias("quantity"), (F.col("price") * quantity).alias("cost"), "supplier_id")


def purchase_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs(inputs.order_payloads(spark, data_dir)).drop("supplier_id")


def avg_spend_by_type(cost_rows: DataFrame) -> DataFrame:
    priced = cost_rows.where(F.col("price").isNotNull())
    return priced.groupBy("type").agg(F.avg("cost").alias("avg_spend"))


def avg_purchase_spend_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of stored price x quantity over purchases of priced socks, by type."""
    return avg_spend_by_type(costs(inputs.order_payloads(spark, data_dir)))


def avg_spend(cost_rows: DataFrame) -> DataFrame:
    priced = cost_rows.where(F.col("price").isNotNull())
    return (priced.agg(F.avg("cost").alias("avg_spend"), F.count(F.lit(1)).alias("_n"))
            .where("_n > 0").drop("_n"))


def avg_purchase_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same average over all socks; no row without priced purchases."""
    return avg_spend(costs(inputs.order_payloads(spark, data_dir)))


def purchase_spend_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier: what the shop paid for its socks next to the cost of
    its socks sold. Both sides are aggregated before the outer join."""
    bought = (costs(inputs.order_payloads(spark, data_dir))
              .groupBy("supplier_id").agg(F.sum("cost").cast("double").alias("purchased")))
    sold = (inputs.sale_facts(spark, data_dir)
            .groupBy("supplier_id").agg(F.sum("expense").alias("sold_cost")))
    return bought.join(sold, "supplier_id", "full").select(
        "supplier_id", F.coalesce("purchased", F.lit(0.0)).alias("purchased"),
        F.coalesce("sold_cost", F.lit(0.0)).alias("sold_cost"))


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs bought minus pairs sold per sock id; sales counted once per
    sale id (the latest message), as the stored sale table holds them."""
    bought = (load_purchases(spark, data_dir).groupBy("sock_id")
              .agg(F.sum(F.coalesce("quantity", F.lit(0).cast("bigint"))).alias("bought")))
    sales = latest_by_key(inputs.sale_facts(spark, data_dir), ["sale_id"],
                          ["ts", "partition", "offset"], ["sock_id", "quantity"])
    sold = sales.groupBy("sock_id").agg(F.sum("quantity").alias("sold"))
    both = bought.join(sold, "sock_id", "full")
    b = F.coalesce("bought", F.lit(0).cast("bigint"))
    s = F.coalesce("sold", F.lit(0).cast("bigint"))
    return both.select("sock_id", b.alias("bought"), s.alias("sold"), (b - s).alias("on_hand"))


def stock_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each sock had first sold more pairs than were bought, its lowest balance and the last one.
    What is stamped at the same time counts together, and a null quantity counts as 0."""
    buys = latest_by_key(orders.purchase_payloads(inputs.order_payloads(spark, data_dir)), ["id"], orders.ORDER, ["sock_id", "quantity", "ts"])
    sales = latest_by_key(inputs.sale_facts(spark, data_dir), ["sale_id"], ["ts", "partition", "offset"], ["sock_id", "quantity", "ts"])
    moves = buys.select("sock_id", "ts", "quantity").unionByName(sales.select("sock_id", "ts", (-F.col("quantity")).alias("quantity")))
    changes = moves.groupBy("sock_id", "ts").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("change"))
    balances = running_aggregate(changes, "sock_id", ["ts"], {"balance": "change"})
    return balances.groupBy("sock_id").agg(F.min(F.when(F.col("balance") < 0, F.col("ts"))).alias("first_short_at"),
                                           F.min("balance").alias("lowest"), F.max_by("balance", "ts").alias("on_hand"))


def sell_through_by_sock(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of what the shop bought of each sock it has sold: pairs
    bought (purchase table, a null quantity as 0), pairs sold (sale table,
    one row per sale id), sell_through = sold / bought (null when nothing was
    bought), the time of the first purchase and of the last sale. Slow movers
    have a low sell-through long after their first purchase."""
    buys = latest_by_key(orders.purchase_payloads(inputs.order_payloads(spark, data_dir)),
                         ["id"], orders.ORDER, ["sock_id", "quantity", "ts"])
    bought = buys.groupBy("sock_id").agg(
        F.sum(F.coalesce("quantity", F.lit(0).cast("bigint"))).alias("bought"),
        F.min("ts").alias("first_purchase_ts"))
    sales = latest_by_key(inputs.sale_facts(spark, data_dir), ["sale_id"],
                          ["ts", "partition", "offset"], ["sock_id", "quantity", "ts"])
    sold = sales.groupBy("sock_id").agg(F.sum("quantity").alias("sold"),
                                        F.max("ts").alias("last_sale_ts"))
    both = bought.join(sold, "sock_id", "full")
    b = F.coalesce("bought", F.lit(0).cast("bigint"))
    s = F.coalesce("sold", F.lit(0).cast("bigint"))
    return both.select("sock_id", b.alias("bought"), s.alias("sold"),
                       F.when(b > 0, s / b).alias("sell_through"),
                       "first_purchase_ts", "last_sale_ts")
