"""What sold pairs cost when the shop bought them, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hosiery.operators.latest import latest_by_key
from hosiery.operators.scan import running_aggregate
from hosiery.plans import inputs
from hosiery.sources import orders

ORDER = ["ts", "partition", "offset"]


def _ranges(rows: DataFrame) -> DataFrame:
    """Adds the range of its sock's running count of pairs that each row covers: from ``start`` up to ``end``."""
    pairs = F.greatest(F.coalesce("pairs", F.lit(0)), F.lit(0)).cast("long")
    counted = running_aggregate(rows.withColumn("pairs", pairs), "sock_id", ORDER, {"end": "pairs"}, many_keys=True)
    return counted.withColumn("start", F.col("end") - F.col("pairs"))


def match_lots(sales: DataFrame, lots: DataFrame) -> DataFrame:
    """Give the n-th pair sold of each sock to the n-th pair bought.

    Both hold (id, sock_id, pairs, ts, partition, offset), ``lots`` also ``price``. Every sale and lot
    covers a range of its sock's running count of pairs. Laid in one order by where these ranges start,
    each row needs only the last lot and the last sale up to it. So there are no more
    matches than rows, and a hot sock's rows are spread over many tasks.

    Lots adjoin each other, so a sale that does not reach past the end of its lot is settled by its own
    row. Only sales that run on into later lots are put together from several rows, and there
    are no more of them than lots.

    Returns sale_id, sock_id, pairs, in_stock, bought_later, never_bought and cost per sale.
    """
    bought = _ranges(lots.drop("id")).where("pairs > 0").select(
        "sock_id", "start", "end", F.lit(False).alias("sold"), F.struct("ts", "price", "end").alias("new_lot"))
    sold = _ranges(sales).select("sock_id", "start", "end", F.lit(True).alias("sold"), F.struct("id", "ts", "end").alias("new_sale"))
    # By end too: a sale of no pairs must not hide the one that starts at the same pair.
    held = running_aggregate(bought.unionByName(sold, allowMissingColumns=True), "sock_id", ["start", "sold", "end"],
                             {"lot": "new_lot", "sale": "new_sale"}, how="last", many_keys=True)
    none = F.lit(0).cast("long")
    taken = F.greatest(F.least(F.coalesce("lot.end", none), F.coalesce("sale.end", none)) - F.col("start"), none)
    pieces = held.withColumn("taken", taken).select(
        F.col("sale.id").alias("sale_id"), "sock_id", "sold", "taken",
        F.when(F.col("sold"), F.col("end") - F.col("start")).otherwise(none).alias("pairs"),
        F.when(F.col("lot.ts") <= F.col("sale.ts"), F.col("taken")).otherwise(none).alias("in_stock"),
        F.when(F.col("taken") > 0, F.col("taken") * F.col("lot.price")).otherwise(0.0).alias("cost"))
    runs_on = (F.col("taken") > 0) & (~F.col("sold") | (F.col("taken") < F.col("pairs")))
    joined = pieces.where(runs_on).groupBy("sale_id", "sock_id").agg(
        *[F.sum(c).alias(c) for c in ("pairs", "in_stock", "taken")],
        F.when(F.count("cost") == F.count("*"), F.sum("cost")).alias("cost"))
    return pieces.where(F.col("sold") & ~runs_on).drop("sold").unionByName(joined).select(
        "sale_id", "sock_id", "pairs", "in_stock", (F.col("taken") - F.col("in_stock")).alias("bought_later"),
        (F.col("pairs") - F.col("taken")).alias("never_bought"), "cost")


def fifo_sale_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each stored sale's pairs cost when the shop bought them, first in, first out: how many were
    in stock when sold, bought only later, or never bought. Missing and negative quantities count as
    0; the cost is null where a pair's purchase states no price."""
    buys = latest_by_key(orders.purchase_payloads(inputs.order_payloads(spark, data_dir), "pair_price"), ["id"], ORDER,
                         ["sock_id", "quantity", "pair_price", *ORDER])
    sales = latest_by_key(inputs.sale_facts(spark, data_dir), ["sale_id"], ORDER, ["sock_id", "quantity", *ORDER])
    return match_lots(sales.withColumnsRenamed({"sale_id": "id", "quantity": "pairs"}),
                      buys.withColumnsRenamed({"pair_price": "price", "quantity": "pairs"}))
