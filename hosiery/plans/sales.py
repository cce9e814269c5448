"""Sales reports: per-sale measures, per-sock, per-type, per-customer and
overall revenue, expense and profit.

Every report counts each well-formed sale message once; a sale re-sent at a
new offset is a new message and counts again, as the live totals do. Sums
combine map-side before any shuffle, so a hot sock or customer costs one
partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hosiery.operators.ranking import top_k, top_one
from hosiery.operators.scan import Fold, fold_by_key
from hosiery.plans import inputs

ORDER = ["ts", "partition", "offset"]
_WHITE_SPACE = r"[\t-\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


def _money_sums(measures=("revenue", "expense", "profit")):
    return [F.sum(m).alias(m) for m in measures]


def _some(df: DataFrame) -> DataFrame:
    """Drops the single row a global aggregate returns for empty input."""
    return df.where(F.col("_n") > 0).drop("_n")


# ---------------------------------------------------------------- per sale

def sale_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sale revenue, expense, profit and the coded 'amount spent'."""
    f = inputs.sale_facts(spark, data_dir)
    return f.select("partition", "offset", "sale_id", "sock_id", "type", "supplier_id",
                    "customer_name", "ts", "quantity", "revenue", "expense", "profit",
                    "spend_as_coded")


def loss_making_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales sold below unit cost with a positive quantity, with the loss."""
    f = inputs.sale_facts(spark, data_dir)
    return (f.where((F.col("price_per_pair") < F.col("unit_cost")) & (F.col("quantity") > 0))
            .select("partition", "offset", "sale_id", "sock_id", "supplier_id", "quantity",
                    ((F.col("unit_cost") - F.col("price_per_pair")) * F.col("quantity"))
                    .alias("loss")))


# ---------------------------------------------------------------- per sock

def sock_totals(facts: DataFrame) -> DataFrame:
    """sock_id, sales, quantity, revenue, expense, profit per sock id."""
    return facts.groupBy("sock_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("quantity"), *_money_sums())


def revenue_per_sock(spark: SparkSession, data_dir: str) -> DataFrame:
    return sock_totals(inputs.sale_facts(spark, data_dir)).select("sock_id", "revenue")


def expenses_per_sock(spark: SparkSession, data_dir: str) -> DataFrame:
    return sock_totals(inputs.sale_facts(spark, data_dir)).select("sock_id", "expense")


def profit_per_sock(spark: SparkSession, data_dir: str) -> DataFrame:
    return sock_totals(inputs.sale_facts(spark, data_dir)).select("sock_id", "profit")


def top_socks_by_profit(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k socks with the highest total profit, ties by sock id."""
    totals = sock_totals(inputs.sale_facts(spark, data_dir))
    order = [F.col("profit").desc(), F.col("sock_id").asc()]
    best = top_k(totals, k, order, rank_column="rank")
    return best.select(F.col("rank").cast("int").alias("rank"), "sock_id", "profit")


# ---------------------------------------------------------------- totals

def overall_totals(facts: DataFrame) -> DataFrame:
    """One row of revenue, expense, profit; none without sales."""
    return _some(facts.agg(*_money_sums(), F.count(F.lit(1)).alias("_n")))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return overall_totals(inputs.sale_facts(spark, data_dir)).select("revenue")


def total_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return overall_totals(inputs.sale_facts(spark, data_dir)).select("expense")


def total_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return overall_totals(inputs.sale_facts(spark, data_dir)).select("profit")


# ---------------------------------------------------------------- per type

def type_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("type").agg(F.count(F.lit(1)).alias("sales"), *_money_sums())


def profit_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_totals(inputs.sale_facts(spark, data_dir))


def top_type(facts: DataFrame) -> DataFrame:
    """The type with the largest total profit; ties to the first type in
    code point order; losses count."""
    return top_one(type_totals(facts), "profit", "type").select("type", "profit")


def top_profit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_type(inputs.sale_facts(spark, data_dir))


def top_type_as_coded(facts: DataFrame) -> DataFrame:
    """The type of the last sale in (timestamp, partition, offset) order, with
    that type's total profit: what an always-replace top-1 fold reports.
    One pass: per type its total and its last sale, then the type whose last
    sale is latest."""
    per_type = facts.groupBy("type").agg(
        F.sum("profit").alias("profit"), F.max(F.struct(*[F.col(c) for c in ORDER])).alias("_last"))
    return per_type.orderBy(F.col("_last").desc()).limit(1).select("type", "profit")


def top_profit_type_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_type_as_coded(inputs.sale_facts(spark, data_dir))


def avg_spend_as_coded_by_type(facts: DataFrame) -> DataFrame:
    return facts.groupBy("type").agg(F.avg("spend_as_coded").alias("avg_spend"))


def avg_purchase_spend_by_type_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of unit cost plus quantity over sales per type (the live job's
    'average amount spent')."""
    return avg_spend_as_coded_by_type(inputs.sale_facts(spark, data_dir))


def avg_spend_as_coded(facts: DataFrame) -> DataFrame:
    return _some(facts.agg(F.avg("spend_as_coded").alias("avg_spend"),
                           F.count(F.lit(1)).alias("_n")))


def avg_purchase_spend_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_spend_as_coded(inputs.sale_facts(spark, data_dir))


# ---------------------------------------------------------------- other cuts

def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, pairs and money spent per customer name, names as given."""
    f = inputs.sale_facts(spark, data_dir)
    return f.groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("pairs"),
        F.sum("revenue").alias("spent"))


def sales_per_customer_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    f = inputs.sale_facts(spark, data_dir)
    return f.groupBy("customer_name", "type").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("pairs"))


def daily_totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC calendar day and type: sales, quantity, revenue, expense, profit."""
    f = inputs.sale_facts(spark, data_dir)
    day = F.date_from_unix_date(
        F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int")).alias("day")
    return f.groupBy(day, "type").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("quantity"), *_money_sums())


def profit_by_supplier_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    f = inputs.sale_facts(spark, data_dir)
    return f.groupBy("supplier_id", "type").agg(
        F.count(F.lit(1)).alias("sales"), *_money_sums())


def custom_metric(facts: DataFrame, measure: Column, key: Column, id_prefix: str, label: str) -> DataFrame:
    """Total and average of any ``measure`` of a sale by any ``key``, as result rows
    with the caller's id and label. Sales without a measure or key are left out."""
    rows = facts.select(key.cast("string").alias("key"), measure.cast("double").alias("measure"))
    sums = rows.where("key is not null and measure is not null").groupBy("key").agg(
        F.count("*").alias("sales"), F.sum("measure").alias("total"), F.avg("measure").alias("average"))
    return sums.select(F.concat(F.lit(id_prefix), "key").alias("id"), F.lit(label).alias("requirement"), "sales", "total", "average")


def custom_metric_report(spark: SparkSession, data_dir: str, measure: Column | None = None, key: Column | None = None,
                         id_prefix: str = "pairs_supplier_id_", label: str = "Get the pairs sold per supplier") -> DataFrame:
    """``custom_metric`` over all sales; by default the pairs sold per supplier."""
    return custom_metric(inputs.sale_facts(spark, data_dir), F.col("quantity") if measure is None else measure,
                         F.col("supplier_id") if key is None else key, id_prefix, label)


def _whole(**values) -> Column:
    return F.struct(*[F.lit(v).cast("long").alias(name) if isinstance(v, int) else v.cast("long").alias(name) for name, v in values.items()])


def longest_run(condition: Callable[[Column], Column]) -> Fold:
    """The most successive rows for which ``condition`` holds. Besides the longest run, a stretch
    has one at its head and one at its tail that may go on in the next."""
    def step(so_far: Column, row: Column) -> Column:
        holds = F.coalesce(condition(row), F.lit(False))
        tail = F.when(holds, so_far["tail"] + 1).otherwise(0)
        unbroken = holds & (so_far["head"] == so_far["rows"])
        return _whole(rows=so_far["rows"] + 1, head=so_far["head"] + unbroken.cast("long"), tail=tail, best=F.greatest(so_far["best"], tail))

    def merge(a: Column, b: Column) -> Column:
        return _whole(rows=a["rows"] + b["rows"],
                      head=F.when(a["head"] == a["rows"], a["head"] + b["head"]).otherwise(a["head"]),
                      tail=F.when(b["tail"] == b["rows"], a["tail"] + b["tail"]).otherwise(b["tail"]),
                      best=F.greatest(a["best"], b["best"], a["tail"] + b["head"]))
    return Fold(_whole(rows=0, head=0, tail=0, best=0), step, merge, lambda value: value["best"])


def custom_fold(facts: DataFrame, fold: Fold, key: Column, id_prefix: str, label: str) -> DataFrame:
    """Any ``fold`` over the sales of each ``key`` in (timestamp, partition, offset) order, as result rows
    with the caller's id and label. Sales without a key are left out."""
    keyed = facts.withColumn("_key", key.cast("string")).where("_key is not null")
    return fold_by_key(keyed, "_key", ORDER, fold).select(
        F.concat(F.lit(id_prefix), "_key").alias("id"), F.lit(label).alias("requirement"), F.col("rows").alias("sales"),
        F.col("result").cast("double").alias("result"))


def custom_fold_report(spark: SparkSession, data_dir: str, fold: Fold | None = None, key: Column | None = None,
                       id_prefix: str = "loss_run_sock_id_", label: str = "Get the longest run of loss-making sales per sock") -> DataFrame:
    """``custom_fold`` over all sales; by default each sock's longest run of sales at a loss."""
    return custom_fold(inputs.sale_facts(spark, data_dir), fold or longest_run(lambda sale: sale["profit"] < 0),
                       F.col("sock_id") if key is None else key, id_prefix, label)


def name_key(name: str) -> Column:
    """What spellings of one name have in common: upper and lower case, composed and decomposed
    accents and the length of white space make no difference. Null for a blank name."""
    def unicode(class_name: str, method: str, text: Column, option: bool) -> Column:
        return F.java_method(F.lit(f"com.ibm.icu.{class_name}"), F.lit(method), text, F.lit(option))
    key = unicode("text.Normalizer", "decompose", F.coalesce(name, F.lit("")), False)
    key = unicode("text.Normalizer", "decompose", unicode("lang.UCharacter", "foldCase", key, True), False)
    return F.nullif(F.trim(F.regexp_replace(key, _WHITE_SPACE, " ")), F.lit(""))


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per customer with all spellings of the name together, under the one with the most
    sales. Missing and blank names are one entry without a name. Names are compared after
    their sales are summed, so once for each spelling. Collations would also bring names together
    that differ in the width of letters or in characters without a look of their own."""
    spelt = inputs.sale_facts(spark, data_dir).groupBy("customer_name").agg(
        F.count("*").alias("sales"), F.sum("quantity").alias("pairs"), F.sum("revenue").alias("spent"),
        F.min("ts").alias("first_sale"), F.max("ts").alias("last_sale"))
    most = F.min(F.struct((-F.col("sales")).alias("fewer"), F.col("customer_name").alias("name")))
    return spelt.withColumn("key", name_key("customer_name")).groupBy("key").agg(
        F.when(F.col("key").isNotNull(), most["name"]).alias("name"), F.count("customer_name").alias("spellings"),
        F.sum("sales").alias("sales"), F.sum("pairs").alias("pairs"), F.sum("spent").alias("spent"),
        F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale")).drop("key")


def customer_type_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's share of pairs per sock type; null for customers whose pairs add up to 0."""
    everything = F.sum("pairs").over(Window.partitionBy("customer_name"))  # a row per type at most
    return sales_per_customer_and_type(spark, data_dir).select(
        "customer_name", "type", "pairs", F.when(everything != 0, F.col("pairs") / everything).alias("share"))
