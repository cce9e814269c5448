"""Analytical reports over the sales: approximate statistics, duplicate
deliveries, an hourly revenue forecast and anomalous supplier hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hosiery.operators.windows import tumbling_totals
from hosiery.plans import inputs

HOUR = 3600
QUANTILES = [0.25, 0.5, 0.75, 0.99]


def price_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of selling price per type.
    Rank error is at most 1/accuracy of each type's sales; the sketches merge
    map-side, so a hot type costs no single task all its rows."""
    q = F.percentile_approx("price_per_pair", QUANTILES, accuracy).alias("q")
    agg = facts.groupBy("type").agg(q)
    return agg.select("type", *[F.col("q")[i].alias(name) for i, name in
                                enumerate(["p25", "p50", "p75", "p99"])])


def approx_price_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_quantiles(inputs.sale_facts(spark, data_dir))


def top_socks_by_share(facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Socks whose pairs sold reach ``share`` of all pairs, with their pairs.
    Per-sock sums combine map-side; the overall total is a scalar subquery
    over those sums."""
    # One row per sock, written once so the total and the filter share it.
    per_sock = facts.groupBy("sock_id").agg(F.sum("quantity").alias("pairs")).checkpoint()
    total = per_sock.agg(F.sum("pairs")).scalar()
    return (per_sock.where((total > 0) & (F.col("pairs") >= F.lit(share) * total))
            .select("sock_id", "pairs"))


def approx_top_socks_by_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_socks_by_share(inputs.sale_facts(spark, data_dir))


def duplicate_deliveries(facts: DataFrame) -> DataFrame:
    """Sale ids carried by two or more distinct messages, with how many, the
    first and last message time, and whether all copies parse equal."""
    content = F.struct("sock_id", "unit_cost", "type", "supplier_id", "customer_name",
                       "price_per_pair", "quantity")
    agg = facts.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.min(content).alias("_lo"), F.max(content).alias("_hi"))
    return agg.where(F.col("deliveries") > 1).select(
        "sale_id", "deliveries", "first_ts", "last_ts",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content"))


def duplicate_sale_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_deliveries(inputs.sale_facts(spark, data_dir))


def hourly_revenue(facts: DataFrame) -> DataFrame:
    return tumbling_totals(facts, HOUR, {"revenue": F.sum("revenue")}).drop("window_end")


def forecast_next_day(hourly: DataFrame, half_life_days: float = 7) -> DataFrame:
    """Forecast of each hour of the day after the last hour with sales.

    Seasonal average: an hour's forecast is the mean revenue of the same hour
    of day over the whole history, from the first day with sales on, in which a
    day counts half as much as one ``half_life_days`` later (an hour without
    sales counts as 0). Works on the hourly totals, at most 24 rows per day.
    """
    micros = F.unix_micros("window_start")
    day = F.floor(micros / F.lit(86_400_000_000))
    hod = F.floor(F.pmod(micros, F.lit(86_400_000_000)) / F.lit(3_600_000_000))
    h = hourly.select(day.alias("day"), hod.alias("hour"), "revenue")
    last_day = h.agg(F.max("day")).scalar()
    first_day = h.agg(F.min("day")).scalar()
    fade = F.lit(0.5 ** (1 / half_life_days))
    by_hour = h.groupBy("hour").agg(F.sum(F.col("revenue") * F.pow(fade, last_day - F.col("day"))).alias("_sum"))
    weight = (1 - F.pow(fade, last_day - first_day + 1)) / (1 - fade)
    hours = hourly.sparkSession.range(24).select(F.col("id").alias("hour"))
    out = hours.join(by_hour, "hour", "left").where(last_day.isNotNull()).select(
        F.timestamp_micros(((last_day + 1) * 24 + F.col("hour")) * F.lit(3_600_000_000))
        .alias("window_start"),
        (F.coalesce("_sum", F.lit(0.0)) / weight).alias("forecast_revenue"))
    return out.withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR")).select(
        "window_start", "window_end", "forecast_revenue")


def forecast_hourly_revenue(spark: SparkSession, data_dir: str, half_life_days: float = 7) -> DataFrame:
    """Forecast of the next day's hourly revenue from the hourly history
    (the hourly totals are written once; the forecast reads them twice)."""
    hourly = hourly_revenue(inputs.sale_facts(spark, data_dir)).checkpoint()
    return forecast_next_day(hourly, half_life_days)


def anomalous_hours(facts: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Supplier hours whose profit departs strongly from the supplier's usual
    hourly profit: modified z-score 0.6745 * (x - median) / MAD above
    ``threshold`` (Iglewicz and Hoaglin). Where more than half the hours are alike,
    the median deviation is 0 and the mean one stands in for it. ``hours`` says how
    many hours the supplier has. Medians are approximate (1e-4 rank error)."""
    # Supplier hours are read three times; written once so sales are parsed once.
    hourly = tumbling_totals(facts, HOUR, {"profit": F.sum("profit")},
                             keys=["supplier_id"]).drop("window_end").checkpoint()
    med = hourly.groupBy("supplier_id").agg(
        F.percentile_approx("profit", 0.5, 10_000).alias("median_profit"),
        F.count(F.lit(1)).alias("hours"))
    dev = hourly.join(med, "supplier_id").withColumn(
        "_absdev", F.abs(F.col("profit") - F.col("median_profit")))
    mad = dev.groupBy("supplier_id").agg(F.percentile_approx("_absdev", 0.5, 10_000).alias("mad"),
                                         F.avg("_absdev").alias("_mean_deviation"))
    scored = dev.join(mad, "supplier_id").withColumn(
        "score", F.when(F.col("mad") > 0,
                        F.lit(0.6745) * (F.col("profit") - F.col("median_profit")) / F.col("mad"))
        .when(F.col("_mean_deviation") > 0,
              (F.col("profit") - F.col("median_profit")) / (F.lit(1.253314) * F.col("_mean_deviation"))))
    return scored.where(F.abs("score") > threshold).select(
        "window_start", "supplier_id", "profit", "median_profit", "mad", "hours", "score")


def anomalous_supplier_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalous_hours(inputs.sale_facts(spark, data_dir))
