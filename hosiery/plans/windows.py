"""Time-window reports: tumbling-window totals, the latest window, and what a
zero-grace live window drops as late.

Windows are epoch-aligned [start, start + size) by message timestamp (UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hosiery.operators.scan import running_aggregate
from hosiery.operators.windows import latest_window, tumbling_totals, window_start
from hosiery.plans import inputs

HOUR = 3600
CODED_WINDOW = 15


def window_totals(facts: DataFrame, seconds: int) -> DataFrame:
    """window_start, window_end, sales, revenue, expense, profit per window."""
    return tumbling_totals(facts, seconds, {
        "sales": F.count(F.lit(1)),
        "revenue": F.sum("revenue"),
        "expense": F.sum("expense"),
        "profit": F.sum("profit"),
    })


def hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_totals(inputs.sale_facts(spark, data_dir), HOUR)


def window_totals_15s(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_totals(inputs.sale_facts(spark, data_dir), CODED_WINDOW)


def last_window_totals(facts: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Totals of the newest window holding a sale; no row without sales."""
    return latest_window(window_totals(facts, seconds))


def last_hour_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_window_totals(inputs.sale_facts(spark, data_dir)).select(
        "window_start", "window_end", "revenue")


def last_hour_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_window_totals(inputs.sale_facts(spark, data_dir)).select(
        "window_start", "window_end", "expense")


def last_hour_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_window_totals(inputs.sale_facts(spark, data_dir)).select(
        "window_start", "window_end", "profit")


def last_window_totals_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest 15-second window's totals, the window the live job reports
    as its 'last hour'."""
    return last_window_totals(inputs.sale_facts(spark, data_dir), CODED_WINDOW).select(
        "window_start", "window_end", "revenue", "expense", "profit")


def with_stream_time(facts: DataFrame) -> DataFrame:
    """Adds ``stream_time``: per topic partition, the largest timestamp among
    the well-formed sales before each one in offset order (null for the
    first). Partitions never compare with each other."""
    return running_aggregate(facts, "partition", ["offset"], {"stream_time": "ts"},
                             how="max", include_current=False)


def flag_late(facts: DataFrame, seconds: int = HOUR, reached: DataFrame | None = None) -> DataFrame:
    """Adds window_start, stream_time and ``late``: a zero-grace window has
    closed when its end is at or before the partition's stream time.

    ``reached`` holds the stream time (partition, stream_time) that earlier
    messages, which are not in ``facts``, brought each partition to."""
    timed = with_stream_time(facts).withColumn("window_start", window_start("ts", seconds))
    if reached is not None:
        timed = (timed.join(reached.withColumnRenamed("stream_time", "_reached"), "partition", "left")
                 .withColumn("stream_time", F.greatest("stream_time", "_reached")).drop("_reached"))
    end_micros = F.unix_micros("window_start") + F.lit(seconds * 1_000_000)
    late = F.coalesce(end_micros <= F.unix_micros("stream_time"), F.lit(False))
    return timed.withColumn("late", late)


def late_sales_rows(facts: DataFrame, seconds: int = HOUR) -> DataFrame:
    return (flag_late(facts, seconds).where("late")
            .select("partition", "offset", "ts", "window_start", "stream_time"))


def late_sales(spark: SparkSession, data_dir: str, seconds: int = HOUR) -> DataFrame:
    """Sales a zero-grace tumbling window of ``seconds`` would drop as late."""
    return late_sales_rows(inputs.sale_facts(spark, data_dir).select("partition", "offset", "ts"), seconds)


def hourly_totals_zero_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals as a live zero-grace job reports them: late sales left out."""
    facts = inputs.sale_facts(spark, data_dir).select("partition", "offset", "ts", "revenue", "expense", "profit")
    on_time = flag_late(facts, HOUR).where(~F.col("late"))
    return window_totals(on_time.drop("window_start", "stream_time", "late"), HOUR)


def hourly_profit_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    f = inputs.sale_facts(spark, data_dir)
    return tumbling_totals(f, HOUR, {
        "sales": F.count(F.lit(1)),
        "revenue": F.sum("revenue"),
        "profit": F.sum("profit"),
    }, keys=["supplier_id"]).drop("window_end")


def approx_distinct_customers_hourly(spark: SparkSession, data_dir: str,
                                     relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null customer names per hour (HyperLogLog++,
    about 1% standard error; sketches merge map-side)."""
    f = inputs.sale_facts(spark, data_dir)
    start = window_start("ts", HOUR).alias("window_start")
    return f.groupBy(start).agg(
        F.approx_count_distinct("customer_name", rsd=relative_sd).alias("customers"))
