"""Continuous jobs that keep the shop's tables current as messages stream in.

Every job reads its topics as a stream and saves its progress in a
checkpoint, so a stopped job restarts where it left off:

* Totals and latest rows are aggregates in Spark's own streaming state, of which every
  micro-batch writes the changed rows (see ``updates``). Stored sales need no state: a batch
  writes its own, and the latest message of a sale counts. Late sales count like any
  other, so totals equal the batch replay.
* The result table and the zero-grace windows need all of their state at once, and each
  batch applies its messages to versioned state tables (see ``state.BatchState``).
* The sale/supplier-change interval join uses Spark's own stateful join with
  watermarks, so its state is bounded by event time.

Each ``*_job`` function takes an already-open stream, so the same job runs
on a broker (``topics.read_kafka``) or a landed topic folder
(``topics.read_landed_stream``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hosiery.operators.latest import latest_by_key
from hosiery.operators.ranking import top_one
from hosiery.plans import purchases as P
from hosiery.plans import results as R
from hosiery.plans import suppliers as SP
from hosiery.plans.ingest import SALE_COLUMNS
from hosiery.plans.shop_tables import merge_orders, merge_suppliers
from hosiery.plans.windows import flag_late
from hosiery.session import fresh_run_dir, table_path
from hosiery.sources import changes, orders
from hosiery.sources import sales as S
from hosiery.sources.topics import MESSAGE_ID, read_landed_stream
from hosiery.streaming.state import BatchState, add_totals, new_messages
from hosiery.streaming.updates import current, keep_updates, updates
from hosiery.operators.windows import window_start

HOUR = 3600
SALE_TOPIC = "customer.sale"
MONEY = ["revenue", "expense", "profit"]
MONEY_SCHEMA = "revenue double, expense double, profit double"
SALE_SCHEMA = "id string, sock_id string, customer_name string, price_per_pair decimal(38,18), quantity bigint"
PAIR_SCHEMA = ("sale_partition int, sale_offset bigint, change_partition int, change_offset bigint, "
               "supplier_id string, name string, sale_ts timestamp, change_ts timestamp")


def start(stream: DataFrame, apply_batch: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Starts a ``foreachBatch`` query. ``trigger`` defaults to processing all
    available input and stopping (``availableNow``); pass
    ``{"processingTime": "30 seconds"}`` to run continuously."""
    writer = (stream.writeStream.foreachBatch(apply_batch)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _apply(state: BatchState, body: Callable[[DataFrame, int], None], once: bool = True):
    """Wraps a batch body: persists the micro-batch while it is read several
    times, and hands over only messages not applied before (see ``new_messages``)."""
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            body(new_messages(kept, state, batch_id, once), batch_id)
        finally:
            kept.unpersist()
    return apply_batch


def _sale_facts(messages: DataFrame, dedupe: bool = False) -> DataFrame:
    return S.sale_facts(messages.where(F.col("topic") == SALE_TOPIC), dedupe=dedupe)


# ------------------------------------------------------------------ sales

def _sums(stream: DataFrame, *keys) -> DataFrame:
    """Running sales figures by ``keys``. Spark remembers the ids of messages it has
    counted, so copies count once in whatever order files arrive."""
    return _sale_facts(stream, dedupe=True).groupBy(*keys).agg(F.count("*").alias("sales"), *[F.sum(m).alias(m) for m in MONEY])


def sock_totals_job(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-sock revenue, expense and profit; table ``sock_totals``, key ``sock_id``."""
    return keep_updates(_sums(stream, "sock_id"), root, "sock_totals", trigger)


def totals_job(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Overall revenue, expense and profit; table ``totals``, key ``scope`` (no row
    before the first well-formed sale)."""
    return keep_updates(_sums(stream, F.lit("all").alias("scope")), root, "totals", trigger)


def hourly_totals_job(stream: DataFrame, root: str, seconds: int = HOUR,
                      trigger: dict | None = None) -> StreamingQuery:
    """Tumbling-window totals, late sales included; table ``windows``, key ``window_start``."""
    return keep_updates(_sums(stream, window_start("ts", seconds).alias("window_start")), root, "windows", trigger)


def top_type_job(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Totals per sock type; table ``type_totals``, key ``type``. ``top_type`` ranks them."""
    return keep_updates(_sums(stream, "type"), root, "type_totals", trigger)


def top_type(spark: SparkSession, root: str) -> DataFrame | None:
    """The type with the largest total profit over all sales so far."""
    totals = current(spark, root, "type_totals", ["type"])
    return None if totals is None else top_one(totals, "profit", "type")


def persist_sales_stream_job(stream: DataFrame, root: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Stores every sale message once it is validated; read the sales with ``sale_table``
    and the malformed messages with ``sale_quarantine``. A batch writes its own rows only."""
    def rows(messages: DataFrame) -> DataFrame:
        classified = S.classify_sale_messages(messages)
        return classified.select(
            *MESSAGE_ID, "ts", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "reason", "id",
            F.col("sock.id").alias("sock_id"), "customer_name", F.col("price_per_pair_exact").alias("price_per_pair"), "quantity",
            F.col("reason").isNull().cast("int").alias("accepted"))
    return keep_updates(stream.where(F.col("topic") == SALE_TOPIC), root, "sale_message", trigger, prepare=rows, parts=("accepted",))


def sale_table(spark: SparkSession, root: str) -> DataFrame | None:
    """Stored sales: per sale id the message latest in (timestamp, partition, offset)."""
    rows = updates(spark, root, "sale_message")
    return None if rows is None else latest_by_key(rows.where("accepted = 1"), ["id"], ["ts", "partition", "offset"], SALE_COLUMNS[1:])


def sale_quarantine(spark: SparkSession, root: str) -> DataFrame | None:
    """Malformed messages, each once, with the reason they were rejected."""
    rows = updates(spark, root, "sale_message")
    return None if rows is None else rows.where("accepted = 0").dropDuplicates(MESSAGE_ID).select(*MESSAGE_ID, "ts", "value", "reason")


# ------------------------------------------------------------------ suppliers and socks

def supplier_table_job(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """What the change events say about each supplier; table ``supplier_summary``, key ``id``.
    The supplier table and the supplier list follow from it."""
    events = changes.supplier_events(stream.where(F.col("topic").endswith(".supplier")), dedupe=False)
    return keep_updates(changes.summarize_suppliers(events), root, "supplier_summary", trigger)


def sock_table_job(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """The last change event of each sock by offset; table ``sock_event``, key ``id``."""
    events = changes.row_events(changes.sock_events(stream.where(F.col("topic").endswith(".sock")), dedupe=False))
    return keep_updates(latest_by_key(events, ["id"], ["offset", "partition"], ["has_after", *changes.SOCK_FIELDS]), root, "sock_event", trigger)


def sock_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The sock table that ``sock_table_job`` mirrors; only a delete removes a sock."""
    last = current(spark, root, "sock_event", ["id"])
    return None if last is None else last.where("has_after").select("id", *changes.SOCK_FIELDS)


# ------------------------------------------------------------------ orders

def order_tables_job(stream: DataFrame, root: str, trigger: dict | None = None,
                     then: Callable[[int], None] | None = None) -> StreamingQuery:
    """The latest payload of each sock and purchase in (timestamp, partition, offset)
    order; table ``order_row``, keys ``topic`` and ``id``."""
    rows = orders.row_payloads(orders.order_payloads(_order_messages(stream), dedupe=False))
    return keep_updates(latest_by_key(rows, ["topic", "id"], orders.ORDER, orders.ROW_FIELDS), root, "order_row", trigger, then=then)


def order_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame] | None:
    """The sock and the purchase table in stored types."""
    rows = current(spark, root, "order_row", ["topic", "id"])
    if rows is None:
        return None
    return (orders.conform_socks(rows.where(F.col("topic") == orders.SOCK_TOPIC)),
            rows.where(F.col("topic") == orders.PURCHASE_TOPIC).select("id", "sock_id", "quantity"))


def purchase_averages_job(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps the order tables, and after every batch the average spend per stock purchase,
    by sock type and overall, in ``averages/batch=<id>``. A new price also counts for earlier
    purchases, and a purchase counts once its sock is known."""
    spark = stream.sparkSession

    def averages(batch_id: int) -> None:
        socks, bought = order_tables(spark, root)
        costs = P.costs_of(bought, socks)
        by_type = P.avg_spend_by_type(costs).select(F.lit("type").alias("scope"), "type", "avg_spend")
        overall = P.avg_spend(costs).select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("type"), "avg_spend")
        by_type.unionByName(overall).write.mode("overwrite").parquet(f"{root}/averages/batch={batch_id}")
    return order_tables_job(stream, root, trigger, then=averages)


def latest_averages(spark: SparkSession, root: str) -> DataFrame | None:
    """The averages after the last batch that ``purchase_averages_job`` applied."""
    rows = updates(spark, root, "averages")
    return None if rows is None else rows.where(F.col("batch") == F.lit(rows.agg(F.max("batch")).first()[0])).drop("batch")


def _order_messages(msgs: DataFrame) -> DataFrame:
    return msgs.where(F.col("topic").isin(orders.SOCK_TOPIC, orders.PURCHASE_TOPIC))


# ------------------------------------------------------------------ results

def result_table_job(stream: DataFrame, root: str, window_seconds: int = HOUR,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keeps the result table current from the sale, supplier-change and
    order topics read as one stream: each batch folds its messages into the
    rolled-up sales, the supplier summary and the order tables and writes the
    answers that follow from that state to table ``result``, keyed by id. An answer
    whose inputs are gone (a price that became null) leaves the table.
    Malformed sale messages go to ``quarantine/batch=<id>``."""
    state = BatchState(stream.sparkSession, root)

    def body(msgs: DataFrame, batch_id: int) -> None:
        facts, malformed = S.sorted_sales(msgs.where(F.col("topic") == SALE_TOPIC))
        malformed.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        delta = R.sale_rollup(facts, window_seconds)
        keys = ["dim", "key", "window_start"]
        previous = state.previous("rollup", batch_id)
        rollup = add_totals(previous, delta, keys, ["sales", *MONEY])
        state.write("rollup", rollup, batch_id)

        stored_summary = merge_suppliers(state, msgs.where(F.col("topic").endswith(".supplier")), batch_id)
        merge_orders(state, _order_messages(msgs), batch_id)

        stored_rollup = state.table("rollup").read(batch_id)
        cost_rows = P.costs_of(state.table("purchase").read(batch_id),
                               state.table("sock").read(batch_id)).checkpoint()
        rows = R.answers(stored_rollup, SP.supplier_list_from_summary(stored_summary),
                         SP.names_from_summary(stored_summary), P.avg_spend_by_type(cost_rows),
                         P.avg_spend(cost_rows), window_seconds)
        state.write("result", rows, batch_id)
    # Sales drop their copies once parsed, and the other tables keep the latest message of an id.
    return start(stream, _apply(state, body, once=False), f"{root}/_checkpoint", trigger)


# ------------------------------------------------------------------ event time

def zero_grace_hourly_job(stream: DataFrame, root: str, seconds: int = HOUR,
                          trigger: dict | None = None) -> StreamingQuery:
    """Hourly windows as a live zero-grace job keeps them; table ``windows``.

    A window closes once a sale of the same topic partition is stamped at or after
    its end, and sales that arrive for a closed window are dropped. How far each
    partition has come is kept between batches (table ``stream_time``), so where
    one batch ends and the next begins changes nothing."""
    state = BatchState(stream.sparkSession, root)
    sums = ["sales", *MONEY]

    def body(msgs: DataFrame, batch_id: int) -> None:
        reached = state.previous("stream_time", batch_id)
        timed = flag_late(_sale_facts(msgs).select("partition", "offset", "ts", *MONEY), seconds, reached)
        now = timed.select("partition", F.col("ts").alias("stream_time"))
        state.write("stream_time", (now if reached is None else now.unionByName(reached))
                    .groupBy("partition").agg(F.max("stream_time").alias("stream_time")), batch_id)
        delta = timed.where(~F.col("late")).groupBy("window_start").agg(
            F.count(F.lit(1)).alias("sales"), *[F.sum(m).alias(m) for m in MONEY])
        state.write("windows", add_totals(state.previous("windows", batch_id), delta,
                                          ["window_start"], sums), batch_id)
    return start(stream, _apply(state, body), f"{root}/_checkpoint", trigger)


def supplier_sale_join_job(sales_stream: DataFrame, supplier_stream: DataFrame, root: str,
                           seconds: int = 30, lateness: str = "1 hour",
                           trigger: dict | None = None) -> StreamingQuery:
    """Pairs streaming sales with streaming supplier change events of their
    supplier at most ``seconds`` apart, appended to the Parquet table
    ``pairs``. Watermarks of ``lateness`` on both sides bound the join state;
    a message later than that behind its own stream may miss its pairs.

    Both sides are also keyed by a time bucket as long as the band, a change event
    by its own and the two beside it, so a hot supplier's state is spread."""
    def bucket(ts: str):
        return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))

    sales = (S.sale_facts(sales_stream, dedupe=False)
             .select(F.col("partition").alias("sale_partition"),
                     F.col("offset").alias("sale_offset"), "supplier_id",
                     F.col("ts").alias("sale_ts"))
             .withWatermark("sale_ts", lateness)
             .dropDuplicatesWithinWatermark(["sale_partition", "sale_offset"])
             .withColumn("sale_bucket", bucket("sale_ts")))
    events = changes.supplier_events(supplier_stream, dedupe=False)
    images = (changes.after_images(events, changes.SUPPLIER_FIELDS)
              .select(F.col("partition").alias("change_partition"),
                      F.col("offset").alias("change_offset"),
                      F.col("id").alias("change_supplier_id"), "name",
                      F.col("ts").alias("change_ts"))
              .withWatermark("change_ts", lateness)
              .dropDuplicatesWithinWatermark(["change_partition", "change_offset"])
              .withColumn("change_bucket", F.explode(F.sequence(bucket("change_ts") - 1, bucket("change_ts") + 1))))
    band = F.expr(f"INTERVAL {seconds} SECONDS")
    cond = ((F.col("supplier_id") == F.col("change_supplier_id"))
            & (F.col("sale_bucket") == F.col("change_bucket"))
            & (F.col("change_ts") >= F.col("sale_ts") - band)
            & (F.col("change_ts") <= F.col("sale_ts") + band))
    pairs = sales.join(images, cond).select(
        "sale_partition", "sale_offset", "change_partition", "change_offset", "supplier_id",
        "name", "sale_ts", "change_ts")
    return (pairs.writeStream.format("parquet").outputMode("append")
            .option("path", f"{root}/pairs").option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


# ------------------------------------------------------------------ replays of landed folders

def _landed(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    return read_landed_stream(spark, table_path(data_dir, table), max_files)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()


def _shaped(spark: SparkSession, rows: DataFrame | None, schema: str) -> DataFrame:
    """The columns of ``schema``; no rows before a job's first batch."""
    none = spark.createDataFrame([], schema)
    return none if rows is None else rows.select(none.columns)


def stream_sock_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_run_dir(spark, "stream_sock_totals")
    _finish(sock_totals_job(_landed(spark, data_dir, "sale_messages"), root))
    return _shaped(spark, current(spark, root, "sock_totals", ["sock_id"]), f"sock_id string, {MONEY_SCHEMA}")


def stream_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_run_dir(spark, "stream_totals")
    _finish(totals_job(_landed(spark, data_dir, "sale_messages"), root))
    return _shaped(spark, current(spark, root, "totals", ["scope"]), MONEY_SCHEMA)


def stream_hourly_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_run_dir(spark, "stream_hourly_totals")
    _finish(hourly_totals_job(_landed(spark, data_dir, "sale_messages"), root))
    return _hourly_windows(spark, current(spark, root, "windows", ["window_start"]))


def _hourly_windows(spark: SparkSession, rows: DataFrame | None) -> DataFrame:
    table = _shaped(spark, rows, f"window_start timestamp, sales bigint, {MONEY_SCHEMA}")
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(HOUR * 1_000_000))
    return table.select("window_start", end.alias("window_end"), "sales", *MONEY)


def stream_top_type(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_run_dir(spark, "stream_top_type")
    _finish(top_type_job(_landed(spark, data_dir, "sale_messages"), root))
    return _shaped(spark, top_type(spark, root), "type string, profit double")


def persist_sales_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_run_dir(spark, "persist_sales_stream")
    _finish(persist_sales_stream_job(_landed(spark, data_dir, "sale_messages"), root))
    return _shaped(spark, sale_table(spark, root), SALE_SCHEMA)


def stream_supplier_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_run_dir(spark, "stream_supplier_table")
    _finish(supplier_table_job(_landed(spark, data_dir, "supplier_changes"), root))
    summary = current(spark, root, "supplier_summary", ["id"])
    return _shaped(spark, summary and changes.current_from_summary(summary), "id string, name string")


def stream_supplier_list(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_run_dir(spark, "stream_supplier_list")
    _finish(supplier_table_job(_landed(spark, data_dir, "supplier_changes"), root))
    summary = current(spark, root, "supplier_summary", ["id"])
    return _shaped(spark, summary and SP.supplier_list_from_summary(summary), "suppliers string")


def stream_sock_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_run_dir(spark, "stream_sock_table")
    _finish(sock_table_job(_landed(spark, data_dir, "sock_changes"), root))
    return _shaped(spark, sock_table(spark, root), "id string, price bigint, type string, supplier_id string")


def stream_purchase_averages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_run_dir(spark, "stream_purchase_averages")
    _finish(purchase_averages_job(_landed(spark, data_dir, "order_messages"), root))
    return _shaped(spark, latest_averages(spark, root), "scope string, type string, avg_spend double")


def stream_order_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Returns the purchase table; the sock table is kept beside it."""
    root = root or fresh_run_dir(spark, "stream_order_tables")
    _finish(order_tables_job(_landed(spark, data_dir, "order_messages"), root))
    tables = order_tables(spark, root)
    return _shaped(spark, tables and tables[1], "id string, sock_id string, quantity bigint")


def result_table_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_run_dir(spark, "result_table_stream")
    stream = (_landed(spark, data_dir, "sale_messages")
              .unionByName(_landed(spark, data_dir, "supplier_changes"))
              .unionByName(_landed(spark, data_dir, "order_messages")))
    _finish(result_table_job(stream, root))
    return _shaped(spark, BatchState(spark, root).latest("result"), "id string, requirement string, result string")


def stream_hourly_totals_zero_grace(spark: SparkSession, data_dir: str,
                                    root: str | None = None) -> DataFrame:
    root = root or fresh_run_dir(spark, "stream_hourly_totals_zero_grace")
    _finish(zero_grace_hourly_job(_landed(spark, data_dir, "sale_messages"), root))
    return _hourly_windows(spark, BatchState(spark, root).latest("windows"))


def stream_supplier_sale_join(spark: SparkSession, data_dir: str,
                              root: str | None = None) -> DataFrame:
    root = root or fresh_run_dir(spark, "stream_supplier_sale_join")
    _finish(supplier_sale_join_job(_landed(spark, data_dir, "sale_messages"),
                                   _landed(spark, data_dir, "supplier_changes"), root))
    return spark.read.schema(PAIR_SCHEMA).parquet(f"{root}/pairs")
