"""The shop's result table: one row per requirement answer, keyed by result
id, as the reporting database holds it, plus lookups and result messages.

All sales-based answers come from one pass over the sales: a grouping-sets
aggregate sums every measure per sock, per type, per supplier, per window
and overall in a single shuffle (rows are expanded once per grouping set and
combined map-side). The small rolled-up result feeds every answer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hosiery.functions.text import iso_duration, java_double_text
from hosiery.operators.ranking import top_one
from hosiery.operators.windows import window_start
from hosiery.plans import inputs
from hosiery.plans import purchases as P
from hosiery.plans import suppliers as SP
from hosiery.plans.ingest import write_quarantine
from hosiery.schemas import LABELS, RESULT_MESSAGE_SCHEMA
from hosiery.session import fresh_run_dir
from hosiery.sinks.messages import as_messages, schema_tagged, write_topic_folder
from hosiery.sinks.tables import VersionedTable, merge_latest
from hosiery.sources import sales as S

HOUR = 3600
RESULT_TOPIC = "result"
RESULT_COLUMNS = ["id", "requirement", "result"]

# How the ids of the answers begin that sales and purchases give.
SALE_ANSWERS = ("req5_sock_id_", "req6_sock_id_", "req7_sock_id_", "req8", "req9", "req10", "req13", "req14", "req15", "req16", "req17")
PURCHASE_ANSWERS = ("req11_type_", "req12")

_DIMS = ["sock_id", "type", "supplier_id", "window_start"]


def sale_rollup(facts: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Sums per sock, per type, per supplier, per tumbling window and overall.

    Columns: dim ('sock', 'type', 'supplier', 'window', 'all'), key (text),
    window_start, sales, revenue, expense, profit.
    """
    rows = facts.select("sock_id", "type", "supplier_id",
                        window_start("ts", window_seconds).alias("window_start"),
                        "revenue", "expense", "profit")
    sets = [["sock_id"], ["type"], ["supplier_id"], ["window_start"], []]
    agg = rows.groupingSets(sets, *_DIMS).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("revenue"),
        F.sum("expense").alias("expense"), F.sum("profit").alias("profit"),
        F.grouping_id().alias("_gid"))
    dim = (F.when(F.col("_gid") == 7, "sock").when(F.col("_gid") == 11, "type")
           .when(F.col("_gid") == 13, "supplier").when(F.col("_gid") == 14, "window")
           .otherwise("all"))
    key = F.coalesce(F.col("sock_id"), F.col("type"), F.col("supplier_id"))
    return agg.select(dim.alias("dim"), key.alias("key"), "window_start", "sales",
                      "revenue", "expense", "profit")


def _row(rid, label: str, value) -> Column:
    return F.struct(rid.alias("id") if not isinstance(rid, str) else F.lit(rid).alias("id"),
                    F.lit(label).alias("requirement"), value.alias("result"))


def answers(rollup: DataFrame, supplier_list: DataFrame, supplier_names: DataFrame,
            avg_by_type: DataFrame, avg_all: DataFrame, window_seconds: int = HOUR,
            prefix: str = "") -> DataFrame:
    """Every answer row (id, requirement, result) whose id starts with ``prefix``,
    from the rolled-up sales, the supplier list and names, and the purchase
    averages; answers whose inputs are empty have no row."""
    text = java_double_text
    of = lambda d: rollup.where(F.col("dim") == d)
    socks, types, sups, wins, total = of("sock"), of("type"), of("supplier"), of("window"), of("all")
    window_label = iso_duration(window_seconds)

    last = wins.orderBy(F.col("window_start").desc()).limit(1)
    best = top_one(sups.select(F.col("key").alias("supplier_id"), "profit"), "profit", "supplier_id")
    named = best.join(supplier_names, "supplier_id", "left")
    # Answers that come from the same rows stand together, so these are read once.
    parts = [
        (supplier_list, {"req2": _row("req2", LABELS["req2"], F.col("suppliers"))}),
        (socks, {f"{rid}_sock_id_": _row(F.concat(F.lit(f"{rid}_sock_id_"), "key"), LABELS[rid], text(F.col(measure)))
                 for rid, measure in (("req5", "revenue"), ("req6", "expense"), ("req7", "profit"))}),
        (total, {rid: _row(rid, LABELS[rid], text(F.col(measure)))
                 for rid, measure in (("req8", "revenue"), ("req9", "expense"), ("req10", "profit"))}),
        (avg_by_type, {"req11_type_": _row(
            F.concat(F.lit("req11_type_"), F.coalesce("type", F.lit("null"))), LABELS["req11"], text(F.col("avg_spend")))}),
        (avg_all, {"req12": _row("req12", LABELS["req12"], text(F.col("avg_spend")))}),
        (top_one(types, "profit", "key"), {"req13": _row(
            "req13", LABELS["req13"], F.format_string("type: %s, profit: %s", F.col("key"), text(F.col("profit"))))}),
        (last, {rid: _row(rid, LABELS[rid] + window_label, text(F.col(measure)))
                for rid, measure in (("req14", "revenue"), ("req15", "expense"), ("req16", "profit"))}),
        (named, {"req17": _row(
            "req17", LABELS["req17"],
            F.format_string("supplier: %s, profit: %s", F.coalesce("name", F.lit("null")), text(F.col("profit"))))}),
    ]
    wanted = []
    for source, rows in parts:
        if asked := [row for start, row in rows.items() if _may_start(start, prefix)]:
            wanted.append(source.select(F.inline(F.array(*asked))))
    if not wanted:
        return rollup.sparkSession.createDataFrame([], "id string, requirement string, result string")
    return lookup(reduce(DataFrame.unionByName, wanted), prefix)


def _may_start(answer: str, prefix: str) -> bool:
    """Whether an id that starts with ``answer`` can start with ``prefix``."""
    return answer.startswith(prefix) or prefix.startswith(answer)


def _result_rows(spark: SparkSession, data_dir: str, window_seconds: int = HOUR, prefix: str = "",
                 quarantine_path: str | None = None) -> DataFrame:
    """The answers of a full replay whose id starts with ``prefix``. The rolled-up
    sales and the purchase costs (small: one row per sock, type, supplier and
    window) are written once to the checkpoint folder, so the answers that share
    them do not recompute the scans and parsing below them. Topics that no wanted
    answer needs are not read."""
    facts = inputs.sale_facts(spark, data_dir)
    if quarantine_path:
        facts, malformed = S.sorted_sales(inputs.sale_messages(spark, data_dir))
        write_quarantine(malformed, quarantine_path)
    rollup = sale_rollup(facts, window_seconds)
    if any(_may_start(answer, prefix) for answer in SALE_ANSWERS):
        rollup = rollup.checkpoint()
    cost_rows = P.costs(inputs.order_payloads(spark, data_dir))
    if any(_may_start(answer, prefix) for answer in PURCHASE_ANSWERS):
        cost_rows = cost_rows.checkpoint()
    events = inputs.supplier_events(spark, data_dir)
    return answers(rollup, SP.current_supplier_list(events), SP.supplier_names(events),
                   P.avg_spend_by_type(cost_rows), P.avg_spend(cost_rows), window_seconds, prefix)


def result_table_job(spark: SparkSession, data_dir: str, table_path: str,
                     window_seconds: int = HOUR) -> DataFrame:
    """Replays all topics and upserts every answer into the result table by
    id; returns the table. Malformed sale messages go to its folder
    ``quarantine``. The single entry point of the batch replay."""
    table = VersionedTable(spark, table_path)
    version = table.next_version()
    rows = _result_rows(spark, data_dir, window_seconds, quarantine_path=f"{table.path}/quarantine")
    stamped = rows.withColumn("_version", F.lit(version))
    table.write(merge_latest(table.read(before=version), stamped, ["id"], ["_version"]), version)
    return table.read(version).select(*RESULT_COLUMNS)


def result_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    return result_table_job(spark, data_dir, output or fresh_run_dir(spark, "result_table"))


def lookup(results: DataFrame, prefix: str) -> DataFrame:
    """Result rows whose id starts with ``prefix`` (case-sensitive, untrimmed)."""
    return results.where(F.col("id").startswith(prefix))


def result_lookup(spark: SparkSession, data_dir: str, prefix: str = "req11") -> DataFrame:
    """The same rows where no result table is stored: only the answers asked for
    are computed. On a stored table, use ``lookup``."""
    return _result_rows(spark, data_dir, prefix=prefix)


def result_messages(results: DataFrame) -> DataFrame:
    """Schema-tagged result messages keyed by result id, for a table sink
    that upserts by key."""
    rows = results.select(*RESULT_COLUMNS)
    return schema_tagged(rows, RESULT_MESSAGE_SCHEMA["name"], key="id", required=("id",))


def publish_result_messages(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Appends one schema-tagged message per result row to the result topic
    (a topic folder here) and returns (key, value)."""
    path = output or fresh_run_dir(spark, "result_messages")
    msgs = result_messages(result_table(spark, data_dir))
    write_topic_folder(as_messages(msgs, RESULT_TOPIC, key="key"), path)
    return spark.read.parquet(path).select("key", "value")
