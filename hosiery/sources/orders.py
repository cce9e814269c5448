"""Schema-tagged messages of the purchasing app (topics ``sock`` and ``purchase``).

Each value is ``{"schema": {..., "name": "<prefix>.public.<topic>.Value"},
"payload": {...}}``. A sock payload carries the unrounded unit price; a
purchase payload carries ``id, sock_id, quantity`` plus a snapshot of the sock
that its schema does not declare, which the table sink drops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hosiery.functions import json_types as J
from hosiery.operators.latest import latest_by_key

SOCK_TOPIC = "sock"
PURCHASE_TOPIC = "purchase"
ORDER = ["ts", "partition", "offset"]
ROW_FIELDS = ["price", "type", "supplier_id", "sock_id", "quantity"]


def _string(v, path):
    m = J.member(v, path)
    return F.when(J.is_string(m), J.get(v, path, "string"))


def _number(v, path):
    m = J.member(v, path)
    return F.when(J.is_number(m), J.get(v, path, "double"))


def _integer(v, path):
    m = J.member(v, path)
    return F.when(J.is_integer(m), J.get(v, path, "bigint"))


def order_payloads(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every order message once with its declared payload fields, typed.

    Columns: topic, partition, offset, ts, schema_name, id, price, type,
    supplier_id, sock_id, quantity, payload_ok (value is JSON with an object
    payload), quantity_ok (quantity is an integer, null or absent). Fields a
    topic does not declare are null; of the undeclared sock snapshot of a
    purchase only its unrounded price is kept, as pair_price.
    """
    distinct = messages.dropDuplicates(["topic", "partition", "offset"]) if dedupe else messages
    parsed = J.with_parsed(distinct.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), "value"))
    v = F.col("_v")
    is_sock = F.col("topic") == SOCK_TOPIC
    is_purchase = F.col("topic") == PURCHASE_TOPIC
    quantity = J.member(v, "$.payload.quantity")
    return parsed.select(
        "topic", "partition", "offset", "ts",
        _string(v, "$.schema.name").alias("schema_name"),
        _string(v, "$.payload.id").alias("id"),
        F.when(is_sock, _number(v, "$.payload.price")).alias("price"),
        F.when(is_sock, _string(v, "$.payload.type")).alias("type"),
        F.when(is_sock, _string(v, "$.payload.supplier_id")).alias("supplier_id"),
        F.when(is_purchase, _string(v, "$.payload.sock_id")).alias("sock_id"),
        F.when(is_purchase, _integer(v, "$.payload.quantity")).alias("quantity"),
        F.when(is_purchase, _number(v, "$.payload.sock.price")).alias("pair_price"),
        J.is_object(J.member(v, "$.payload")).alias("payload_ok"),
        (J.is_null_or_absent(quantity) | J.is_integer(quantity)).alias("quantity_ok"),
        J.PIN)


def declared_payloads(payloads: DataFrame) -> DataFrame:
    """Messages whose value is JSON with an object payload."""
    return J.keep(payloads, F.col("payload_ok")).drop("payload_ok", "quantity_ok", "pair_price")


def _is_sock_row() -> Column:
    """A string id and supplier_id are required."""
    return (F.col("topic") == SOCK_TOPIC) & F.col("payload_ok") & F.col("id").isNotNull() & F.col("supplier_id").isNotNull()


def _is_purchase_row() -> Column:
    """A string id and sock_id and an integer or null quantity are required."""
    return ((F.col("topic") == PURCHASE_TOPIC) & F.col("payload_ok") & F.col("id").isNotNull() & F.col("sock_id").isNotNull()
            & F.col("quantity_ok"))


def is_row() -> Column:
    """Whether a message becomes a row of its topic's table."""
    return _is_sock_row() | _is_purchase_row()


def sock_payloads(payloads: DataFrame) -> DataFrame:
    """Accepted sock payloads with their message order."""
    return J.keep(payloads, _is_sock_row()).select("id", "price", "type", "supplier_id", *ORDER)


def purchase_payloads(payloads: DataFrame, *more: str) -> DataFrame:
    """Accepted purchase payloads with their message order, and ``more`` of their columns."""
    return J.keep(payloads, _is_purchase_row()).select("id", "sock_id", "quantity", *more, *ORDER)


def row_payloads(payloads: DataFrame) -> DataFrame:
    """Accepted payloads of both topics; fields of the other topic are null."""
    return J.keep(payloads, is_row()).select("topic", "id", *ROW_FIELDS, *ORDER)


def stored_price(price):
    """A unit price as the database stores it: a whole number, halves to even."""
    return F.bround(price, 0).cast("bigint")


def conform_socks(latest: DataFrame) -> DataFrame:
    """Sock rows in the stored table's types."""
    return latest.select("id", stored_price(F.col("price")).alias("price"), "type", "supplier_id")


def sock_rows(payloads: DataFrame) -> DataFrame:
    """The sock table in stored form: per sock id the payload last in
    (timestamp, partition, offset); price rounded to a whole number, halves
    to even."""
    last = latest_by_key(sock_payloads(payloads), ["id"], ORDER, ["price", "type", "supplier_id"])
    return conform_socks(last)


def purchase_rows(payloads: DataFrame) -> DataFrame:
    """The purchase table: per purchase id the payload last in (timestamp,
    partition, offset); a null quantity stays null. Purchases of unknown
    socks are kept."""
    last = latest_by_key(purchase_payloads(payloads), ["id"], ORDER, ["sock_id", "quantity"])
    return last.select("id", "sock_id", "quantity")
