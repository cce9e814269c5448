"""Fixed schemas of the shop's messages and tables, declared once.

Schemas are never inferred: every reader applies these shapes.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The three sock types, in ordinal (code point) order.
SOCK_TYPES = ("INVISIBLE", "LOW_CUT", "OVER_THE_CALF")

# Columns a topic reader sees for one message (the shape of Spark's Kafka
# source after casting key and value to text).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

SOCK_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("type", T.StringType()),
    T.StructField("supplier_id", T.StringType()),
])

# A sale event as the customer app publishes it: bare JSON with an embedded
# snapshot of the sock (its stored unit cost at sale time).
SALE_EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("sock", SOCK_SCHEMA),
    T.StructField("customer_name", T.StringType()),
    T.StructField("price_per_pair", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
])

# Stored table shapes.
SUPPLIER_TABLE = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("name", T.StringType()),
])
SOCK_TABLE = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("price", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("supplier_id", T.StringType(), False),
])
PURCHASE_TABLE = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("sock_id", T.StringType(), False),
    T.StructField("quantity", T.LongType()),
])
SALE_TABLE = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("sock_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("price_per_pair", T.DecimalType(38, 18)),
    T.StructField("quantity", T.LongType()),
])
RESULT_TABLE = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("requirement", T.StringType()),
    T.StructField("result", T.StringType()),
])

# Change-event envelope of the database's change capture. Only the fields
# the jobs read are declared; others are ignored.
def change_envelope(after: T.StructType) -> T.StructType:
    source = T.StructType([
        T.StructField("table", T.StringType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("lsn", T.LongType()),
    ])
    payload = T.StructType([
        T.StructField("before", after),
        T.StructField("after", after),
        T.StructField("source", source),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ])
    return T.StructType([
        T.StructField("schema", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("payload", payload),
    ])


SUPPLIER_IMAGE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])
SOCK_IMAGE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("supplier_id", T.StringType()),
])
SUPPLIER_ENVELOPE = change_envelope(SUPPLIER_IMAGE)
SOCK_ENVELOPE = change_envelope(SOCK_IMAGE)

# Requirement labels of the result table, exactly as the reporting database
# holds them. The three window labels end with the window's ISO-8601 duration.
LABELS = {
    "req2": "List sock suppliers",
    "req5": "Get the revenue per sock pair sale",
    "req6": "Get the expenses per sock pair sale",
    "req7": "Get the profit per sock pair sale",
    "req8": "Get the total revenues",
    "req9": "Get the total expenses",
    "req10": "Get the total profit",
    "req11": "Get the average amount spent in each purchase (by sock type)",
    "req12": "Get the average amount spent in each purchase (for all socks)",
    "req13": "Get the sock type with the highest profit",
    "req14": "Get the total revenue in the last ",
    "req15": "Get the total expenses in the last ",
    "req16": "Get the total profit in the last ",
    "req17": "Get the name of the sock supplier generating the highest profit",
}

# The schema header of result messages, in declared field order. The topic
# prefix is configuration of the table sink.
RESULT_MESSAGE_SCHEMA = {
    "type": "struct",
    "fields": [
        {"type": "string", "optional": False, "field": "id"},
        {"type": "string", "optional": True, "field": "requirement"},
        {"type": "string", "optional": True, "field": "result"},
    ],
    "optional": True,
    "name": "shopdb.public.result.Value",
}
