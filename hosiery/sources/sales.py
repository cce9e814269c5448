"""Sale events: validation, typed rows and the quarantine.

A sale message is well-formed when its value parses as one JSON object whose
``id`` is a string; ``sock`` is an object with string ``id``, numeric
``price``, ``type`` exactly one of the three sock types and string
``supplier_id``; ``price_per_pair`` is a number; ``quantity`` is an integer,
null or absent (null and absent mean 0); ``customer_name`` is a string, null
or absent. Other members are ignored. Every other message is malformed and is
set aside with a reason instead of failing the job (or the job fails on the
first one in strict mode).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hosiery.functions import json_types as J
from hosiery.functions.measures import expense, profit, revenue, spend_as_coded
from hosiery.schemas import SOCK_TYPES
from hosiery.sources.topics import MESSAGE_ID

NULL_VALUE = "null_value"
BAD_JSON = "bad_json"
BAD_FIELD = "bad_field"

# Money of the stored sale table keeps the JSON number's decimal digits.
STORED_MONEY = "decimal(38,18)"


# Typed parse of the fast path. Jackson reports any value it cannot convert
# to the declared type (a quoted number, a fraction for an integer, a string
# for the sock) in ``_corrupt``; such rows go to the exact path.
_FAST_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("sock", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("type", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
    ])),
    T.StructField("customer_name", T.StringType()),
    T.StructField("price_per_pair", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
])
_ENCLOSED_SCHEMA = T.StructType([
    T.StructField("v", _FAST_SCHEMA),
    T.StructField("end", T.IntegerType()),
    T.StructField("_corrupt", T.StringType()),
])
_STRICT = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The stored sale table keeps price_per_pair with the JSON number's decimal
# digits; only that table reads this second, one-field parse.
_EXACT_PRICE_SCHEMA = T.StructType([T.StructField("price_per_pair", T.DecimalType(38, 18))])


def _exact_checks(v: Column) -> Column:
    """Every rule of a well-formed sale, on the exact JSON types."""
    sock = J.member(v, "$.sock")
    quantity = J.member(v, "$.quantity")
    name = J.member(v, "$.customer_name")
    return (
        J.is_string(J.member(v, "$.id"))
        & J.is_object(sock)
        & J.is_string(J.member(v, "$.sock.id"))
        & J.is_number(J.member(v, "$.sock.price"))
        & F.coalesce(J.get(v, "$.sock.type", "string").isin(*SOCK_TYPES), F.lit(False))
        & J.is_string(J.member(v, "$.sock.supplier_id"))
        & J.is_number(J.member(v, "$.price_per_pair"))
        & (J.is_null_or_absent(quantity) | J.is_integer(quantity))
        & (J.is_null_or_absent(name) | J.is_string(name))
    )


def _reads_like_literal(text: Column) -> Column:
    """True when a text read for a string field could have come from a JSON
    number, boolean, object or array (the typed parse renders those as text)."""
    number = "^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][-+]?[0-9]+)?$"
    return F.coalesce(text.rlike(number) | text.startswith("{") | text.startswith("[")
                      | text.isin("true", "false"), F.lit(False))


def _needs_exact(enclosed: Column) -> Column:
    """Rows whose typed parse cannot prove the JSON types of the fields."""
    j = enclosed["v"]
    price = j["sock"]["price"]
    return (j.isNull() | ~enclosed["end"].eqNullSafe(1) | enclosed["_corrupt"].isNotNull()
            | _reads_like_literal(j["id"]) | _reads_like_literal(j["sock"]["id"])
            | _reads_like_literal(j["sock"]["supplier_id"])
            | _reads_like_literal(j["customer_name"])
            | _not_finite(price) | _not_finite(j["price_per_pair"]))


def _not_finite(x: Column) -> Column:
    """NaN or infinite: the typed parse reads those from quoted text."""
    return F.coalesce(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(False))


def _fast_ok(j: Column) -> Column:
    sock = j["sock"]
    return (j["id"].isNotNull() & sock.isNotNull() & sock["id"].isNotNull()
            & sock["price"].isNotNull() & F.coalesce(sock["type"].isin(*SOCK_TYPES), F.lit(False))
            & sock["supplier_id"].isNotNull() & j["price_per_pair"].isNotNull())


def classify_sale_messages(messages: DataFrame) -> DataFrame:
    """Every message with ``reason`` (null when well-formed) and its typed fields.

    Output: topic, partition, offset, ts, value, reason, id, sock,
    customer_name, price_per_pair, quantity, price_per_pair_exact and the
    parse pin (filter with ``well_formed`` / ``quarantine_rows``).

    Two paths give one answer. A typed ``from_json`` with the fixed schema
    decides almost every message. Where it cannot prove the JSON types (a
    conversion failed, or a string field reads like a number, boolean,
    object or array), the message is parsed again as a VARIANT, which keeps
    exact JSON types; only those rows pay for the second parse.
    """
    base = messages.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), "value",
        F.from_json(J.enclosed(F.col("value")), _ENCLOSED_SCHEMA, _STRICT).alias("_j"),
        F.spark_partition_id().alias(J.PIN))
    j = F.col("_j")["v"]
    exact = F.col("value").isNotNull() & _needs_exact(F.col("_j"))
    # Pinned again so filters on the outputs stay above this projection too.
    staged = base.select(*[c for c in base.columns if c != J.PIN], exact.alias("_exact"),
                         F.when(exact, J.parse(F.col("value"))).alias("_v"),
                         F.spark_partition_id().alias(J.PIN))
    v, x = F.col("_v"), F.col("_exact")
    reason = (F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
              .when(x & ~J.is_object(v), F.lit(BAD_JSON))
              .when(x & ~_exact_checks(v), F.lit(BAD_FIELD))
              .when(~x & ~_fast_ok(j), F.lit(BAD_FIELD)))

    def pick(exact_value: Column, fast_value: Column) -> Column:
        return F.when(x, exact_value).otherwise(fast_value)

    sock = F.struct(
        pick(J.get(v, "$.sock.id", "string"), j["sock"]["id"]).alias("id"),
        pick(J.get(v, "$.sock.price", "double"), j["sock"]["price"]).alias("price"),
        pick(J.get(v, "$.sock.type", "string"), j["sock"]["type"]).alias("type"),
        pick(J.get(v, "$.sock.supplier_id", "string"), j["sock"]["supplier_id"]).alias("supplier_id"))
    exact_price = pick(J.get(v, "$.price_per_pair", STORED_MONEY),
                       F.from_json("value", _EXACT_PRICE_SCHEMA)["price_per_pair"])
    return staged.select(
        "topic", "partition", "offset", "ts", "value", reason.alias("reason"),
        pick(J.get(v, "$.id", "string"), j["id"]).alias("id"),
        sock.alias("sock"),
        pick(J.get(v, "$.customer_name", "string"), j["customer_name"]).alias("customer_name"),
        pick(J.get(v, "$.price_per_pair", "double"), j["price_per_pair"]).alias("price_per_pair"),
        F.coalesce(pick(J.get(v, "$.quantity", "bigint"), j["quantity"]),
                   F.lit(0).cast("bigint")).alias("quantity"),
        exact_price.alias("price_per_pair_exact"),
        J.PIN)


def well_formed(classified: DataFrame, strict: bool = False) -> DataFrame:
    """Only the well-formed messages. In strict mode the run fails on the
    first malformed message instead."""
    if strict:
        classified = classified.withColumn(
            "reason", F.coalesce(F.when(F.col("reason").isNotNull(), F.raise_error(
                F.format_string("malformed sale message at partition %s offset %s: %s",
                                F.col("partition"), F.col("offset"), F.col("reason")))),
                F.col("reason")))
    return J.keep(classified, F.col("reason").isNull()).drop("reason")


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Malformed messages with the reason they were rejected."""
    return (J.keep(classified, F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "ts", "value", "reason"))


def sale_facts(messages: DataFrame, dedupe: bool = True, strict: bool = False) -> DataFrame:
    """Well-formed sales as flat fact rows, each message once.

    Columns: partition, offset, ts, sale_id, sock_id, type, supplier_id,
    customer_name, unit_cost, price_per_pair, quantity, revenue, expense,
    profit, spend_as_coded. Landed copies are removed after the rows are
    narrowed, so the de-duplicating shuffle moves only these columns.
    """
    facts = _flat(well_formed(classify_sale_messages(messages), strict=strict))
    return _measured(facts.dropDuplicates(MESSAGE_ID) if dedupe else facts)


def sorted_sales(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``sale_facts`` and those of ``quarantine_rows``, each message once,
    from a single parse. What it gives is checkpointed; only malformed messages keep
    their text."""
    classified = classify_sale_messages(messages)
    malformed = F.col("reason").isNotNull()
    both = (classified.withColumn("value", F.when(malformed, F.col("value")))
            .drop("price_per_pair_exact", J.PIN).checkpoint())
    return (_measured(_flat(both.where(~malformed)).dropDuplicates(MESSAGE_ID)),
            both.where(malformed).dropDuplicates(MESSAGE_ID).select(
                "topic", "partition", "offset", "ts", "value", "reason"))


def _flat(sales: DataFrame) -> DataFrame:
    return sales.select(
        "topic", "partition", "offset", "ts",
        F.col("id").alias("sale_id"),
        F.col("sock.id").alias("sock_id"),
        F.col("sock.type").alias("type"),
        F.col("sock.supplier_id").alias("supplier_id"),
        "customer_name",
        F.col("sock.price").alias("unit_cost"),
        "price_per_pair", "quantity")


def _measured(facts: DataFrame) -> DataFrame:
    return facts.select(
        "partition", "offset", "ts", "sale_id", "sock_id", "type", "supplier_id",
        "customer_name", "unit_cost", "price_per_pair", "quantity",
        revenue().alias("revenue"), expense().alias("expense"), profit().alias("profit"),
        spend_as_coded().alias("spend_as_coded"))
