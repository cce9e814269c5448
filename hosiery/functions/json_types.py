"""Exact JSON type checks on parsed message text.

Text is parsed once into a VARIANT (``try_parse_json``), which keeps the JSON
type of every value: a quoted "3" stays a string and 3 stays an integer. A
typed ``from_json`` cannot tell those apart, so validation runs on the variant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = "^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\\(.*\\))$"


def parse(text: Column) -> Column:
    """Variant of the text, null when it is not one JSON value.

    Parsers stop after the first value, so the text is parsed as a member with
    another one behind it: anything that follows the value spoils the whole."""
    whole = F.try_parse_json(enclosed(text))
    return F.when(F.try_variant_get(whole, "$.end", "int") == 1, F.variant_get(whole, "$.v", "variant"))


def enclosed(text: Column) -> Column:
    """The text as member ``v`` of an object whose member ``end`` is 1."""
    return F.concat(F.lit('{"v":'), text, F.lit(',"end":1}'))


def member(v: Column, path: str) -> Column:
    """The variant at ``path`` ('$.a.b'); SQL null when absent."""
    return F.variant_get(v, path, "variant")


def type_name(v: Column) -> Column:
    """JSON type of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>; null when absent."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(type_name(v).startswith("OBJECT"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(type_name(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(type_name(v).rlike(_NUMBER), F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(type_name(v).rlike(_INTEGER), F.lit(False))


def is_null_or_absent(v: Column) -> Column:
    """True for a missing member or an explicit JSON null."""
    return v.isNull() | F.coalesce(type_name(v) == "VOID", F.lit(False))


def get(v: Column, path: str, sql_type: str) -> Column:
    """Typed value at ``path``; null when absent, null or not convertible."""
    return F.try_variant_get(v, path, sql_type)


# Catalyst pushes a filter below the projection that defines its columns and
# inlines the definitions, which would re-parse the JSON text once per check.
# Carrying a nondeterministic column beside the parsed variant, and naming it
# in the filter, keeps the parse in one projection: each message is parsed
# exactly once however many checks and fields read it.
PIN = "_parse_pin"


def with_parsed(df, text: str = "value", alias: str = "_v"):
    """Adds the parsed variant of ``text`` as ``alias`` (plus the pin column)."""
    return df.withColumns({alias: parse(F.col(text)), PIN: F.spark_partition_id()})


def keep(df, condition: Column):
    """Filters rows of a ``with_parsed`` frame without re-parsing, then drops the pin."""
    return df.where(condition & (F.col(PIN) >= 0)).drop(PIN)
