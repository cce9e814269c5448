"""Message sinks: landed topic tables and live topics."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field types of schema-tagged messages (the table sink's JSON schema names).
_CONNECT_TYPES = {
    T.StringType: "string", T.LongType: "int64", T.IntegerType: "int32",
    T.DoubleType: "double", T.FloatType: "float", T.DecimalType: "double", T.BooleanType: "boolean",
}


def schema_header(df: DataFrame, schema_name: str, required: tuple[str, ...] = (),
                  meanings: dict[str, dict] | None = None) -> dict:
    """The ``schema`` member of a schema-tagged message for ``df``'s columns,
    in column order; columns in ``required`` are not optional. ``meanings`` adds
    members to the columns it names."""
    fields = []
    for f in df.schema.fields:
        kind = next((name for cls, name in _CONNECT_TYPES.items() if isinstance(f.dataType, cls)),
                    "string")
        fields.append({"type": kind, "optional": f.name not in required,
                       **(meanings or {}).get(f.name, {}), "field": f.name})
    return {"type": "struct", "fields": fields, "optional": True, "name": schema_name}


def schema_tagged(df: DataFrame, schema_name: str, key: str | None = None,
                  required: tuple[str, ...] = (), meanings: dict[str, dict] | None = None) -> DataFrame:
    """Rows as schema-tagged messages ``{"schema": …, "payload": row}`` (nulls
    written out), keyed by ``key`` when given, for a table sink that stores
    each payload in the table the schema names."""
    header = json.dumps(schema_header(df, schema_name, required, meanings), separators=(",", ":"))
    payload = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    value = F.concat(F.lit('{"schema":' + header + ',"payload":'), payload, F.lit("}"))
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), value.alias("value"))


def as_messages(df: DataFrame, topic: str, value: str = "value", key: str | None = None) -> DataFrame:
    """Shapes rows as topic messages (topic, key, value); partition, offset and
    timestamp are assigned by the broker or carried over when present."""
    cols = [F.lit(topic).alias("topic"),
            (F.col(key) if key else F.lit(None).cast("string")).alias("key"),
            F.col(value).alias("value")]
    carried = [c for c in ("partition", "offset", "timestamp") if c in df.columns]
    return df.select(*cols, *carried)


def write_topic_folder(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Appends messages to a landed topic folder (Parquet), the shape the
    readers consume."""
    messages.write.mode(mode).parquet(path)


def write_kafka(messages: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    """Sends messages to a broker (needs the Spark Kafka connector). Records
    are keyed by ``key`` so a compacted topic or table sink upserts by it."""
    writer = (messages.select("topic", "key", "value").write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
