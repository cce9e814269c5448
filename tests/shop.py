"""Builders of small landed topic tables for tests. All names, ids and
amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import SparkSession

from hosiery.schemas import MESSAGE_SCHEMA

BASE = dt.datetime(2024, 1, 1, 0, 0, 0)
SUPPLIER_TOPIC = "shopdb.public.supplier"
SOCK_TOPIC = "shopdb.public.sock"


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def sale(sale_id, sock_id, price, sock_type, supplier_id, ppp, qty, name="c", **extra):
    body = {"id": sale_id,
            "sock": {"id": sock_id, "price": price, "type": sock_type, "supplier_id": supplier_id},
            "customer_name": name, "price_per_pair": ppp}
    if qty is not ...:
        body["quantity"] = qty
    body.update(extra)
    return json.dumps(body)


def change(table: str, op: str, after: dict | None, before: dict | None = None) -> str:
    return json.dumps({"schema": {"name": f"shopdb.public.{table}.Envelope"},
                       "payload": {"before": before, "after": after, "op": op,
                                   "source": {"table": table, "snapshot": "false"}}})


def tagged(topic: str, payload: dict) -> str:
    return json.dumps({"schema": {"type": "struct", "name": f"shopdb.public.{topic}.Value"},
                       "payload": payload})


class Shop:
    """Collects messages per topic table and writes them as a data folder."""

    def __init__(self):
        self.tables: dict[str, list[tuple]] = {
            "sale_messages": [], "supplier_changes": [], "sock_changes": [], "order_messages": []}
        self.offsets: dict[tuple, int] = {}

    def add(self, table, topic, t, value, key=None, partition=0):
        off = self.offsets.get((table, topic, partition), 0)
        self.offsets[(table, topic, partition)] = off + 1
        self.tables[table].append((topic, partition, off, at(t), key, value))
        return self

    def sale(self, t, value, partition=0):
        return self.add("sale_messages", "customer.sale", t, value, partition=partition)

    def supplier(self, t, sid, name, op="c"):
        value = change("supplier", op, {"id": sid, "name": name})
        return self.add("supplier_changes", SUPPLIER_TOPIC, t, value, key=json.dumps({"id": sid}))

    def supplier_delete(self, t, sid):
        key = json.dumps({"id": sid})
        self.add("supplier_changes", SUPPLIER_TOPIC, t, change("supplier", "d", None, {"id": sid}), key=key)
        return self.add("supplier_changes", SUPPLIER_TOPIC, t, None, key=key)

    def sock(self, t, kid, price, sock_type, sid, op="c"):
        value = change("sock", op, {"id": kid, "price": price, "type": sock_type, "supplier_id": sid})
        return self.add("sock_changes", SOCK_TOPIC, t, value, key=json.dumps({"id": kid}))

    def order_sock(self, t, kid, price, sock_type, sid):
        payload = {"id": kid, "price": price, "type": sock_type, "supplier_id": sid}
        return self.add("order_messages", "sock", t, tagged("sock", payload))

    def purchase(self, t, pid, kid, qty):
        payload = {"id": pid, "sock_id": kid, "quantity": qty, "sock": {"id": kid}}
        return self.add("order_messages", "purchase", t, tagged("purchase", payload))

    def write(self, spark: SparkSession, folder: str | None = None) -> str:
        folder = folder or tempfile.mkdtemp(prefix="hosiery-shop-")
        for name, rows in self.tables.items():
            df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
            df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
        return folder


def golden_shop() -> Shop:
    """Three suppliers, four socks with one purchase each, eight sales."""
    shop = Shop()
    shop.supplier(0, "s1", "test 1").supplier(5, "s2", "test 2").supplier(6, "s3", "test 3")
    socks = {"k1": (10, "INVISIBLE", "s1"), "k2": (20, "LOW_CUT", "s1"),
             "k3": (5, "OVER_THE_CALF", "s2"), "k4": (40, "INVISIBLE", "s2")}
    for i, (kid, (price, kind, sid)) in enumerate(socks.items()):
        shop.sock(-100 + i, kid, price, kind, sid)
        shop.order_sock(-100 + i, kid, float(price), kind, sid)
    for i, (kid, qty) in enumerate([("k1", 10), ("k2", 5), ("k3", 0), ("k4", 3)]):
        shop.purchase(-50 + i, f"p{i}", kid, qty)
    sales = [(1, "k1", 15.5, 2), (14, "k2", 70, 4), (15, "k3", 6.25, 8), (29, "k1", 12, 0),
             (30, "k2", 21, 1), (35, "k4", 50, 3), (36, "k3", 9, 5), (50, "k4", 41.5, 2)]
    for seq, (t, kid, ppp, qty) in enumerate(sales):
        price, kind, sid = socks[kid]
        shop.sale(t, sale(f"x{seq}", kid, float(price), kind, sid, ppp, qty, name=f"c{seq}"))
    return shop
