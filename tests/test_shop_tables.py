"""Stored shop tables, the topic audit and the reports with keys and measures of
the caller's own, on shops made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from hosiery.plans import purchases, sales, shop_tables, socks, suppliers
from hosiery.sources import orders
from tests.conftest import assert_same_rows, data_dir, rows_of_spark
from tests.shop import SUPPLIER_TOPIC, Shop, at, golden_shop, sale


@pytest.fixture(scope="module")
def golden(spark):
    return golden_shop().write(spark)


@pytest.mark.parametrize("since", ["1970-01-01T00:00:00Z", "2026-03-09T00:00:00Z"])
def test_tables_are_the_same_wherever_batches_are_cut(spark, since):
    rows = shop_tables.upsert_shop_tables(spark, data_dir("odd"), since=since)
    for name, want in [("supplier", suppliers.load_suppliers), ("sock", purchases.load_socks), ("purchase", purchases.load_purchases)]:
        expected = want(spark, data_dir("odd"))
        got = rows.where(F.col("table_name") == name).select(expected.columns)
        assert_same_rows(rows_of_spark(got), rows_of_spark(expected), [expected.columns.index("id")])


def test_published_rows_carry_their_schema(spark, golden):
    found = {(r["topic"], r["key"]): json.loads(r["value"]) for r in shop_tables.publish_shop_tables(spark, golden).collect()}
    assert len(found) == 8 + 4 + 4
    sock = found["sock", "k1"]
    assert sock["payload"] == {"id": "k1", "price": 10.0, "type": "INVISIBLE", "supplier_id": "s1"}
    assert [(f["field"], f["type"], f["optional"]) for f in sock["schema"]["fields"]] == [
        ("id", "string", False), ("price", "double", True), ("type", "string", True), ("supplier_id", "string", False)]
    assert found["sale", "x0"]["payload"] == {"id": "x0", "sock_id": "k1", "customer_name": "c0", "price_per_pair": 15.5, "quantity": 2}
    assert found["sale", "x0"]["schema"]["fields"][3] == {"type": "double", "optional": True, "field": "price_per_pair"}


def test_publishing_parses_order_messages_once(spark, golden, monkeypatch):
    calls, parse = [], orders.order_payloads
    monkeypatch.setattr(orders, "order_payloads", lambda *args, **how: calls.append(args) or parse(*args, **how))
    assert shop_tables.publish_shop_tables(spark, golden).where("topic != 'sale'").count() == 4 + 4
    assert len(calls) == 1


def test_custom_metric(spark, golden):
    pairs = {r["id"]: (r["sales"], r["total"]) for r in sales.custom_metric_report(spark, golden).collect()}
    assert pairs == {"pairs_supplier_id_s1": (4, 7.0), "pairs_supplier_id_s2": (4, 18.0)}
    everything = sales.custom_metric_report(spark, golden, F.col("revenue"), F.lit("all"), "r_", "Revenue").collect()
    assert [tuple(r) for r in everything] == [("r_all", "Revenue", 8, 660.0, 82.5)]


def test_customer_type_preference(spark):
    shop = Shop()
    for i, (name, kind, pairs) in enumerate([("a", "LOW_CUT", 3), ("a", "INVISIBLE", 1), ("b", "LOW_CUT", 0), (None, "LOW_CUT", 2)]):
        shop.sale(i, sale(f"x{i}", "k", 1.0, kind, "s", 2.0, pairs, name=name))
    got = {(r["customer_name"], r["type"]): r["share"] for r in sales.customer_type_preference(spark, shop.write(spark)).collect()}
    assert got == {("a", "LOW_CUT"): 0.75, ("a", "INVISIBLE"): 0.25, ("b", "LOW_CUT"): None, (None, "LOW_CUT"): 1.0}


def test_supplier_price_changes(spark):
    shop = Shop()
    for t, (sock, price, supplier) in enumerate([("k1", 10, "s1"), ("k1", 10, "s1"), ("k1", None, "s1"), ("k1", 14, "s1"),
                                                 ("k1", 14, "s2"), ("k1", 9, "s2"), ("k2", 5, "s1")]):
        shop.sock(t, sock, price, "LOW_CUT", supplier)
    rows = {r["supplier_id"]: tuple(r)[1:] for r in socks.supplier_price_changes(spark, shop.write(spark)).collect()}
    assert rows == {"s1": (2, 1, 1, 4.0, 4, None), "s2": (1, 1, 1, -5.0, None, -5)}
