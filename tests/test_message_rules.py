"""Which message values count as JSON, and which change events delete a row."""

from __future__ import annotations

from hosiery.plans import suppliers
from tests.shop import Shop, sale


def test_an_unreadable_change_deletes_nothing(spark):
    shop = Shop().supplier(0, "s1", "a", op="r").supplier(1, "s2", "b")
    shop.add("supplier_changes", "shopdb.public.supplier", 2, '{"payload":{"op":"u","aft', key='{"id":"s1"}')
    shop.supplier_delete(3, "s2")
    folder = shop.write(spark)
    assert [tuple(r) for r in suppliers.load_suppliers(spark, folder).select("id", "name").collect()] == [("s1", "a")]
    assert suppliers.list_suppliers(spark, folder).first()["suppliers"] == "a"
