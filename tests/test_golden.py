"""Small hand-built shop with known answers, and the edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hosiery.plans import purchases, results, sales, socks, suppliers, windows
from hosiery.plans import inputs
from hosiery.sources import sales as S
from tests.shop import Shop, at, golden_shop, sale


@pytest.fixture(scope="module")
def golden(spark):
    return golden_shop().write(spark)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_per_sock_totals(spark, golden):
    assert as_map(sales.revenue_per_sock(spark, golden), "sock_id", "revenue") == \
        {"k1": 31, "k2": 301, "k3": 95, "k4": 233}
    assert as_map(sales.expenses_per_sock(spark, golden), "sock_id", "expense") == \
        {"k1": 20, "k2": 100, "k3": 65, "k4": 200}
    assert as_map(sales.profit_per_sock(spark, golden), "sock_id", "profit") == \
        {"k1": 11, "k2": 201, "k3": 30, "k4": 33}


def test_totals_and_types(spark, golden):
    assert one(sales.total_revenue(spark, golden))["revenue"] == 660
    assert one(sales.total_expenses(spark, golden))["expense"] == 385
    assert one(sales.total_profit(spark, golden))["profit"] == 275
    top = one(sales.top_profit_type(spark, golden))
    assert (top["type"], top["profit"]) == ("LOW_CUT", 201)
    coded = one(sales.top_profit_type_as_coded(spark, golden))
    assert (coded["type"], coded["profit"]) == ("INVISIBLE", 44)


def test_purchase_averages(spark, golden):
    assert as_map(purchases.avg_purchase_spend_by_type(spark, golden), "type", "avg_spend") == \
        {"INVISIBLE": 110, "LOW_CUT": 100, "OVER_THE_CALF": 0}
    assert one(purchases.avg_purchase_spend(spark, golden))["avg_spend"] == 80
    assert as_map(sales.avg_purchase_spend_by_type_as_coded(spark, golden), "type", "avg_spend") == \
        {"INVISIBLE": 26.75, "LOW_CUT": 22.5, "OVER_THE_CALF": 11.5}
    assert one(sales.avg_purchase_spend_as_coded(spark, golden))["avg_spend"] == 21.875


def test_windows(spark, golden):
    last = one(windows.last_hour_profit(spark, golden))
    assert last["profit"] == 275 and last["window_start"] == at(0)
    w15 = {r["window_start"]: (r["revenue"], r["expense"], r["profit"])
           for r in windows.window_totals_15s(spark, golden).collect()}
    assert w15 == {at(0): (311, 100, 211), at(15): (50, 40, 10), at(30): (216, 165, 51),
                   at(45): (83, 80, 3)}
    coded = one(windows.last_window_totals_as_coded(spark, golden))
    assert (coded["revenue"], coded["expense"], coded["profit"]) == (83, 80, 3)


def test_suppliers(spark, golden):
    assert one(suppliers.list_suppliers(spark, golden))["suppliers"] == "test 1, test 2, test 3"
    top = one(suppliers.top_profit_supplier(spark, golden))
    assert (top["name"], top["profit"]) == ("test 1", 212)
    coded = one(suppliers.top_profit_supplier_as_coded(spark, golden))
    assert (coded["name"], coded["profit"]) == ("test 2", 40)


def test_interval_join_bounds(spark, golden):
    pairs = suppliers.supplier_sale_interval_join(spark, golden).collect()
    assert sorted(r["sale_offset"] for r in pairs) == [0, 1, 2, 3, 4, 5]
    running = as_map(suppliers.running_supplier_profit(spark, golden), "offset", "running_profit")
    assert [running[i] for i in range(6)] == [11, 211, 10, 211, 212, 40]


def test_result_table_rows(spark, golden, scratch_dir):
    rows = as_map(results.result_table(spark, golden, output=scratch_dir), "id", "result")
    assert rows["req2"] == "test 1, test 2, test 3"
    assert rows["req5_sock_id_k2"] == "301.0"
    assert rows["req8"] == "660.0" and rows["req9"] == "385.0" and rows["req10"] == "275.0"
    assert rows["req11_type_INVISIBLE"] == "110.0" and rows["req12"] == "80.0"
    assert rows["req13"] == "type: LOW_CUT, profit: 201.0"
    assert rows["req14"] == "660.0" and rows["req16"] == "275.0"
    assert rows["req17"] == "supplier: test 1, profit: 212.0"
    labels = as_map(results.result_table(spark, golden), "id", "requirement")
    assert labels["req14"] == "Get the total revenue in the last PT1H"
    assert len(rows) == 1 + 3 * 4 + 3 + 3 + 1 + 1 + 3 + 1


def test_java_number_text(spark):
    from hosiery.functions.text import java_double_text
    df = spark.createDataFrame([(660.0,), (12345678.9,), (0.0001,), (-3.5,)], "x double")
    got = [r[0] for r in df.select(java_double_text(F.col("x"))).collect()]
    assert got == ["660.0", "1.23456789E7", "1.0E-4", "-3.5"]


def test_late_rows_zero_grace(spark):
    shop = Shop()
    for t, value in [(10, 1), (3, 2), (15, 4), (14, 8), (29, 16), (16, 32)]:
        shop.sale(t, sale(f"x{t}", "k", 1.0, "LOW_CUT", "s", float(value), 1))
    folder = shop.write(spark)
    facts = inputs.sale_facts(spark, folder)
    late = windows.late_sales_rows(facts, 15).collect()
    assert [r["ts"] for r in late] == [at(14)]
    kept = windows.flag_late(facts, 15).where(~F.col("late"))
    totals = {r["window_start"]: r["revenue"] for r in windows.window_totals(
        kept.drop("window_start", "stream_time", "late"), 15).collect()}
    assert totals == {at(0): 3, at(15): 52}


def test_ties_and_losses(spark):
    shop = Shop()
    shop.sale(1, sale("a", "k1", 10.0, "LOW_CUT", "s1", 5.0, 2))       # -10
    shop.sale(2, sale("b", "k2", 10.0, "INVISIBLE", "s2", 5.0, 2))     # -10, ties
    shop.sale(3, sale("c", "k3", 10.0, "OVER_THE_CALF", "s3", 1.0, 2))  # -18
    folder = shop.write(spark)
    top = one(sales.top_profit_type(spark, folder))
    assert (top["type"], top["profit"]) == ("INVISIBLE", -10)
    sup = one(suppliers.top_profit_supplier(spark, folder))
    assert (sup["supplier_id"], sup["name"], sup["profit"]) == ("s1", None, -10)


def test_unknown_supplier_prints_null(spark, scratch_dir):
    shop = Shop()
    shop.sale(1, sale("a", "k1", 10.0, "LOW_CUT", "ghost", 15.0, 2))
    rows = as_map(results.result_table(spark, shop.write(spark), output=scratch_dir), "id", "result")
    assert rows["req17"] == "supplier: null, profit: 10.0"
    assert "req2" not in rows and "req11_type_LOW_CUT" not in rows and "req12" not in rows


def test_rename_and_delete(spark):
    shop = Shop()
    shop.supplier(0, "s1", "a", op="r").supplier(1, "s2", "z").supplier(2, "s1", "b", op="u")
    shop.supplier_delete(3, "s2")
    folder = shop.write(spark)
    assert one(suppliers.list_suppliers(spark, folder))["suppliers"] == "b"
    assert one(suppliers.list_suppliers_as_coded(spark, folder))["suppliers"] == "a, z, b"
    assert as_map(suppliers.load_suppliers(spark, folder), "id", "name") == {"s1": "b"}
    hist = {(r["supplier_id"], r["version"]): (r["name"], r["valid_from"], r["valid_to"])
            for r in suppliers.supplier_name_history(spark, folder).collect()}
    assert hist == {("s1", 1): ("a", at(0), at(2)), ("s1", 2): ("b", at(2), None),
                    ("s2", 1): ("z", at(1), at(3))}


def test_rounding_of_stored_prices(spark):
    shop = Shop()
    for i, price in enumerate([2.5, 2.7, 3.5]):
        shop.order_sock(i, f"k{i}", price, "LOW_CUT", "s1")
    prices = as_map(purchases.load_socks(spark, shop.write(spark)), "id", "price")
    assert prices == {"k0": 2, "k1": 3, "k2": 4}


def test_landed_copies_count_once(spark):
    shop = Shop()
    shop.sale(1, sale("a", "k", 10.0, "LOW_CUT", "s", 12.0, 1))
    shop.tables["sale_messages"].append(shop.tables["sale_messages"][0])
    folder = shop.write(spark)
    assert one(sales.total_revenue(spark, folder))["revenue"] == 12


def test_empty_input_has_no_rows(spark, scratch_dir):
    folder = Shop().write(spark)
    assert sales.total_revenue(spark, folder).count() == 0
    assert sales.top_profit_type(spark, folder).count() == 0
    assert windows.last_hour_revenue(spark, folder).count() == 0
    assert results.result_table(spark, folder, output=scratch_dir).count() == 0


def test_snapshot_price_mismatch_and_orphans(spark):
    shop = Shop()
    shop.supplier(0, "s1", "one")
    shop.sock(0, "k1", 10, "LOW_CUT", "s1").sock(100, "k1", 12, "LOW_CUT", "s1", op="u")
    shop.sale(50, sale("a", "k1", 10.0, "LOW_CUT", "s1", 15.0, 1))    # matches version 1
    shop.sale(150, sale("b", "k1", 10.0, "LOW_CUT", "s1", 15.0, 1))   # stale snapshot
    shop.sale(160, sale("c", "k9", 10.0, "LOW_CUT", "s9", 15.0, 1))   # unknown sock and supplier
    folder = shop.write(spark)
    mism = {r["offset"]: r["table_price"] for r in socks.snapshot_price_mismatch(spark, folder).collect()}
    assert mism == {1: 12, 2: None}
    orphans = {r["offset"]: r["missing"] for r in socks.orphan_sales(spark, folder).collect()}
    assert orphans == {2: "both"}
