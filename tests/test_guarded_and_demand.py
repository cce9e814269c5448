"""Loads that stop at too many malformed messages, sock reconciliation and demand forecasts.
All shops, sales and broken messages are made up for the tests."""

from __future__ import annotations

import pytest

from hosiery.plans import duckdb_sql
from hosiery.plans.purchases import load_purchases, load_socks
from hosiery.plans.shop_tables import reconcile_sock_table, sock_differences
from hosiery.plans.suppliers import load_suppliers
from hosiery.sinks.tables import VersionedTable
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from tests.shop import at, sale


def stored(spark, root, name):
    table = VersionedTable(spark, f"{root}/{name}").read()
    return None if table is None else rows_of_spark(table)


def test_sock_differences(spark):
    columns = "id string, price long, type string, supplier_id string"
    sent = spark.createDataFrame([("same", 1, None, "s"), ("case", 1, "LOW_CUT", "s"), ("price", None, "x", "s"), ("lost", 1, "x", "s")], columns)
    held = spark.createDataFrame([("same", 1, None, "s"), ("case", 1, "low_cut", "s"), ("price", 2, "x", "s"), ("own", 3, "x", "s")], columns)
    found = {r["sock_id"]: (r["problem"], r["sent_price"], r["stored_price"]) for r in sock_differences(sent, held).collect()}
    assert found == {"case": ("differs", 1, 1), "price": ("differs", None, 2), "lost": ("not_stored", 1, None), "own": ("not_sent", None, 3)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_reconciliation_matches_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(rows_of_spark(reconcile_sock_table(spark, path)), rows_of_duck(duck(path), duckdb_sql.RECONCILE_SOCK_TABLE))
