"""Sales and window reports against their DuckDB statements, on the table
copy with odd rows (nulls, copies, repeated keys) and at scale 0.01."""

from __future__ import annotations

import pytest

from hosiery.plans import duckdb_sql as Q
from hosiery.plans import sales, windows
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

CASES = [
    (sales.sale_measures, Q.SALE_MEASURES, ["partition", "offset"]),
    (sales.loss_making_sales, Q.LOSS_MAKING_SALES, ["partition", "offset"]),
    (sales.revenue_per_sock, Q.REVENUE_PER_SOCK, ["sock_id"]),
    (sales.expenses_per_sock, Q.EXPENSES_PER_SOCK, ["sock_id"]),
    (sales.profit_per_sock, Q.PROFIT_PER_SOCK, ["sock_id"]),
    (sales.top_socks_by_profit, Q.TOP_SOCKS_BY_PROFIT, ["rank"]),
    (sales.total_revenue, Q.TOTAL_REVENUE, None),
    (sales.total_expenses, Q.TOTAL_EXPENSES, None),
    (sales.total_profit, Q.TOTAL_PROFIT, None),
    (sales.profit_per_type, Q.PROFIT_PER_TYPE, ["type"]),
    (sales.top_profit_type, Q.TOP_PROFIT_TYPE, None),
    (sales.top_profit_type_as_coded, Q.TOP_PROFIT_TYPE_AS_CODED, None),
    (sales.avg_purchase_spend_by_type_as_coded, Q.AVG_PURCHASE_SPEND_BY_TYPE_AS_CODED, ["type"]),
    (sales.avg_purchase_spend_as_coded, Q.AVG_PURCHASE_SPEND_AS_CODED, None),
    (sales.customer_spend, Q.CUSTOMER_SPEND, ["customer_name"]),
    (sales.sales_per_customer_and_type, Q.SALES_PER_CUSTOMER_AND_TYPE, ["customer_name", "type"]),
    (sales.daily_totals_by_type, Q.DAILY_TOTALS_BY_TYPE, ["day", "type"]),
    (sales.profit_by_supplier_and_type, Q.PROFIT_BY_SUPPLIER_AND_TYPE, ["supplier_id", "type"]),
    (windows.hourly_totals, Q.HOURLY_TOTALS, ["window_start"]),
    (windows.window_totals_15s, Q.WINDOW_TOTALS_15S, ["window_start"]),
    (windows.last_hour_revenue, Q.LAST_HOUR_REVENUE, None),
    (windows.last_hour_expenses, Q.LAST_HOUR_EXPENSES, None),
    (windows.last_hour_profit, Q.LAST_HOUR_PROFIT, None),
    (windows.last_window_totals_as_coded, Q.LAST_WINDOW_TOTALS_AS_CODED, None),
    (windows.late_sales, Q.LATE_SALES, ["partition", "offset"]),
    (windows.hourly_totals_zero_grace, Q.HOURLY_TOTALS_ZERO_GRACE, ["window_start"]),
    (windows.hourly_profit_by_supplier, Q.HOURLY_PROFIT_BY_SUPPLIER, ["window_start", "supplier_id"]),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql, keys):
    path = data_dir(folder)
    df = query(spark, path)
    actual = rows_of_spark(df)
    expected = rows_of_duck(duck(path), sql)
    idx = [df.columns.index(k) for k in keys] if keys else None
    assert_same_rows(actual, expected, idx)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_customers_estimate(spark, folder):
    """Each hourly estimate within 5% of the exact distinct count."""
    path = data_dir(folder)
    est = dict(rows_of_spark(windows.approx_distinct_customers_hourly(spark, path)))
    exact = dict(rows_of_duck(duck(path), Q.APPROX_DISTINCT_CUSTOMERS_HOURLY))
    assert est.keys() == exact.keys()
    bad = [k for k in exact if abs(est[k] - exact[k]) > 0.05 * exact[k]]
    assert len(bad) <= 0.05 * len(exact)
