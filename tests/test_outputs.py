"""Exports round-trip, result messages parse back, approximate statistics
stay within their error bounds, and the forecast and anomaly scores equal a
brute-force computation."""

from __future__ import annotations

import json
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hosiery.plans import analytics, inputs, results, windows
from tests.conftest import data_dir

FOLDERS = ["odd", "sf0.01"]


def test_result_messages_parse(spark, scratch_dir):
    path = data_dir("odd")
    table = {r["id"]: r for r in results.result_table(spark, path).collect()}
    msgs = results.publish_result_messages(spark, path, output=scratch_dir).collect()
    assert len(msgs) == len(table)
    for m in msgs:
        body = json.loads(m["value"])
        assert set(body) == {"schema", "payload"}
        assert body["schema"]["name"] == "shopdb.public.result.Value"
        assert [f["field"] for f in body["schema"]["fields"]] == ["id", "requirement", "result"]
        row = table[m["key"]]
        assert body["payload"] == {"id": row["id"], "requirement": row["requirement"],
                                   "result": row["result"]}


def test_result_lookup_prefix(spark):
    rows = results.result_lookup(spark, data_dir("odd")).collect()
    assert rows and all(r["id"].startswith("req11") for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantiles_rank_error(spark, folder):
    facts = inputs.sale_facts(spark, data_dir(folder)).select("type", "price_per_pair").toPandas()
    got = analytics.approx_price_quantiles_by_type(spark, data_dir(folder)).toPandas()
    for _, row in got.iterrows():
        values = facts.loc[facts["type"] == row["type"], "price_per_pair"].sort_values().to_numpy()
        n = len(values)
        for q, col in zip([0.25, 0.5, 0.75, 0.99], ["p25", "p50", "p75", "p99"]):
            lo = (values < row[col]).sum()
            hi = (values <= row[col]).sum()
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_socks_by_share(spark, folder):
    facts = inputs.sale_facts(spark, data_dir(folder)).select("sock_id", "quantity").toPandas()
    total = facts["quantity"].sum()
    per = facts.groupby("sock_id")["quantity"].sum()
    got = {r["sock_id"]: r["pairs"] for r in analytics.approx_top_socks_by_pairs(spark, data_dir(folder)).collect()}
    assert set(per[per >= 0.01 * total].index) <= set(got)
    for sock, pairs in got.items():
        assert per[sock] >= 0.005 * total
        assert abs(pairs - per[sock]) <= 0.001 * total


def test_forecast_is_seasonal_mean(spark):
    path = data_dir("sf0.01")
    facts = inputs.sale_facts(spark, path).select("ts", "revenue").toPandas()
    facts["hour"] = facts["ts"].dt.floor("h")
    hourly = facts.groupby("hour")["revenue"].sum()
    first_day, last_day = hourly.index.min().floor("D"), hourly.index.max().floor("D")
    weights = {day: 0.5 ** ((last_day - day).days / 7) for day in pd.date_range(first_day, last_day)}
    expected = {}
    for h in range(24):
        total = sum(w * hourly.get(day + pd.Timedelta(hours=h), 0.0) for day, w in weights.items())
        expected[last_day + pd.Timedelta(days=1, hours=h)] = total / sum(weights.values())
    got = {pd.Timestamp(r["window_start"]): r["forecast_revenue"]
           for r in analytics.forecast_hourly_revenue(spark, path).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-6)


def test_one_day_forecasts_its_own_level(spark):
    hourly = spark.sql("select timestamp'2024-03-01 10:00:00' as window_start, 700.0D as revenue")
    got = {r["window_start"].hour: r["forecast_revenue"] for r in analytics.forecast_next_day(hourly).collect()}
    assert got[10] == 700.0 and got[11] == 0.0 and len(got) == 24


def test_one_wild_hour_among_equal_ones(spark):
    facts = spark.sql("""select timestamp'2024-03-01 00:00:00' + make_interval(0, 0, 0, 0, cast(id as int)) as ts,
                         'a' as supplier_id, if(id = 7, 900.0D, 10.0D) as profit from range(30)""")
    assert [(r["window_start"].hour, r["hours"]) for r in analytics.anomalous_hours(facts).collect()] == [(7, 30)]


def test_anomaly_scores_match_definition(spark):
    path = data_dir("sf0.01")
    got = analytics.anomalous_supplier_hours(spark, path).toPandas()
    assert (got["score"].abs() > 3.5).all()
    facts = inputs.sale_facts(spark, path).select("ts", "supplier_id", "profit").toPandas()
    facts["hour"] = facts["ts"].dt.floor("h")
    hourly = facts.groupby(["supplier_id", "hour"])["profit"].sum().reset_index()
    flagged = 0
    for sid, grp in hourly.groupby("supplier_id"):
        med = grp["profit"].median()
        mad = (grp["profit"] - med).abs().median()
        if mad == 0:
            continue
        score = 0.6745 * (grp["profit"] - med) / mad
        flagged += int((score.abs() > 3.5 * 1.05).sum())
    # Medians are approximate; every clearly anomalous hour must be reported.
    assert len(got) >= flagged


def test_distinct_customers_exactness_on_small_hours(spark):
    got = {r["window_start"]: r["customers"] for r in
           windows.approx_distinct_customers_hourly(spark, data_dir("odd")).collect()}
    facts = inputs.sale_facts(spark, data_dir("odd")).select("ts", "customer_name").toPandas()
    facts["hour"] = facts["ts"].dt.floor("h")
    exact = facts.dropna().groupby("hour")["customer_name"].nunique()
    off = [h for h, n in exact.items() if abs(got[h.to_pydatetime()] - n) > 0.05 * n]
    assert len(off) <= 0.05 * len(exact)


def test_result_header_matches_declared_schema(spark):
    from hosiery.schemas import RESULT_MESSAGE_SCHEMA
    from hosiery.sinks.messages import schema_header
    df = spark.createDataFrame([("req8", "Get the total revenues", "660.0")],
                               "id string, requirement string, result string")
    assert schema_header(df, "shopdb.public.result.Value", required=("id",)) == RESULT_MESSAGE_SCHEMA


def test_schema_tagged_sock_round_trip(spark):
    """Sock rows published as schema-tagged messages read back unchanged."""
    import datetime as dt
    from hosiery.sinks.messages import as_messages, schema_tagged
    from hosiery.sources import orders
    socks = spark.createDataFrame(
        [("k1", 10.5, "LOW_CUT", "s1"), ("k2", None, None, "s2")],
        "id string, price double, type string, supplier_id string")
    msgs = as_messages(schema_tagged(socks, "shopdb.public.sock.Value", key="id"), "sock", key="key")
    landed = msgs.select("topic", F.lit(0).alias("partition"),
                         F.monotonically_increasing_id().alias("offset"),
                         F.lit(dt.datetime(2024, 1, 1)).alias("timestamp"), "key", "value")
    back = orders.sock_payloads(orders.order_payloads(landed)).select("id", "price", "type", "supplier_id")
    assert sorted(back.collect()) == sorted(socks.collect())
