"""First-in-first-out costs and stored hourly tables, against plain loops. All sales and
purchases are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from hosiery.plans import hours, inputs, lots, purchases, windows
from tests.conftest import assert_same_rows, data_dir, rows_of_spark
from tests.shop import Shop, at, sale, tagged


def test_lots_match_pair_by_pair(spark):
    draw, bought, sold = random.Random(5), [], []
    for i in range(120):
        sock = draw.choice("kkkkmn")
        if sock != "n":
            bought.append((f"b{i}", sock, draw.choice([None, -2, 0, 1, 3, 9]), at(draw.randint(0, 40)), 0, i, draw.choice([1.0, 2.5, 4.0, 4.0, None])))
        sold.append((f"s{i}", draw.choice("kkkkmn"), draw.choice([0, 1, 2, 5, -1]), at(draw.randint(0, 40)), 0, i))
    shape = "id string, sock_id string, pairs long, ts timestamp, partition int, offset long"
    found = lots.match_lots(spark.createDataFrame(sold, shape), spark.createDataFrame(bought, shape + ", price double"))
    expected = []
    for sock in "kmn":
        queue = [(ts, price) for _, s, n, ts, _, _, price in sorted(bought, key=lambda r: r[3:6]) if s == sock for _ in range(max(n or 0, 0))]
        for name, s, n, ts, _, _ in sorted(sold, key=lambda r: r[3:6]):
            if s == sock:
                pairs = max(n, 0)
                mine, queue = queue[:pairs], queue[pairs:]
                early = sum(when <= ts for when, _ in mine)
                cost = None if any(price is None for _, price in mine) else float(sum(price for _, price in mine))
                expected.append((name, sock, pairs, early, len(mine) - early, pairs - len(mine), cost))
    assert_same_rows(rows_of_spark(found), expected, [0])


def test_only_sales_that_run_on_into_a_later_lot_are_regrouped(spark):
    shape = "id string, sock_id string, pairs long, ts timestamp, partition int, offset long"
    bought = [("b1", "k", 4, at(0), 0, 0, 1.0), ("b2", "k", 3, at(9), 0, 1, None), ("b3", "k", 0, at(9), 0, 2, 5.0)]
    sold = [("s0", "k", 0), ("s1", "k", 3), ("s2", "k", 0), ("s3", "k", 2), ("s4", "k", 1), ("s5", "k", 2), ("s6", "k", 0), ("s7", "k", 1), ("s8", "m", 2)]
    found = lots.match_lots(spark.createDataFrame([(*s, at(5), 0, i) for i, s in enumerate(sold)], shape),
                            spark.createDataFrame(bought, shape + ", price double"))
    assert {tuple(r)[:1] + tuple(r)[2:] for r in found.collect()} == {
        ("s0", 0, 0, 0, 0, 0.0), ("s1", 3, 3, 0, 0, 3.0), ("s2", 0, 0, 0, 0, 0.0), ("s3", 2, 1, 1, 0, None), ("s4", 1, 0, 1, 0, None),
        ("s5", 2, 0, 1, 1, None), ("s6", 0, 0, 0, 0, 0.0), ("s7", 1, 0, 0, 1, 0.0), ("s8", 2, 0, 0, 2, 0.0)}
    grouped = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [sale_id" in line]
    assert len(grouped) == 1 and "Union" in found._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]


def test_costs_come_from_the_purchase_message(spark):
    shop = Shop().purchase(30, "b2", "k", 1)
    shop.add("order_messages", "purchase", 10, tagged("purchase", {"id": "b1", "sock_id": "k", "quantity": 2, "sock": {"price": 1.25}}))
    shop.sale(20, sale("s1", "k", 9.0, "LOW_CUT", "p", 9.0, 2)).sale(21, sale("s2", "k", 9.0, "LOW_CUT", "p", 9.0, 2))
    found = {tuple(r) for r in lots.fifo_sale_costs(spark, shop.write(spark)).collect()}
    assert found == {("s1", "k", 2, 2, 0, 0, 2.5), ("s2", "k", 2, 0, 1, 1, None)}


def test_pairs_never_bought_are_those_missing_from_stock(spark):
    folder = data_dir("odd")
    short = lots.fifo_sale_costs(spark, folder).groupBy("sock_id").agg(F.sum("never_bought").alias("n")).where("n > 0")
    missing = purchases.stock_on_hand(spark, folder).where("on_hand < 0").select("sock_id", (-F.col("on_hand")).alias("n"))
    assert_same_rows(rows_of_spark(short), rows_of_spark(missing), [0])


@pytest.mark.parametrize("span", [1, 24])
def test_active_customers(spark, span):
    draw, shop, seen = random.Random(6), Shop(), []
    for i in range(300):
        hour, name = draw.choice([0, 1, 2, 20, 30, 60]), draw.choice([None, "", "a", "A", "a ", *map(str, range(40))])
        shop.sale(hour * 3600 + i, sale(f"s{i}", "k", 1.0, "LOW_CUT", "p", 2.0, 1, name=name))
        seen.append((hour, name))
    found = {(r.window_start, r.window_end): r.customers for r in hours.active_customers(spark, shop.write(spark), span).collect()}
    assert found == {(at((hour + 1 - span) * 3600), at((hour + 1) * 3600)): len({n for h, n in seen if hour - span < h <= hour and n is not None})
                     for hour, _ in seen}


@pytest.mark.parametrize("share", ["0", "0.1", "1"])
def test_refreshed_totals_equal_those_of_all_messages(spark, share):
    folder = data_dir("odd")
    found = hours.refresh_hourly_totals(spark, folder, share)
    assert_same_rows(rows_of_spark(found.drop("refreshed")), rows_of_spark(windows.hourly_totals(spark, folder)), [0])


def test_only_touched_hours_are_written_again(spark, scratch_dir):
    shop, path = Shop(), os.path.join(scratch_dir, "totals")
    for i, hour in enumerate([0, 1, 2, 3, 0, 1]):
        shop.sale(hour * 3600, sale(f"s{i}", "k", 1.0, "LOW_CUT", "p", 2.0, 1))
    landed = inputs.sale_messages(spark, shop.write(spark))
    hours.write_hours(landed.where("offset < 5"), path)

    for written in (2, 3):
        assert hours.refresh_hours(landed, landed.where("offset = 5"), path).count() == 1
        rows = spark.read.parquet(path)
        assert [r.window_start for r in rows.where(f"written = {written}").collect()] == [at(3600)]
        assert rows.where("written = 1").count() == 4
        assert [r.sales for r in hours.stored_hours(spark, path).orderBy("window_start").collect()] == [2, 2, 1, 1]
