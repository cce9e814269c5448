"""Reports that follow each key through time, against plain loops over the same rows. All
sales, names and prices are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hosiery.operators import history, scan
from hosiery.operators.history import with_version_in_force
from hosiery.operators.scan import Fold, fold_by_key
from hosiery.plans import facts, purchases, sales
from tests.conftest import assert_same_rows, data_dir, rows_of_spark
from tests.shop import Shop, at, sale


@pytest.mark.parametrize("listed", [0, 9, 64])
def test_version_in_force(spark, monkeypatch, listed):
    monkeypatch.setattr(history, "LISTED_STEPS", listed, raising=False)
    if listed == 64:  # short histories need no running order of all rows
        monkeypatch.setattr(history, "running_aggregate", None)
    draw, versions = random.Random(1), []
    for key in "abcd":
        times = [draw.randint(0, 60) for _ in range(12)]
        if key in "ab":
            times.sort()
        versions += [(key, i, f"{key}{i}", at(times[i]), None if i == 10 else at(times[i + 1])) for i in range(11) if (i + ord(key)) % 4]
    rows = [(draw.choice("aaaaaabcde"), at(draw.randint(-5, 70)), i) for i in range(500)]
    known = spark.createDataFrame(versions, "id string, version int, name string, valid_from timestamp, valid_to timestamp")
    found = with_version_in_force(spark.createDataFrame(rows, "id string, ts timestamp, version int"), "id", "ts", known, ["name"])
    expected = []
    for key, ts, number in rows:
        held = [(v, name) for k, v, name, start, end in versions if k == key and start <= ts and (end is None or ts < end)]
        expected.append((key, ts, number, max(held)[1] if held else None))
    assert_same_rows(rows_of_spark(found), expected, [2])


@pytest.mark.parametrize("how, included", [("sum", True), ("sum", False), ("max", True), ("last", True)])
def test_running_aggregates_cut_large_keys_without_sorting_all_rows(spark, monkeypatch, how, included):
    """One key has most rows, some rows have no key, and many share the first order column."""
    draw = random.Random(3)
    rows = [(draw.choice(["hot"] * 6 + ["a", "b", None]), draw.randint(0, 9), i, draw.choice([None, 1, 2, 5])) for i in range(900)]
    frame = spark.createDataFrame(draw.sample(rows, len(rows)), "key string, at int, nth int, n int")
    monkeypatch.setattr(type(frame), "repartitionByRange", None)  # rows go straight to their chunk's task
    monkeypatch.setattr(scan, "SAMPLED_PER_CHUNK", 20)
    found = scan.running_aggregate(frame, "key", ["at", "nth"], {"so_far": "n"}, how=how, include_current=included, partitions=12, many_keys=True)
    fold = {"sum": sum, "max": max, "last": lambda values: values[-1]}[how]
    expected, seen = [], {}
    for row in sorted(rows, key=lambda r: r[1:3]):
        values = seen.setdefault(row[0], [])
        before = list(values)
        values += [row[3]] if row[3] is not None else []
        counted = values if included else before
        expected.append((*row, fold(counted) if counted else None))
    assert_same_rows(rows_of_spark(found), expected, [2])


def test_a_fold_that_depends_on_order(spark, monkeypatch):
    """Texts joined in order, over stretches of two rows."""
    monkeypatch.setattr(scan, "STRETCH_BITS", 1)
    rows = [("hot", i, chr(97 + i % 26)) for i in range(60)] + [("cold", 1, "z"), ("cold", 0, "y")]
    frame = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), "key string, at int, letter string")
    joined = fold_by_key(frame, "key", ["at"], Fold(F.lit(""), lambda text, row: F.concat(text, row["letter"]), F.concat))
    assert {tuple(r) for r in joined.collect()} == {("hot", 60, "".join(chr(97 + i % 26) for i in range(60))), ("cold", 2, "yz")}


@pytest.mark.parametrize("bits", [1, 16])
def test_longest_run_of_losses(spark, monkeypatch, bits):
    monkeypatch.setattr(scan, "STRETCH_BITS", bits)
    draw, shop, profits = random.Random(3), Shop(), defaultdict(list)
    for i in range(200):
        sock, price, pairs = draw.choice("kkkkm"), draw.choice([1.0, 1.0, 3.0]), draw.choice([1, 1, 1, 1, 0])
        shop.sale(i, sale(f"s{i}", sock, 2.0, "LOW_CUT", "p", price, pairs))
        profits[sock].append((price - 2.0) * pairs)
    longest = {f"loss_run_sock_id_{k}": (len(v), max((len(list(run)) for lost, run in itertools.groupby(v, lambda p: p < 0) if lost), default=0))
               for k, v in profits.items()}
    assert {r["id"]: (r["sales"], r["result"]) for r in sales.custom_fold_report(spark, shop.write(spark)).collect()} == longest


def test_stock_shortfalls(spark):
    shop = Shop().purchase(10, "b1", "k", 5).purchase(20, "b2", "k", 1).purchase(30, "b3", "m", None)
    for when, sale_id, pairs in [(10, "s1", 5), (15, "s2", 2), (20, "s3", 1), (40, "s4", None), (15, "s2", 2)]:
        shop.sale(when, sale(sale_id, "k", 1.0, "LOW_CUT", "p", 2.0, pairs))
    found = {tuple(r) for r in purchases.stock_shortfalls(spark, shop.write(spark)).collect()}
    assert found == {("k", at(15), -2, -2), ("m", None, 0, 0)}


def test_stock_shortfalls_end_with_the_stock_on_hand(spark):
    folder = data_dir("odd")
    found = purchases.stock_shortfalls(spark, folder).select("sock_id", "on_hand")
    assert_same_rows(rows_of_spark(found), rows_of_spark(purchases.stock_on_hand(spark, folder).select("sock_id", "on_hand")), [0])


def test_sale_facts_keep_old_names_and_prices(spark):
    shop = Shop().supplier(0, "p", "old").supplier(20, "p", "new", op="u").supplier_delete(40, "p")
    for when, price in [(5, 7), (25, 9)]:
        shop.sock(when, "k", price, "LOW_CUT", "p")
    for when in (0, 10, 20, 30, 40):
        shop.sale(when, sale(f"s{when}", "k", 7.0, "LOW_CUT", "p", 8.0, 2, name=None))
    shop.sale(50, sale("s10", "k", 7.0, "LOW_CUT", "q", 8.0, 3))
    rows = {r["sale_id"]: (r["sold_at"], r["supplier_name"], r["table_price"], r["profit"]) for r in facts.sale_facts(spark, shop.write(spark)).collect()}
    assert rows == {"s0": (at(0), "old", None, 2.0), "s10": (at(50), None, 9, 3.0), "s20": (at(20), "new", 7, 2.0),
                    "s30": (at(30), "new", 9, 2.0), "s40": (at(40), None, 9, 2.0)}


def test_customer_directory(spark):
    shop = Shop()
    names = ["Émile  Zola", "ÉMILE zola ", "émile zola", "Émile  Zola", "Emile Zola", None, "", " \t", "李 雷", "李　雷"]
    for i, name in enumerate(names):
        shop.sale(i, sale(f"s{i}", "k", 1.0, "LOW_CUT", "p", 2.0, 1, name=name))
    found = {(r["name"], r["spellings"], r["sales"], r["spent"]) for r in sales.customer_directory(spark, shop.write(spark)).collect()}
    assert found == {("Émile  Zola", 3, 4, 8.0), ("Emile Zola", 1, 1, 2.0), (None, 2, 3, 6.0), ("李 雷", 2, 2, 4.0)}


def test_customer_directory_adds_up(spark):
    def totals(frame):
        return tuple(frame.agg(F.sum("sales"), F.sum("pairs"), F.round(F.sum("spent"), 4)).first())
    folder = data_dir("odd")
    assert totals(sales.customer_directory(spark, folder)) == totals(sales.customer_spend(spark, folder))
