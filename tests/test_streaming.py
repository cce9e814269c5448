"""Continuous jobs: after all input they equal the batch replay, and a stop
and restart from saved progress neither loses nor double counts messages."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hosiery.plans import purchases, results, sales, socks, suppliers, windows
from hosiery.sources import changes, orders
from hosiery.sources.topics import read_landed_stream
from hosiery.streaming import jobs
from hosiery.streaming.state import BatchState
from hosiery.streaming.updates import current, updates
from tests.conftest import assert_same_rows, data_dir, rows_of_spark
from tests.shop import Shop, golden_shop, sale


def split_topic(table: str, pieces: int, folder: str) -> list[str]:
    """Splits a landed table into files that each hold the next slice of
    every partition's offsets, so a file stream delivers each partition in
    offset order. Returns the file paths in delivery order."""
    source = pq.read_table(os.path.join(data_dir("odd"), f"{table}.parquet"))
    df = source.to_pandas()
    df = df.sort_values(["partition", "offset"], kind="stable").reset_index(drop=True)
    rank = df.groupby("partition").cumcount()
    size = df.groupby("partition")["offset"].transform("count")
    df["_piece"] = (rank * pieces // size).astype(int)
    paths = []
    for i in range(pieces):
        part = df[df["_piece"] == i].drop(columns="_piece")
        path = os.path.join(folder, f"{table}-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=source.schema, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def staged(table: str, pieces: int = 3):
    """A topic folder with the first piece present, and the other pieces."""
    stage = tempfile.mkdtemp(prefix="hosiery-stage-")
    files = split_topic(table, pieces, stage)
    topic = tempfile.mkdtemp(prefix="hosiery-topic-")
    return topic, files


def deliver(topic: str, path: str) -> None:
    target = os.path.join(topic, os.path.basename(path))
    with open(path, "rb") as src, open(target, "wb") as dst:
        dst.write(src.read())
    stamp = os.path.getmtime(path)
    os.utime(target, (stamp, stamp))


def run(job, spark, topic, root, **kw):
    job(read_landed_stream(spark, topic, max_files_per_trigger=1), root, **kw).awaitTermination()


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="hosiery-job-")


def test_sock_totals_survive_restart(spark, root):
    topic, files = staged("sale_messages")
    deliver(topic, files[0])
    run(jobs.sock_totals_job, spark, topic, root)
    for f in files[1:]:
        deliver(topic, f)
    run(jobs.sock_totals_job, spark, topic, root)
    streamed = current(spark, root, "sock_totals", ["sock_id"]).select("sock_id", "revenue", "expense", "profit")
    batch = sales.sock_totals(sales_facts_odd(spark)).select("sock_id", "revenue", "expense", "profit")
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(batch), [0])


def sales_facts_odd(spark):
    from hosiery.plans import inputs
    return inputs.sale_facts(spark, data_dir("odd"))


def test_replayed_copies_count_once(spark, root):
    """A file re-delivered under a new name (every message landed again)
    changes nothing."""
    topic, files = staged("sale_messages", pieces=2)
    deliver(topic, files[0])
    deliver(topic, files[1])
    run(jobs.totals_job, spark, topic, root)
    first = rows_of_spark(current(spark, root, "totals", ["scope"]).select("revenue", "expense", "profit"))
    copy = os.path.join(topic, "again.parquet")
    with open(files[0], "rb") as src, open(copy, "wb") as dst:
        dst.write(src.read())
    run(jobs.totals_job, spark, topic, root)
    again = rows_of_spark(current(spark, root, "totals", ["scope"]).select("revenue", "expense", "profit"))
    assert_same_rows(again, first)
    expected = rows_of_spark(sales.overall_totals(sales_facts_odd(spark)))
    assert_same_rows(again, expected)


def test_files_out_of_offset_order_lose_nothing(spark, root):
    topic, files = staged("sale_messages")
    for path in [files[2], files[0], files[2], files[1]]:
        deliver(topic, path)
        run(jobs.sock_totals_job, spark, topic, root)
    got = current(spark, root, "sock_totals", ["sock_id"]).select("sock_id", "revenue")
    assert_same_rows(rows_of_spark(got), rows_of_spark(sales.revenue_per_sock(spark, data_dir("odd")).select("sock_id", "revenue")))


def test_hourly_totals_include_late_sales(spark, root):
    topic, files = staged("sale_messages")
    deliver(topic, files[0])
    run(jobs.hourly_totals_job, spark, topic, root)
    for f in files[1:]:
        deliver(topic, f)
    run(jobs.hourly_totals_job, spark, topic, root)
    got = current(spark, root, "windows", ["window_start"]).select("window_start", "sales", "revenue", "expense", "profit")
    want = windows.hourly_totals(spark, data_dir("odd")).select("window_start", "sales", "revenue", "expense", "profit")
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), [0])


def test_top_type_ranks_all_totals(spark, root):
    topic, files = staged("sale_messages")
    deliver(topic, files[0])
    run(jobs.top_type_job, spark, topic, root)
    for f in files[1:]:
        deliver(topic, f)
    run(jobs.top_type_job, spark, topic, root)
    got = jobs.top_type(spark, root).select("type", "profit")
    assert_same_rows(rows_of_spark(got), rows_of_spark(sales.top_profit_type(spark, data_dir("odd"))))


def test_a_batch_writes_changed_totals_only(spark, root):
    """Sales of two socks, then of one of them, by an invented shop."""
    shop = Shop().sale(0, sale("s1", "k1", 1.0, "LOW_CUT", "p", 3.0, 1)).sale(1, sale("s2", "k2", 1.0, "LOW_CUT", "p", 2.0, 1))
    folder = os.path.join(shop.write(spark), "sale_messages.parquet")
    jobs.sock_totals_job(read_landed_stream(spark, folder), root).awaitTermination()
    later = Shop()
    later.offsets = shop.offsets
    later.sale(2, sale("s3", "k2", 1.0, "LOW_CUT", "p", 5.0, 2))
    spark.read.parquet(os.path.join(later.write(spark), "sale_messages.parquet")).write.mode("append").parquet(folder)
    jobs.sock_totals_job(read_landed_stream(spark, folder), root).awaitTermination()
    changed = {(r["batch"], r["sock_id"], r["profit"]) for r in updates(spark, root, "sock_totals").collect()}
    assert changed == {(0, "k1", 2.0), (0, "k2", 1.0), (1, "k2", 9.0)}


def test_supplier_table_and_list(spark, root):
    topic, files = staged("supplier_changes")
    deliver(topic, files[0])
    run(jobs.supplier_table_job, spark, topic, root)
    for f in files[1:]:
        deliver(topic, f)
    run(jobs.supplier_table_job, spark, topic, root)
    summary = current(spark, root, "supplier_summary", ["id"])
    assert_same_rows(rows_of_spark(changes.current_from_summary(summary)),
                     rows_of_spark(suppliers.load_suppliers(spark, data_dir("odd"))), [0])
    assert_same_rows(rows_of_spark(suppliers.supplier_list_from_summary(summary)),
                     rows_of_spark(suppliers.list_suppliers(spark, data_dir("odd"))))


def test_order_tables(spark, root):
    topic, files = staged("order_messages")
    deliver(topic, files[0])
    run(jobs.order_tables_job, spark, topic, root)
    for f in files[1:]:
        deliver(topic, f)
    run(jobs.order_tables_job, spark, topic, root)
    stored_socks, stored_purchases = jobs.order_tables(spark, root)
    assert_same_rows(rows_of_spark(stored_purchases),
                     rows_of_spark(purchases.load_purchases(spark, data_dir("odd"))), [0])
    assert_same_rows(rows_of_spark(stored_socks),
                     rows_of_spark(purchases.load_socks(spark, data_dir("odd"))), [0])


def _numbers(rows):
    """Result text with its numbers parsed, so they compare within 1e-9."""
    out = []
    for rid, req, text in rows:
        head, sep, tail = (text or "").rpartition("profit: ")
        try:
            out.append((rid, req, head + sep, float(tail)))
        except ValueError:
            out.append((rid, req, text, None))
    return out


def test_result_table_stream_equals_replay(spark, root):
    folders = {t: staged(t) for t in ["sale_messages", "supplier_changes", "order_messages"]}
    for topic, files in folders.values():
        deliver(topic, files[0])

    def once():
        stream = None
        for topic, _ in folders.values():
            s = read_landed_stream(spark, topic, max_files_per_trigger=1)
            stream = s if stream is None else stream.unionByName(s)
        jobs.result_table_job(stream, root).awaitTermination()

    once()
    for topic, files in folders.values():
        for f in files[1:]:
            deliver(topic, f)
    once()
    got = BatchState(spark, root).latest("result").select("id", "requirement", "result")
    want = results.result_table(spark, data_dir("odd"), output=tempfile.mkdtemp(prefix="hosiery-rt-"))
    assert_same_rows(_numbers(rows_of_spark(got)), _numbers(rows_of_spark(want)), [0])


def test_supplier_sale_join_stream(spark, root):
    sale_topic, sale_files = staged("sale_messages", pieces=1)
    sup_topic, sup_files = staged("supplier_changes", pieces=1)
    deliver(sale_topic, sale_files[0])
    deliver(sup_topic, sup_files[0])
    jobs.supplier_sale_join_job(read_landed_stream(spark, sale_topic),
                                read_landed_stream(spark, sup_topic), root).awaitTermination()
    got = spark.read.schema(jobs.PAIR_SCHEMA).parquet(os.path.join(root, "pairs"))
    want = suppliers.supplier_sale_interval_join(spark, data_dir("odd"))
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), [0, 1, 2, 3])


@pytest.mark.parametrize("pieces", [1, 2, 5])
def test_zero_grace_windows_do_not_depend_on_batches(spark, root, pieces):
    topic, files = staged("sale_messages", pieces)
    deliver(topic, files[0])
    run(jobs.zero_grace_hourly_job, spark, topic, root)
    for f in files[1:]:
        deliver(topic, f)
    run(jobs.zero_grace_hourly_job, spark, topic, root)
    got = BatchState(spark, root).latest("windows").select("window_start", "sales", "revenue", "expense", "profit")
    want = windows.hourly_totals_zero_grace(spark, data_dir("odd")).select("window_start", "sales", "revenue", "expense", "profit")
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), [0])


def test_result_table_keeps_whole_messages_out_of_shuffles(spark, root, monkeypatch):
    """Landed copies count once all the same, and each order message is parsed for one table only."""
    shop = golden_shop()
    for rows in shop.tables.values():
        rows += rows[:3]
    parsed, dealt, parse, pick = [], [], orders.order_payloads, jobs.new_messages
    monkeypatch.setattr(orders, "order_payloads", lambda messages, **how: parsed.append(messages.count()) or parse(messages, **how))
    monkeypatch.setattr(jobs, "new_messages", lambda *how: dealt.append(pick(*how)) or dealt[-1])
    folder = shop.write(spark)
    found = rows_of_spark(jobs.result_table_stream(spark, folder, root))
    assert sum(parsed) == len(shop.tables["order_messages"])
    assert "Aggregate" not in dealt[0]._jdf.queryExecution().analyzed().toString()
    monkeypatch.undo()
    assert_same_rows(found, rows_of_spark(results.result_table(spark, folder)), [0])


def test_answers_without_inputs_leave_the_result_table(spark, root):
    def result():
        jobs.result_table_job(read_landed_stream(spark, os.path.join(folder, "order_messages.parquet")), root).awaitTermination()
        return {r["id"] for r in BatchState(spark, root).latest("result").collect()}

    shop = Shop().order_sock(0, "k1", 10.0, "LOW_CUT", "s1").purchase(1, "p1", "k1", 1)
    folder = shop.write(spark)
    assert {"req11_type_LOW_CUT", "req12"} <= result()
    later = Shop()
    later.offsets = shop.offsets
    later.order_sock(2, "k1", None, "LOW_CUT", "s1")
    spark.read.parquet(os.path.join(later.write(spark), "order_messages.parquet")).write.mode("append").parquet(
        os.path.join(folder, "order_messages.parquet"))
    assert not {"req11_type_LOW_CUT", "req12"} & result()


def test_sock_table_and_purchase_averages_survive_restart(spark, root):
    for table, job, name in [("sock_changes", jobs.sock_table_job, "sock"), ("order_messages", jobs.purchase_averages_job, "averages")]:
        topic, files = staged(table)
        deliver(topic, files[0])
        run(job, spark, topic, f"{root}/{name}-job")
        for f in files[1:]:
            deliver(topic, f)
        run(job, spark, topic, f"{root}/{name}-job")
    got = jobs.sock_table(spark, f"{root}/sock-job").select("id", "price", "type", "supplier_id")
    want = socks.list_socks(spark, data_dir("odd")).select("id", "price", "type", "supplier_id")
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), [0])
    averages = {(r["scope"], r["type"]): r["avg_spend"] for r in jobs.latest_averages(spark, f"{root}/averages-job").collect()}
    expected = {("type", r["type"]): r["avg_spend"] for r in purchases.avg_purchase_spend_by_type(spark, data_dir("odd")).collect()}
    expected[("all", None)] = purchases.avg_purchase_spend(spark, data_dir("odd")).first()["avg_spend"]
    assert averages == pytest.approx(expected)
