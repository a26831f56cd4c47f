"""Streaming forms equal the batch forms when input arrives in several micro-batches,
and resume from their checkpoints without losing or repeating output."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from conftest import make_log
from test_worked_examples import CUSTOMERS, LOGINS, ORDERS
from tidelog.operators import processor
from tidelog.schemas import LOGIN
from tidelog.sources import logs
from tidelog.streaming import jobs, stateful


def _stage(spark, rows, topic, folder, i):
    make_log(spark, rows, topic).coalesce(1).write.parquet(f"{folder}/slice-{i:03d}")


def _dirs():
    base = tempfile.mkdtemp(prefix="tidelog-stream-")
    return base + "/src_a", base + "/src_b", base + "/out", base + "/ck"


def test_display_orders_in_time_slices_with_restart(spark):
    csrc, osrc, out, ck = _dirs()
    # Customer records go to the slice of their effective time, orders to the
    # slice of their own time; slices end at t=30 and t=60.
    cust_slices = [CUSTOMERS[0:2], CUSTOMERS[2:6], CUSTOMERS[6:8]]
    order_slices = [ORDERS[0:3], ORDERS[3:7], ORDERS[7:]]
    for i in range(2):
        _stage(spark, cust_slices[i], "customer-events-v1", csrc, i)
        _stage(spark, order_slices[i], "order-events-v1", osrc, i)
    jobs.run_display_orders(spark, csrc, osrc, out, ck, max_files=1)
    first = spark.read.parquet(out).count()
    assert first == 4
    _stage(spark, cust_slices[2], "customer-events-v1", csrc, 2)
    _stage(spark, order_slices[2], "order-events-v1", osrc, 2)
    jobs.run_display_orders(spark, csrc, osrc, out, ck, max_files=1)
    got = sorted((r["order_offset"], r["orderId"], r["customerName"]) for r in spark.read.parquet(out).collect())
    assert got == [(1, "o1", "Ada"), (2, "o2", "Ada L"), (4, "o1", "Ada L"), (5, "o4", None),
                   (8, "o7", "Bo"), (9, "o8", "Bo"), (15, "o14", "Ada III")]
    state = {r["key"]: (r["tombstone"], r["customerName"]) for r in stateful.read_state(spark, ck).collect()}
    assert state == {"c1": (False, "Ada III"), "c2": (False, "Bo"), "c3": (False, None)}


def test_customer_table_stream(spark):
    src, _, out, ck = _dirs()
    for i, part in enumerate([CUSTOMERS[0:3], CUSTOMERS[3:6], CUSTOMERS[6:]]):
        _stage(spark, part, "customer-events-v1", src, i)
    jobs.run_customer_table(spark, src, out, ck, max_files=1)
    got = sorted(tuple(r) for r in jobs.customer_table_from_changes(spark.read.parquet(out)).collect())
    assert got == [("c1", "c1", "Ada III"), ("c2", "other", "Bo"), ("c3", "c3", None)]


def test_login_counts_across_batches_and_restart(spark):
    src, _, out, ck = _dirs()
    slices = [LOGINS[0:3], LOGINS[3:6], LOGINS[6:]]
    for i in range(2):
        _stage(spark, slices[i], "login-events-v1", src, i)
    jobs.run_login_count_events(spark, src, out, ck, max_files=1)
    _stage(spark, slices[2] + slices[2], "login-events-v1", src, 2)  # re-delivered copies
    jobs.run_login_count_events(spark, src, out, ck, max_files=1)
    got = sorted((r["offset"], r["userId"], r["count"], r["value"]) for r in spark.read.parquet(out).collect())
    assert got == [(0, "a", 1, '{"userId":"a","count":1}'), (1, "b", 1, '{"userId":"b","count":1}'),
                   (2, "a", 2, '{"userId":"a","count":2}'), (3, "a", 3, '{"userId":"a","count":3}'),
                   (7, "b", 2, '{"userId":"b","count":2}')]
    state = {r["key"]: r["count"] for r in stateful.read_state(spark, ck).collect()}
    assert state == {"a": 3, "b": 2}


def test_login_counts_seeded(spark):
    src, _, out, ck = _dirs()
    _stage(spark, LOGINS, "login-events-v1", src, 0)
    seed = spark.createDataFrame([("a", 10), ("zz", 4)], "key string, count long")
    jobs.run_login_count_events(spark, src, out, ck, seed=seed)
    got = sorted((r["offset"], r["userId"], r["count"]) for r in spark.read.parquet(out).collect())
    assert got == [(0, "a", 11), (1, "b", 1), (2, "a", 12), (3, "a", 13), (7, "b", 2)]


def test_processor_and_fold_streams(spark):
    src, _, out, ck = _dirs()
    for i, part in enumerate([LOGINS[0:4], LOGINS[4:]]):
        _stage(spark, part, "login-events-v1", src, i)
    jobs.run_login_processor(spark, src, out, ck, max_files=1)
    got = sorted((r["offset"], r["key"], r["count"]) for r in spark.read.parquet(out).collect())
    assert got == [(0, "a", 1), (1, "b", 1), (2, "a", 2), (3, "a", 3), (5, "b", 2), (7, "b", 3)]
    src2, _, out2, ck2 = _dirs()
    for i, part in enumerate([LOGINS[0:4], LOGINS[4:]]):
        _stage(spark, part, "login-events-v1", src2, i)
    jobs.run_login_fold(spark, src2, out2, ck2, max_files=1)
    folded = {r["key"]: r["folded"] for r in jobs.latest_per_key(spark.read.parquet(out2), "folded").collect()}
    expect = {}
    for k, offs in (("a", [0, 2, 3]), ("b", [1, 7])):
        acc = 0
        for o in offs:
            acc = (acc * 31 + o) % 1000003
        expect[k] = acc
    assert folded == expect


def test_lookup_state_rows_keep_batch_order(spark):
    # Within one micro-batch an order sees only customer records in effect at its time.
    csrc, osrc, out, ck = _dirs()
    _stage(spark, [(0, 50, "c1", '{"customerId":"c1","customerName":"First"}'),
                   (1, 10, "c1", '{"customerId":"c1","customerName":"Second"}')], "customer-events-v1", csrc, 0)
    _stage(spark, [(0, 30, "o1", '{"orderId":"o1","eventType":"RAISED","customerId":"c1"}'),
                   (1, 60, "o2", '{"orderId":"o2","eventType":"RAISED","customerId":"c1"}')],
           "order-events-v1", osrc, 0)
    jobs.run_display_orders(spark, csrc, osrc, out, ck)
    got = [(r["orderId"], r["customerName"]) for r in spark.read.parquet(out).orderBy("order_offset").collect()]
    assert got == [("o2", "Second")]
    assert spark.read.parquet(out).filter(F.col("orderId") == "o1").count() == 0


def test_orders_see_their_time_in_any_micro_batch(spark, monkeypatch):
    # Micro-batches of one file each, where the size is what limits them.
    monkeypatch.setattr(logs.read_log_stream, "__defaults__", (None, 1))
    csrc, osrc, out, ck = _dirs()
    for i, record in enumerate([(2, 50, "c1", None), (0, 10, "c1", '{"customerId":"c1","customerName":"First"}'),
                                (1, 30, "c1", '{"customerId":"c1","customerName":"Second"}')]):
        _stage(spark, [record], "customer-events-v1", csrc, i)
    for i, t in enumerate([60, 40, 20, 5, 30]):
        _stage(spark, [(i, t, f"o{t}", f'{{"orderId":"o{t}","eventType":"RAISED","customerId":"c1"}}')],
               "order-events-v1", osrc, i)
    jobs.run_display_orders(spark, csrc, osrc, out, ck)
    got = sorted((r["orderId"], r["customerName"]) for r in spark.read.parquet(out).collect())
    assert got == [("o20", "First"), ("o30", "Second"), ("o40", "Second")]


def test_log_scan_stream_equals_batch(spark, sf_small):
    from conftest import assert_same
    from tidelog.plans import reference_sql as R

    src, _, out, ck = _dirs()
    paths = [f"{sf_small}/{t}.parquet" for t in ("customer_events", "order_events", "login_events")]
    jobs.run_log_scan(spark, paths, out, ck)
    assert_same(spark.read.parquet(out), sf_small, R.LOG_SCAN_SQL)


def test_log_scan_stream_drops_copies_across_batches(spark):
    src, _, out, ck = _dirs()
    rows = [(i, i, f"k{i % 3}", f'{{"n":{i}}}') for i in range(9)]
    _stage(spark, rows[:5], "login-events-v1", src, 0)
    _stage(spark, rows[4:], "login-events-v1", src, 1)  # offset 4 delivered again
    jobs.run_log_scan(spark, [src], out, ck, max_files=1)
    got = sorted(r["offset"] for r in spark.read.parquet(out).collect())
    assert got == list(range(9))


def test_logins_of_one_user_on_interleaved_partitions(spark):
    src, _, out, ck = _dirs()
    _, _, out2, ck2 = _dirs()
    batches = [[(0, 0), (1, 5)], [(1, 6), (0, 1), (0, 2)], [(1, 6), (0, 3), (1, 7)]]  # (1, 6) comes twice
    for i, batch in enumerate(batches):
        rows = None
        for partition, offset in batch:
            row = make_log(spark, [(offset, offset, "a", '{"userId":"a"}')], "login-events-v1", partition)
            rows = row if rows is None else rows.unionByName(row)
        rows.coalesce(1).write.parquet(f"{src}/slice-{i}")
    jobs.run_login_count_events(spark, src, out, ck, max_files=1)
    got = spark.read.parquet(out).collect()
    logins = sorted({x for batch in batches for x in batch})
    assert sorted((r["partition"], r["offset"]) for r in got) == logins
    assert sorted(r["count"] for r in got) == list(range(1, len(logins) + 1))
    jobs.run_login_fold(spark, src, out2, ck2, max_files=1)
    acc = 0
    for _, offset in logins:
        acc = (acc * 31 + offset) % 1000003
    assert [r["folded"] for r in jobs.latest_per_key(spark.read.parquet(out2), "folded").collect()] == [acc]


def test_lower_offsets_in_later_micro_batches(spark):
    src, _, out, ck = _dirs()
    for i, offsets in enumerate([[4, 5, 8], [0, 5, 6], [1, 2, 8]]):  # 5 and 8 come twice
        _stage(spark, [(o, o, "a", '{"userId":"a"}') for o in offsets], "login-events-v1", src, i)
    expected = [0, 1, 2, 4, 5, 6, 8]
    for run in (jobs.run_login_count_events, jobs.run_login_processor):
        run(spark, src, out + run.__name__, ck + run.__name__, max_files=1)
        rows = spark.read.parquet(out + run.__name__).collect()
        assert sorted(r["offset"] for r in rows) == expected
        assert sorted(r["count"] for r in rows) == list(range(1, 8))
    jobs.run_login_totals(spark, src, out + "-totals", ck + "-totals", max_files=1)
    assert spark.read.parquet(out + "-totals").agg(F.max("count")).first()[0] == 7
    jobs.run_log_scan(spark, [src], out + "-scan", ck + "-scan", max_files=1)
    assert sorted(r["offset"] for r in spark.read.parquet(out + "-scan").collect()) == expected
    jobs.run_login_fold(spark, src, out + "-fold", ck + "-fold", max_files=1)
    acc = 0
    for offset in expected:
        acc = (acc * 31 + offset) % 1000003
    assert [r["folded"] for r in jobs.latest_per_key(spark.read.parquet(out + "-fold"), "folded").collect()] == [acc]


def test_order_delivered_again_in_a_later_batch(spark):
    csrc, osrc, out, ck = _dirs()
    _stage(spark, [(0, 10, "c1", '{"customerId":"c1","customerName":"First"}')], "customer-events-v1", csrc, 0)
    order = (5, 30, "o1", '{"orderId":"o1","eventType":"RAISED","customerId":"c1"}')
    earlier = (4, 40, "o2", '{"orderId":"o2","eventType":"RAISED","customerId":"c1"}')
    _stage(spark, [order], "order-events-v1", osrc, 0)
    jobs.run_display_orders(spark, csrc, osrc, out, ck, max_files=1)
    _stage(spark, [order, earlier], "order-events-v1", osrc, 1)
    jobs.run_display_orders(spark, csrc, osrc, out, ck, max_files=1)
    assert sorted(r["orderId"] for r in spark.read.parquet(out).collect()) == ["o1", "o2"]


def test_any_stream_and_sink(spark):
    src, _, out, ck = _dirs()
    _, _, out2, ck2 = _dirs()
    # The third record is deliberately corrupt, made up for this test.
    _stage(spark, [(0, 1, "a", '{"userId":"a"}'), (1, 2, "a", '{"userId":"a"}'), (2, 3, "a", "null x")], "login-events-v1", src, 0)
    jobs.run_login_count_events(spark, logs.read_log_stream(spark, src), lambda w: w.format("json").start(out), ck)
    assert sorted((r["key"], r["count"]) for r in spark.read.json(out).collect()) == [("a", 1), ("a", 2)]
    jobs.run_quarantine(spark, src, LOGIN, out2, ck2)
    assert [(r["offset"], r["reason"]) for r in spark.read.parquet(out2).collect()] == [(2, "not_json")]


class _Parts(dict):
    """The parts of one key, with what was asked of them."""

    written = read = 0

    def updateValue(self, name, content):
        self.written += 1
        self[name] = content

    def iterator(self):
        self.read += 1
        return iter(self.items())


def _lookup_rows(rows):
    columns = ["side", "partition", "offset", "ts_us", "tombstone", "customerId", "customerName", "orderId"]
    pdf = pd.DataFrame(rows, columns=columns).sort_values(["side", "partition", "offset"], ignore_index=True)
    return pdf.assign(timestamp=pd.to_datetime(pdf["ts_us"], unit="us"))


def test_keys_are_handled_in_groups_with_states_of_their_own():
    group = stateful.KeyGroupProcessor(processor.RunningCountProcessor("each"), "key")
    rows = pd.DataFrame({"key": ["b", "a", "b", "c", "a"], "partition": [0, 0, 0, 1, 0], "offset": [5, 4, 2, 1, 3],
                         "ts_us": [50, 40, 70, 10, 30]})
    state, out = group.process(7, rows, None)
    assert sorted(out.itertuples(index=False, name=None)) == [
        ("a", 0, 3, 1, 30), ("a", 0, 4, 2, 40), ("b", 0, 2, 1, 70), ("b", 0, 5, 2, 70), ("c", 1, 1, 1, 10)]
    later = pd.DataFrame({"key": ["d", "b"], "partition": [0, 0], "offset": [8, 7], "ts_us": [80, 60]})
    state, out = group.process(7, later, state)
    assert sorted(out.itertuples(index=False, name=None)) == [("b", 0, 7, 3, 70), ("d", 0, 8, 1, 80)]
    assert sorted(zip(*state, strict=True)) == [("a", 2, 40), ("b", 3, 70), ("c", 1, 10), ("d", 1, 80)]


def test_state_partitions_follow_the_task_slots(spark):
    src, _, out, ck = _dirs()
    _stage(spark, LOGINS, "login-events-v1", src, 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        jobs.run_login_count_events(spark, src, out, ck)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([f for f in os.listdir(f"{ck}/state/0") if f.isdigit()]) == 2 * spark.sparkContext.defaultParallelism


def test_a_busy_key_is_handled_in_slices(monkeypatch):
    monkeypatch.setattr(stateful, "SLICE_ROWS", 4)
    sizes = []

    class Counter(processor.RunningCountProcessor):
        def process_runs(self, keys, starts, rows, states):
            sizes.append(len(rows))
            return super().process_runs(keys, starts, rows, states)

    group, stored = stateful.KeyGroupProcessor(Counter("each"), "key"), []
    rows = pd.DataFrame({"key": ["busy"] * 10 + ["b"], "partition": 0, "offset": [*range(9, -1, -1), 20], "ts_us": range(11)})
    frames = [rows[i:i + 3] for i in range(0, 11, 3)]
    out = pd.concat(group.process_frames(frames, (["busy", "other"], [5, 1], [7, 7]), stored.append))
    assert sorted(out[["key", "offset", "count"]].itertuples(index=False, name=None)) == [
        ("b", 20, 1), *(("busy", i, i + 6) for i in range(10))]
    assert sizes == [4, 4, 3]
    assert sorted(zip(*stored[0], strict=True)) == [("b", 1, 10), ("busy", 15, 9), ("other", 1, 7)]
