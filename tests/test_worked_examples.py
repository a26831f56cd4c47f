"""Worked examples of the display-order and login-count rules, on small logs built
here (names and ids are made up).  Times are seconds after the epoch."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from conftest import make_log, write_tables
from tidelog.plans import customer_jobs, login_jobs, order_jobs

CUSTOMERS = [
    (0, 10, "c1", '{"customerId":"c1","customerName":"Ada"}'),
    (1, 30, "c1", '{"customerId":"c1","customerName":"Ada L"}'),
    (2, 40, "c2", '{"customerId":"other","customerName":"Bo"}'),
    (3, 50, "c3", '{"customerId":"c3","customerName":null}'),
    (4, 55, None, '{"customerId":"c4","customerName":"Dee"}'),
    (5, 60, "c1", None),
    (6, 65, "c2", '{"customerId":'),
    (7, 80, "c1", '{"customerId":"c1","customerName":"Ada III"}'),
]

ORDERS = [
    (0, 15, "o1", '{"orderId":"o1","eventType":"UPDATED","customerId":"c1"}'),
    (1, 20, "o1", '{"orderId":"o1","eventType":"RAISED","customerId":"c1"}'),
    (2, 30, "o2", '{"orderId":"o2","eventType":"RAISED","customerId":"c1"}'),
    (3, 35, "o3", '{"orderId":"o3","eventType":"RAISED","customerId":"c2"}'),
    (4, 45, "o1", '{"orderId":"o1","eventType":"RAISED","customerId":"c1"}'),
    (5, 52, "o4", '{"orderId":"o4","eventType":"RAISED","customerId":"c3"}'),
    (6, 58, "o5", '{"orderId":"o5","eventType":"RAISED","customerId":"c4"}'),
    (7, 62, "o6", '{"orderId":"o6","eventType":"RAISED","customerId":"c1"}'),
    (8, 70, "x", '{"orderId":"o7","eventType":"RAISED","customerId":"c2"}'),
    (9, 71, None, '{"orderId":"o8","eventType":"RAISED","customerId":"c2","z":1}'),
    (10, 72, "o9", '{"orderId":"o9","eventType":"RAISED"}'),
    (11, 73, "o10", '{"eventType":"RAISED","customerId":"c2"}'),
    (12, 74, "o11", '{"orderId":"o11","customerId":"c2"}'),
    (13, 75, "o12", '{"orderId":"o12","eventType":"raised","customerId":"c2"}'),
    (14, 76, "o13", None),
    (15, 85, "o14", '{"orderId":"o14","eventType":"RAISED","customerId":"c1"}'),
]

LOGINS = [
    (0, 10, "a", '{"userId":"a"}'),
    (1, 20, "b", '{"userId":"b"}'),
    (2, 30, "a", '{"userId":"zzz"}'),
    (3, 25, "a", "{}"),
    (4, 40, None, '{"userId":"a"}'),
    (5, 50, "b", None),
    (6, 60, "b", "not json"),
    (7, 70, "b", '{"userId":"b"}'),
]


def ts(s):
    return dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module")
def folder(spark):
    d = tempfile.mkdtemp(prefix="tidelog-examples-")
    # Each order and customer record is delivered twice: copies must not matter.
    cust = make_log(spark, CUSTOMERS, "customer-events-v1")
    orders = make_log(spark, ORDERS, "order-events-v1")
    return write_tables(d, customer_events=cust.union(cust), order_events=orders.union(orders),
                        login_events=make_log(spark, LOGINS, "login-events-v1"))


def test_display_orders(spark, folder):
    got = sorted((r["order_offset"], r["orderId"], r["customerName"])
                 for r in order_jobs.display_orders(spark, folder).collect())
    assert got == [(1, "o1", "Ada"), (2, "o2", "Ada L"), (4, "o1", "Ada L"), (5, "o4", None),
                   (8, "o7", "Bo"), (9, "o8", "Bo"), (15, "o14", "Ada III")]


def test_unmatched_orders(spark, folder):
    got = sorted((r["orderId"], r["reason"]) for r in order_jobs.unmatched_orders(spark, folder).collect())
    assert got == [("o3", "not_yet_seen"), ("o5", "not_yet_seen"), ("o6", "deleted")]


def test_customer_table(spark, folder):
    got = sorted(tuple(r) for r in customer_jobs.customer_table(spark, folder).collect())
    assert got == [("c1", "c1", "Ada III"), ("c2", "other", "Bo"), ("c3", "c3", None)]


def test_encoded_null_name(spark, folder):
    rows = {r["key"]: r["value"] for r in order_jobs.encode_display_orders(spark, folder).collect()}
    assert rows["o4"] == '{"orderId":"o4","customerName":null}'


def test_login_count_events(spark, folder):
    got = [(r["userId"], r["offset"], r["count"], r["timestamp"])
           for r in login_jobs.login_count_events(spark, folder).orderBy("offset").collect()]
    assert got == [("a", 0, 1, ts(10)), ("b", 1, 1, ts(20)), ("a", 2, 2, ts(30)), ("a", 3, 3, ts(30)),
                   ("b", 7, 2, ts(70))]


def test_login_count_events_processor(spark, folder):
    got = [(r["userId"], r["offset"], r["count"], r["timestamp"])
           for r in login_jobs.login_count_events_processor(spark, folder).orderBy("offset").collect()]
    assert got == [("a", 0, 1, ts(10)), ("b", 1, 1, ts(20)), ("a", 2, 2, ts(30)), ("a", 3, 3, ts(25)),
                   ("b", 5, 2, ts(50)), ("b", 7, 3, ts(70))]


def test_login_totals(spark, folder):
    got = sorted(tuple(r) for r in login_jobs.login_counts(spark, folder).collect())
    assert got == [("a", 3), ("b", 2)]


def test_table_records_out_of_time_order(spark):
    d = tempfile.mkdtemp(prefix="tidelog-examples-")
    cust = make_log(spark, [(0, 50, "c1", '{"customerId":"c1","customerName":"First"}'),
                            (1, 10, "c1", '{"customerId":"c1","customerName":"Second"}')], "customer-events-v1")
    orders = make_log(spark, [(0, 30, "o1", '{"orderId":"o1","eventType":"RAISED","customerId":"c1"}'),
                              (1, 60, "o2", '{"orderId":"o2","eventType":"RAISED","customerId":"c1"}')],
                      "order-events-v1")
    write_tables(d, customer_events=cust, order_events=orders)
    assert [tuple(r) for r in customer_jobs.customer_table(spark, d).collect()] == [("c1", "c1", "Second")]
    got = [(r["orderId"], r["customerName"]) for r in order_jobs.display_orders(spark, d).collect()]
    assert got == [("o2", "Second")]
