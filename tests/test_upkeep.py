"""Erasing deleted customers, moving topics, and the audits of payloads, keys and lead times."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import make_log, spark_rows, write_tables
from tidelog.operators import audit, quantiles
from tidelog.functions import codec
from tidelog.plans import customer_jobs, inputs, login_jobs, order_jobs, upkeep_jobs
from tidelog.schemas import CUSTOMER_TOPIC, LOGIN_TOPIC
from tidelog.sources import logs


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_erased_customers_leave_no_name_and_change_nothing_else(spark, folder, request):
    source, cleaned = request.getfixturevalue(folder), tempfile.mkdtemp(prefix="tidelog-cleaned-")
    gone = {r["key"] for r in upkeep_jobs.erase_customers(spark, source, cleaned).collect()}
    assert gone
    orders = spark.read.parquet(f"{source}/order_events.parquet")
    write_tables(cleaned, order_events=orders)
    assert spark_rows(customer_jobs.customer_table(spark, cleaned)) == spark_rows(customer_jobs.customer_table(spark, source))
    assert {r["key"] for r in customer_jobs.deleted_customers(spark, cleaned).collect()} == gone
    again = upkeep_jobs.erase_customers(spark, cleaned, tempfile.mkdtemp(prefix="tidelog-cleaned-"))
    assert again.agg(F.sum("log_records"), F.max("stored"), F.sum("display_rows")).first() == (0, False, 0)
    # What stays of the log is unchanged, byte for byte.
    kept, before = (logs.read_topic(spark, d, CUSTOMER_TOPIC) for d in (cleaned, source))
    assert kept.exceptAll(before).count() == 0
    # Records of other customers keep their names.
    names = {(r["key"], r["value"]) for r in spark.read.parquet(f"{cleaned}/display_order_events.parquet").select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")).collect()}
    rows = order_jobs.display_rows(order_jobs.distinct_orders(spark, source),
                                   customer_jobs.customer_versions_of(inputs.customers(spark, source)))
    expected = rows.withColumn("customerName", F.when(~F.col("customerId").isin(*gone), F.col("customerName"))).select(
        F.col("orderId").alias("key"), codec.encode_json("orderId", "customerName").alias("value"))
    assert names == {tuple(r) for r in expected.collect()}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_moved_topics_keep_every_result(spark, folder, request):
    source, moved_dir = request.getfixturevalue(folder), tempfile.mkdtemp(prefix="tidelog-moved-")
    moved = upkeep_jobs.move_topics(spark, source, moved_dir, 5).select(
        "topic", "old_partition", "old_offset", "partition", "offset", "key", "value", "timestamp").collect()
    records = inputs.all_raw(spark, source).select("topic", "partition", "offset", "key", "value", "timestamp").distinct()
    assert sorted((r[0], r[1], r[2], repr(r[5:])) for r in moved) == sorted((*r[:3], repr(r[3:])) for r in records.collect())
    places, last = {}, {}
    partition_of = {}
    for r in sorted(moved, key=lambda r: (r["topic"], r["old_partition"], r["old_offset"])):
        places.setdefault((r["topic"], r["partition"]), []).append(r["offset"])
        if r["key"] is not None:
            key = bytes(r["key"])
            assert partition_of.setdefault(key, r["partition"]) == r["partition"]
            assert last.get((r["topic"], key), -1) < r["offset"]
            last[r["topic"], key] = r["offset"]
    assert all(sorted(offsets) == list(range(len(offsets))) for offsets in places.values())
    assert {p for _, p in places} == set(range(5))

    assert spark_rows(customer_jobs.customer_table(spark, moved_dir)) == spark_rows(customer_jobs.customer_table(spark, source))
    old = {(r["topic"], r["partition"], r["offset"]): (r["old_partition"], r["old_offset"]) for r in moved}
    counts = {(r["partition"], r["offset"]): r["count"] for r in login_jobs.login_count_events(spark, source).collect()}
    assert counts == {old[LOGIN_TOPIC, r["partition"], r["offset"]]: r["count"]
                      for r in login_jobs.login_count_events(spark, moved_dir).collect()}
    names = {(r["order_partition"], r["order_offset"]): r["customerName"] for r in order_jobs.display_orders(spark, source).collect()}
    assert names == {old["order-events-v1", r["order_partition"], r["order_offset"]]: r["customerName"]
                     for r in order_jobs.display_orders(spark, moved_dir).collect()}


def test_payload_fields_of_unusual_json(spark):
    payloads = ['{"userId":"a"}', '{"userId":1e999,"n":-0.50,"deep":{"n":1},"list":[1,"x"]}', '{"userId":null,"n":true}',
                '{"userId":"a","userId":7}', '{"User\\u0049d":"a"," userId":"b"}', "{}", "[1]", '{"userId":"a"} x', "null", None, b"\xff{}"]
    log = make_log(spark, [(i, i, "k", v) for i, v in enumerate(payloads)], LOGIN_TOPIC)
    found = audit.payload_fields(codec.members(log), {LOGIN_TOPIC: ("userId",)})
    got = {(r["field"], r["json_type"]): (r["declared"], r["records"]) for r in found.collect()}
    assert got == {
        ("userId", "string"): (True, 1), ("userId", "number"): (True, 2), ("userId", "null"): (True, 1), ("userId", "missing"): (True, 2),
        ("n", "number"): (False, 1), ("n", "boolean"): (False, 1), ("deep", "object"): (False, 1), ("list", "array"): (False, 1),
        ("UserId", "string"): (False, 1), (" userId", "string"): (False, 1)}


def test_split_keys_differ_in_case_space_or_form(spark):
    keys = ["Ann", "ann ", "\u3000ANN", "a nn", "Jos\u00e9", "jose\u0301", "jose", "bob", "bob", None, "\u2003ann\u00a0", "ann "]
    records = spark.createDataFrame([("t", 0, i, k) for i, k in enumerate(keys)] + [("u", 0, 0, "ANN")],
                                    "topic string, partition int, offset long, key string")
    got = {r["key"]: (r["plain_key"], r["records"], r["main"]) for r in audit.split_keys(records).collect()}
    assert got == {"Ann": ("ann", 1, False), "ann ": ("ann", 2, True), "\u3000ANN": ("ann", 1, False), "\u2003ann\u00a0": ("ann", 1, False),
                   "Jos\u00e9": ("jos\u00e9", 1, True), "jose\u0301": ("jos\u00e9", 1, False)}


def test_values_at_exact_ranks(spark):
    rng = np.random.default_rng(3)
    groups = {g: [int(v) for v in rng.integers(0, top, n)] for g, (top, n) in enumerate([(1, 5), (9, 10), (1 << 20, 101), (1 << 55, 64), (1 << 33, 1)])}
    rows = [(g, v) for g, values in groups.items() for v in values] + [(9, None), (1, None)]
    found = quantiles.at_ranks(spark.createDataFrame(rows, "g int, v long"), "g", "v", {"half": (1, 2), "most": (9, 10)}).collect()
    assert {r["g"]: (r["half"], r["most"]) for r in found} == {
        g: tuple(sorted(values)[math.ceil(len(values) * share / 10) - 1] for share in (5, 9)) for g, values in groups.items()}


