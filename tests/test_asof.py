"""The as-of lookup over long histories, against a plain search per event."""

from __future__ import annotations

import bisect
import random

import pytest
from pyspark.sql import functions as F

from tidelog.operators import asof


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("stretch_us", [7, 1000])
def test_lookup_equals_a_search_per_event(spark, how, stretch_us):
    rnd = random.Random(4)
    history = {k: sorted(rnd.choices(range(60), k=n)) for k, n in (("a", 80), ("b", 3), ("c", 1))}
    vers = [(k, i + 1, rnd.random() < 0.3, f"{k}{i}", t) for k, times in history.items() for i, t in enumerate(times)]
    events = [(i, rnd.choice(["a", "a", "b", "c", "d", None]), rnd.randrange(-5, 65)) for i in range(400)]
    v = spark.createDataFrame(vers, "key string, version int, deleted boolean, name string, t long").withColumn(
        "valid_from", F.timestamp_micros("t"))
    e = spark.createDataFrame(events, "id int, who string, t long").withColumn("at", F.timestamp_micros("t"))
    rows = asof.lookup(e, v, "who", "at", ["name"], how, stretch_us=stretch_us).collect()
    named = {(k, n): (deleted, name) for k, n, deleted, name, _ in vers}
    expected = {}
    for i, who, t in events:
        place = bisect.bisect_right(history.get(who, []), t)
        if place or how == "left":
            expected[i] = (bool(place), *named.get((who, place), (None, None)))
    assert {r.id: (r.table_found, r.table_deleted, r.table_name) for r in rows} == expected
    assert len(rows) == len(expected)


def test_one_key_with_long_histories_needs_no_pairs(spark):
    n = 100_000
    vers = spark.range(n).selectExpr("'hot' as key", "int(id) + 1 as version", "false as deleted", "string(id) as name",
                                     "timestamp_seconds(id * 60) as valid_from")
    events = spark.range(10 * n).selectExpr("id", "'hot' as who", "timestamp_seconds(id * 6) as at")
    found = asof.lookup(events, vers, "who", "at", ["name"])
    assert found.filter(F.col("table_name") == F.floor(F.col("id") / 10).cast("string")).count() == 10 * n
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "valid_to" not in plan and "NestedLoop" not in plan
    tasks = found.groupBy(F.spark_partition_id()).count().count()
    assert tasks > 1
