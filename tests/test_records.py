"""Record operators: repartitioning co-locates keys, taps leave output unchanged,
the log sink keeps one key in one log partition and reads back unchanged."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tidelog.operators import records
from tidelog.plans import order_jobs
from tidelog.sources import logs


def test_repartitioned_orders_colocate_keys(spark, sf_small):
    for n in (1, 3, 8):
        df = order_jobs.repartitioned_orders(spark, sf_small, num_partitions=n)
        placed = df.select("key", F.spark_partition_id().alias("p")).distinct()
        assert placed.groupBy("key").count().filter(F.col("count") > 1).count() == 0
        assert df.rdd.getNumPartitions() == n
        assert df.filter(F.col("key").isNull()).count() == 0


def test_tap_does_not_change_output(spark, sf_small):
    plain = order_jobs.display_orders(spark, sf_small)
    tapped, obs = records.tap(plain, "display", raised=F.count(F.lit(1)))
    assert sorted(map(tuple, tapped.collect())) == sorted(map(tuple, plain.collect()))
    assert obs.get["records"] == plain.count()


def test_log_sink_partitions_by_key_and_reads_back(spark, sf_small):
    enc = order_jobs.encode_display_orders(spark, sf_small)
    env = logs.to_envelope(enc, "display-order-events-v1", num_partitions=5)
    path = tempfile.mkdtemp(prefix="tidelog-sink-") + "/log"
    logs.write_log(env, path)
    logs.write_log(env, path)
    back = logs.read_log(spark, path)
    assert back.count() == 2 * enc.count()
    per_key = back.groupBy("key").agg(F.count_distinct("partition").alias("parts"))
    assert per_key.filter(F.col("parts") > 1).count() == 0
    assert back.agg(F.max("partition")).first()[0] < 5
    got = sorted((r["key"].decode(), r["value"].decode()) for r in back.collect())
    want = sorted((r["key"], r["value"]) for r in enc.collect())
    assert got == sorted(want * 2)


def test_appended_records_have_offsets_of_their_own_that_follow_time(spark, sf_small):
    enc = order_jobs.encode_display_orders(spark, sf_small)
    path = tempfile.mkdtemp(prefix="tidelog-sink-") + "/log"
    for _ in range(2):
        logs.append_records(enc, path, "display-order-events-v1", num_partitions=3,
                            ties=("order_partition", "order_offset"))
    back = logs.read_log(spark, path)
    assert back.select("partition", "offset").distinct().count() == back.count() == 2 * enc.count()
    newest = back.groupBy(logs.key_text().alias("orderId")).agg(
        F.max_by(F.get_json_object(F.col("value").cast("string"), "$.customerName"), "offset").alias("name"))
    table = order_jobs.display_order_table(spark, sf_small).select("orderId", "customerName")
    assert sorted(map(tuple, newest.collect()), key=str) == sorted(map(tuple, table.collect()), key=str)


def test_tables_are_compared_by_buckets_first(spark):
    from tidelog.operators import recovery

    rows = [(f"k{i}", None if i % 3 == 0 else "a", None if i % 3 == 1 else "a") for i in range(2000)]
    schema = "key string, x string, y string"
    table = spark.createDataFrame(rows, schema)
    assert recovery.differing_buckets(table, table.repartition(5), ["x", "y"]).count() == 0
    # A value that moves between columns, a missing key and an additional one.
    other = spark.createDataFrame([("k0", "a", None), *rows[2:], ("new", "b", "b")], schema)
    assert 0 < recovery.differing_buckets(table, other, ["x", "y"]).count() <= 3
    assert {(r.key, r.status) for r in recovery.diff_tables(table, other, ["x", "y"], "x").collect()} == {
        ("k0", "stale"), ("k1", "missing"), ("new", "extra")}
