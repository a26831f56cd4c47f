"""Chunked per-key scans equal a plain sequential computation, whatever the chunk
size, including a key that holds most rows and keys spread over partitions."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import make_log
from tidelog.operators import audit, ordered, processor, sessions
from tidelog.plans import login_jobs

P = 1000003


def _rows(seed=7, n=600):
    rng = random.Random(seed)
    rows, offsets = [], {0: 100, 1: 5000, 2: 0}
    for _ in range(n):
        part = rng.choice([0, 1, 2])
        offsets[part] += rng.choice([1, 1, 1, 2, 5, 40])
        key = "hot" if rng.random() < 0.6 else f"u{rng.randrange(12)}"
        rows.append((part, offsets[part], rng.randrange(0, 10_000), key))
    return rows


def _frame(spark, rows):
    import datetime as dt
    data = [(k, p, o, dt.datetime.fromtimestamp(t, dt.timezone.utc)) for p, o, t, k in rows]
    return spark.createDataFrame(data, "key string, partition int, offset long, timestamp timestamp")


def _brute(rows):
    by_key = {}
    for p, o, t, k in sorted(set(rows)):
        by_key.setdefault(k, []).append((p, o, t))
    counts, folds = {}, {}
    for k, recs in by_key.items():
        acc, mx = 0, None
        for i, (p, o, t) in enumerate(recs, 1):
            mx = t if mx is None else max(mx, t)
            counts[(p, o)] = (k, i, mx)
            acc = (acc * 31 + o) % P
        folds[k] = acc
    return counts, folds


@pytest.mark.parametrize("bits", [2, 5, 20])
def test_running_totals_and_fold(spark, bits):
    rows = _rows()
    rows = rows + rows[:50]  # re-delivered copies
    counts, folds = _brute(rows)
    chunks = ordered.chunked(_frame(spark, rows), ["key", "partition"], "offset", bits)
    got = ordered.running_totals(chunks, ["key", "partition"], ["key"], "offset", "timestamp").collect()
    assert len(got) == len(counts)
    for r in got:
        k, n, mx = counts[(r["partition"], r["offset"])]
        assert (r["key"], r["ordinal"], int(r["running_ts"].timestamp())) == (k, n, mx)
    fold = ordered.affine_fold(chunks, ["key", "partition"], ["key"], "offset", 31, P, 0).collect()
    assert {r["key"]: r["folded"] for r in fold} == folds


@pytest.mark.parametrize("bits", [1, 3, 20])
def test_gaps_and_late_records(spark, bits):
    offs = [3, 4, 5, 9, 10, 30, 31, 33, 200]
    times = [5, 7, 6, 9, 2, 20, 20, 19, 21]
    log = make_log(spark, [(o, t, "k", "{}") for o, t in zip(offs, times)], "login-events-v1")
    gaps = sorted((r["gap_start"], r["gap_end"], r["missing"]) for r in audit.offset_gaps(log, bits).collect())
    assert gaps == [(6, 8, 3), (11, 29, 19), (32, 32, 1), (34, 199, 166)]
    late = sorted((r["offset"], r["lateness_us"]) for r in audit.late_records(log, bits).collect())
    assert late == [(5, 1_000_000), (10, 7_000_000), (33, 1_000_000)]


@pytest.mark.parametrize("bits", [1, 3, 20])
def test_versions_chunked_equals_sequential(spark, bits):
    from tidelog.operators import tables

    rng = random.Random(11)
    rows, off = [], {0: 10, 1: 500}
    for i in range(300):
        part = rng.choice([0, 1])
        off[part] += rng.choice([1, 2, 7])
        key = "hot" if rng.random() < 0.7 else f"c{rng.randrange(6)}"
        rows.append((part, off[part], rng.randrange(1000), key, rng.random() < 0.2, f"n{i}"))
    rows = rows + rows[:20]
    import datetime as dt
    df = spark.createDataFrame(
        [(k, p, o, dt.datetime.fromtimestamp(t, dt.timezone.utc), tb, None if tb else n) for p, o, t, k, tb, n in rows],
        "key string, partition int, offset long, timestamp timestamp, tombstone boolean, customerName string")
    got = {(r["key"], r["version"]): (r["deleted"], r["customerName"], int(r["valid_from"].timestamp()),
                                      None if r["valid_to"] is None else int(r["valid_to"].timestamp()))
           for r in tables.versions(df, ["customerName"], chunk_bits=bits).collect()}
    expect = {}
    by_key = {}
    for p, o, t, k, tb, n in sorted(set(rows)):
        by_key.setdefault(k, []).append((t, tb, None if tb else n))
    for k, recs in by_key.items():
        eff, mx = [], None
        for t, _, _ in recs:
            mx = t if mx is None else max(mx, t)
            eff.append(mx)
        for i, (t, tb, n) in enumerate(recs):
            expect[(k, i + 1)] = (tb, n, eff[i], eff[i + 1] if i + 1 < len(recs) else None)
    assert got == expect


@pytest.mark.parametrize("bits", [2, 20, None])
def test_counting_processor_split_equals_sequential(spark, bits):
    from tidelog.operators import processor

    rows = _rows(seed=5, n=500)
    rows = rows + rows[:40]
    counts, _ = _brute(rows)
    out = processor.process_by_key(_frame(spark, rows), processor.CountingProcessor(), chunk_bits=bits).collect()
    assert len(out) == len(counts)
    for r in out:
        k, n, _mx = counts[(r["partition"], r["offset"])]
        assert (r["key"], r["count"]) == (k, n)


def test_generic_processor_runs_in_order(spark):
    from tidelog.plans.login_jobs import SessionGapProcessor
    from tidelog.operators import processor

    rows = _rows(seed=9, n=200)
    frame = _frame(spark, rows).withColumn("ts_us", F.unix_micros("timestamp"))
    got = processor.process_by_key(frame, SessionGapProcessor(), chunk_bits=2).collect()
    assert len(got) == len(set((p, o) for p, o, _t, _k in rows))
    got = got + processor.process_by_key(frame, SessionGapProcessor(), chunk_bits=None).collect()
    by_key = {}
    for p, o, t, k in sorted(set(rows)):
        by_key.setdefault(k, []).append((p, o, t))
    expect = {}
    for k, recs in by_key.items():
        prev = None
        for p, o, t in recs:
            expect[(p, o)] = None if prev is None else (t - prev) * 1_000_000
            prev = t
    half = len(got) // 2
    for part in (got[:half], got[half:]):
        assert {(r["partition"], r["offset"]): r["gap_us"] for r in part} == expect


def test_split_processor_across_small_arrow_batches(spark):
    from tidelog.operators import processor

    rows = _rows(seed=21, n=400)
    counts, _ = _brute(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        out = processor.process_by_key(_frame(spark, rows), processor.CountingProcessor(), chunk_bits=3).collect()
        gen = processor.process_by_key(_frame(spark, rows), processor.CountingProcessor(), chunk_bits=None).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for got in (out, gen):
        assert sorted((r["partition"], r["offset"], r["key"], r["count"]) for r in got) == sorted(
            (p, o, k, n) for (p, o), (k, n, _m) in counts.items())


def test_long_logs_get_few_chunks(spark):
    """Ten million offsets, of which each user has a few far apart: fewer chunks than records."""
    rows = spark.range(0, 10_000_000, 500).selectExpr(
        "concat('u', id div 500 % 200) AS key", "0 AS partition", "id * 100 AS offset", "timestamp_micros(id) AS timestamp")
    bits = ordered.fitting_chunk_bits(rows)
    assert ordered.CHUNK_BITS < bits <= ordered.MAX_CHUNK_BITS
    group = ["key", "partition"]
    few, many = (ordered.chunked(rows, group, "offset", b) for b in (bits, ordered.CHUNK_BITS))
    assert few.select(*group, ordered.CHUNK).distinct().count() * 5 < rows.count()
    counts = [ordered.running_totals(c, group, ["key"]) for c in (few, many)]
    assert counts[0].exceptAll(counts[1]).isEmpty()


def test_chunk_size_of_an_empty_log(spark):
    assert ordered.fitting_chunk_bits(spark.createDataFrame([], "partition int, offset long")) == ordered.CHUNK_BITS


def test_chunk_summaries_are_never_broadcast(spark):
    """They may be as long as the log, whatever size Spark expects."""
    records = _frame(spark, _rows())
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "1g")
    try:
        chunks = ordered.chunked(records, ["key", "partition"])
        for df in (sessions.time_gaps(records), ordered.running_totals(chunks, ["key", "partition"], ["key"]),
                   processor.process_by_key(records, processor.CountingProcessor())):
            assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)


def test_session_gaps_are_found_for_all_users_of_a_frame_at_once(monkeypatch):
    """One call for each user would take hours on a long log of many users."""
    calls = []
    plain = login_jobs.SessionGapProcessor.process_runs
    monkeypatch.setattr(login_jobs.SessionGapProcessor, "process_runs", lambda self, *a: calls.append(1) or plain(self, *a))
    rows = pd.DataFrame({"key": ["a", "a", "b", "c", "c"], "partition": 0, "offset": range(5), "ts_us": [5, 9, 7, 20, 10],
                         "timestamp": pd.Timestamp(0)})
    last, state, outs = login_jobs.SessionGapProcessor().process_sorted("key", rows, "a", (2,))
    assert (last, state, len(calls)) == ("c", (10,), 1)
    assert [None if pd.isna(g) else g for g in pd.concat(outs)["gap_us"]] == [3, 4, None, None, -10]


def test_tasks_of_a_long_log_hold_no_more_than_those_of_a_short_one(spark, monkeypatch):
    monkeypatch.setattr(ordered, "TASK_RECORDS", 50)
    for n in (1000, 2000):
        log = spark.range(n).selectExpr("concat('k', id % 300) as key", "int(id % 2) as partition", "id as offset",
                                        "timestamp_seconds(id) as timestamp")
        tasks = ordered.fitting_tasks(log)
        chunks = ordered.chunked(log, ["key", "partition"], tasks=tasks)
        assert tasks == n // 50 == chunks.rdd.getNumPartitions()
        totals = ordered.running_totals(chunks, ["key", "partition"], ["key"], tasks=tasks)
        assert totals.where("ordinal = offset div 300 + 1 and running_ts = timestamp").count() == n
    assert ordered.fitting_tasks(log.limit(50)) is None
