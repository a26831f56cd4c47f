"""The application as streams, its output topics, and a batch that is written twice."""

from __future__ import annotations

import json
import tempfile

import pytest

from conftest import assert_same, make_log
from tidelog import session
from tidelog.plans import login_jobs, order_jobs, topic_jobs
from tidelog.plans import reference_sql as R
from tidelog.sources import logs
from tidelog.streaming import jobs, stateful


def check_topics(records, display, logins):
    """The promises of both output topics, given the batch jobs' rows."""
    by_key: dict[tuple, list] = {}
    assert len({(r.topic, r.partition, r.offset) for r in records}) == len(records)
    for r in sorted(records, key=lambda r: (r.partition, r.offset)):
        by_key.setdefault((r.topic, r.key), []).append(r)
    assert all(len({r.partition for r in rows}) == 1 for rows in by_key.values())
    shown = sorted((r.key, r.value, r.timestamp) for r in records if r.topic.startswith("display"))
    assert shown == sorted((r.key, r.value, r.timestamp) for r in display)
    totals: dict[str, int] = {}
    for r in logins:
        totals[r.userId] = max(totals.get(r.userId, 0), r.count_)
    counted = {key: rows for (topic, key), rows in by_key.items() if topic.startswith("login")}
    assert {key: len(rows) for key, rows in counted.items()} == totals
    for key, rows in counted.items():
        assert [json.loads(r.value) for r in rows] == [{"userId": key, "count": n + 1} for n in range(len(rows))]
        assert [r.timestamp for r in rows] == sorted(r.timestamp for r in rows)
    for (topic, _), rows in by_key.items():
        assert topic.startswith("login") or [r.timestamp for r in rows] == sorted(r.timestamp for r in rows)


def batch_rows(spark, folder):
    return (order_jobs.encode_display_orders(spark, folder).collect(),
            login_jobs.login_count_events(spark, folder).withColumnRenamed("count", "count_").collect())


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
@pytest.mark.parametrize(("job", "sql", "topic"), [
    (topic_jobs.write_display_orders, R.DISPLAY_ORDERS_SQL, "display-order-events-v1"),
    (topic_jobs.write_login_count_events, R.LOGIN_COUNT_EVENTS_SQL, "login-count-events-v1"),
    (topic_jobs.write_login_count_events_processor, R.LOGIN_COUNT_EVENTS_PROCESSOR_SQL, "login-count-events-v1")])
def test_batch_jobs_write_their_topic(spark, request, monkeypatch, data, job, sql, topic):
    folder, paths = request.getfixturevalue(data), {}
    monkeypatch.setattr(topic_jobs, "new_work_path", lambda s, name: paths.setdefault(name, session.new_work_path(s, name)))
    rows = job(spark, folder)
    assert_same(rows, folder, sql)
    records = logs.read_log(spark, paths[topic]).collect()
    assert len({(r.partition, r.offset) for r in records}) == len(records) == rows.count()
    last: dict[bytes, int] = {}
    for r in sorted(records, key=lambda r: r.offset) if topic.startswith("login") else []:
        count = json.loads(r.value)["count"]
        assert count == last.get(bytes(r.key), 0) + 1
        last[bytes(r.key)] = count
    assert spark.read.parquet(paths["malformed-records"]).where("reason is null").count() == 0


def test_display_orders_from_a_moved_checkpoint(spark, sf_small):
    assert_same(jobs.display_orders_seeded_stream(spark, sf_small), sf_small, R.DISPLAY_ORDERS_SEEDED_SQL)


def test_fold_with_small_state(spark):
    base = tempfile.mkdtemp(prefix="tidelog-fold-")
    # Two log partitions in order, interleaved over three micro-batches.
    batches = [[(0, 0), (0, 3), (1, 5)], [(1, 6), (1, 9), (0, 4)], [(0, 7), (1, 11)]]
    for i, batch in enumerate(batches):
        frames = [make_log(spark, [(o, o, "a", '{"userId":"a"}') for q, o in batch if q == p], "login-events-v1", p) for p in (0, 1)]
        frames[0].union(frames[1]).coalesce(1).write.parquet(f"{base}/log/slice-{i}")
    jobs.run_login_fold(spark, f"{base}/log", f"{base}/out", f"{base}/ck", max_files=1, each_once=True)
    acc = 0
    for _, offset in sorted(x for batch in batches for x in batch):
        acc = (acc * 31 + offset) % 1000003
    assert [r.folded for r in jobs.latest_per_key(spark.read.parquet(f"{base}/out"), "folded").collect()] == [acc]
    state = stateful.read_state(spark, f"{base}/ck").collect()
    assert {p: (last, n) for p, (last, _, _, n) in json.loads(state[0].partitions).items()} == {"0": (7, 4), "1": (11, 4)}
    make_log(spark, [(8, 8, "a", '{"userId":"a"}')], "login-events-v1", 1).write.parquet(f"{base}/log/slice-3")
    with pytest.raises(Exception, match="arrived after offset 11"):
        jobs.run_login_fold(spark, f"{base}/log", f"{base}/out", f"{base}/ck", max_files=1, each_once=True)
