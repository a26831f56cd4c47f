"""Approximate summaries meet their stated bounds against exact answers."""

from __future__ import annotations

import random

from conftest import duck
from tidelog.operators import sketch
from tidelog.plans import login_jobs
from tidelog.plans import reference_sql as R


def _exact_counts(data_dir):
    return dict(duck(data_dir).sql(R.LOGIN_COUNTS_SQL).fetchall())

def test_distinct_users_within_five_percent(spark, sf_medium):
    exact = len(_exact_counts(sf_medium))
    est = login_jobs.approx_distinct_login_users(spark, sf_medium).first()["distinct_users"]
    assert abs(est - exact) <= 0.05 * exact

def test_quantile_ranks(spark, sf_medium):
    values = sorted(_exact_counts(sf_medium).values())
    n = len(values)
    for r in login_jobs.approx_login_count_quantiles(spark, sf_medium).collect():
        v = r["login_count"]
        assert v in values
        lo = values.index(v) + 1
        hi = n - values[::-1].index(v)
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["q"], v)

def test_hot_users_bounds(spark, sf_medium):
    counts = _exact_counts(sf_medium)
    total = sum(counts.values())
    got = {r["userId"]: r["est_logins"] for r in login_jobs.approx_hot_login_users(spark, sf_medium).collect()}
    for user, c in counts.items():
        if c >= 0.01 * total:
            assert user in got
        if c < 0.005 * total:
            assert user not in got
    for user, est in got.items():
        assert abs(est - counts[user]) <= 0.005 * total

def test_misra_gries_small_summaries(spark):
    rng = random.Random(3)
    keys = ["hot"] * 3000 + ["warm"] * 800 + [f"k{rng.randrange(5000)}" for _ in range(6200)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    k = 20
    got = {r["key"]: r["est"] for r in sketch.heavy_hitters(df, "key", 0.05, k).collect()}
    n = len(keys)
    assert set(got) >= {"hot", "warm"}
    assert 3000 - n / (k + 1) <= got["hot"] <= 3000
    assert 800 - n / (k + 1) <= got["warm"] <= 800
    assert all(v <= 3000 for v in got.values())


def test_hot_users_as_a_stream(spark, sf_medium):
    import tempfile

    from tidelog.streaming import jobs

    counts = _exact_counts(sf_medium)
    total = sum(counts.values())
    base = tempfile.mkdtemp(prefix="tidelog-hot-")
    got = {r["key"]: r["est"] for r in jobs.run_hot_login_users(
        spark, f"{sf_medium}/login_events.parquet", base + "/summary", base + "/ck").collect()}
    for user, c in counts.items():
        if c >= 0.01 * total:
            assert user in got
        if c < 0.005 * total:
            assert user not in got
    for user, est in got.items():
        assert abs(est - counts[user]) <= 0.005 * total


def test_hot_users_stream_merges_batches(spark):
    import tempfile

    from conftest import make_log
    from tidelog.streaming import jobs

    rng = random.Random(8)
    keys = ["hot"] * 300 + ["warm"] * 120 + [f"u{rng.randrange(400)}" for _ in range(580)]
    rng.shuffle(keys)
    base = tempfile.mkdtemp(prefix="tidelog-hot-")
    for i in range(3):
        part = keys[i * 334:(i + 1) * 334]
        rows = [(i * 1000 + j, j, k, '{"userId":"x"}') for j, k in enumerate(part)]
        make_log(spark, rows, "login-events-v1").coalesce(1).write.parquet(f"{base}/src/slice-{i}")
    k = 20
    got = {r["key"]: r["est"] for r in jobs.run_hot_login_users(
        spark, base + "/src", base + "/summary", base + "/ck", min_share=0.1, k=k, max_files=1).collect()}
    n = len(keys)
    assert set(got) >= {"hot", "warm"}
    assert 300 - n / (k + 1) <= got["hot"] <= 300
    assert 120 - n / (k + 1) <= got["warm"] <= 120
