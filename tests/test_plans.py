"""Plan shape: the batch jobs stay in the JVM, shuffle rows once where designed,
push filters and prune columns at the scan, and never plan an all-pairs join."""

from __future__ import annotations

from tidelog.plans import customer_jobs, login_jobs, order_jobs


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_display_orders_is_jvm_only(spark, sf_small):
    plan = _executed(order_jobs.display_orders(spark, sf_small))
    assert not any(n in plan for n in PYTHON_NODES)
    assert not any(n in plan for n in PAIR_JOINS)
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_login_count_events_shuffles_rows_once(spark, sf_small):
    plan = _executed(login_jobs.login_count_events(spark, sf_small))
    assert not any(n in plan for n in PYTHON_NODES + PAIR_JOINS)
    # The chunk layout exchange is computed once and reused by the summary branch.
    assert "Reused" in plan
    assert plan.count("REPARTITION_BY_COL") >= 1


def test_customer_table_combines_map_side(spark, sf_small):
    plan = _executed(customer_jobs.customer_table(spark, sf_small))
    assert "partial_max_by" in plan
    assert not any(n in plan for n in PYTHON_NODES + PAIR_JOINS)


def test_scan_prunes_columns(spark, sf_small):
    df = login_jobs.login_counts(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "timestampType" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_fold_and_versions_stay_in_jvm_and_reuse_layout(spark, sf_small):
    for df in (login_jobs.login_fold(spark, sf_small), customer_jobs.customer_versions(spark, sf_small)):
        plan = _executed(df)
        assert not any(n in plan for n in PYTHON_NODES + PAIR_JOINS)
    assert "Reused" in _executed(customer_jobs.customer_versions(spark, sf_small))


def test_sizing_scales_with_input():
    from tidelog.session import sizing

    small = sizing(10 << 20, 8)
    large = sizing(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert 50_000 < int(large["spark.sql.shuffle.partitions"]) < 100_000
    assert large["spark.sql.files.maxPartitionBytes"] == str(512 << 20)


def test_resumed_jobs_read_only_their_part_of_the_log(spark, sf_small):
    for job, bound in ((order_jobs.display_orders_from_commits, "GreaterThanOrEqual(offset,"),
                       (login_jobs.login_counts_at_commits, "LessThan(offset,")):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert any("PushedFilters" in line and bound in line for line in plan.splitlines())
