"""Random small logs against a record-at-a-time model of the display job.

The logs are generated here (names and ids are made up); they include ties,
deletes, malformed records, NULL keys, out-of-order timestamps and several
log partitions."""

from __future__ import annotations

import json
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import make_log, write_tables
from tidelog.plans import order_jobs

KEYS = ["c0", "c1", "c2", "c1 "]

customer_record = st.tuples(
    st.sampled_from([0, 1]),                      # log partition
    st.integers(0, 40),                           # timestamp (seconds)
    st.sampled_from(KEYS + [None]),               # key
    st.sampled_from(["name", "null_name", "tombstone", "malformed"]),
    st.sampled_from(["Ada", "Bo", "Cy"]),
)
order_record = st.tuples(st.integers(0, 45), st.sampled_from(KEYS + ["zz"]), st.booleans())


def _value(kind, name):
    if kind == "tombstone":
        return None
    if kind == "malformed":
        return '{"customerName":'
    return json.dumps({"customerName": None if kind == "null_name" else name})


def _model(customers, orders):
    """Per order: the last valid record by (partition, offset) among those whose
    running-maximum time (in that order) is at or before the order's time."""
    by_key = {}
    for part, off, t, key, kind, name in sorted(customers, key=lambda r: (r[0], r[1])):
        if key is None or kind == "malformed":
            continue
        recs = by_key.setdefault(key, [])
        eff = max(t, recs[-1][0]) if recs else t
        recs.append((eff, kind, None if kind in ("null_name", "tombstone") else name))
    out = []
    for off, (t, cust, raised) in enumerate(orders):
        if not raised:
            continue
        seen = [r for r in by_key.get(cust, []) if r[0] <= t]
        if seen and seen[-1][1] != "tombstone":
            out.append((off, f"o{off}", seen[-1][2]))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(customer_record, min_size=1, max_size=25), st.lists(order_record, min_size=1, max_size=25))
def test_display_orders_match_model(spark, customers, orders):
    offsets = {0: 0, 1: 0}
    cust_rows = []
    for part, t, key, kind, name in customers:
        offsets[part] += 1
        cust_rows.append((part, offsets[part], t, key, kind, name))
    folder = tempfile.mkdtemp(prefix="tidelog-prop-")
    logs = []
    for part in (0, 1):
        rows = [(off, t, key, _value(kind, name)) for p, off, t, key, kind, name in cust_rows if p == part]
        if rows:
            logs.append(make_log(spark, rows, "customer-events-v1", partition=part))
    cust_df = logs[0] if len(logs) == 1 else logs[0].union(logs[1])
    order_df = make_log(spark, [
        (i, t, f"o{i}", json.dumps({"orderId": f"o{i}", "customerId": c,
                                    "eventType": "RAISED" if raised else "UPDATED"}))
        for i, (t, c, raised) in enumerate(orders)], "order-events-v1")
    write_tables(folder, customer_events=cust_df, order_events=order_df)
    got = sorted(((r["order_offset"], r["orderId"], r["customerName"])
                  for r in order_jobs.display_orders(spark, folder).collect()), key=repr)
    assert got == _model(cust_rows, orders)


def _revisions_model(customers, orders):
    """Per order, what it shows at its own time and after each later record of its customer."""
    by_key = {}
    for part, off, t, key, kind, name in sorted(customers, key=lambda r: (r[0], r[1])):
        if key is not None and kind != "malformed":
            recs = by_key.setdefault(key, [])
            recs.append((max(t, recs[-1][0]) if recs else t, None if kind == "tombstone" else (None if kind == "null_name" else name,)))
    out = []
    for off, (t, cust, raised) in enumerate(orders):
        recs = by_key.get(cust, []) if raised else []
        before = [shown for since, shown in recs if since <= t]
        now, n = None, 0
        for since, shown in [(t, before[-1] if before else None), *[r for r in recs if r[0] > t]]:
            if shown != now:
                n, now = n + 1, shown
                out.append((off, n, shown[0] if shown else None, shown is None, since))
    return sorted(out, key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(customer_record, min_size=1, max_size=40), st.lists(order_record, min_size=1, max_size=20))
def test_display_order_revisions_match_model(spark, customers, orders):
    cust_rows = [(p, n, *rest) for n, (p, *rest) in enumerate(customers)]
    frames = [make_log(spark, [(off, t, key, _value(kind, name)) for p, off, t, key, kind, name in cust_rows if p == part],
                       "customer-events-v1", partition=part) for part in (0, 1)]
    order_df = make_log(spark, [
        (i, t, f"o{i}", json.dumps({"orderId": f"o{i}", "customerId": c, "eventType": "RAISED" if raised else "UPDATED"}))
        for i, (t, c, raised) in enumerate(orders)], "order-events-v1")
    folder = write_tables(tempfile.mkdtemp(prefix="tidelog-prop-"), customer_events=frames[0].union(frames[1]), order_events=order_df)
    got = order_jobs.display_order_revisions(spark, folder).selectExpr(
        "order_offset", "revision", "customerName", "removed", "unix_seconds(shown_from) as since")
    assert sorted(map(tuple, got.collect()), key=repr) == _revisions_model(cust_rows, orders)


login_record = st.tuples(
    st.sampled_from([0, 1]),                        # log partition
    st.integers(0, 50),                             # timestamp (seconds)
    st.sampled_from(["a", "b", "B", "c ", None]),   # key
    st.sampled_from(["login", "login", "login", "tombstone", "malformed"]),
    st.booleans(),                                  # delivered twice
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(login_record, min_size=1, max_size=30), st.integers(1, 4))
def test_login_stream_equals_batch(spark, logins, slices):
    from tidelog.plans import login_jobs
    from tidelog.streaming import jobs

    offsets = {0: 100, 1: 7}
    rows = []
    for part, t, key, kind, twice in logins:
        offsets[part] += 1
        value = {"login": '{"userId":"x"}', "tombstone": None, "malformed": "{"}[kind]
        rows.append((part, (offsets[part], t, key, value)))
        if twice:
            rows.append((part, (offsets[part], t, key, value)))
    base = tempfile.mkdtemp(prefix="tidelog-prop-")
    frames = [make_log(spark, [r for p, r in rows if p == part], "login-events-v1", partition=part)
              for part in (0, 1) if any(p == part for p, _ in rows)]
    everything = frames[0] if len(frames) == 1 else frames[0].union(frames[1])
    write_tables(base, login_events=everything)
    # Files arrive partition by partition, each cut into offset slices.
    src, n = base + "/stream_src", 0
    for part in (0, 1):
        part_rows = sorted((r for p, r in rows if p == part), key=lambda r: r[0])
        if not part_rows:
            continue
        size = max(1, -(-len(part_rows) // slices))
        for i in range(0, len(part_rows), size):
            chunk = part_rows[i:i + size]
            make_log(spark, chunk, "login-events-v1", partition=part).coalesce(1).write.parquet(
                f"{src}/slice-{n:03d}")
            n += 1
    jobs.run_login_count_events(spark, src, base + "/out", base + "/ck", max_files=1)
    streamed = sorted(tuple(r) for r in spark.read.parquet(base + "/out").select(
        "userId", "partition", "offset", "count", "timestamp", "value").collect())
    batch = sorted(tuple(r) for r in login_jobs.login_count_events(spark, base).collect())
    assert streamed == batch


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(customer_record, min_size=1, max_size=20), st.lists(order_record, min_size=1, max_size=20),
       st.lists(st.integers(0, 45), min_size=0, max_size=3))
def test_display_stream_equals_batch(spark, customers, orders, cuts):
    from tidelog.streaming import jobs

    offsets = {0: 0, 1: 0}
    cust_rows = []
    for part, t, key, kind, name in customers:
        offsets[part] += 1
        cust_rows.append((part, offsets[part], t, key, kind, name))
    # Effective time of each customer record: running maximum of its key's valid
    # timestamps in (partition, offset) order; other records keep their own time.
    eff, running = {}, {}
    for part, off, t, key, kind, _ in sorted(cust_rows, key=lambda r: (r[0], r[1])):
        if key is not None and kind != "malformed":
            running[key] = max(t, running.get(key, t))
            eff[(part, off)] = running[key]
        else:
            eff[(part, off)] = t
    order_rows = [(i, t, f"o{i}", json.dumps({"orderId": f"o{i}", "customerId": c,
                                              "eventType": "RAISED" if raised else "UPDATED"}))
                  for i, (t, c, raised) in enumerate(orders)]
    base = tempfile.mkdtemp(prefix="tidelog-prop-")
    bounds = sorted(set(cuts)) + [None]
    lo = None
    for i, hi in enumerate(bounds):
        def inside(x, lo=lo, hi=hi):
            return (lo is None or x > lo) and (hi is None or x <= hi)
        parts = [make_log(spark, [(off, t, key, _value(kind, name)) for p, off, t, key, kind, name in cust_rows
                                  if p == part and inside(eff[(p, off)])], "customer-events-v1", partition=part)
                 for part in (0, 1)]
        parts[0].union(parts[1]).coalesce(1).write.parquet(f"{base}/customers/slice-{i:03d}")
        make_log(spark, [r for r in order_rows if inside(r[1])], "order-events-v1").coalesce(1).write.parquet(
            f"{base}/orders/slice-{i:03d}")
        lo = hi
    jobs.run_display_orders(spark, base + "/customers", base + "/orders", base + "/out", base + "/ck",
                            max_files=1)
    streamed = sorted(((r["order_offset"], r["orderId"], r["customerName"])
                       for r in spark.read.parquet(base + "/out").collect()), key=repr)
    assert streamed == _model(cust_rows, orders)
