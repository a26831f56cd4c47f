"""Every batch job equals its reference SQL (DuckDB) on the smallest data folder and
on the odd-rows copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from conftest import assert_same
from tidelog.plans import customer_jobs, log_jobs, login_jobs, order_jobs, upkeep_jobs
from tidelog.plans import reference_sql as R

PAIRS = {
    "log_scan": (log_jobs.log_scan, R.LOG_SCAN_SQL),
    "decode_orders": (log_jobs.decode_orders, R.DECODE_ORDERS_SQL),
    "decode_customers": (log_jobs.decode_customers, R.DECODE_CUSTOMERS_SQL),
    "decode_logins": (log_jobs.decode_logins, R.DECODE_LOGINS_SQL),
    "malformed_orders": (log_jobs.malformed_orders, R.MALFORMED_ORDERS_SQL),
    "malformed_customers": (log_jobs.malformed_customers, R.MALFORMED_CUSTOMERS_SQL),
    "malformed_logins": (log_jobs.malformed_logins, R.MALFORMED_LOGINS_SQL),
    "decode_error_summary": (log_jobs.decode_error_summary, R.DECODE_ERROR_SUMMARY_SQL),
    "duplicate_records": (log_jobs.duplicate_records, R.DUPLICATE_RECORDS_SQL),
    "offset_gaps": (log_jobs.offset_gaps, R.OFFSET_GAPS_SQL),
    "partition_offsets": (log_jobs.partition_offsets, R.PARTITION_OFFSETS_SQL),
    "late_records": (log_jobs.late_records, R.LATE_RECORDS_SQL),
    "key_payload_mismatch": (log_jobs.key_payload_mismatch, R.KEY_PAYLOAD_MISMATCH_SQL),
    "hot_keys": (log_jobs.hot_keys, R.HOT_KEYS_SQL),
    "hot_key_chunks": (log_jobs.hot_key_chunks, R.HOT_KEY_CHUNKS_SQL),
    "committed_offsets": (log_jobs.committed_offsets, R.COMMITTED_OFFSETS_SQL),
    "consumer_lag": (log_jobs.consumer_lag, R.CONSUMER_LAG_SQL),
    "compacted_customer_log": (log_jobs.compacted_customer_log, R.COMPACTED_CUSTOMER_LOG_SQL),
    "customer_table": (customer_jobs.customer_table, R.CUSTOMER_TABLE_SQL),
    "customer_versions": (customer_jobs.customer_versions, R.CUSTOMER_VERSIONS_SQL),
    "deleted_customers": (customer_jobs.deleted_customers, R.DELETED_CUSTOMERS_SQL),
    "customer_table_as_of": (customer_jobs.customer_table_as_of, R.CUSTOMER_TABLE_AS_OF_SQL),
    "customer_table_at_commits": (customer_jobs.customer_table_at_commits, R.CUSTOMER_TABLE_AT_COMMITS_SQL),
    "customer_table_diff": (customer_jobs.customer_table_diff, R.CUSTOMER_TABLE_DIFF_SQL),
    "customer_store_merge": (customer_jobs.customer_store_merge, R.CUSTOMER_STORE_MERGE_SQL),
    "raised_orders": (order_jobs.raised_orders, R.RAISED_ORDERS_SQL),
    "orders_by_customer": (order_jobs.orders_by_customer, R.ORDERS_BY_CUSTOMER_SQL),
    "repartitioned_orders": (order_jobs.repartitioned_orders, R.REPARTITIONED_ORDERS_SQL),
    "raised_order_counts": (order_jobs.raised_order_counts, R.RAISED_ORDER_COUNTS_SQL),
    "order_table": (order_jobs.order_table, R.ORDER_TABLE_SQL),
    "orders_join_customers": (order_jobs.orders_join_customers, R.ORDERS_JOIN_CUSTOMERS_SQL),
    "display_orders": (order_jobs.display_orders, R.DISPLAY_ORDERS_SQL),
    "encode_display_orders": (order_jobs.encode_display_orders, R.ENCODE_DISPLAY_ORDERS_SQL),
    "log_roundtrip": (order_jobs.log_roundtrip, R.LOG_ROUNDTRIP_SQL),
    "display_order_table": (order_jobs.display_order_table, R.DISPLAY_ORDER_TABLE_SQL),
    "display_order_revisions": (order_jobs.display_order_revisions, R.DISPLAY_ORDER_REVISIONS_SQL),
    "tap_metrics": (order_jobs.tap_metrics, R.TAP_METRICS_SQL),
    "stale_display_orders": (order_jobs.stale_display_orders, R.STALE_DISPLAY_ORDERS_SQL),
    "unmatched_orders": (order_jobs.unmatched_orders, R.UNMATCHED_ORDERS_SQL),
    "lost_display_orders": (order_jobs.lost_display_orders, R.LOST_DISPLAY_ORDERS_SQL),
    "display_orders_seeded": (order_jobs.display_orders_seeded, R.DISPLAY_ORDERS_SEEDED_SQL),
    "display_orders_from_commits": (order_jobs.display_orders_from_commits, R.DISPLAY_ORDERS_FROM_COMMITS_SQL),
    "login_counts": (login_jobs.login_counts, R.LOGIN_COUNTS_SQL),
    "login_count_updates": (login_jobs.login_count_updates, R.LOGIN_COUNT_UPDATES_SQL),
    "login_count_events": (login_jobs.login_count_events, R.LOGIN_COUNT_EVENTS_SQL),
    "login_fold": (login_jobs.login_fold, R.LOGIN_FOLD_SQL),
    "keyed_processor": (login_jobs.keyed_processor, R.KEYED_PROCESSOR_SQL),
    "login_count_events_processor": (login_jobs.login_count_events_processor, R.LOGIN_COUNT_EVENTS_PROCESSOR_SQL),
    "login_sessions": (login_jobs.login_sessions, R.LOGIN_SESSIONS_SQL),
    "login_gaps_by_user": (login_jobs.login_gaps_by_user, R.LOGIN_GAPS_BY_USER_SQL),
    "login_counts_resumed": (login_jobs.login_counts_resumed, R.LOGIN_COUNTS_RESUMED_SQL),
    "login_count_store_merge": (login_jobs.login_count_store_merge, R.LOGIN_COUNT_STORE_MERGE_SQL),
    "login_counts_at_commits": (login_jobs.login_counts_at_commits, R.LOGIN_COUNTS_AT_COMMITS_SQL),
    "login_count_events_from_commits": (login_jobs.login_count_events_from_commits,
                                        R.LOGIN_COUNT_EVENTS_FROM_COMMITS_SQL),
    "payload_fields": (log_jobs.payload_fields, R.PAYLOAD_FIELDS_SQL),
    "split_keys": (log_jobs.split_keys, R.SPLIT_KEYS_SQL),
    "order_lead_times": (order_jobs.order_lead_times, R.ORDER_LEAD_TIMES_SQL),
    "erase_deleted_customers": (upkeep_jobs.erase_deleted_customers, R.ERASE_DELETED_CUSTOMERS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_small_folder(spark, sf_small, name):
    job, sql = PAIRS[name]
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_odd_rows(spark, odd_dir, name):
    job, sql = PAIRS[name]
    assert_same(job(spark, odd_dir), odd_dir, sql)
