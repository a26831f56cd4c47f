"""Reference SQL (DuckDB dialect) stating what each batch job returns.

Each constant is a self-contained query over the raw tables registered as
views under their names (customer_events, order_events, login_events,
customer_store, login_count_store, offset_commits).  Timestamps are returned
as UTC wall-clock values without a zone, like Spark's.  They are written from
the rules, record by record, not from the Spark plans: the as-of lookup, for
instance, is "the last customer record by position among those in effect",
not an interval join.  The tests run each job and its constant over the same
tables and compare the results as multisets.
"""

from __future__ import annotations

# -- Shared fragments -------------------------------------------------------


def _decoded_cte(name: str, table: str, fields: list[str], enum: tuple[str, list[str]] | None = None) -> str:
    """CTE `name`: distinct records of `table` with key text, tombstone flag, reason, fields."""
    bad_field = " OR ".join(f"coalesce(json_type(s, '$.{f}') IN ('OBJECT', 'ARRAY'), false)" for f in fields)
    enum_rule = ""
    if enum:
        allowed = ", ".join(f"'{v}'" for v in enum[1])
        enum_rule = f"WHEN json_extract_string(s, '$.{enum[0]}') NOT IN ({allowed}) THEN 'bad_enum'"
    cols = ",\n".join(
        f"    CASE WHEN reason IS NULL AND NOT tombstone THEN json_extract_string(s, '$.{f}') END AS \"{f}\""
        for f in fields)
    return f"""{name}_txt AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", try(decode("key")) AS "key",
         "value", CASE WHEN "value" IS NOT NULL THEN try(decode("value")) END AS s
  FROM (SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp" FROM {table})
),
{name}_cls AS (
  SELECT *,
    CASE WHEN "value" IS NULL THEN true
         WHEN s IS NULL THEN false
         WHEN json_valid(s) THEN json_type(s) = 'NULL'
         ELSE false END AS tombstone,
    CASE WHEN "value" IS NULL THEN NULL
         WHEN s IS NULL THEN 'invalid_utf8'
         WHEN regexp_matches(s, '^\\s*$') THEN 'blank'
         WHEN NOT json_valid(s) THEN 'not_json'
         WHEN json_type(s) = 'NULL' THEN NULL
         WHEN json_type(s) <> 'OBJECT' THEN 'not_object'
         WHEN {bad_field} THEN 'bad_field'
         {enum_rule}
    END AS reason
  FROM {name}_txt
),
{name} AS (
  SELECT topic, "partition", "offset", "timestamp", "key", "value", tombstone, reason,
{cols}
  FROM {name}_cls
)"""


CUSTOMERS = _decoded_cte("cust_all", "customer_events", ["customerId", "customerName"])
ORDERS = _decoded_cte("ord_all", "order_events", ["orderId", "eventType", "customerId"],
                      ("eventType", ["UPDATED", "RAISED"]))
LOGINS = _decoded_cte("login_all", "login_events", ["userId"])

ALL_LOGS = """all_logs AS (
  SELECT * FROM customer_events UNION ALL SELECT * FROM order_events UNION ALL SELECT * FROM login_events
),
all_records AS (
  SELECT DISTINCT topic, "partition", "offset", "key", "value", timezone('UTC', "timestamp") AS "timestamp"
  FROM all_logs
)"""

# Customer records in effect: valid, keyed, with effective time.
CUSTOMER_EFFECTIVE = CUSTOMERS + """,
cust AS (SELECT * FROM cust_all WHERE reason IS NULL AND "key" IS NOT NULL),
cust_eff AS (
  SELECT *, max("timestamp") OVER (PARTITION BY "key" ORDER BY "partition", "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff
  FROM cust
),
cust_last AS (
  SELECT "key", arg_max({'t': tombstone, 'id': customerId, 'name': customerName}, ("partition", "offset")) AS r
  FROM cust GROUP BY "key"
),
cust_table AS (SELECT "key", r.t AS tombstone, r.id AS customerId, r.name AS customerName FROM cust_last)"""

# Orders and the customer record each one sees (last by position among those in effect).
ORDER_MATCH = CUSTOMER_EFFECTIVE + ",\n" + ORDERS + """,
ord AS (SELECT * FROM ord_all WHERE reason IS NULL AND NOT tombstone),
ord_seen AS (
  SELECT o."partition" AS order_partition, o."offset" AS order_offset, o.orderId, o.eventType,
         o.customerId, o."timestamp",
         arg_max({'t': c.tombstone, 'name': c.customerName, 'eff': c.eff}, (c."partition", c."offset")) AS r,
         count(c."key") AS c_seen
  FROM ord o LEFT JOIN cust_eff c ON c."key" = o.customerId AND c.eff <= o."timestamp"
  WHERE o.customerId IS NOT NULL
  GROUP BY ALL
),
ord_match AS (SELECT *, r.t AS c_tombstone, r.name AS c_name, r.eff AS c_eff FROM ord_seen),
display AS (
  SELECT order_partition, order_offset, orderId, c_name AS customerName, "timestamp", c_eff, customerId
  FROM ord_match
  WHERE eventType = 'RAISED' AND orderId IS NOT NULL AND c_seen > 0 AND NOT c_tombstone
)"""

COUNTED_LOGINS = LOGINS + """,
counted AS (
  SELECT "key", "partition", "offset", "timestamp" FROM login_all
  WHERE reason IS NULL AND NOT tombstone AND "key" IS NOT NULL
),
counted_seq AS (
  SELECT *, row_number() OVER w AS n,
         max("timestamp") OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_ts
  FROM counted WINDOW w AS (PARTITION BY "key" ORDER BY "partition", "offset")
)"""

EFFECTIVE_COMMITS = """commits AS (
  SELECT DISTINCT group_id, topic, "partition", committed_offset, timezone('UTC', commit_ts) AS commit_ts, metadata
  FROM offset_commits
),
eff_commits AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (commit_ts, committed_offset)) AS committed_offset,
         max(commit_ts) AS commit_ts, count(*) AS commits
  FROM commits GROUP BY ALL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# -- Raw logs ---------------------------------------------------------------

LOG_SCAN_SQL = _with(ALL_LOGS) + """
SELECT topic, "partition", "offset", try(decode("key")) AS "key", "value", "timestamp" FROM all_records"""

DECODE_ORDERS_SQL = _with(ORDERS) + """
SELECT "key", "partition", "offset", "timestamp", tombstone, orderId, eventType, customerId
FROM ord_all WHERE reason IS NULL"""

DECODE_CUSTOMERS_SQL = _with(CUSTOMERS) + """
SELECT "key", "partition", "offset", "timestamp", tombstone, customerId, customerName
FROM cust_all WHERE reason IS NULL"""

DECODE_LOGINS_SQL = _with(LOGINS) + """
SELECT "key", "partition", "offset", "timestamp", tombstone, userId FROM login_all WHERE reason IS NULL"""

MALFORMED_ORDERS_SQL = _with(ORDERS) + """
SELECT "partition", "offset", "key", "value", "timestamp", reason FROM ord_all WHERE reason IS NOT NULL"""

MALFORMED_CUSTOMERS_SQL = _with(CUSTOMERS) + """
SELECT "partition", "offset", "key", "value", "timestamp", reason FROM cust_all WHERE reason IS NOT NULL"""

MALFORMED_LOGINS_SQL = _with(LOGINS) + """
SELECT "partition", "offset", "key", "value", "timestamp", reason FROM login_all WHERE reason IS NOT NULL"""

DECODE_ERROR_SUMMARY_SQL = _with(CUSTOMERS, ORDERS, LOGINS) + """
SELECT topic, reason, count(*) AS records FROM (
  SELECT topic, reason FROM cust_all UNION ALL SELECT topic, reason FROM ord_all
  UNION ALL SELECT topic, reason FROM login_all)
WHERE reason IS NOT NULL GROUP BY ALL"""

DUPLICATE_RECORDS_SQL = _with(ALL_LOGS) + """
SELECT topic, "partition", "offset", count(*) AS copies FROM all_logs GROUP BY ALL HAVING count(*) > 1"""

OFFSET_GAPS_SQL = _with(ALL_LOGS) + """,
offs AS (SELECT DISTINCT topic, "partition", "offset" FROM all_logs),
prev AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS p FROM offs)
SELECT topic, "partition", p + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - p - 1 AS missing
FROM prev WHERE "offset" - p > 1"""

PARTITION_OFFSETS_SQL = _with(ALL_LOGS) + """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM all_records GROUP BY ALL"""

LATE_RECORDS_SQL = _with(ALL_LOGS) + """,
prior AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM all_records
)
SELECT topic, "partition", "offset", "timestamp", epoch_us(before_max) - epoch_us("timestamp") AS lateness_us
FROM prior WHERE before_max > "timestamp\""""

KEY_PAYLOAD_MISMATCH_SQL = _with(CUSTOMERS, ORDERS, LOGINS) + """
SELECT topic, "partition", "offset", "key", payload_id FROM (
  SELECT topic, "partition", "offset", "key", customerId AS payload_id, tombstone, reason FROM cust_all
  UNION ALL SELECT topic, "partition", "offset", "key", orderId, tombstone, reason FROM ord_all
  UNION ALL SELECT topic, "partition", "offset", "key", userId, tombstone, reason FROM login_all)
WHERE reason IS NULL AND NOT tombstone AND "key" IS DISTINCT FROM payload_id"""

HOT_KEYS_SQL = _with(ALL_LOGS) + """,
totals AS (SELECT topic, count(*) AS n FROM all_records GROUP BY topic),
per_key AS (SELECT topic, "key", count(*) AS records FROM all_records WHERE "key" IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, "key") AS rnk FROM per_key)
SELECT r.topic, CAST(rnk AS INTEGER) AS "rank", decode(r."key") AS "key", records, records / n AS share
FROM ranked r JOIN totals t USING (topic) WHERE rnk <= 10"""

COMMITTED_OFFSETS_SQL = _with(EFFECTIVE_COMMITS) + """
SELECT group_id, topic, "partition", committed_offset, commit_ts, commits FROM eff_commits"""

CONSUMER_LAG_SQL = _with(ALL_LOGS, EFFECTIVE_COMMITS) + """,
readers AS (SELECT DISTINCT group_id, topic FROM offset_commits),
parts AS (SELECT DISTINCT topic, "partition", "offset" FROM all_logs)
SELECT r.group_id, r.topic, p."partition", max(p."offset") + 1 AS end_offset, e.committed_offset,
       max(p."offset") + 1 - e.committed_offset AS offset_lag,
       count(*) FILTER (WHERE e.committed_offset IS NULL OR p."offset" >= e.committed_offset) AS records_behind
FROM readers r JOIN parts p ON p.topic = r.topic
LEFT JOIN eff_commits e ON e.group_id = r.group_id AND e.topic = r.topic AND e."partition" = p."partition"
GROUP BY r.group_id, r.topic, p."partition", e.committed_offset"""

COMPACTED_CUSTOMER_LOG_SQL = """
SELECT "partition", max("offset") AS "offset", decode("key") AS "key",
       arg_max({'v': "value"}, "offset").v AS "value", timezone('UTC', arg_max("timestamp", "offset")) AS "timestamp"
FROM (SELECT DISTINCT * FROM customer_events) WHERE "key" IS NOT NULL GROUP BY "partition", "key\""""

# -- Customer tables --------------------------------------------------------

CUSTOMER_TABLE_SQL = _with(CUSTOMER_EFFECTIVE) + """
SELECT "key", customerId, customerName FROM cust_table WHERE NOT tombstone"""

CUSTOMER_VERSIONS_SQL = _with(CUSTOMER_EFFECTIVE) + """
SELECT "key", CAST(row_number() OVER w AS INTEGER) AS version, tombstone AS deleted, customerId, customerName,
       eff AS valid_from, lead(eff) OVER w AS valid_to, "partition", "offset"
FROM cust_eff WINDOW w AS (PARTITION BY "key" ORDER BY "partition", "offset")"""

DELETED_CUSTOMERS_SQL = _with(CUSTOMER_EFFECTIVE) + """
SELECT "key", arg_max("timestamp", ("partition", "offset")) AS deleted_at, count(*) AS versions
FROM cust GROUP BY "key" HAVING arg_max({'t': tombstone}, ("partition", "offset")).t"""

CUSTOMER_TABLE_AS_OF_SQL = _with(CUSTOMER_EFFECTIVE) + """,
as_of AS (
  SELECT "key", arg_max({'t': tombstone, 'id': customerId, 'name': customerName}, ("partition", "offset")) AS r
  FROM cust_eff WHERE eff <= TIMESTAMP '2026-04-15 00:00:00' GROUP BY "key"
)
SELECT "key", r.id AS customerId, r.name AS customerName FROM as_of WHERE NOT r.t"""

CUSTOMER_TABLE_AT_COMMITS_SQL = _with(CUSTOMER_EFFECTIVE, EFFECTIVE_COMMITS) + """,
consumed AS (
  SELECT c."key", arg_max({'t': c.tombstone, 'id': c.customerId, 'name': c.customerName},
                          (c."partition", c."offset")) AS r
  FROM cust c JOIN eff_commits e ON e.group_id = 'order-display-app' AND e.topic = 'customer-events-v1'
    AND e."partition" = c."partition" AND c."offset" < e.committed_offset
  GROUP BY c."key"
)
SELECT "key", r.id AS customerId, r.name AS customerName FROM consumed WHERE NOT r.t"""

CUSTOMER_TABLE_DIFF_SQL = _with(CUSTOMER_EFFECTIVE) + """,
rebuilt AS (SELECT "key", customerId, customerName FROM cust_table WHERE NOT tombstone)
SELECT coalesce(r."key", s."key") AS "key",
       CASE WHEN s."key" IS NULL THEN 'missing' WHEN r."key" IS NULL THEN 'extra' ELSE 'stale' END AS status,
       s.customerName AS stored_name, r.customerName AS rebuilt_name
FROM rebuilt r FULL JOIN customer_store s ON r."key" = s."key"
WHERE r."key" IS NULL OR s."key" IS NULL OR r.customerId IS DISTINCT FROM s.customerId
   OR r.customerName IS DISTINCT FROM s.customerName"""

CUSTOMER_STORE_MERGE_SQL = _with(CUSTOMER_EFFECTIVE) + """
SELECT "key", customerId, customerName FROM cust_table WHERE NOT tombstone
UNION ALL
SELECT "key", customerId, customerName FROM customer_store WHERE "key" NOT IN (SELECT "key" FROM cust)"""

# -- Orders and display orders ---------------------------------------------

RAISED_ORDERS_SQL = _with(ORDERS) + """
SELECT "key", "partition", "offset", orderId, customerId, "timestamp"
FROM ord_all WHERE reason IS NULL AND NOT tombstone AND eventType = 'RAISED'"""

ORDERS_BY_CUSTOMER_SQL = _with(ORDERS) + """
SELECT customerId AS "key", "partition", "offset", orderId, customerId, "timestamp"
FROM ord_all WHERE reason IS NULL AND NOT tombstone AND eventType = 'RAISED'"""

REPARTITIONED_ORDERS_SQL = _with(ORDERS) + """
SELECT customerId AS "key", "partition", "offset", orderId, customerId, "timestamp"
FROM ord_all WHERE reason IS NULL AND NOT tombstone AND eventType = 'RAISED' AND customerId IS NOT NULL"""

RAISED_ORDER_COUNTS_SQL = _with(ORDERS) + """
SELECT customerId, count(*) AS raised_records, count(DISTINCT orderId) AS raised_orders
FROM ord_all WHERE reason IS NULL AND NOT tombstone AND eventType = 'RAISED' AND customerId IS NOT NULL
GROUP BY customerId"""

ORDER_TABLE_SQL = _with(ORDERS) + """,
per_order AS (
  SELECT orderId, arg_max({'e': eventType, 'c': customerId, 't': "timestamp"},
                          ("timestamp", "partition", "offset")) AS r,
         bool_or(coalesce(eventType = 'RAISED', false)) AS raised, count(*) AS records
  FROM ord_all WHERE reason IS NULL AND NOT tombstone AND orderId IS NOT NULL GROUP BY orderId
)
SELECT orderId, r.e AS eventType, r.c AS customerId, raised, records, r.t AS last_timestamp FROM per_order"""

ORDERS_JOIN_CUSTOMERS_SQL = _with(ORDER_MATCH) + """
SELECT customerId AS "key", order_partition, order_offset, orderId, c_name AS customerName, "timestamp"
FROM ord_match WHERE c_seen > 0 AND NOT c_tombstone"""

DISPLAY_ORDERS_SQL = _with(ORDER_MATCH) + """
SELECT order_partition, order_offset, orderId, customerName, "timestamp" FROM display"""

ENCODE_DISPLAY_ORDERS_SQL = _with(ORDER_MATCH) + """
SELECT order_partition, order_offset, orderId AS "key",
       CAST(json_object('orderId', orderId, 'customerName', customerName) AS VARCHAR) AS "value", "timestamp"
FROM display"""

LOG_ROUNDTRIP_SQL = _with(ORDER_MATCH) + """
SELECT orderId AS "key", CAST(json_object('orderId', orderId, 'customerName', customerName) AS VARCHAR) AS "value",
       'display-order-events-v1' AS topic, "timestamp"
FROM display"""

DISPLAY_ORDER_TABLE_SQL = _with(ORDER_MATCH) + """
SELECT orderId, arg_max({'n': customerName}, ("timestamp", order_partition, order_offset)).n AS customerName,
       max("timestamp") AS "timestamp"
FROM display GROUP BY orderId"""

STALE_DISPLAY_ORDERS_SQL = _with(ORDER_MATCH) + """
SELECT d.order_partition, d.order_offset, d.orderId, d.customerId, d.customerName AS shown_name,
       CASE WHEN t.tombstone THEN NULL ELSE t.customerName END AS current_name,
       CASE WHEN t.tombstone THEN 'deleted' ELSE 'renamed' END AS status
FROM display d JOIN cust_table t ON t."key" = d.customerId
WHERE t.tombstone OR d.customerName IS DISTINCT FROM t.customerName"""

DISPLAY_ORDER_REVISIONS_SQL = _with(ORDER_MATCH) + """,
raised AS (SELECT * FROM ord_match WHERE eventType = 'RAISED' AND orderId IS NOT NULL),
shown AS (
  SELECT order_partition, order_offset, orderId, -1 AS cp, -1 AS co, c_seen > 0 AND NOT c_tombstone AS up,
         c_name AS name, "timestamp" AS shown_from
  FROM raised
  UNION ALL
  SELECT o.order_partition, o.order_offset, o.orderId, c."partition", c."offset", NOT c.tombstone, c.customerName, c.eff
  FROM raised o JOIN cust_eff c ON c."key" = o.customerId AND c.eff > o."timestamp"
),
steps AS (
  SELECT *, lag(up, 1, false) OVER w AS was_up, lag(name) OVER w AS was
  FROM shown WINDOW w AS (PARTITION BY order_partition, order_offset ORDER BY cp, co)
)
SELECT order_partition, order_offset,
       CAST(row_number() OVER (PARTITION BY order_partition, order_offset ORDER BY cp, co) AS INTEGER) AS revision,
       orderId, CASE WHEN up THEN name END AS customerName, NOT up AS removed, shown_from
FROM steps WHERE up <> was_up OR (up AND name IS DISTINCT FROM was)"""

UNMATCHED_ORDERS_SQL = _with(ORDER_MATCH) + """
SELECT order_partition, order_offset, orderId, customerId,
       CASE WHEN c_seen = 0 THEN 'not_yet_seen' ELSE 'deleted' END AS reason
FROM ord_match WHERE eventType = 'RAISED' AND orderId IS NOT NULL AND (c_seen = 0 OR c_tombstone)"""

LOST_DISPLAY_ORDERS_SQL = _with(ORDER_MATCH) + """
SELECT order_partition, order_offset, orderId, customerName, "timestamp" FROM display
WHERE "timestamp" >= TIMESTAMP '2026-04-15 00:00:00' AND c_eff < TIMESTAMP '2026-04-15 00:00:00'"""

DISPLAY_ORDERS_SEEDED_SQL = _with(ORDER_MATCH) + """
SELECT order_partition, order_offset, orderId, customerName, "timestamp" FROM display
WHERE "timestamp" >= TIMESTAMP '2026-04-15 00:00:00'"""

DISPLAY_ORDERS_FROM_COMMITS_SQL = _with(ORDER_MATCH, EFFECTIVE_COMMITS) + """
SELECT d.order_partition, d.order_offset, d.orderId, d.customerName, d."timestamp" FROM display d
LEFT JOIN eff_commits e ON e.group_id = 'order-display-app' AND e.topic = 'order-events-v1'
  AND e."partition" = d.order_partition
WHERE e.committed_offset IS NULL OR d.order_offset >= e.committed_offset"""

TAP_METRICS_SQL = _with(ORDER_MATCH) + """
SELECT (SELECT count(*) FROM ord_all) AS orders_read,
       (SELECT count(*) FROM ord_all WHERE reason IS NOT NULL) AS orders_malformed,
       (SELECT count(*) FROM ord WHERE eventType = 'RAISED') AS orders_raised,
       (SELECT count(*) FROM display) AS display_rows"""

# -- Logins -----------------------------------------------------------------

LOGIN_COUNTS_SQL = _with(COUNTED_LOGINS) + """
SELECT "key" AS userId, count(*) AS login_count FROM counted GROUP BY "key\""""

LOGIN_COUNT_UPDATES_SQL = _with(COUNTED_LOGINS) + """
SELECT "key" AS userId, "partition", "offset", n AS login_count FROM counted_seq"""

LOGIN_COUNT_EVENTS_SQL = _with(COUNTED_LOGINS) + """
SELECT "key" AS userId, "partition", "offset", n AS "count", running_ts AS "timestamp",
       CAST(json_object('userId', "key", 'count', n) AS VARCHAR) AS "value"
FROM counted_seq"""

LOGIN_FOLD_SQL = _with(COUNTED_LOGINS) + """
SELECT "key" AS userId,
       list_reduce(list("offset" ORDER BY "partition", "offset"), lambda acc, x: (acc * 31 + x) % 1000003,
                   0::BIGINT) AS folded
FROM counted GROUP BY "key\""""

KEYED_PROCESSOR_SQL = _with(LOGINS) + """
SELECT "key", "partition", "offset",
       row_number() OVER (PARTITION BY "key" ORDER BY "partition", "offset") AS "count", "timestamp"
FROM login_all WHERE reason IS NULL AND "key" IS NOT NULL"""

LOGIN_COUNT_EVENTS_PROCESSOR_SQL = _with(LOGINS) + """,
seq AS (
  SELECT "key", "partition", "offset", "timestamp",
         row_number() OVER (PARTITION BY "key" ORDER BY "partition", "offset") AS n
  FROM login_all WHERE reason IS NULL AND "key" IS NOT NULL
)
SELECT "key" AS userId, "partition", "offset", n AS "count", "timestamp",
       CAST(json_object('userId', "key", 'count', n) AS VARCHAR) AS "value"
FROM seq"""

LOGIN_COUNTS_RESUMED_SQL = _with(COUNTED_LOGINS) + """
SELECT c."key" AS userId, c."partition", c."offset", coalesce(s."count", 0) + c.n AS login_count
FROM counted_seq c LEFT JOIN login_count_store s ON s."key" = c."key\""""

LOGIN_COUNT_STORE_MERGE_SQL = _with(COUNTED_LOGINS) + """,
fresh AS (SELECT "key", count(*) AS n, max("timestamp") AS last_ts FROM counted GROUP BY "key")
SELECT coalesce(s."key", f."key") AS "key", coalesce(s."count", 0) + coalesce(f.n, 0) AS "count",
       CASE WHEN f."key" IS NOT NULL THEN f.last_ts ELSE timezone('UTC', s.updated_at) END AS updated_at
FROM login_count_store s FULL JOIN fresh f ON s."key" = f."key\""""

LOGIN_COUNTS_AT_COMMITS_SQL = _with(COUNTED_LOGINS, EFFECTIVE_COMMITS) + """
SELECT c."key" AS userId, count(*) AS login_count
FROM counted c JOIN eff_commits e ON e.group_id = 'login-counter-app' AND e.topic = 'login-events-v1'
  AND e."partition" = c."partition" AND c."offset" < e.committed_offset
GROUP BY c."key\""""

LOGIN_COUNT_EVENTS_FROM_COMMITS_SQL = _with(COUNTED_LOGINS, EFFECTIVE_COMMITS) + """
SELECT c."key" AS userId, c."partition", c."offset", c.n AS "count", c.running_ts AS "timestamp",
       CAST(json_object('userId', c."key", 'count', c.n) AS VARCHAR) AS "value"
FROM counted_seq c
LEFT JOIN eff_commits e ON e.group_id = 'login-counter-app' AND e.topic = 'login-events-v1'
  AND e."partition" = c."partition"
WHERE e.committed_offset IS NULL OR c."offset" >= e.committed_offset"""

LOGIN_STATE_SQL = _with(COUNTED_LOGINS) + """
SELECT "key" AS userId, count(*) AS "count", max("timestamp") AS last_timestamp FROM counted GROUP BY "key\""""

LOGIN_SESSIONS_SQL = _with(COUNTED_LOGINS) + """,
opened AS (
  SELECT "key", "timestamp", "partition", "offset",
         coalesce(epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER in_time > 1800000000, true) AS opens
  FROM counted WINDOW in_time AS (PARTITION BY "key" ORDER BY "timestamp", "partition", "offset")
),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY "key" ORDER BY "timestamp", "partition", "offset"
                                          ROWS UNBOUNDED PRECEDING) AS session_no
  FROM opened
)
SELECT "key" AS userId, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS logins
FROM numbered GROUP BY "key", session_no"""

LOGIN_GAPS_BY_USER_SQL = _with(COUNTED_LOGINS) + """,
paired AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY "key" ORDER BY "timestamp", "partition", "offset") AS previous_timestamp
  FROM counted
)
SELECT "key" AS userId, "partition", "offset", "timestamp", previous_timestamp,
       epoch_us("timestamp") - epoch_us(previous_timestamp) AS gap_us
FROM paired WHERE previous_timestamp IS NOT NULL"""

HOT_KEY_CHUNKS_SQL = _with(ALL_LOGS) + """,
per_chunk AS (
  SELECT topic, decode("key") AS "key", chunk_bits, "partition", "offset" >> chunk_bits AS chunk, count(*) AS n
  FROM all_records, (VALUES (10), (15), (20)) AS sizes(chunk_bits)
  WHERE "key" IS NOT NULL GROUP BY ALL
)
SELECT topic, "key", chunk_bits, CAST(sum(n) AS BIGINT) AS records, count(*) AS chunks, max(n) AS largest_chunk
FROM per_chunk GROUP BY topic, "key", chunk_bits"""


# -- Payloads, keys, lead times and upkeep ----------------------------------

PAYLOAD_FIELDS_SQL = _with(CUSTOMERS, ORDERS, LOGINS) + """,
known AS (
  SELECT * FROM (VALUES ('customer-events-v1', 'customerId'), ('customer-events-v1', 'customerName'),
    ('order-events-v1', 'orderId'), ('order-events-v1', 'eventType'), ('order-events-v1', 'customerId'),
    ('login-events-v1', 'userId')) AS k(topic, field)
),
objects AS (
  SELECT topic, "partition", "offset", "timestamp", s::JSON AS s
  FROM (SELECT * FROM cust_all_cls UNION ALL SELECT * FROM ord_all_cls UNION ALL SELECT * FROM login_all_cls)
  WHERE CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END
),
found AS (
  SELECT o.topic, o."partition", o."offset", o."timestamp", e."key" AS field, e."type" AS t
  FROM objects o, json_each(o.s) e
),
rows_of AS (
  SELECT topic, field, "timestamp",
         CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM found
  UNION ALL
  SELECT o.topic, k.field, o."timestamp", 'missing'
  FROM objects o JOIN known k USING (topic)
  WHERE NOT list_contains(json_keys(o.s), k.field)
)
SELECT topic, field, json_type, (topic, field) IN (SELECT (topic, field) FROM known) AS declared,
       count(*) AS records, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM rows_of GROUP BY topic, field, json_type"""

SPLIT_KEYS_SQL = _with(ALL_LOGS) + """,
keys AS (
  SELECT topic, decode("key") AS "key", count(*) AS records FROM all_records
  WHERE "key" IS NOT NULL AND topic <> 'order-events-v1' GROUP BY ALL
),
plain AS (
  SELECT *, nfc_normalize(lower(regexp_replace("key", '^[\\s\\x{0B}\\x{85}\\p{Z}]+|[\\s\\x{0B}\\x{85}\\p{Z}]+$', '', 'g'))) AS plain_key
  FROM keys
)
SELECT topic, "key", plain_key, records,
       row_number() OVER (PARTITION BY topic, plain_key ORDER BY records DESC, "key") = 1 AS main
FROM plain QUALIFY count(*) OVER (PARTITION BY topic, plain_key) > 1"""

ORDER_LEAD_TIMES_SQL = _with(ORDERS) + """,
per_order AS (
  SELECT min("timestamp") AS created, min("timestamp") FILTER (eventType = 'RAISED') AS raised,
         max("timestamp") FILTER (eventType = 'UPDATED') AS edited
  FROM ord_all WHERE reason IS NULL AND NOT tombstone AND orderId IS NOT NULL GROUP BY orderId
),
leads AS (
  SELECT CAST(created AS DATE) AS "day", edited > raised AS edited_after, epoch_us(raised) - epoch_us(created) AS lead FROM per_order
),
days AS (
  SELECT "day", count(*) AS orders, count(lead) AS raised, count(*) FILTER (edited_after) AS edited_after,
         list_sort(list(lead) FILTER (lead IS NOT NULL)) AS sorted
  FROM leads GROUP BY "day"
)
SELECT "day", orders, raised, edited_after, sorted[(raised + 1) // 2] AS median_lead_us,
       sorted[(9 * raised + 9) // 10] AS p90_lead_us
FROM days"""

ERASE_DELETED_CUSTOMERS_SQL = _with(ORDER_MATCH) + """,
gone AS (SELECT "key" FROM cust_table WHERE tombstone),
told AS (
  SELECT coalesce("key", CASE WHEN reason IS NULL THEN customerId END) AS "key" FROM cust_all WHERE NOT tombstone
)
SELECT "key", (SELECT count(*) FROM told t WHERE t."key" = g."key") AS log_records,
       "key" IN (SELECT "key" FROM customer_store) AS stored,
       (SELECT count(*) FROM display d WHERE d.customerId = g."key") AS display_rows
FROM gone g"""
