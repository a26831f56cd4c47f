"""Jobs over the raw logs: scanning, decoding, quarantining, compaction, audits,
offsets and the output-log round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import codec
from tidelog.operators import audit, offsets, tables
from tidelog.plans import inputs
from tidelog.schemas import CUSTOMER, CUSTOMER_TOPIC, LOGIN, LOGIN_TOPIC, ORDER, ORDER_TOPIC
from tidelog.session import new_work_path
from tidelog.sources import logs


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three input logs read with the declared envelope, one row per record."""
    cols = inputs.all_raw(spark, data_dir).select(
        "topic", "partition", "offset", logs.key_text().alias("key"), "value", "timestamp")
    return logs.log_records(cols)


def _decode_job(spark, data_dir, topic, spec):
    dec = codec.decoded(logs.spread(inputs.raw(spark, data_dir, topic)), spec)
    return logs.log_records(dec).select(
        "key", "partition", "offset", "timestamp", "tombstone", *spec.fields)


def decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order records as typed rows (orderId, eventType, customerId)."""
    return _decode_job(spark, data_dir, ORDER_TOPIC, ORDER)


def decode_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid customer change records as typed rows (customerId, customerName)."""
    return _decode_job(spark, data_dir, CUSTOMER_TOPIC, CUSTOMER)


def decode_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid login records as typed rows (userId)."""
    return _decode_job(spark, data_dir, LOGIN_TOPIC, LOGIN)


def _malformed_job(spark, data_dir, topic, spec):
    bad = codec.rejected(logs.spread(inputs.raw(spark, data_dir, topic)), spec)
    return logs.log_records(bad).select("partition", "offset", "key", "value", "timestamp", "reason")


def malformed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records that fail to decode, unchanged, with the reason."""
    return _malformed_job(spark, data_dir, ORDER_TOPIC, ORDER)


def malformed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records that fail to decode; they are skipped, never taken as deletes."""
    return _malformed_job(spark, data_dir, CUSTOMER_TOPIC, CUSTOMER)


def malformed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login records that fail to decode, with the reason."""
    return _malformed_job(spark, data_dir, LOGIN_TOPIC, LOGIN)


def decode_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per topic and reason across the three logs."""
    out = None
    for topic, spec in inputs.SPECS.items():
        bad = codec.rejected(logs.spread(inputs.raw(spark, data_dir, topic)), spec).select(
            "topic", "partition", "offset", "reason")
        out = bad if out is None else out.unionByName(bad)
    return (logs.log_records(out).groupBy("topic", "reason")
                .agg(F.count(F.lit(1)).alias("records")))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    return audit.duplicate_records(inputs.all_raw(spark, data_dir).select("topic", "partition", "offset"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges inside each topic partition."""
    return audit.offset_gaps(inputs.all_raw(spark, data_dir)).select(
        "topic", "partition", "gap_start", "gap_end", "missing")


def partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, record count and time range of each topic partition."""
    return audit.partition_summary(inputs.all_raw(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose timestamp is older than an earlier record of their partition."""
    return audit.late_records(inputs.all_raw(spark, data_dir))


def key_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records whose key disagrees with the id in their payload."""
    out = None
    for topic, spec, pid in ((CUSTOMER_TOPIC, CUSTOMER, "customerId"), (ORDER_TOPIC, ORDER, "orderId"),
                             (LOGIN_TOPIC, LOGIN, "userId")):
        dec = inputs.decoded(spark, data_dir, topic)
        part = audit.key_payload_mismatch(dec, pid)
        out = part if out is None else out.unionByName(part)
    return logs.log_records(out)


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten heaviest keys of each topic and their share of its records."""
    records = logs.log_records(inputs.all_raw(spark, data_dir).select("topic", "partition", "offset", "key"))
    return audit.hot_keys(records)


def hot_key_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each key's records spread over offset chunks of several sizes, to choose `chunk_bits`."""
    cols = inputs.all_raw(spark, data_dir).select("topic", "partition", "offset", logs.key_text().alias("key"))
    return audit.key_chunks(logs.log_records(cols))


def committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's effective committed offset per topic partition."""
    return offsets.effective_commits(inputs.offset_commits(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each group is behind the end of each partition it reads."""
    records = logs.log_records(inputs.all_raw(spark, data_dir).select("topic", "partition", "offset"))
    return offsets.consumer_lag(records, inputs.offset_commits(spark, data_dir))


def compacted_customer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer log compacted (newest record per partition and key), written as a
    log folder and read back."""
    raw = inputs.raw(spark, data_dir, CUSTOMER_TOPIC)
    out = tables.compact(raw)
    path = new_work_path(spark, "compacted-customer-log")
    logs.write_log(
        out.select(F.col("key").cast("binary").alias("key"), "value", F.lit(CUSTOMER_TOPIC).alias("topic"),
                   "partition", "offset", "timestamp", F.lit(0).alias("timestampType")), path, mode="errorifexists")
    back = logs.read_log(spark, path)
    return back.select("partition", "offset", logs.key_text().alias("key"), "value", "timestamp")


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields and JSON types that the payloads of each topic really hold, against the
    declared ones: what to look at before a schema is registered or changed."""
    objects = codec.members(logs.spread(inputs.all_raw(spark, data_dir)))
    return audit.payload_fields(logs.log_records(objects), {topic: spec.fields for topic, spec in inputs.SPECS.items()})


def split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and users split over several keys that look alike, which splits their
    counts and hides their changes from orders."""
    both = inputs.raw(spark, data_dir, CUSTOMER_TOPIC).unionByName(inputs.raw(spark, data_dir, LOGIN_TOPIC))
    return audit.split_keys(logs.log_records(both.select("topic", "partition", "offset", logs.key_text().alias("key"))))
