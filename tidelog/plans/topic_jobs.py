"""The applications' batch jobs from input logs to output topics.

Each sets the malformed records of its input aside, appends keyed JSON records to its
output topic, and returns the rows behind those records.  Both go to fresh folders
below the work folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import codec
from tidelog.plans import inputs, login_jobs, order_jobs
from tidelog.schemas import CUSTOMER_TOPIC, DISPLAY_ORDER_TOPIC, LOGIN_COUNT_TOPIC, LOGIN_TOPIC, ORDER_TOPIC
from tidelog.session import new_work_path
from tidelog.sources import logs

PARTITIONS = 4
# Offsets of an input partition take up fewer bits.
_OFFSET_BITS = 44


def set_aside(spark: SparkSession, data_dir: str, *topics: str) -> str:
    """Write the malformed records of the given topics, each once with its reason; returns the folder."""
    rejected = reduce(DataFrame.unionByName, [
        codec.rejected(logs.spread(inputs.raw(spark, data_dir, topic)), inputs.SPECS[topic]) for topic in topics])
    path = new_work_path(spark, "malformed-records")
    logs.log_records(rejected).write.parquet(path)
    return path


def _stored(records: DataFrame, topic: str) -> DataFrame:
    """Append log records to a topic's folder; returns the rows (`row`) that they were made from.

    Readers of the log don't see that column, as they declare the envelope's."""
    path = new_work_path(records.sparkSession, topic)
    records.write.parquet(path)
    return records.sparkSession.read.parquet(path).select("row.*")


def write_display_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The display-order job: from customer and order log to the display-order topic."""
    set_aside(spark, data_dir, CUSTOMER_TOPIC, ORDER_TOPIC)
    rows = order_jobs.display_orders(spark, data_dir)
    keyed = rows.select(
        F.struct("*").alias("row"), F.col("orderId").alias("key"), codec.encode_json("orderId", "customerName").alias("value"),
        "timestamp", "order_partition", "order_offset")
    return _stored(logs.to_envelope(keyed, DISPLAY_ORDER_TOPIC, num_partitions=PARTITIONS,
                                    ties=("order_partition", "order_offset"), keep=("row",)), DISPLAY_ORDER_TOPIC)


def _write_counts(rows: DataFrame) -> DataFrame:
    # A user's totals rise with (partition, offset) of the login, so offsets made of both keep
    # their order and are unique, and no shuffle brings a busy user's records into one task.
    return _stored(rows.select(
        F.col("userId").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(LOGIN_COUNT_TOPIC).alias("topic"), F.pmod(F.xxhash64("userId"), F.lit(PARTITIONS)).cast("int").alias("partition"),
        (F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")).alias("offset"),
        "timestamp", F.lit(0).alias("timestampType"), F.struct("*").alias("row")), LOGIN_COUNT_TOPIC)


def write_login_count_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login-count job: from the login log to the login-count topic."""
    set_aside(spark, data_dir, LOGIN_TOPIC)
    return _write_counts(login_jobs.login_count_events(spark, data_dir))


def write_login_count_events_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login-count job by the per-key processor, which counts tombstones too."""
    set_aside(spark, data_dir, LOGIN_TOPIC)
    return _write_counts(login_jobs.login_count_events_processor(spark, data_dir))
