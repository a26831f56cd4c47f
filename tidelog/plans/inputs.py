"""Loading and decoding the three input logs and the saved tables of a data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import codec
from tidelog.schemas import CUSTOMER, CUSTOMER_TOPIC, LOGIN, LOGIN_TOPIC, ORDER, ORDER_TOPIC
from tidelog.sources import logs

Part = Callable[[DataFrame], DataFrame]
SPECS = {CUSTOMER_TOPIC: CUSTOMER, ORDER_TOPIC: ORDER, LOGIN_TOPIC: LOGIN}


def raw(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return logs.read_topic(spark, data_dir, topic)


def all_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three input logs as one DataFrame (they share the envelope)."""
    out = None
    for topic in (CUSTOMER_TOPIC, ORDER_TOPIC, LOGIN_TOPIC):
        df = raw(spark, data_dir, topic)
        out = df if out is None else out.unionByName(df)
    return out


def decoded(spark: SparkSession, data_dir: str, topic: str, part: Part | None = None) -> DataFrame:
    """Decoded (valid) records of a topic; copies are still present.

    `part` narrows the raw log, so that records it leaves out are neither moved
    nor decoded.
    """
    log = raw(spark, data_dir, topic)
    return codec.decoded(logs.spread(part(log) if part else log), SPECS[topic])


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(spark, data_dir, CUSTOMER_TOPIC)


def orders(spark: SparkSession, data_dir: str, part: Part | None = None) -> DataFrame:
    return decoded(spark, data_dir, ORDER_TOPIC, part)


def logins(spark: SparkSession, data_dir: str, part: Part | None = None) -> DataFrame:
    return decoded(spark, data_dir, LOGIN_TOPIC, part)


def counted_logins(spark: SparkSession, data_dir: str, part: Part | None = None) -> DataFrame:
    """Logins that count: valid, non-tombstone, non-NULL key (copies still present)."""
    return logins(spark, data_dir, part).filter(F.col("key").isNotNull() & ~F.col("tombstone"))


def offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.read_table(spark, data_dir, "offset_commits")


def customer_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.read_table(spark, data_dir, "customer_store")


def login_count_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.read_table(spark, data_dir, "login_count_store")
