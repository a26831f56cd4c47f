"""Jobs that turn the customer change log into tables and reconcile saved copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators import offsets, recovery, tables
from tidelog.plans import inputs
from tidelog.schemas import DISPLAY_GROUP, CUSTOMER_TOPIC
from tidelog.session import new_work_path

VALUES = ["customerId", "customerName"]

# Default point in time of the as-of table.
AS_OF = "2026-04-15T00:00:00Z"


def customer_versions_of(decoded: DataFrame) -> DataFrame:
    return tables.versions(decoded, VALUES)


def customer_table_of(decoded: DataFrame) -> DataFrame:
    return tables.latest_by_key(decoded, VALUES)


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value per customer key: last valid record by position wins, tombstones delete."""
    return customer_table_of(inputs.customers(spark, data_dir))


def customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every customer with its validity interval."""
    return customer_versions_of(inputs.customers(spark, data_dir)).select(
        "key", "version", "deleted", *VALUES, "valid_from", "valid_to", "partition", "offset")


def deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose latest change is a delete, with when and after how many versions."""
    return tables.deleted_keys(customer_versions_of(inputs.customers(spark, data_dir)))


def customer_table_as_of(spark: SparkSession, data_dir: str, at: str = AS_OF) -> DataFrame:
    """The customer table as it stood at time `at`."""
    vers = customer_versions_of(inputs.customers(spark, data_dir))
    return tables.table_as_of(vers, F.lit(at).cast("timestamp"), VALUES)


def customer_table_at_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table the display app held when it stopped: the log up to its
    committed offsets."""
    pos = offsets.group_positions(inputs.offset_commits(spark, data_dir), DISPLAY_GROUP, CUSTOMER_TOPIC)
    consumed = inputs.decoded(spark, data_dir, CUSTOMER_TOPIC, lambda log: offsets.before_commits(log, pos))
    return customer_table_of(consumed)


def customer_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the saved customer table and the table rebuilt from the log disagree."""
    path = new_work_path(spark, "customer-table")
    customer_table(spark, data_dir).write.parquet(path)
    rebuilt = spark.read.parquet(path)
    stored = inputs.customer_store(spark, data_dir)
    return recovery.diff_tables(rebuilt, stored, VALUES, "customerName")


def customer_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved customer table with the change log applied, written and read back."""
    dec = inputs.customers(spark, data_dir).filter(F.col("key").isNotNull())
    merged = recovery.upsert_table(
        inputs.customer_store(spark, data_dir).select("key", *VALUES), customer_table_of(dec), dec)
    path = new_work_path(spark, "customer-store")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
