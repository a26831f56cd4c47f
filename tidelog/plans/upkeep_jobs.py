"""Jobs that rewrite what the applications keep: erasing deleted customers, and moving
topics to another number of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions import codec
from tidelog.operators import erasure, ordered
from tidelog.plans import inputs, order_jobs
from tidelog.plans.customer_jobs import customer_versions_of
from tidelog.schemas import CUSTOMER, CUSTOMER_TOPIC, DISPLAY_ORDER_TOPIC, TABLES
from tidelog.session import new_work_path
from tidelog.sources import logs

DISPLAY_TABLE = "display_order_events"
PARTITIONS = 12


def erase_customers(spark: SparkSession, data_dir: str, cleaned_dir: str) -> DataFrame:
    """Write copies of the customer log, the saved customer table and the display-order
    records to `cleaned_dir`, without the names of customers whose latest change is a delete.

    The customer log loses all records of such a customer but the tombstones; the others
    keep their offsets, so the customer table built from it stays the same.  The saved
    table loses the row.  Display-order records stay, with a null name.

    Returns one row per erased customer: key, log_records (distinct records removed),
    stored (whether the saved table had a row) and display_rows.
    """
    keys = new_work_path(spark, "deleted-customers")
    erasure.deleted_keys(inputs.customers(spark, data_dir)).write.parquet(keys)
    gone = spark.read.parquet(keys)

    log = codec.decode(logs.spread(inputs.raw(spark, data_dir, CUSTOMER_TOPIC)), CUSTOMER, keep=("timestampType",))
    log = erasure.marked(log, erasure.owner("customerId"), gone)
    logs.write_log(log.where(~F.col("erased")).withColumn("key", F.col("key").cast("binary")),
                   logs.table_path(cleaned_dir, TABLES[CUSTOMER_TOPIC]), mode="errorifexists")
    removed = (log.where("erased").select(erasure.owner("customerId").alias("key"), "partition", "offset").distinct()
               .groupBy("key").agg(F.count("*").alias("log_records")))

    store = inputs.customer_store(spark, data_dir)
    store.join(gone, "key", "left_anti").select(store.columns).write.parquet(logs.table_path(cleaned_dir, "customer_store"))
    stored = store.select("key").join(gone, "key", "left_semi").withColumn("stored", F.lit(True))

    shown = new_work_path(spark, "display-rows")
    rows = order_jobs.display_rows(order_jobs.distinct_orders(spark, data_dir), customer_versions_of(inputs.customers(spark, data_dir)))
    (erasure.marked(rows, F.col("customerId"), gone)
        .withColumn("customerName", F.when(~F.col("erased"), F.col("customerName"))).write.parquet(shown))
    rows = spark.read.parquet(shown)
    logs.append_records(order_jobs.encode_display_rows(rows), logs.table_path(cleaned_dir, DISPLAY_TABLE), DISPLAY_ORDER_TOPIC,
                        ties=("order_partition", "order_offset"))
    display = rows.where("erased").groupBy(F.col("customerId").alias("key")).agg(F.count("*").alias("display_rows"))

    none = F.lit(0).cast("long")
    return (gone.join(removed, "key", "left").join(stored, "key", "left").join(display, "key", "left")
            .select("key", F.coalesce("log_records", none).alias("log_records"), F.coalesce("stored", F.lit(False)).alias("stored"),
                    F.coalesce("display_rows", none).alias("display_rows")))


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers from copies of the data folder's tables below the work folder."""
    return erase_customers(spark, data_dir, new_work_path(spark, "without-deleted-customers"))


def move_topics(spark: SparkSession, data_dir: str, moved_dir: str, partitions: int = PARTITIONS) -> DataFrame:
    """Copy the three input logs to `moved_dir`, with `partitions` log partitions each.

    Equal keys get the same partition number in every topic, so the jobs' joins stay
    local, and a key's records keep their order.  Records without a key are spread.
    Offsets of a new partition run on from 0 without gaps; they are counted over chunks
    of the old ones, so one busy key or partition is numbered by many tasks.

    Returns every record with its old place (old_partition, old_offset) and its new one.
    """
    placed = F.when(F.col("key").isNull(), F.xxhash64("partition", "offset")).otherwise(F.xxhash64("key"))
    records = inputs.all_raw(spark, data_dir).withColumn("to", F.pmod(placed, F.lit(partitions)).cast("int"))
    chunks = ordered.chunked(records, ["topic", "to", "partition"], "offset")
    numbered = ordered.running_totals(chunks, ["topic", "to", "partition"], ["topic", "to"], ts=None)
    moved = numbered.select(
        "key", "value", "topic", F.col("to").alias("partition"), (F.col("ordinal") - 1).cast("long").alias("offset"), "timestamp",
        "timestampType", F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"))
    whole = new_work_path(spark, "moved-records")
    moved.withColumn("of", F.col("topic")).write.partitionBy("of").parquet(whole)
    stored = spark.read.schema(T.StructType([*moved.schema, T.StructField("of", T.StringType())])).parquet(whole)
    for topic, table in TABLES.items():
        logs.write_log(stored.where(F.col("of") == topic), logs.table_path(moved_dir, table), mode="errorifexists")
    return stored.drop("of")


def topic_repartition(spark: SparkSession, data_dir: str, partitions: int = PARTITIONS) -> DataFrame:
    """The three input logs moved to another number of partitions, below the work folder."""
    return move_topics(spark, data_dir, new_work_path(spark, "moved-topics"), partitions).select(
        "topic", "old_partition", "old_offset", "partition", "offset", "key", "value", "timestamp")
