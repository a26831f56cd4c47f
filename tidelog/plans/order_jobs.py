"""The display-order job and its parts: keep raised orders, re-key them by customer,
look each one up in the customer table as it stood at the order's time, and
write (orderId, customerName) records keyed by orderId.  Also the audits of
orders that found no customer and of output lost with customer state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import codec
from tidelog.operators import asof, offsets, quantiles, records, revisions, tables
from tidelog.plans import inputs
from tidelog.plans.customer_jobs import VALUES, customer_versions_of
from tidelog.schemas import DISPLAY_GROUP, DISPLAY_ORDER_TOPIC, ORDER, ORDER_TOPIC
from tidelog.session import new_work_path
from tidelog.sources import logs

# Moment the customer state was lost in the state-loss audit, and the cut of
# a job seeded from a saved customer table.
STATE_LOSS_AT = "2026-04-15T00:00:00Z"
SEED_CUT = "2026-04-15T00:00:00Z"

DISPLAY_COLUMNS = ["order_partition", "order_offset", "orderId", "customerName", "timestamp"]



def is_raised():
    """Event type exactly RAISED (NULL for a missing type, which never passes)."""
    return F.col("eventType") == F.lit("RAISED")


ORDER_COLUMNS = ["partition", "offset", "orderId", "eventType", "customerId", "timestamp"]


def distinct_orders(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = (),
                    part: inputs.Part | None = None) -> DataFrame:
    """Valid non-tombstone order records, each once, with the columns the order jobs
    use (plus `extra`); projecting first keeps the copy-removal shuffle narrow."""
    valid = inputs.orders(spark, data_dir, part).filter(~F.col("tombstone"))
    return logs.log_records(valid.select(*ORDER_COLUMNS, *extra))


def raised_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records whose event type is exactly RAISED."""
    return records.filter_records(distinct_orders(spark, data_dir, ("key",)), is_raised()).select(
        "key", "partition", "offset", "orderId", "customerId", "timestamp")


def orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raised orders re-keyed by the customer id of their payload."""
    return records.rekey(raised_orders(spark, data_dir), F.col("customerId")).select(
        "key", "partition", "offset", "orderId", "customerId", "timestamp")


def repartitioned_orders(spark: SparkSession, data_dir: str, num_partitions: int = 8) -> DataFrame:
    """Raised orders with equal customer key brought into one of N partitions."""
    return records.repartition_by_key(orders_by_customer(spark, data_dir), num_partitions)


def raised_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raised records and distinct raised orders per customer id."""
    # Count per (customer, order) first, a shuffle spread over both ids, then add
    # those up per customer with map-side combining: a customer with a large
    # share of the orders never lands in one task with all its order ids.
    per_order = (raised_orders(spark, data_dir).filter(F.col("customerId").isNotNull())
                 .groupBy("customerId", "orderId").agg(F.count(F.lit(1)).alias("_n")))
    return per_order.groupBy("customerId").agg(
        F.sum("_n").alias("raised_records"), F.count("orderId").alias("raised_orders"))


def order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of each order by order id, whether it was ever raised, and its record count."""
    last = F.max_by(F.struct("eventType", "customerId", "timestamp"), F.struct("timestamp", "partition", "offset"))
    return (distinct_orders(spark, data_dir).filter(F.col("orderId").isNotNull())
            .groupBy("orderId")
            .agg(last.alias("_l"), F.max(F.coalesce(is_raised(), F.lit(False))).alias("raised"),
                 F.count(F.lit(1)).alias("records"))
            .select("orderId", F.col("_l.eventType").alias("eventType"), F.col("_l.customerId").alias("customerId"),
                    "raised", "records", F.col("_l.timestamp").alias("last_timestamp")))


def order_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the orders created, how many were ever raised, how many were edited after
    that, and the median and 90% lead time from created to raised in microseconds."""
    raised, edited = F.when(is_raised(), F.col("timestamp")), F.when(F.col("eventType") == "UPDATED", F.col("timestamp"))
    per_order = (distinct_orders(spark, data_dir).filter(F.col("orderId").isNotNull()).groupBy("orderId")
                 .agg(F.min("timestamp").alias("_created"), F.min(raised).alias("_raised"), F.max(edited).alias("_edited"))
                 .select(F.to_date("_created").alias("day"), (F.unix_micros("_raised") - F.unix_micros("_created")).alias("lead"),
                         F.coalesce(F.col("_edited") > F.col("_raised"), F.lit(False)).alias("edited")))
    path = new_work_path(spark, "orders-by-day")
    per_order.write.parquet(path)
    orders = spark.read.parquet(path)
    days = orders.groupBy("day").agg(F.count("*").alias("orders"), F.count("lead").alias("raised"),
                                     F.count_if("edited").alias("edited_after"))
    leads = quantiles.at_ranks(orders, "day", "lead", {"median_lead_us": (1, 2), "p90_lead_us": (9, 10)})
    return days.join(leads, "day", "left")


def lookup_orders(orders: DataFrame, vers: DataFrame, how: str = "inner") -> DataFrame:
    """Attach to each order the customer version in force at the order's time."""
    ords = orders.filter(F.col("customerId").isNotNull()).select(
        F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"),
        "orderId", "eventType", "customerId", "timestamp")
    return asof.lookup(ords, vers, "customerId", "timestamp", VALUES, how, prefix="c_")


def display_rows(orders: DataFrame, vers: DataFrame) -> DataFrame:
    """Display rows: raised orders with an order id whose customer was live at the order's time."""
    raised = orders.filter(is_raised() & F.col("orderId").isNotNull())
    hit = lookup_orders(raised, vers).filter(~F.col("c_deleted"))
    return hit.select(*DISPLAY_COLUMNS[:3], F.col("c_customerName").alias("customerName"), "timestamp",
                      F.col("c_valid_from").alias("customer_valid_from"), "customerId")


def orders_join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order record joined to its customer as of the order's time (inner)."""
    vers = customer_versions_of(inputs.customers(spark, data_dir))
    hit = lookup_orders(distinct_orders(spark, data_dir), vers).filter(~F.col("c_deleted"))
    return hit.select(F.col("customerId").alias("key"), "order_partition", "order_offset", "orderId",
                      F.col("c_customerName").alias("customerName"), "timestamp")


def display_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every raised order, the customer's name as it stood when the order arrived."""
    vers = customer_versions_of(inputs.customers(spark, data_dir))
    return display_rows(distinct_orders(spark, data_dir), vers).select(*DISPLAY_COLUMNS)


def encode_display_rows(rows: DataFrame) -> DataFrame:
    return rows.select("order_partition", "order_offset", F.col("orderId").alias("key"),
                       codec.encode_json("orderId", "customerName").alias("value"), "timestamp")


def encode_display_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display rows as output records: key orderId, value the JSON {orderId, customerName}."""
    return encode_display_rows(display_orders(spark, data_dir))


def log_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the encoded display orders to an output log folder and read them back."""
    enc = encode_display_orders(spark, data_dir)
    path = new_work_path(spark, "display-order-log")
    logs.append_records(enc, path, DISPLAY_ORDER_TOPIC, num_partitions=4, ties=("order_partition", "order_offset"))
    back = logs.read_log(spark, path)
    return back.select(logs.key_text().alias("key"), F.col("value").cast("string").alias("value"),
                       "topic", "timestamp")


def stale_display_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display rows that no longer match the customer table: the customer was renamed
    or deleted after the row was written.  Output is never revised, so these are the
    rows a reader of the display topic now sees out of date.

    Columns: order_partition, order_offset, orderId, customerId, shown_name (the
    name written), current_name (NULL when deleted) and status (renamed or deleted).
    """
    decoded = inputs.customers(spark, data_dir)
    rows = display_rows(distinct_orders(spark, data_dir), customer_versions_of(decoded))
    current = tables.latest_by_key(decoded, VALUES).select(
        F.col("key").alias("_ck"), F.col("customerName").alias("current_name"))
    joined = rows.join(current, rows["customerId"] == current["_ck"], "left")
    status = (F.when(F.col("_ck").isNull(), "deleted")
               .when(~F.col("customerName").eqNullSafe(F.col("current_name")), "renamed"))
    return joined.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "order_partition", "order_offset", "orderId", "customerId", F.col("customerName").alias("shown_name"),
        "current_name", "status")


def display_order_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display rows kept right: a new row whenever what a raised order shows changes, be it
    by a rename, a delete, or a customer that comes only after the order."""
    history = new_work_path(spark, "customer-versions")
    customer_versions_of(inputs.customers(spark, data_dir)).write.parquet(history)
    raised = distinct_orders(spark, data_dir).filter(
        is_raised() & F.col("orderId").isNotNull() & F.col("customerId").isNotNull()).select(
        F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"), "orderId", "customerId", "timestamp")
    return revisions.revised(raised, spark.read.parquet(history), "customerId", "timestamp", "customerName").select(
        "order_partition", "order_offset", "revision", "orderId", "customerName", "removed", "shown_from")


def display_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The display output as a table: the latest display row per order id."""
    last = F.max_by(F.struct("customerName", "timestamp"),
                    F.struct("timestamp", "order_partition", "order_offset"))
    return (display_orders(spark, data_dir).groupBy("orderId").agg(last.alias("_l"))
            .select("orderId", F.col("_l.customerName").alias("customerName"),
                    F.col("_l.timestamp").alias("timestamp")))


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raised orders that gave no display row: customer not yet seen, or deleted, at that time."""
    vers = customer_versions_of(inputs.customers(spark, data_dir))
    raised = distinct_orders(spark, data_dir).filter(is_raised() & F.col("orderId").isNotNull())
    looked = lookup_orders(raised, vers, how="left")
    reason = F.when(~F.col("c_found"), "not_yet_seen").when(F.col("c_deleted"), "deleted")
    return looked.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "order_partition", "order_offset", "orderId", "customerId", "reason")


def lost_display_orders(spark: SparkSession, data_dir: str, lost_at: str = STATE_LOSS_AT) -> DataFrame:
    """Display rows a run never emitted after its customer state was wiped at `lost_at`:
    orders from then on whose customer version took effect before it."""
    w = F.lit(lost_at).cast("timestamp")
    vers = customer_versions_of(inputs.customers(spark, data_dir))
    rows = display_rows(distinct_orders(spark, data_dir), vers)
    return rows.filter((F.col("timestamp") >= w) & (F.col("customer_valid_from") < w)).select(*DISPLAY_COLUMNS)


def seeded_versions(vers: DataFrame, seed: DataFrame, cut) -> DataFrame:
    """Versions of a job started at `cut` from a saved table: the seed rows, in force
    from the start, followed by the log's versions taking effect from `cut` on."""
    after = vers.filter(F.col("valid_from") >= cut).select("key", "version", "deleted", *VALUES, "valid_from")
    return after.unionByName(seed.select(
        "key", F.lit(0).alias("version"), F.lit(False).alias("deleted"), *VALUES,
        F.lit("0001-01-01T00:00:00Z").cast("timestamp").alias("valid_from")))


def display_orders_seeded(spark: SparkSession, data_dir: str, cut: str = SEED_CUT) -> DataFrame:
    """A fresh display job started at `cut` from the customer table saved at that cut
    instead of replaying the customer log before it."""
    w = F.lit(cut).cast("timestamp")
    # Build the history once; both sides of the cut are read from the stored table.
    history = new_work_path(spark, "customer-versions")
    customer_versions_of(inputs.customers(spark, data_dir)).write.parquet(history)
    vers = spark.read.parquet(history)
    # Export the customer table as it stood just before the cut.
    state = tables.latest_by_key(
        vers.filter(F.col("valid_from") < w).withColumn("tombstone", F.col("deleted")), VALUES)
    path = new_work_path(spark, "customer-state-at-cut")
    state.write.mode("errorifexists").parquet(path)
    seed = spark.read.parquet(path)
    new_vers = seeded_versions(vers, seed, w)
    later_orders = distinct_orders(spark, data_dir).filter(F.col("timestamp") >= w)
    return display_rows(later_orders, new_vers).select(*DISPLAY_COLUMNS)


def display_orders_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The display job resumed at the display group's committed order offsets, with the
    customer table restored from the whole customer log."""
    pos = offsets.group_positions(inputs.offset_commits(spark, data_dir), DISPLAY_GROUP, ORDER_TOPIC)
    vers = customer_versions_of(inputs.customers(spark, data_dir))
    resumed = distinct_orders(spark, data_dir, part=lambda log: offsets.from_commits(log, pos))
    return display_rows(resumed, vers).select(*DISPLAY_COLUMNS)


def tap_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts observed while the display job runs to its sink: orders read, malformed,
    raised, and display rows written.  The tapped job's output is unchanged."""
    raw = logs.log_records(inputs.raw(spark, data_dir, ORDER_TOPIC))
    dec = codec.decode(logs.spread(raw), ORDER)
    valid = F.col("reason").isNull()
    dec, read_tap = records.tap(
        dec, "orders_read",
        malformed=F.count(F.when(~valid, True)),
        raised=F.count(F.when(valid & ~F.col("tombstone") & is_raised(), True)))
    good = dec.filter(valid & ~F.col("tombstone")).drop("reason", "value")
    vers = customer_versions_of(inputs.customers(spark, data_dir))
    rows = display_rows(good, vers).select(*DISPLAY_COLUMNS)
    rows, out_tap = records.tap(rows, "display_rows")
    path = new_work_path(spark, "display-order-log")
    logs.append_records(encode_display_rows(rows), path, DISPLAY_ORDER_TOPIC, ties=("order_partition", "order_offset"))
    m_in, m_out = read_tap.get, out_tap.get
    return spark.createDataFrame(
        [(m_in["records"], m_in["malformed"], m_in["raised"], m_out["records"])],
        "orders_read long, orders_malformed long, orders_raised long, display_rows long")
