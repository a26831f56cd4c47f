"""Streaming forms of the jobs, run to completion over the logs read as streams.

Each `run_*` function starts (or resumes) one streaming query from explicit
sources, output and checkpoint, processes everything available and stops.  A
source is a log folder or any stream with the log's columns, such as a Kafka
topic; an output is a folder or a function that starts the query on its own sink.
Calling it again with the same checkpoint after more input arrived continues
where it stopped, with no output lost or repeated (the file sink commits each
micro-batch once).  The `(spark, data_dir)` functions run a job
over a data folder's logs into fresh folders below the work folder and return
the output read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import codec
from tidelog.operators import processor
from tidelog.plans import inputs
from tidelog.plans.customer_jobs import customer_versions_of
from tidelog.plans.order_jobs import SEED_CUT
from tidelog.schemas import CUSTOMER, LOGIN, ORDER, TABLES, CUSTOMER_TOPIC, LOGIN_TOPIC, ORDER_TOPIC, RecordSpec
from tidelog.session import new_work_path
from tidelog.sources import logs
from tidelog.streaming import lookup, stateful

# The ordered fold of the login jobs: acc = (acc * 31 + offset) mod 1000003, from 0.
FOLD_MULTIPLIER, FOLD_MODULUS, FOLD_INITIAL = 31, 1000003, 0

# Re-deliveries are found within ranges of 2**16 offsets.
RANGE_BITS = 16


def _source(data_dir: str, topic: str) -> str:
    return logs.table_path(data_dir, TABLES[topic])


def log_stream(spark: SparkSession, source: str | DataFrame, max_files: int | None) -> DataFrame:
    """A source of the streaming jobs: a stream as it is, or a log folder read as one."""
    return source if isinstance(source, DataFrame) else logs.read_log_stream(spark, source, max_files)


def _stream(spark, source, spec, max_files):
    return codec.decoded(log_stream(spark, source, max_files), spec)


def _folders(spark, name):
    base = new_work_path(spark, name)
    return base + "/output", base + "/checkpoint"


# -- Raw logs ---------------------------------------------------------------


def first_deliveries(log: DataFrame) -> DataFrame:
    """Each record of a log stream once (topic, partition, offset, key text, value, timestamp).

    Every range of 2**RANGE_BITS offsets of a log partition is a group of its
    own, with the runs of offsets it has handled as state: neither the state nor a
    group grows with the length of the log partition, and offsets may come in any order."""
    records = log.select("topic", "partition", "offset", logs.key_text().alias("key"), "value", "timestamp")
    place = F.concat_ws("/", "topic", F.col("partition").cast("string"),
                        F.shiftright("offset", RANGE_BITS).cast("string"))
    return stateful.process_stream(records.withColumn("_range", place), processor.FirstDeliveryProcessor(),
                                   key="_range", grouped=False)


def run_log_scan(spark: SparkSession, sources: list[str | DataFrame], output: str | stateful.Sink, checkpoint: str,
                 max_files: int | None = None) -> None:
    """The logs read as streams from their earliest record, each record once: the
    stream form of the log scan (topic, partition, offset, key text, value, timestamp)."""
    scan = reduce(DataFrame.unionByName, [log_stream(spark, source, max_files) for source in sources])
    stateful.run_to_end(first_deliveries(scan), output, checkpoint)


def run_quarantine(spark: SparkSession, source: str | DataFrame, spec: RecordSpec, output: str | stateful.Sink,
                   checkpoint: str, max_files: int | None = None) -> None:
    """Append the malformed records of a log to `output`, unchanged, with their reason.

    The other jobs skip these records; this one runs beside them."""
    stateful.run_to_end(codec.rejected(log_stream(spark, source, max_files), spec), output, checkpoint)


# -- Logins -----------------------------------------------------------------


def counted_login_stream(spark: SparkSession, source: str | DataFrame, max_files: int | None = None) -> DataFrame:
    """The logins that count, re-deliveries included."""
    return _stream(spark, source, LOGIN, max_files).filter(
        F.col("key").isNotNull() & ~F.col("tombstone")).select(
        "key", "partition", "offset", "timestamp", F.unix_micros("timestamp").alias("ts_us"))


def _once(logins: DataFrame) -> DataFrame:
    """Each login once.  Files may arrive in any order of offsets, so a re-delivery is
    known only by its own position, kept in state."""
    return logins.dropDuplicates(["partition", "offset"])


def run_hot_login_users(spark: SparkSession, source: str | DataFrame, summary_dir: str, checkpoint: str,
                        min_share: float = 0.01, k: int = 400, max_files: int | None = None) -> DataFrame:
    """Heavy login users over the log read as a stream, in bounded state.

    Re-deliveries are dropped first;
    every micro-batch's counted logins are summarised by Misra-Gries and
    merged into the running summary of at most k counters, kept as a small
    table per batch in `summary_dir` (rewritten whole on a retry of the same
    batch).  Returns the users whose estimate may reach `min_share`.
    """
    from tidelog.operators import sketch

    first = first_deliveries(log_stream(spark, source, max_files))

    def merge(batch: DataFrame, batch_id: int) -> None:
        counted = codec.decoded(batch, LOGIN).filter(F.col("key").isNotNull() & ~F.col("tombstone"))
        fresh = sketch.misra_gries(counted.select("key"), "key", k)
        prev_id = batch_id - 1
        parts = [fresh]
        if prev_id >= 0:
            parts.append(spark.read.parquet(f"{summary_dir}/batch_id={prev_id}"))
        merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        sketch.merge_counters(merged, "key", k).write.mode("overwrite").parquet(
            f"{summary_dir}/batch_id={batch_id}")

    q = (first.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
              .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")
    done = spark.read.parquet(summary_dir)
    last = done.agg(F.max("batch_id")).first()[0]
    return sketch.hot_from_counters(done.filter(F.col("batch_id") == last).drop("batch_id"), "key", min_share, k)


def run_login_count_events(spark: SparkSession, source: str | DataFrame, output: str | stateful.Sink, checkpoint: str,
                           max_files: int | None = None, seed: DataFrame | None = None, each_once: bool = False) -> None:
    """One row per counted login with the user's running total and latest time, as
    login-count records: userId, partition, offset, count, timestamp, and the output
    topic's key and JSON value.

    `seed` (key, count) starts users from saved totals.  A source that delivers
    `each_once` spares the state that tells re-deliveries."""
    init = None
    if seed is not None:
        init = seed.select("key", F.col("count").cast("long").alias("count"),
                           F.lit(None).cast("long").alias("max_ts_us"))
    logins = counted_login_stream(spark, source, max_files)
    counted = stateful.process_stream(logins if each_once else _once(logins),
                                      processor.RunningCountProcessor("each"), initial_state=init)
    out = counted.select(F.col("key").alias("userId"), "partition", "offset", "count",
                         F.timestamp_micros("ts_us").alias("timestamp"))
    keyed = out.withColumn("value", codec.encode_json("userId", "count")).withColumn("key", F.col("userId"))
    stateful.run_to_end(keyed, output, checkpoint)


def run_login_processor(spark: SparkSession, source: str | DataFrame, output: str | stateful.Sink, checkpoint: str,
                        max_files: int | None = None) -> None:
    """The counting processor over valid keyed login records (tombstones included)."""
    recs = _stream(spark, source, LOGIN, max_files).filter(F.col("key").isNotNull()).select(
        "key", "partition", "offset", "timestamp")
    stateful.run_to_end(stateful.process_stream(_once(recs), processor.CountingProcessor()), output, checkpoint)


def run_login_fold(spark: SparkSession, source: str | DataFrame, output: str | stateful.Sink, checkpoint: str,
                   max_files: int | None = None, each_once: bool = False) -> None:
    """Per user and micro-batch, the fold value so far and how many logins it covers.

    A source that delivers `each_once`, and each log partition in order, needs only a
    small state per user; any other has all logins of a user as state."""
    fold = processor.OrderedFoldProcessor if each_once else processor.AffineFoldProcessor
    proc = fold("offset", FOLD_MULTIPLIER, FOLD_MODULUS, FOLD_INITIAL)
    stateful.run_to_end(stateful.process_stream(counted_login_stream(spark, source, max_files), proc, grouped=each_once),
                        output, checkpoint)


def run_login_totals(spark: SparkSession, source: str | DataFrame, output: str | stateful.Sink, checkpoint: str,
                     max_files: int | None = None) -> None:
    """Per user and micro-batch, the updated total (update-style output, appended); a user with
    very many logins in one micro-batch gets several, of which the largest is the latest."""
    proc = processor.RunningCountProcessor("latest")
    stateful.run_to_end(stateful.process_stream(_once(counted_login_stream(spark, source, max_files)), proc),
                        output, checkpoint)


def login_count_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login-count job as a stream: one appended row per counted login."""
    out, ck = _folders(spark, "login-count-events")
    run_login_count_events(spark, _source(data_dir, LOGIN_TOPIC), out, ck)
    return spark.read.parquet(out).drop("key")


def login_count_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-login change stream of running totals, computed as a stream."""
    return login_count_events_stream(spark, data_dir).select(
        "userId", "partition", "offset", F.col("count").alias("login_count"))


def login_counts_resumed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new streaming counter seeded with the saved per-user totals."""
    out, ck = _folders(spark, "login-counts-resumed")
    seed = logs.read_table(spark, data_dir, "login_count_store")
    run_login_count_events(spark, _source(data_dir, LOGIN_TOPIC), out, ck, seed=seed)
    return spark.read.parquet(out).select("userId", "partition", "offset", F.col("count").alias("login_count"))


def keyed_processor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-key counting processor as a stream with persistent per-key state."""
    out, ck = _folders(spark, "keyed-processor")
    run_login_processor(spark, _source(data_dir, LOGIN_TOPIC), out, ck)
    return spark.read.parquet(out)


def login_count_events_processor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processor-form login counting as a stream (tombstones count too)."""
    rows = keyed_processor_stream(spark, data_dir).select(
        F.col("key").alias("userId"), "partition", "offset", "count", "timestamp")
    return rows.withColumn("value", codec.encode_json("userId", "count"))


def login_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user totals kept current as a stream; the latest total per user."""
    out, ck = _folders(spark, "login-counts")
    run_login_totals(spark, _source(data_dir, LOGIN_TOPIC), out, ck)
    return (spark.read.parquet(out).groupBy(F.col("key").alias("userId"))
                 .agg(F.max("count").alias("login_count")))


def login_state_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming login counter to the end, then read its per-user state back
    from the checkpoint and write it as a table."""
    out, ck = _folders(spark, "login-count-events")
    run_login_count_events(spark, _source(data_dir, LOGIN_TOPIC), out, ck)
    state = stateful.read_state(spark, ck).select(
        F.col("key").alias("userId"), "count", F.timestamp_micros("max_ts_us").alias("last_timestamp"))
    path = new_work_path(spark, "login-state")
    state.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def latest_per_key(rows: DataFrame, value: str) -> DataFrame:
    """The last emitted value per key: the one that covers the most records."""
    return rows.groupBy("key").agg(F.max_by(value, "records").alias(value))


# -- Customers and display orders ------------------------------------------


def run_customer_table(spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str,
                       max_files: int | None = None) -> None:
    """The latest-value customer table as a streaming aggregation (built-in state):
    each micro-batch appends the rows of the keys it changed, tagged with the batch."""
    pos = F.struct("partition", "offset")
    table = (_stream(spark, source, CUSTOMER, max_files).filter(F.col("key").isNotNull())
             .groupBy("key")
             .agg(F.max_by(F.struct("tombstone", "customerId", "customerName", "partition", "offset"), pos)
                  .alias("last")))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.select("key", "last.*").withColumn("batch_id", F.lit(batch_id))
              .write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}"))

    q = (table.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(append_changes).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")


def customer_table_from_changes(changes: DataFrame) -> DataFrame:
    """The table after all change batches: each key's last change, deletes removed."""
    last = changes.groupBy("key").agg(F.max_by(F.struct("tombstone", "customerId", "customerName"),
                                               F.struct("batch_id", "partition", "offset")).alias("l"))
    return last.filter(~F.col("l.tombstone")).select("key", "l.customerId", "l.customerName")


def customer_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-value customer table maintained as a stream; the table after all input."""
    out, ck = _folders(spark, "customer-table")
    run_customer_table(spark, _source(data_dir, CUSTOMER_TOPIC), out, ck)
    return customer_table_from_changes(spark.read.parquet(out))


def lookup_stream(spark: SparkSession, customer_source: str | DataFrame, order_source: str | DataFrame,
                  raised_only: bool, max_files: int | None = None, seed: DataFrame | None = None,
                  each_once: bool = False) -> DataFrame:
    if not isinstance(customer_source, DataFrame):
        # All customer records there are come with the first orders, so that no order misses a version from before its
        # time.  A customer's versions are held in memory anyway, as state.
        customer_source = logs.read_log_stream(spark, customer_source, max_files, max_bytes_per_trigger=None)
    customers = codec.decoded(customer_source, CUSTOMER).filter(F.col("key").isNotNull())
    orders = _stream(spark, order_source, ORDER, max_files).filter(
        ~F.col("tombstone") & F.col("customerId").isNotNull())
    if raised_only:
        orders = orders.filter((F.col("eventType") == "RAISED") & F.col("orderId").isNotNull())
    if not each_once:
        # Orders may arrive in any order, so a re-delivery is known only by its own position, kept in state.
        orders = orders.dropDuplicates(["partition", "offset"])
    unioned = lookup.lookup_input(customers, orders, F.col("customerId"))
    return stateful.process_stream(unioned, lookup.CustomerLookupProcessor(),
                                   initial_state=None if seed is None else lookup.seed_state(seed))


def run_display_orders(spark: SparkSession, customer_source: str | DataFrame, order_source: str | DataFrame,
                       output: str | stateful.Sink, checkpoint: str, max_files: int | None = None,
                       seed: DataFrame | None = None, each_once: bool = False) -> None:
    """The display-order job as a stream: display rows appended to `output`, with the
    output topic's key and JSON value.

    `seed` (key, customerId, customerName) is the customer table that a new
    checkpoint starts from, such as one exported from an earlier run.  A source that
    delivers `each_once` spares the state that tells re-deliveries."""
    rows = lookup_stream(spark, customer_source, order_source, True, max_files, seed, each_once)
    keyed = rows.withColumn("key", F.col("orderId")).withColumn("value", codec.encode_json("orderId", "customerName"))
    stateful.run_to_end(keyed, output, checkpoint)


def run_orders_join_customers(spark: SparkSession, customer_source: str | DataFrame,
                              order_source: str | DataFrame, output: str | stateful.Sink, checkpoint: str, max_files: int | None = None) -> None:
    """Every order record joined to its customer as of its time, as a stream."""
    stateful.run_to_end(lookup_stream(spark, customer_source, order_source, False, max_files), output, checkpoint)


def display_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The display-order job over both logs read as streams."""
    out, ck = _folders(spark, "display-orders")
    run_display_orders(spark, _source(data_dir, CUSTOMER_TOPIC), _source(data_dir, ORDER_TOPIC), out, ck)
    return spark.read.parquet(out).drop("key", "value")


def orders_join_customers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The as-of order-customer lookup over both logs read as streams."""
    out, ck = _folders(spark, "orders-join-customers")
    run_orders_join_customers(spark, _source(data_dir, CUSTOMER_TOPIC), _source(data_dir, ORDER_TOPIC), out, ck)
    return spark.read.parquet(out)


def customer_state_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming display job to the end, then read its customer state from the
    checkpoint and write the live customers as a table."""
    out, ck = _folders(spark, "display-orders")
    run_display_orders(spark, _source(data_dir, CUSTOMER_TOPIC), _source(data_dir, ORDER_TOPIC), out, ck)
    state = lookup.customer_state_columns(stateful.read_state(spark, ck))
    path = new_work_path(spark, "customer-state")
    state.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def display_orders_seeded_stream(spark: SparkSession, data_dir: str, cut: str = SEED_CUT) -> DataFrame:
    """Move the streaming display job to a new checkpoint at `cut` without losing a row.

    A first run handles the orders before the cut and the customer records in effect
    by then.  Its customer state is exported as a table, from which a second run
    with a checkpoint of its own starts; it reads only what is left of both logs.
    Returns the rows of the second run."""
    at, positions = F.lit(cut).cast("timestamp"), new_work_path(spark, "customer-records-before-cut")
    (customer_versions_of(inputs.customers(spark, data_dir)).where(F.col("valid_from") < at)
        .select("partition", "offset").write.parquet(positions))
    earlier = spark.read.parquet(positions)

    def run(customers: str, orders: Column, seed: DataFrame | None) -> tuple[str, str]:
        out, ck = _folders(spark, "display-orders-moved")
        run_display_orders(
            spark, logs.read_log_stream(spark, _source(data_dir, CUSTOMER_TOPIC), max_bytes_per_trigger=None).join(
                earlier, ["partition", "offset"], customers),
            logs.read_log_stream(spark, _source(data_dir, ORDER_TOPIC)).where(orders), out, ck, seed=seed)
        return out, ck

    _, checkpoint = run("left_semi", F.col("timestamp") < at, None)
    table = new_work_path(spark, "customer-state-at-cut")
    lookup.customer_state_columns(stateful.read_state(spark, checkpoint)).write.parquet(table)
    out, _ = run("left_anti", F.col("timestamp") >= at, spark.read.parquet(table))
    return spark.read.parquet(out).select("order_partition", "order_offset", "orderId", "customerName", "timestamp")
