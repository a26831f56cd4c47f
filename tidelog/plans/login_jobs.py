"""The login-count job and its relatives: totals per user, one running total per
login, an ordered fold, a hand-written per-key processor, resuming from saved
totals or committed offsets, and approximate summaries.

A login counts when its record is valid, not a tombstone and has a key; the
payload is otherwise ignored and the user is the key text, exactly.  Within a
user, logins are ordered by (partition, offset).  The hot user (a tenth of all
logins or more) is split into offset chunks by `tidelog.operators.ordered`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import codec
from tidelog.operators import offsets, ordered, processor, recovery, sessions, sketch
from tidelog.operators.processor import KeyedProcessor, StateCarry, event_us
from tidelog.plans import inputs
from tidelog.schemas import LOGIN_GROUP, LOGIN_TOPIC
from tidelog.session import new_work_path
from tidelog.sources import logs

USER_ORDER = ["key", "partition"]

# The ordered fold's step: acc = (acc * 31 + offset) mod 1000003, from 0.
FOLD_MULTIPLIER = 31
FOLD_MODULUS = 1000003
FOLD_INITIAL = 0

# Heavy hitters: users with at least 1% of logins are always reported; the
# summary keeps 400 counters per task, so estimates are off by < 0.25% of N.
HOT_SHARE = 0.01
HOT_COUNTERS = 400

QUANTILES = [0.5, 0.9, 0.99]

SESSION_GAP_US = 30 * 60 * 1_000_000


def login_chunks(logins: DataFrame, chunk_bits: int = ordered.CHUNK_BITS, tasks: int | None = None) -> DataFrame:
    return ordered.chunked(logins.select("key", "partition", "offset", "timestamp"), USER_ORDER,
                           "offset", chunk_bits, tasks)


def running_counts(logins: DataFrame, chunk_bits: int = ordered.CHUNK_BITS, tasks: int | None = None) -> DataFrame:
    """key, partition, offset, timestamp, ordinal, running_ts for every distinct login."""
    return ordered.running_totals(login_chunks(logins, chunk_bits, tasks), USER_ORDER, ["key"], "offset", "timestamp", tasks=tasks)


def all_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts over the whole login log, in chunks and tasks that fit its length."""
    return running_counts(inputs.counted_logins(spark, data_dir), **login_layout(spark, data_dir))


def login_layout(spark: SparkSession, data_dir: str) -> dict[str, int | None]:
    """The chunk size and the number of tasks for the whole login log."""
    log = inputs.raw(spark, data_dir, LOGIN_TOPIC)
    return {"chunk_bits": ordered.fitting_chunk_bits(log), "tasks": ordered.fitting_tasks(log)}


def count_events(rows: DataFrame) -> DataFrame:
    """Shape running counts as login-count records with their JSON value."""
    out = rows.select(F.col("key").alias("userId"), "partition", "offset",
                      F.col("ordinal").alias("count"), F.col("running_ts").alias("timestamp"))
    return out.withColumn("value", codec.encode_json("userId", "count"))


def distinct_logins(spark: SparkSession, data_dir: str, *cols: str, part: inputs.Part | None = None) -> DataFrame:
    """Counted logins, each once, with only the columns asked for (plus position)."""
    return logs.log_records(inputs.counted_logins(spark, data_dir, part).select("key", "partition", "offset", *cols))


def login_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total counted logins per user."""
    lg = distinct_logins(spark, data_dir)
    return lg.groupBy(F.col("key").alias("userId")).agg(F.count(F.lit(1)).alias("login_count"))


def login_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count table's change stream: one row per counted login with the running total."""
    rows = all_running_counts(spark, data_dir)
    return rows.select(F.col("key").alias("userId"), "partition", "offset", F.col("ordinal").alias("login_count"))


def login_count_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login-count job: after every counted login, the user's new total, stamped with
    the latest login time seen for the user, as login-count-events-v1 records."""
    return count_events(all_running_counts(spark, data_dir))


def login_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's logins folded in log order: acc = (acc * 31 + offset) mod 1000003."""
    chunks = login_chunks(inputs.counted_logins(spark, data_dir))
    folded = ordered.affine_fold(chunks, USER_ORDER, ["key"], "offset", FOLD_MULTIPLIER, FOLD_MODULUS,
                                 FOLD_INITIAL)
    return folded.select(F.col("key").alias("userId"), "folded")


def processor_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login records a per-key processor sees: valid, with a key; tombstones included."""
    return inputs.logins(spark, data_dir).filter(F.col("key").isNotNull()).select(
        "key", "partition", "offset", "timestamp", F.unix_micros("timestamp").alias("ts_us"))


def keyed_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hand-written per-key processor over the login log that counts records."""
    return processor.process_by_key(processor_input(spark, data_dir), processor.CountingProcessor(),
                                    **login_layout(spark, data_dir))


def login_count_events_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login counting by the per-key processor: it never reads the value, so
    tombstones count too; each row keeps its record's own timestamp."""
    out = keyed_processor(spark, data_dir).select(
        F.col("key").alias("userId"), "partition", "offset", "count", "timestamp")
    return out.withColumn("value", codec.encode_json("userId", "count"))


def custom_keyed_processor(spark: SparkSession, data_dir: str,
                           proc: KeyedProcessor | None = None) -> DataFrame:
    """Run any per-key processor over the login log; by default one that forwards, for
    each login, the gap since the user's previous record."""
    return processor.process_by_key(processor_input(spark, data_dir), proc or SessionGapProcessor(),
                                    **login_layout(spark, data_dir))


class SessionGapProcessor(KeyedProcessor):
    """Example processor: remembers each user's previous login time and forwards
    (key, partition, offset, timestamp, gap_us) with the gap to it (NULL at first)."""

    state_schema = "last_us long"
    output_schema = "key string, partition int, offset long, timestamp timestamp, gap_us long"
    # The state a chunk starts from is the key's last record before it, so a
    # user with a very long log is split across tasks.
    carry = StateCarry(
        summary={"_last": lambda: F.max(F.struct("partition", "offset", "ts_us"))},
        state_in=lambda before: [
            F.max("_last").over(before)["ts_us"],
        ],
    )

    def process(self, key, rows, state):
        (state,), (out,) = self.process_runs([key], np.array([0]), rows, [state])
        return state, out

    def process_runs(self, keys, starts, rows, states):
        us = event_us(rows)
        previous = np.append(np.nan, us[:-1])
        previous[starts] = [np.nan if state is None else state[0] for state in states]
        sizes = np.diff(starts, append=len(rows))
        out = pd.DataFrame({"key": np.repeat(np.asarray(keys, object), sizes), "partition": rows["partition"].to_numpy(),
                            "offset": rows["offset"].to_numpy(), "timestamp": rows["timestamp"].to_numpy(),
                            "gap_us": pd.array(us - previous, dtype="Int64")})
        return [(last,) for last in us[starts + sizes - 1].tolist()], [out]


def login_counts_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals continued from the saved per-user totals instead of replayed history."""
    seed = inputs.login_count_store(spark, data_dir).select("key", F.col("count").alias("_seed"))
    rows = all_running_counts(spark, data_dir)
    return rows.join(seed, "key", "left").select(
        F.col("key").alias("userId"), "partition", "offset",
        (F.coalesce("_seed", F.lit(0)) + F.col("ordinal")).alias("login_count"))


def login_count_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved totals with the log's counted logins added, written as the next saved table."""
    lg = distinct_logins(spark, data_dir, "timestamp")
    counts = lg.groupBy("key").agg(F.count(F.lit(1)).alias("count"), F.max("timestamp").alias("last_ts"))
    merged = recovery.add_counts(inputs.login_count_store(spark, data_dir), counts)
    path = new_work_path(spark, "login-count-store")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def login_counts_at_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals the login counter held when it stopped: logins below its committed offsets."""
    pos = offsets.group_positions(inputs.offset_commits(spark, data_dir), LOGIN_GROUP, LOGIN_TOPIC)
    consumed = distinct_logins(spark, data_dir, part=lambda log: offsets.before_commits(log, pos))
    return consumed.groupBy(F.col("key").alias("userId")).agg(F.count(F.lit(1)).alias("login_count"))


def login_count_events_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login-count job resumed at the login group's committed offsets; totals include
    the logins counted before the commit."""
    pos = offsets.group_positions(inputs.offset_commits(spark, data_dir), LOGIN_GROUP, LOGIN_TOPIC)
    events = login_count_events(spark, data_dir)
    return offsets.from_commits(events, pos)


def login_sessions(spark: SparkSession, data_dir: str, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Each user's logins grouped into sessions; more than `gap_us` without a login ends one."""
    found = sessions.sessions(inputs.counted_logins(spark, data_dir).select("key", "partition", "offset", "timestamp"), gap_us)
    return found.select(F.col("key").alias("userId"), "session_start", "session_end", F.col("records").alias("logins"))


def login_gaps_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time since the user's previous login, for every login but a user's first."""
    gaps = sessions.time_gaps(inputs.counted_logins(spark, data_dir).select("key", "partition", "offset", "timestamp"))
    return gaps.withColumnRenamed("key", "userId")


def approx_distinct_login_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct users with a counted login (HyperLogLog++, 1% rsd)."""
    return sketch.approx_distinct(inputs.counted_logins(spark, data_dir), "key").select(
        F.col("distinct").alias("distinct_users"))


def approx_login_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9 and 0.99 of per-user login totals."""
    totals = login_counts(spark, data_dir)
    return sketch.approx_quantiles(totals, "login_count", QUANTILES).select(
        "q", F.col("value").cast("long").alias("login_count"))


def approx_hot_login_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding at least about 1% of all logins, from one-pass Misra-Gries summaries."""
    lg = distinct_logins(spark, data_dir)
    return sketch.heavy_hitters(lg, "key", HOT_SHARE, HOT_COUNTERS).select(
        F.col("key").alias("userId"), F.col("est").alias("est_logins"))
