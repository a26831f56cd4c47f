"""Sessions and gaps between a key's records in time, wherever they stand in the log.

A key's records are laid out by stretches of time, so a key with a large share
of the log is worked on by many tasks; only one row per stretch or session is
then compared across stretches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.ordered import CHUNK, chunked, join_per_chunk

STRETCH_BITS = 32  # 2**32 microseconds, about 72 minutes


def _by_time(records: DataFrame, key: str) -> DataFrame:
    """Distinct records with their time `us` in microseconds; those without a time are left out."""
    return chunked(records.withColumn("us", F.unix_micros("timestamp")), [key], "us", STRETCH_BITS)


def _sessions_so_far(start: Column, previous_end: Column, gap_us: int, order: Window) -> Column:
    """How many sessions opened up to this row, not counting the first."""
    return F.sum(F.coalesce((start - previous_end > gap_us).cast("int"), F.lit(0))).over(order)


def sessions(records: DataFrame, gap_us: int, key: str = "key") -> DataFrame:
    """Runs of a key's records that lie at most `gap_us` apart: key, session_start, session_end, records."""
    within = Window.partitionBy(key, CHUNK).orderBy("us")
    parts = (
        _by_time(records, key).withColumn("_end", F.lag("us").over(within))
        .withColumn("_part", _sessions_so_far(F.col("us"), F.col("_end"), gap_us, within))
        .groupBy(key, CHUNK, "_part").agg(F.min("us").alias("lo"), F.max("us").alias("hi"), F.count(F.lit(1)).alias("n"))
    )
    # The parts of a key do not overlap, so each is compared with the one before it.
    across = Window.partitionBy(key).orderBy("lo")
    return (
        parts.withColumn("_end", F.lag("hi").over(across))
        .withColumn("_session", _sessions_so_far(F.col("lo"), F.col("_end"), gap_us, across))
        .groupBy(key, "_session").agg(
            F.timestamp_micros(F.min("lo")).alias("session_start"), F.timestamp_micros(F.max("hi")).alias("session_end"),
            F.sum("n").alias("records"))
        .drop("_session")
    )


def time_gaps(records: DataFrame, key: str = "key") -> DataFrame:
    """Every record but a key's first, with `previous_timestamp` and the gap to it, `gap_us`.

    Records with equal timestamps follow each other by (partition, offset).
    """
    rows = _by_time(records, key)
    last = rows.groupBy(key, CHUNK).agg(F.max("us").alias("_last"))
    carried = last.select(key, CHUNK, F.lag("_last").over(Window.partitionBy(key).orderBy(CHUNK)).alias("_carried"))
    within = Window.partitionBy(key, CHUNK).orderBy("us", "partition", "offset")
    return (
        join_per_chunk(rows, carried, [key])
        .withColumn("_previous", F.coalesce(F.lag("us").over(within), "_carried"))
        .where(F.col("_previous").isNotNull())
        .select(key, "partition", "offset", "timestamp", F.timestamp_micros("_previous").alias("previous_timestamp"),
                (F.col("us") - F.col("_previous")).alias("gap_us"))
    )
