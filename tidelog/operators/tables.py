"""Change log to table: latest value per key, versions over time, compaction.

A change log keyed by the record key becomes a table: per key the last record
by (partition, offset) wins, even when its timestamp is older than an earlier
record's, and a tombstone deletes the key.  A record's *effective time* is the
running maximum of its key's record timestamps in that order, so a table
record never takes effect before one it overrides; this keeps time-based
lookups consistent with offset order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators import ordered


def latest_by_key(decoded: DataFrame, value_cols: list[str], key: str = "key") -> DataFrame:
    """The latest-value table: one row per live key with its last record's values.

    A grouped `max_by` over the record position: Spark combines it map-side, so a
    hot key collapses before the shuffle and re-delivered copies are harmless.
    """
    pos = F.struct("partition", "offset")
    last = F.max_by(F.struct(F.col("tombstone"), *[F.col(c) for c in value_cols]), pos)
    return (
        decoded.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(last.alias("_last"))
        .filter(~F.col("_last.tombstone"))
        .select(key, *[F.col(f"_last.{c}").alias(c) for c in value_cols])
    )


def versions(decoded: DataFrame, value_cols: list[str], key: str = "key",
             chunk_bits: int = ordered.CHUNK_BITS) -> DataFrame:
    """The temporal table: one row per distinct valid record of each key.

    Columns: key, version (1-based in (partition, offset) order), deleted,
    the value columns (NULL for deletes), valid_from (effective time), valid_to
    (next version's valid_from, NULL for the last), partition, offset,
    timestamp.  The version valid at time t is the one with
    valid_from <= t < valid_to; two versions with equal effective time leave
    the earlier one an empty interval.

    Built on the chunked ordered scan, so a key with a very long history is
    spread over many tasks: each chunk gets the version count and the running
    maximum timestamp of the key's earlier chunks, and the effective time at
    which the key's next chunk starts (for its last row's valid_to).
    """
    group = [key, "partition"]
    rows = decoded.filter(F.col(key).isNotNull()).select(
        key, "partition", "offset", "timestamp", "tombstone", *value_cols)
    chunks = ordered.chunked(rows, group, "offset", chunk_bits)
    summary = chunks.groupBy(*group, ordered.CHUNK).agg(
        F.count(F.lit(1)).alias("_n"), F.max("timestamp").alias("_mts"),
        F.min_by("timestamp", "offset").alias("_first_ts"))
    order = Window.partitionBy(key).orderBy("partition", ordered.CHUNK)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_first = F.lead("_first_ts").over(order)
    base = summary.select(
        *group, ordered.CHUNK,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base_n"),
        F.max("_mts").over(before).alias("_base_ts"),
        F.when(next_first.isNotNull(), F.greatest(F.max("_mts").over(upto), next_first)).alias("_next_from"),
    )
    w = Window.partitionBy(*group, ordered.CHUNK).orderBy("offset")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    eff = (ordered.join_per_chunk(chunks, base, group)
           .withColumn("valid_from", F.greatest(F.col("_base_ts"), F.max("timestamp").over(running))))
    return eff.select(
        key,
        (F.col("_base_n") + F.row_number().over(w)).cast("int").alias("version"),
        F.col("tombstone").alias("deleted"),
        *[F.col(c) for c in value_cols],
        "valid_from",
        F.coalesce(F.lead("valid_from").over(w), F.col("_next_from")).alias("valid_to"),
        "partition",
        "offset",
        "timestamp",
    )


def valid_at(vers: DataFrame, at) -> DataFrame:
    """The versions in force at time `at` (a literal or a column), deletes included."""
    at_col = at if not isinstance(at, str) else F.lit(at).cast("timestamp")
    return vers.filter(
        (F.col("valid_from") <= at_col) & (F.col("valid_to").isNull() | (F.col("valid_to") > at_col))
    )


def table_as_of(vers: DataFrame, at, value_cols: list[str], key: str = "key") -> DataFrame:
    """The latest-value table as it stood at time `at`."""
    return valid_at(vers, at).filter(~F.col("deleted")).select(key, *value_cols)


def deleted_keys(vers: DataFrame, key: str = "key") -> DataFrame:
    """Keys whose latest version is a delete, with the delete's timestamp and the version count."""
    return vers.filter(F.col("valid_to").isNull() & F.col("deleted")).select(
        key, F.col("timestamp").alias("deleted_at"), F.col("version").cast("long").alias("versions"))


def compact(raw: DataFrame) -> DataFrame:
    """Log compaction: per (partition, key bytes) only the record with the highest offset.

    Values are not decoded, so tombstones and malformed values survive; NULL-key
    records are removed.  Map-side combined like any `max_by` aggregate.
    """
    last = F.max_by(F.struct("offset", "value", "timestamp"), F.col("offset"))
    return (
        raw.filter(F.col("key").isNotNull())
        .groupBy("partition", "key")
        .agg(last.alias("_last"))
        .select(
            "partition",
            F.col("_last.offset").alias("offset"),
            F.col("key").cast("string").alias("key"),
            F.col("_last.value").alias("value"),
            F.col("_last.timestamp").alias("timestamp"),
        )
    )
