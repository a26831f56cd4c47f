"""Removing what a change log says about deleted keys, without changing its table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deleted_keys(decoded: DataFrame) -> DataFrame:
    """Keys whose last valid record is a tombstone (`key`)."""
    last = F.max_by("tombstone", F.struct("partition", "offset"))
    return decoded.where(F.col("key").isNotNull()).groupBy("key").agg(last.alias("_gone")).where("_gone").select("key")


def owner(payload_key: str) -> Column:
    """The key that a record of `codec.decode` tells about, NULL for tombstones.

    A malformed record belongs to its own key.  One without a key belongs to the key in
    its payload, if it can be read."""
    return F.when(~F.col("tombstone"), F.coalesce("key", F.when(F.col("reason").isNull(), F.col(payload_key))))


def marked(rows: DataFrame, by: Column, gone: DataFrame, flag: str = "erased") -> DataFrame:
    """Add the boolean `flag`: whether `by` is one of the keys `gone`."""
    named = gone.select(F.col("key").alias("_gone"))
    return rows.join(named, by == F.col("_gone"), "left").withColumn(flag, F.col("_gone").isNotNull()).drop("_gone")
