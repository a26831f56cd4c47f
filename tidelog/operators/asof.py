"""Stream-table lookup: each event sees the table row as it stood at the event's time.

Given the table's versions (see `tables.versions`), the version in force at an event's
time is the last that took effect by then; a table record ties before an event of
equal time, and later changes never revise the result.

Events and versions of a key are merged in order of time, which takes one look at
each, however many of both a key has.  To spread a busy key over many tasks, its time
is cut into stretches: each starts with the last version of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Length of the stretches of time that one task merges for a key.
STRETCH_US = 7 * 24 * 3600 * 1_000_000


def lookup(
    events: DataFrame,
    vers: DataFrame,
    event_key: str,
    event_time: str,
    value_cols: list[str],
    how: str = "inner",
    prefix: str = "table_",
    stretch_us: int = STRETCH_US,
) -> DataFrame:
    """Attach the version in force at `event_time` for `event_key`.

    Adds `{prefix}deleted`, `{prefix}valid_from` (when the matched version took
    effect), `{prefix}found` and `{prefix}<col>` for every value column.  With
    ``how="inner"`` only events that found a version are kept (deleted
    versions included; filter on `{prefix}deleted`); with ``how="left"`` every
    event is kept.  `vers` has `key`, `deleted`, `valid_from` and the value columns,
    and `version`, the order of a key's versions.  Events without a key find nothing.
    """
    found = F.struct(F.lit(True).alias("found"), "deleted", "valid_from", *value_cols)
    event = F.struct(*[F.col(f"`{c}`") for c in events.columns])
    table = vers.filter(F.col("key").isNotNull()).select(
        F.col("key").alias("_key"), F.col("valid_from").alias("_time"), F.col("version").alias("_no"), found.alias("_found"),
        F.lit(None).cast(events.schema).alias("_event"))
    seen = events.select(
        F.col(event_key).alias("_key"), F.col(event_time).alias("_time"), F.lit(None).cast("int").alias("_no"),
        F.lit(None).cast(table.schema["_found"].dataType).alias("_found"), event.alias("_event"))
    stretch = F.floor(F.unix_micros("_time") / stretch_us)
    merged = table.unionByName(seen).withColumn("_stretch", stretch).repartition("_key", "_stretch")
    last = F.max_by("_found", F.when(F.col("_no").isNotNull(), F.struct("_time", "_no")))
    earlier = Window.partitionBy("_key").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = merged.groupBy("_key", "_stretch").agg(last.alias("_last")).select(
        F.col("_key").alias("_ck"), F.col("_stretch").alias("_cs"), F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    # Versions come before events of equal time.
    in_order = Window.partitionBy("_key", "_stretch").orderBy("_time", F.asc_nulls_last("_no")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hit = F.coalesce(F.last("_found", ignorenulls=True).over(in_order), F.col("_carried"))
    # There may be as many stretches as records, which Spark's estimate for decoded logs hides: no broadcast.
    out = (merged.join(carried.hint("merge"), (F.col("_key") == F.col("_ck")) & (F.col("_stretch") == F.col("_cs")), "left")
           .withColumn("_hit", hit).filter(F.col("_event").isNotNull()))
    if how == "inner":
        out = out.filter(F.col("_hit").isNotNull())
    return out.select(
        "_event.*", F.col("_hit.deleted").alias(f"{prefix}deleted"), F.col("_hit.valid_from").alias(f"{prefix}valid_from"),
        F.coalesce("_hit.found", F.lit(False)).alias(f"{prefix}found"),
        *[F.col(f"_hit.{c}").alias(f"{prefix}{c}") for c in value_cols])


def join_table(events: DataFrame, vers: DataFrame, event_key: str, event_time: str,
               value_cols: list[str], prefix: str = "table_") -> DataFrame:
    """Inner stream-table join: events whose key had a live (non-deleted) row at their time."""
    return lookup(events, vers, event_key, event_time, value_cols, "inner", prefix).filter(
        ~F.col(f"{prefix}deleted"))
