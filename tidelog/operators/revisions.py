"""A stream-table join whose output follows the table: changes revise earlier rows.

The plain lookup (`asof`) writes a row once.  Here an event gets a new row whenever
what it shows changes: its table row appears late, gets another value, or goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators import asof, ordered


def changes(vers: DataFrame, value: str) -> DataFrame:
    """The versions that change what a key shows, numbered from 1 in `change`.

    A version repeating the value before it, and a delete of what isn't there, are
    no changes.  `vers` is read twice, so it should be a stored table.
    """
    def shown(prefix: str = ""):
        return F.when(~F.col(f"{prefix}deleted"), F.struct(F.col(f"{prefix}{value}")))

    before = vers.select(F.col("key").alias("_key"), (F.col("version") + 1).alias("_next"),
                         F.col("deleted").alias("_deleted"), F.col(value).alias(f"_{value}"))
    # Each version meets the one before it by number, so a long history is no single group.
    changed = vers.join(before, (F.col("key") == F.col("_key")) & (F.col("version") == F.col("_next")), "left").filter(
        ~shown().eqNullSafe(shown("_"))).select("key", "partition", "offset", "deleted", value, "valid_from")
    group = ["key", "partition"]
    return ordered.running_totals(ordered.chunked(changed, group), group, ["key"], ts=None).select(
        "key", F.col("ordinal").cast("int").alias("change"), "deleted", value, "valid_from")


def revised(events: DataFrame, vers: DataFrame, event_key: str, event_time: str, value: str) -> DataFrame:
    """One row for each change of what an event shows of its table row.

    `events` must not be revised themselves.  Adds `revision` (from 1), `value`,
    `removed` (nothing is shown any more; the value is NULL) and `shown_from`:
    the event's time for what it shows at first, then that of the table's change.
    """
    table = changes(vers, value)
    columns = [F.col(f"`{c}`") for c in events.columns]
    first = asof.lookup(events, table.withColumnRenamed("change", "version").withColumn("change", F.col("version")),
                        event_key, event_time, [value, "change"], "left", "_t_")
    live = F.col("_t_found") & ~F.col("_t_deleted")
    first = first.withColumns({"_live": live.cast("int"), "_seen": F.coalesce("_t_change", F.lit(0))})
    totals = table.groupBy(F.col("key").alias("_key")).agg(F.max("change").alias("_all"))
    # The numbers of the changes still to come are known, and each is joined by number: no
    # event is compared with changes from before its time.
    later = (first.join(totals, F.col(event_key) == F.col("_key")).filter("_all > _seen")
             .withColumn("_change", F.explode(F.sequence(F.col("_seen") + 1, F.col("_all"))))
             .select(*columns, "_live", "_seen", "_change", F.col(event_key).alias("_of")))
    new = table.select(F.col("key").alias("_key"), "change", F.col("deleted").alias("removed"),
                       F.when(~F.col("deleted"), F.col(value)).alias("_value"), F.col("valid_from").alias("shown_from"))
    followed = later.join(new, (F.col("_of") == F.col("_key")) & (F.col("_change") == F.col("change"))).select(
        *columns, (F.col("_change") - F.col("_seen") + F.col("_live")).alias("revision"), F.col("_value").alias(value),
        "removed", "shown_from")
    return first.filter("_live = 1").select(
        *columns, F.lit(1).alias("revision"), F.col(f"_t_{value}").alias(value), F.lit(False).alias("removed"),
        F.col(event_time).alias("shown_from")).unionByName(followed)
