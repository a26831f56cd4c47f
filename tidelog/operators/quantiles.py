"""Exact quantiles per group, found by narrowing ranges instead of sorting a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values are looked at in steps of 16 bits: a group never has more than 2**16 ranges at a
# time, except in the first step for values of 2**48 and more.
_SHIFTS = (32, 16, 0)


def at_ranks(values: DataFrame, group: str, value: str, shares: dict[str, tuple[int, int]]) -> DataFrame:
    """Per group, the value at rank ceil(share * n) in ascending order, counted from 1.

    `values` holds non-negative whole numbers; nulls in `value` are left out.  `shares` maps
    output columns to fractions (numerator, denominator), which keeps the rank exact.
    Each step counts the values per range, combined before the shuffle, and keeps only
    the range that holds the rank, so a group of any size is spread over many tasks.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("_group"), F.col(value).alias("_value")).agg(
        F.count("*").alias("_n"))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(a).alias("a"), F.lit(b).alias("b"))
                       for name, (a, b) in shares.items()])
    found = (counts.groupBy("_group").agg(F.sum("_n").alias("_all")).select("_group", "_all", F.inline(wanted))
             .select("_group", "name", F.expr("(_all * a + b - 1) div b").alias("_rank"), F.lit(0).cast("long").alias("_range")))
    before = Window.partitionBy("_group", "name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    width = None
    for shift in _SHIFTS:
        held = F.lit(0).cast("long") if width is None else F.shiftright("_value", width)
        parts = counts.groupBy("_group", held.alias("_range"), F.shiftright("_value", shift).alias("_part")).agg(
            F.sum("_n").alias("_n"))
        found = (parts.join(found, ["_group", "_range"])
                 .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
                 .where((F.col("_before") < F.col("_rank")) & (F.col("_rank") <= F.col("_before") + F.col("_n")))
                 .select("_group", "name", (F.col("_rank") - F.col("_before")).alias("_rank"), F.col("_part").alias("_range")))
        width = shift
    return found.groupBy(F.col("_group").alias(group)).agg(
        *[F.max(F.when(F.col("name") == name, F.col("_range"))).alias(name) for name in shares])
