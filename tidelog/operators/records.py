"""Record-at-a-time operators: filter, re-key, repartition by key, and tap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def filter_records(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep the records for which `predicate` is true; NULL counts as false."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def rekey(df: DataFrame, key: Column, drop: tuple[str, ...] = ()) -> DataFrame:
    """Give every record a new `key` computed from its columns (one in, one out)."""
    out = df.withColumn("key", key)
    return out.drop(*drop) if drop else out


def repartition_by_key(df: DataFrame, num_partitions: int | None = None, key: str = "key") -> DataFrame:
    """Drop NULL-key records and bring equal keys into one of `num_partitions` partitions.

    Without `num_partitions` only the filter is applied and Spark places the
    shuffle where the next keyed operator needs it (avoiding a second one).
    """
    out = df.filter(F.col(key).isNotNull())
    return out.repartition(num_partitions, key) if num_partitions else out


def tap(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Watch records go by: counts taken while the job runs, output unchanged.

    Returns the same rows and an Observation whose `.get` holds the metrics
    once an action over the returned DataFrame has finished.
    """
    obs = Observation(name)
    exprs = [F.count(F.lit(1)).alias("records")] + [m.alias(k) for k, m in metrics.items()]
    return df.observe(obs, *exprs), obs
