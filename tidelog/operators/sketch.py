"""Approximate aggregates with stated error bounds.

- distinct count: HyperLogLog++ (`approx_count_distinct`), relative standard
  error `rsd`;
- quantiles: Greenwald-Khanna style `percentile_approx`, rank error at most
  n / accuracy, always returning a value of the input;
- heavy hitters: mergeable Misra-Gries summaries.  Each task folds its rows
  into at most `k` counters; the summaries are added per key and cut back to
  `k` counters.  Every estimate undercounts by at most N / (k + 1), and the
  summaries are tiny, so the whole thing is one pass with a shuffle of at
  most k rows per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.session import ship_to_executors


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """One row: `distinct` estimate of the number of distinct values of `col`."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("distinct"))


def approx_quantiles(df: DataFrame, col: str, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """One row per q: (q, value) where value's rank is within n / accuracy of q * n."""
    arr = F.percentile_approx(col, F.array(*[F.lit(float(q)) for q in qs]), accuracy)
    return df.agg(arr.alias("_v")).select(
        F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"), "value")


def _cut(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: keep at most k counters by subtracting the (k+1)-th largest."""
    if len(counts) <= k:
        return counts
    kth = np.partition(counts.to_numpy(), len(counts) - k - 1)[len(counts) - k - 1]
    reduced = counts - kth
    return reduced[reduced > 0]


def misra_gries(df: DataFrame, key: str, k: int) -> DataFrame:
    """Per-task Misra-Gries summaries of `key`: rows (key, count), at most k per task,
    plus one row with a NULL key whose count is the number of rows the task read."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            vc = pdf[key].value_counts()
            acc = _cut(acc.add(vc, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({key: list(acc.index) + [None],
                            "count": np.append(acc.to_numpy(dtype="int64"), seen)})

    ship_to_executors(df.sparkSession)
    return df.select(key).mapInPandas(summarise, f"{key} string, count long")


def heavy_hitters(df: DataFrame, key: str, min_share: float, k: int) -> DataFrame:
    """Keys whose share of the rows may reach `min_share`, with estimates `est`.

    The per-task summaries are added per key; each estimate undercounts by at
    most N/(k+1) (N rows in all).  A key is reported when its estimate is at
    least min_share * N - N/(k+1), so every key with share >= min_share is
    reported and none with share below min_share - 1/(k+1).  NULL keys are
    not counted.
    """
    merged = misra_gries(df.filter(F.col(key).isNotNull()), key, k).groupBy(key).agg(
        F.sum("count").alias("est"))
    # N is the one NULL-key row; it is attached to every counter by a broadcast
    # of that single row.
    total = merged.filter(F.col(key).isNull()).select(F.lit(1).alias("_one"), F.col("est").alias("_N"))
    threshold = F.col("_N") * F.lit(float(min_share)) - F.col("_N") / F.lit(float(k + 1))
    return (merged.filter(F.col(key).isNotNull()).withColumn("_one", F.lit(1))
                  .join(F.broadcast(total), "_one")
                  .filter(F.col("est") >= threshold)
                  .select(key, F.col("est").cast("long").alias("est")))


def merge_counters(counters: DataFrame, key: str, k: int) -> DataFrame:
    """Add Misra-Gries counters (key, count; a NULL key carries the row total) and cut
    them back to k: subtract the (k+1)-th largest count, keep the positive ones.
    The result is again a summary with error at most N/(k+1)."""
    summed = counters.groupBy(key).agg(F.sum("count").alias("count"))
    total = summed.filter(F.col(key).isNull())
    named = summed.filter(F.col(key).isNotNull())
    # The counters are at most k per input summary, so ranking them in one
    # window is bounded work.
    ranked = named.withColumn("_r", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col(key))))
    kth = ranked.filter(F.col("_r") == k + 1).select(F.lit(1).alias("_one"), F.col("count").alias("_kth"))
    cut = (ranked.withColumn("_one", F.lit(1)).join(F.broadcast(kth), "_one", "left")
                 .select(key, (F.col("count") - F.coalesce(F.col("_kth"), F.lit(0))).alias("count"))
                 .filter(F.col("count") > 0))
    return cut.unionByName(total)


def hot_from_counters(counters: DataFrame, key: str, min_share: float, k: int) -> DataFrame:
    """Report keys from a merged summary, as `heavy_hitters` does."""
    total = counters.filter(F.col(key).isNull()).select(F.lit(1).alias("_one"), F.col("count").alias("_N"))
    threshold = F.col("_N") * F.lit(float(min_share)) - F.col("_N") / F.lit(float(k + 1))
    return (counters.filter(F.col(key).isNotNull()).withColumn("_one", F.lit(1))
                    .join(F.broadcast(total), "_one").filter(F.col("count") >= threshold)
                    .select(key, F.col("count").cast("long").alias("est")))
