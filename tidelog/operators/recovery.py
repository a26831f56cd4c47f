"""Reconciling and merging saved tables with their logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Buckets of keys that two tables are compared by.
BUCKETS = 4096


def differing_buckets(left: DataFrame, right: DataFrame, columns: list[str], key: str = "key") -> DataFrame:
    """The buckets of keys (`bucket`, at most BUCKETS) in which two tables don't hold the same rows.

    A bucket's digest is its number of rows and two sums over row hashes with different
    seeds, so two different buckets pass for equal about once in 2**100 comparisons.
    """
    def digests(df: DataFrame, side: str) -> DataFrame:
        # Hashes skip NULLs, so which columns are NULL is hashed too.
        row = [F.col(c) for c in (key, *columns)] + [F.col(c).isNull() for c in columns]
        return df.groupBy(bucket_of(key).alias("bucket")).agg(F.struct(
            F.count("*").alias("n"), F.sum(F.xxhash64(*row).cast("decimal(20,0)")).alias("a"),
            F.sum(F.xxhash64(F.lit("second"), *row).cast("decimal(20,0)")).alias("b")).alias(side))

    return digests(left, "_l").join(digests(right, "_r"), "bucket", "full").filter(
        ~F.col("_l").eqNullSafe(F.col("_r"))).select("bucket")


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def diff_tables(rebuilt: DataFrame, stored: DataFrame, value_cols: list[str], name_col: str,
                key: str = "key") -> DataFrame:
    """Keys that differ between a table rebuilt from its log and a stored copy.

    Only rows of buckets whose digests differ are joined: where the tables agree, they
    are read but not shuffled.  Both are read twice, so `rebuilt` should be a stored table.

    status: ``missing`` (rebuilt only), ``extra`` (stored only), ``stale`` (both,
    some value differs; NULL equals NULL).  Equal keys are absent.  Returns
    key, status, stored_<name_col>, rebuilt_<name_col> as stored_name and
    rebuilt_name.
    """
    different = F.broadcast(differing_buckets(rebuilt, stored, value_cols, key))  # BUCKETS rows at most
    rebuilt, stored = (df.withColumn("bucket", bucket_of(key)).join(different, "bucket", "left_semi") for df in (rebuilt, stored))
    r = rebuilt.select(F.col(key).alias("_rk"), *[F.col(c).alias(f"_r_{c}") for c in value_cols])
    s = stored.select(F.col(key).alias("_sk"), *[F.col(c).alias(f"_s_{c}") for c in value_cols])
    j = r.join(s, F.col("_rk") == F.col("_sk"), "full")
    same = F.lit(True)
    for c in value_cols:
        same = same & F.col(f"_r_{c}").eqNullSafe(F.col(f"_s_{c}"))
    status = (F.when(F.col("_sk").isNull(), "missing")
               .when(F.col("_rk").isNull(), "extra")
               .when(~same, "stale"))
    return (j.withColumn("status", status).filter(F.col("status").isNotNull())
             .select(F.coalesce("_rk", "_sk").alias(key), "status",
                     F.col(f"_s_{name_col}").alias("stored_name"), F.col(f"_r_{name_col}").alias("rebuilt_name")))


def upsert_table(stored: DataFrame, rebuilt: DataFrame, touched_keys: DataFrame, key: str = "key") -> DataFrame:
    """Apply a log to a stored table: keys the log touched take the rebuilt row (or
    vanish when deleted); other stored rows are kept unchanged."""
    kept = stored.join(touched_keys.select(key).distinct(), key, "left_anti")
    return kept.unionByName(rebuilt.select(*stored.columns))


def add_counts(stored: DataFrame, counts: DataFrame, key: str = "key") -> DataFrame:
    """Merge new per-key totals into saved ones.

    `stored`: key, count, updated_at.  `counts`: key, count, last_ts.  The new
    count is the sum (absent = 0); updated_at is the latest counted timestamp
    when the key has new counts, else the stored one.
    """
    s = stored.select(key, F.col("count").alias("_sc"), F.col("updated_at").alias("_su"))
    n = counts.select(key, F.col("count").alias("_nc"), F.col("last_ts").alias("_nt"))
    return s.join(n, key, "full").select(
        key,
        (F.coalesce("_sc", F.lit(0)) + F.coalesce("_nc", F.lit(0))).alias("count"),
        F.when(F.col("_nc").isNotNull(), F.col("_nt")).otherwise(F.col("_su")).alias("updated_at"),
    )
