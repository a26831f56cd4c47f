"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.session import new_work_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query that ends meanwhile."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the shared work folder and return the stored table.

    This cuts the lineage on storage that outlives any executor, computes the
    rows once for several readers, and frees the shuffle files behind them.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    with _shuffles_released(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Rewritten:
    """A table that every step of a loop writes anew below the work folder.

    Each step reads the version before it, which is deleted once the new one is
    complete: at most two versions take up storage.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.version = spark, new_work_path(spark, name), 0

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.version}"
        with _shuffles_released(self.spark):
            df.write.parquet(path)
        if self.version:
            old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{self.version - 1}")
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        self.version += 1
        return self.spark.read.schema(df.schema).parquet(path)


def same(left: Column, right: Column) -> Column:
    """Equality that also holds between two nulls."""
    return left.eqNullSafe(right)


def text_of(column: str) -> Column:
    """The text of a row, empty where it is null."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def finite(vector: str) -> Column:
    """Whether a vector is neither null nor has a component that is null or not finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def portions(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut consecutive rows into slices of about `budget` in total size.

    A row above the budget gets a slice of its own.
    """
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > budget:
            yield slice(start, i)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield slice(start, len(sizes))


_BITMAP_BITS = 1 << 27


def maybe_among(rows: DataFrame, key: list[Column], wanted: DataFrame, flag: str) -> DataFrame:
    """Add the boolean `flag`: false where `key` is surely not a row of `wanted`.

    The keys of `wanted` are hashed into a bitmap, which is broadcast: it never
    exceeds 2^27 bits (16 MB), however many keys there are.  With very many
    keys more rows are flagged in vain; none is missed.
    """
    slot = F.pmod(F.xxhash64(*key), F.lit(_BITMAP_BITS)) + 1
    wanted_slot = F.pmod(F.xxhash64(*wanted.columns), F.lit(_BITMAP_BITS)) + 1
    bits = (
        wanted.select(wanted_slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("__bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("__bits"))
    )
    at = F.bitmap_bit_position(slot)
    octet = F.conv(F.hex(F.substr("__bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.pmod(F.floor(octet / F.pow(F.lit(2), F.pmod(at, F.lit(8)))), F.lit(2)) == 1, F.lit(False))
    return (
        rows.withColumn("__bucket", F.bitmap_bucket_number(slot))
        .join(F.broadcast(bits), "__bucket", "left")
        .withColumn(flag, hit).drop("__bucket", "__bits")
    )
