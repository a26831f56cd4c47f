"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.shared import text_of, written

LIMIT = 64 << 20
_STEP = 8  # hash bits that one pass over the data can add


def _prefix(bits: int | Column) -> Column:
    """The first `bits` bits of the hash, as text of 0s and 1s."""
    return F.left(F.lpad(F.bin("__hash"), 64, "0"), F.lit(bits))


def assign_shards(docs: DataFrame, id_column: str = "doc_id", text: str = "text", limit: int = LIMIT) -> DataFrame:
    """Give every row a shard of at most `limit` bytes of text.

    A shard is named by the hash bits that its rows share: the directory starts
    with one bucket, and only buckets above the limit split on another bit.
    Returns each row without its text, and with `bytes`, `shard` and
    `shard_bytes`; columns already so named are replaced.

    The hash covers id and text, so nulls and repeated ids spread like others.
    A null text has 0 bytes.  Rows equal in both can't be told apart by any bit
    and share a shard, as does a single text above the limit with itself: only
    such shards exceed it.
    """
    taken = ("bytes", "shard", "shard_bytes")
    kept = [c for c in docs.columns if c not in (*taken, text)]
    pending = written(docs.select(
        *[F.col(f"`{c}`") for c in kept], F.octet_length(text_of(text)).cast("long").alias("bytes"),
        F.xxhash64(F.col(f"`{id_column}`"), text_of(text)).alias("__hash")), "hashed-rows")
    done = None
    for depth in range(0, 64, _STEP):
        cells = pending.groupBy(_prefix(depth + _STEP).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), (F.min("__hash") == F.max("__hash")).alias("alone"))
        # Sizes of all buckets on the way from this pass's depth to the cells.
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(depth + _STEP))))
        buckets = levels.groupBy(F.expr("left(cell, depth)").alias("bucket")).agg(
            F.sum("bytes").alias("shard_bytes"), (F.count("*") == 1).alias("single"), F.every("alone").alias("alone"))
        fitting = buckets.where((F.col("shard_bytes") <= limit) | (F.col("single") & F.col("alone")))
        directory = written(
            levels.withColumn("bucket", F.expr("left(cell, depth)")).join(fitting.select("bucket", "shard_bytes"), "bucket")
            .groupBy("cell").agg(F.min_by(F.struct("bucket", "shard_bytes"), "depth").alias("__found")), "directory")
        joined = pending.withColumn("__cell", _prefix(depth + _STEP)).join(
            directory.withColumnRenamed("cell", "__cell"), "__cell", "left").drop("__cell")
        found = joined.where("__found is not null").select(
            *[F.col(f"`{c}`") for c in kept], "bytes", F.col("__found.bucket").alias("shard"), "__found.shard_bytes")
        done = found if done is None else done.unionByName(found)
        pending = joined.where("__found is null").drop("__found")
        if pending.isEmpty():
            break
        pending = written(pending, "oversized-buckets")
    return done


def write_shards(docs: DataFrame, path: str, id_column: str = "doc_id", text: str = "text", limit: int = LIMIT) -> None:
    """Write whole rows to `path`, one folder per shard."""
    named = assign_shards(docs.withColumn("__row", F.struct(*[F.col(f"`{c}`") for c in docs.columns])), id_column, text, limit)
    named.select("shard", "__row.*").repartition("shard").write.partitionBy("shard").parquet(path)
