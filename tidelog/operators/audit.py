"""Log audits: re-deliveries, offset gaps, partition summaries, late records,
key/payload disagreements and hot keys."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators import ordered

RECORD_ID = ["topic", "partition", "offset"]


def duplicate_records(logs: DataFrame) -> DataFrame:
    """Records (topic, partition, offset) present in more than one row, with `copies`."""
    return (logs.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") > 1))


def offset_gaps(logs: DataFrame, chunk_bits: int = ordered.CHUNK_BITS) -> DataFrame:
    """Runs of absent offsets strictly inside each (topic, partition)'s offset range."""
    chunks = ordered.chunked(logs.select(*RECORD_ID), ["topic", "partition"], "offset", chunk_bits)
    return ordered.gaps(chunks, ["topic", "partition"], "offset")


def partition_summary(logs: DataFrame) -> DataFrame:
    """Per (topic, partition): first/last offset, distinct records, min/max timestamp.

    Copies share their offset and timestamp, so min/max are unaffected by them
    and the record count is a distinct count of offsets.
    """
    return logs.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("records"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


def late_records(logs: DataFrame, chunk_bits: int = ordered.CHUNK_BITS) -> DataFrame:
    """Records older than some record earlier in their partition, with `lateness_us`:
    the largest earlier timestamp minus the record's, in microseconds."""
    group = ["topic", "partition"]
    chunks = ordered.chunked(logs.select(*RECORD_ID, "timestamp"), group, "offset", chunk_bits)
    scanned = ordered.running_totals(chunks, group, group, "offset", "timestamp", inclusive=False)
    lateness = F.unix_micros("running_ts") - F.unix_micros("timestamp")
    return scanned.filter(F.col("running_ts") > F.col("timestamp")).select(
        *RECORD_ID, "timestamp", lateness.alias("lateness_us"))


def key_payload_mismatch(decoded: DataFrame, payload_id: str) -> DataFrame:
    """Decoded non-tombstone records whose key text differs from the payload id
    (exact, null-safe)."""
    return (decoded.filter(~F.col("tombstone"))
                   .filter(~F.col("key").eqNullSafe(F.col(payload_id)))
                   .select(*RECORD_ID, "key", F.col(payload_id).alias("payload_id")))


def key_chunks(records: DataFrame, sizes: tuple[int, ...] = (10, 15, 20)) -> DataFrame:
    """Into how many offset chunks of 2**chunk_bits each key's records fall, for every size.

    `records` holds distinct records (topic, partition, offset, key).  They are
    counted once, in the smallest chunks; larger chunks add those counts up.
    """
    least = min(sizes)
    finest = (records.filter(F.col("key").isNotNull())
                     .groupBy("topic", "key", "partition", F.shiftright("offset", least).alias("_c"))
                     .agg(F.count(F.lit(1)).alias("_n")))
    sized = finest.withColumn("chunk_bits", F.explode(F.array(*[F.lit(b) for b in sizes])))
    wider = F.expr(f"shiftright(_c, chunk_bits - {least})")
    return (sized.groupBy("topic", "key", "chunk_bits", "partition", wider.alias("_c")).agg(F.sum("_n").alias("_n"))
                 .groupBy("topic", "key", "chunk_bits")
                 .agg(F.sum("_n").alias("records"), F.count(F.lit(1)).alias("chunks"), F.max("_n").alias("largest_chunk")))


def hot_keys(records: DataFrame, top: int = 10, buckets: int = 64) -> DataFrame:
    """The `top` heaviest keys per topic by distinct records, with their share.

    `records` holds distinct records (topic, partition, offset, key bytes).
    Counts are combined map-side, so a hot key costs no more than a cold one.
    The ranking is a two-step top-k: first within hash buckets of keys, then
    over the few bucket winners, so no task ever sorts all keys of a topic.
    Ties rank by key in byte order; share counts NULL-key records in the total.
    """
    totals = records.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    per_key = (records.filter(F.col("key").isNotNull())
                      .groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records")))
    order = [F.col("records").desc(), F.col("key").asc()]
    bucket = F.pmod(F.xxhash64("key"), F.lit(buckets))
    local = (per_key.withColumn("_b", bucket)
                    .withColumn("_r", F.row_number().over(Window.partitionBy("topic", "_b").orderBy(*order)))
                    .filter(F.col("_r") <= top).drop("_b", "_r"))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order)))
    return (ranked.filter(F.col("rank") <= top)
                  .join(F.broadcast(totals), "topic")
                  .select("topic", F.col("rank").cast("int").alias("rank"), F.col("key").cast("string").alias("key"),
                          "records", (F.col("records") / F.col("_total")).alias("share")))


def payload_fields(objects: DataFrame, declared: dict[str, tuple[str, ...]]) -> DataFrame:
    """Which fields and JSON types the payloads of each topic hold, and how often.

    `objects` are the distinct rows of `codec.members`; `declared` lists each topic's known
    fields.  A payload without one of them counts for it under the type ``missing``.
    Fields are counted before the shuffle.
    """
    known = F.create_map(*[x for topic, fields in declared.items() for x in (F.lit(topic), F.array(*map(F.lit, fields)))])
    absent = F.array_except(known[F.col("topic")], F.col("members.field"))
    missing = F.transform(absent, lambda f: F.struct(f.alias("field"), F.lit("missing").alias("json_type")))
    return (objects.select("topic", "timestamp", F.inline(F.concat("members", missing)))
            .groupBy("topic", "field", "json_type")
            .agg(F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .select("topic", "field", "json_type", F.array_contains(known[F.col("topic")], F.col("field")).alias("declared"),
                    "records", "first_seen", "last_seen"))


# Unicode's white space.
_SPACE = r"[\u0009-\u000D\u0020\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


def split_keys(records: DataFrame) -> DataFrame:
    """Keys of a topic that differ only in case, outer white space or Unicode form.

    `records` holds distinct records with their key as text.  Columns: topic, key,
    plain_key (what such keys have in common), records, and main, true for the key with
    the most records (on ties the first in byte order).  Only distinct keys are compared.
    """
    @F.pandas_udf("string")
    def composed(text: pd.Series) -> pd.Series:
        return text.str.normalize("NFC")

    keys = records.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count("*").alias("records"))
    trimmed = F.regexp_replace("key", f"^{_SPACE}|{_SPACE}$", "")
    plain = keys.withColumn("plain_key", composed(F.lower(trimmed)))
    alike = (plain.groupBy("topic", "plain_key")
             .agg(F.count("*").alias("_keys"), F.min_by("key", F.struct(-F.col("records"), F.col("key"))).alias("_main"))
             .where("_keys > 1"))
    return plain.join(alike, ["topic", "plain_key"]).select(
        "topic", "key", "plain_key", "records", (F.col("key") == F.col("_main")).alias("main"))
