"""Exact duplicates by progressive refinement: length, then opening, then full hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.shared import maybe_among, text_of, written

OPENING = 256  # characters that the second step hashes


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Group rows of identical text and say which row of each group stays.

    Returns every row without its text, and with `keep_id` (the id of the row
    that stays), `group_size` and `kept`; columns already so named are replaced.
    Texts whose length no other text has are done after the first step, those
    whose length and opening are unique after the second; only the others are
    hashed whole.  No text is shuffled.

    A null text counts as empty.  The row with the largest id stays (nulls sort
    first); of rows that also share the id, one stays.
    """
    taken = ("keep_id", "group_size", "kept")
    rows = docs.drop(*taken).withColumn("__text", text_of(text)).withColumn("__length", F.octet_length("__text"))
    opening = F.xxhash64(F.left("__text", F.lit(OPENING)))

    lengths = rows.groupBy("__length").count().where("count > 1").select("__length")
    rows = maybe_among(rows, [F.col("__length")], lengths, "__same_length")
    openings = (
        rows.where("__same_length").groupBy("__length", opening.alias("__opening")).count()
        .where("count > 1").select("__length", "__opening")
    )
    rows = maybe_among(rows, [F.col("__length"), opening], openings, "__same_opening")

    hashed = written(
        rows.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (*taken, text)],
                    F.monotonically_increasing_id().alias("__row"),
                    F.when(F.col("__same_opening"), F.sha2("__text", 256)).alias("__hash")), "hashed-texts")
    last = F.struct(F.col(f"`{id_column}`").alias("id"), F.col("__row").alias("row"))
    groups = written(
        hashed.where("__hash is not null").groupBy("__hash").agg(F.max(last).alias("__last"), F.count("*").alias("__n"))
        .where("__n > 1"), "equal-texts")
    # Rows without an equal get a key of their own, which spreads them over the join's tasks.
    joined = hashed.withColumn("__hash", F.coalesce("__hash", F.col("__row").cast("string"))).join(groups, "__hash", "left")
    alone = F.col("__last").isNull()
    return joined.select(
        *[F.col(f"`{c}`") for c in hashed.columns if not c.startswith("__")],
        F.when(alone, F.col(f"`{id_column}`")).otherwise(F.col("__last.id")).alias("keep_id"),
        F.coalesce("__n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("__last.row") == F.col("__row"))).alias("kept"),
    )
