"""Mixing sources to target weights, in blocks of fixed length.

The words of each source are packed into blocks in a stable order.  Each output
shard draws from a multinomial how many blocks it takes from every source; the
draws of a source are numbered through, and a pseudorandom permutation of the
source's block numbers says which block each draw is.  Joining by block number
gives the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.shared import same, text_of, written
from tidelog.llm.text_hash import mixed
from tidelog.session import ship_package

WEIGHTS = (5, 2, 1)  # of the sources in code point order, repeating
TOTAL = 1.5  # words of the mix for each word of the input
REPEATS = 2  # most often that a word is taken
BLOCK = 64  # words
SHARD = 1 << 16  # blocks of an output shard
_PACKED_ROWS = 8192  # documents that are numbered through by one task
WORD = r"[^\x20\x09-\x0D]+"


def target_sizes(sizes: np.ndarray, weights: np.ndarray, total: float = TOTAL, repeats: float = REPEATS) -> np.ndarray:
    """Share `total` times the summed sizes by weight; what exceeds `repeats` times a source is shared anew."""
    most, left = repeats * sizes.astype(float), total * sizes.sum()
    full = np.zeros(len(sizes), bool)
    while True:
        share = (left - most[full].sum()) * weights / max(weights[~full].sum(), 1e-300)
        over = ~full & (share > most)
        if not over.any():
            return np.where(full, most, share)
        full |= over


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Places of `index` in the permutation of range(size) that `key` picks.

    A four-round Feistel network permutes the next power of four; values beyond
    `size` are sent through again until they fall inside.
    """
    out = index.astype(np.uint64)
    half = np.array([max(1, (int(n - 1).bit_length() + 1) // 2) for n in np.unique(size)], np.uint64)[
        np.unique(size, return_inverse=True)[1]]
    low = (np.uint64(1) << half) - np.uint64(1)
    todo = np.arange(len(out))
    while len(todo):
        h, m, k = half[todo], low[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mixed(right + mixed(k * np.uint64(4) + np.uint64(turn + 1))) & m)
        out[todo] = left << h | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def _sources(rows: DataFrame) -> pd.DataFrame:
    """Size and target of each source, nulls last.  The driver holds one row per source."""
    found = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).orderBy(
        F.asc_nulls_last("source")).collect()
    table = pd.DataFrame({"source": [r.source for r in found], "source_size": np.array([r.source_size for r in found], np.int64),
                          "n": np.array([r.n for r in found], np.int64)})
    table["target"] = target_sizes(table["source_size"].to_numpy(), np.resize(WEIGHTS, len(table)).astype(float))
    table["blocks"] = -(-table["source_size"] // BLOCK)
    table["quota"] = (table["target"] / table["source_size"].clip(lower=1) * table["blocks"]).round().astype(np.int64)
    return table


def _packed(rows: DataFrame) -> DataFrame:
    """The part of each row in each block of its source: `source_no`, `block`, `row`, `first`, `words`."""
    rows = rows.where("size > 0").withColumn("part", F.pmod(F.xxhash64("place"), F.ceil(F.col("n") / _PACKED_ROWS)))
    parts = rows.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written(parts.select("source_no", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base")), "parts")
    running = Window.partitionBy("source_no", "part").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, 0)
    start, end = F.col("start"), F.col("start") + F.col("size")
    low, high = F.greatest(start, F.col("block") * BLOCK), F.least(end, (F.col("block") + 1) * BLOCK)
    return (
        rows.withColumn("within", F.sum("size").over(running) - F.col("size")).join(parts, ["source_no", "part"])
        .withColumn("start", F.col("base") + F.col("within"))
        .withColumn("block", F.explode(F.sequence(F.floor(start / BLOCK), F.floor((end - 1) / BLOCK))))
        .select("source_no", "block", "row", (low - start).alias("first"), (high - low).alias("words"))
    )


def _draws(rows: DataFrame, table: pd.DataFrame, seed: int) -> DataFrame:
    """The blocks that the mix takes: `shard`, `slot`, `source_no`, `copy`, `block`."""
    spark = rows.sparkSession
    quota, blocks = table["quota"].to_numpy(), table["blocks"].to_numpy()
    slots = int(quota.sum())
    shards = -(-slots // SHARD)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                size = min(SHARD, slots - shard * SHARD)
                drawn = np.random.default_rng([seed, shard]).multinomial(size, quota / slots)
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(drawn)), "drawn": drawn,
                                    "place": np.cumsum(drawn) - drawn, "size": size})

    counts = written(spark.range(shards).mapInPandas(
        count, "shard long, source_no int, drawn long, place long, size long"), "shard-counts")
    total = np.zeros(len(table), np.int64)
    for r in counts.groupBy("source_no").agg(F.sum("drawn").alias("n")).collect():
        total[r.source_no] = r.n
    # Chance leaves some sources above their quota and others below: the last draws of the former go to the latter.
    surplus, missing = np.maximum(total - quota, 0), np.maximum(quota - total, 0)
    surplus_from, missing_to = np.cumsum(surplus) - surplus, np.cumsum(missing)

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                number = r.first + np.arange(r.drawn)
                source = np.full(r.drawn, r.source_no)
                beyond = np.flatnonzero(number >= quota[r.source_no])
                moved = surplus_from[r.source_no] + number[beyond] - quota[r.source_no]
                source[beyond] = to = np.searchsorted(missing_to, moved, "right")
                number[beyond] = total[to] + moved - (missing_to - missing)[to]
                copy, index = np.divmod(number, blocks[source])
                slot = permuted(r.place + np.arange(r.drawn), np.full(r.drawn, r.size), np.full(r.drawn, seed + r.shard))
                yield pd.DataFrame({"shard": r.shard, "slot": slot, "source_no": source, "copy": copy,
                                    "block": permuted(index, blocks[source], (seed + source) * REPEATS + copy)})

    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counts.withColumn("first", F.coalesce(F.sum("drawn").over(before), F.lit(0))).where("drawn > 0")
    # With a given number of partitions adaptive execution doesn't put the few count rows, and all draws, into one task.
    tasks = max(1, min(shards, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return numbered.repartition(tasks, "shard").mapInPandas(take, "shard long, slot long, source_no int, copy int, block long")


def mix(rows: DataFrame, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Mix `rows` (`row`, a unique number; `place`, their order in the source; `source`; `size` in words).

    Returns the rows with `source_size` and `target` of their source, and the
    mix: for each `slot` of an output `shard` the words that fill it, as `row`,
    `first` (word) and number of `words`; `copy` counts how often they were
    taken before.  Rows with the same places, sources and sizes give the same mix for a seed.
    """
    ship_package(rows.sparkSession)
    table = _sources(rows)
    listed = [(i, *r) for i, r in enumerate(zip(*(table[c].tolist() for c in ("source", "n", "source_size", "target")), strict=True))]
    kind = rows.schema["source"].dataType.simpleString()
    sources = rows.sparkSession.createDataFrame(listed, f"source_no int, known {kind}, n long, source_size long, target double")
    rows = rows.join(sources, same(F.col("source"), F.col("known"))).drop("known")
    # Spark would take the draws for as small as the counts they grow from, and broadcast them.
    taken = _draws(rows, table, seed).hint("merge").join(_packed(rows), ["source_no", "block"])
    return rows.drop("source_no", "n", "place"), taken.select("shard", "slot", "row", "copy", "first", "words")


def _numbered(docs: DataFrame, id_column: str, source: str, text: str, columns: list[str]) -> DataFrame:
    """The documents with a place that depends on their content alone, not on how files are split among tasks."""
    return written(docs.select(
        *[F.col(f"`{c}`").alias(f"in_{c}") for c in columns], F.monotonically_increasing_id().alias("row"),
        F.xxhash64(F.col(f"`{id_column}`"), text_of(text)).alias("place"), F.col(f"`{source}`").alias("source"), F.regexp_count(text_of(text), F.lit(WORD)).cast("long").alias("size")), "sized-rows")


def words_taken(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns one row per document: the id, `size` (words), `source_size`,
    `target` (words that its source should give) and `taken`, at most twice the
    size.  Null and blank texts have size 0; null is a source of its own, the
    last.  Repeated rows are documents of their own.
    """
    rows, taken = mix(_numbered(docs, id_column, source, text, [id_column]))
    return rows.join(taken.groupBy("row").agg(F.sum("words").alias("taken")), "row", "left").select(
        F.col(f"in_{id_column}").alias(id_column), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def _end(part: Column) -> Column:
    return part["first"] + part["words"]


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The documents as the mix has them: one row for each passage that a copy takes without a gap.

    A document taken whole is one passage.  Words keep the white space before them.
    Documents of which nothing is taken are left out.
    """
    stored = _numbered(docs, id_column, source, text, docs.columns)
    _, taken = mix(stored.select("row", "place", "source", "size"))
    copies = taken.groupBy("row", "copy").agg(F.sort_array(F.collect_list(F.struct("first", "words"))).alias("parts"))
    # Adjacent parts make one passage, from a part that continues none to one that none continues.
    opening = F.filter("parts", lambda p, i: (i == 0) | (_end(F.get("parts", i - 1)) != p["first"]))
    closing = F.filter("parts", lambda p, i: (i == F.size("parts") - 1) | (F.get("parts", i + 1)["first"] != _end(p)))
    copies = copies.select("row", F.arrays_zip(opening.alias("opening"), closing.alias("closing")).alias("passages"))
    words = F.regexp_extract_all(F.col(f"in_{text}"), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    # Split behind the join: the shuffle then moves texts, which are far smaller than their words as an array.  The
    # generator splits a text once for all its passages.
    joined = stored.join(copies, "row").select("*", F.explode(F.array(words)).alias("split")).drop(f"in_{text}")
    kept = F.explode(F.transform("passages", lambda p: F.array_join(F.slice(
        "split", (p["opening"]["first"] + 1).cast("int"), (_end(p["closing"]) - p["opening"]["first"]).cast("int")), "")))
    return joined.withColumn("kept", kept).select(
        *[F.col("kept" if c == text else f"in_{c}").alias(c) for c in docs.columns])
