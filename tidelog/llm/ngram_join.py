"""Similarity self-join of documents on word n-grams, with Bayesian candidate pruning.

Texts with the same set of n-grams are one node.  Nodes that agree on all
MinHash values of some band are candidates; candidates that hang together are
compared in blocks of bounded size.  A comparison reads the MinHash values a
few at a time and stops once the posterior probability that the similarity
reaches the threshold falls below a tolerance; pairs that remain are verified on
their full n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.components import components
from tidelog.llm.shared import portions, same, text_of, written
from tidelog.llm.text_hash import HashedText, mixed
from tidelog.session import ship_package

NGRAM = 5
THRESHOLD = 0.8
BANDS, ROWS = 36, 6  # a pair at similarity 0.8 shares no band with probability 2e-5
TOLERANCE = 1e-6
BLOCK = 512  # nodes on each side of a comparison task
_STEP = 24  # MinHash values compared before the next decision
_PORTION = 4 << 20

_random = np.random.default_rng(23)
_FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_WEIGHTS = _random.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_set(text: bytes, n: int = NGRAM) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; a text of fewer words has one gram of them all."""
    words = HashedText(text).words()
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total += words[i: len(words) - n + 1 + i] * _WEIGHTS[i]
    return np.unique(mixed(total))


def _minhashes(grams: np.ndarray) -> np.ndarray:
    values = (grams >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 4096):
        part = _FACTORS[:, None] * values[None, at: at + 4096] + _OFFSETS[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    return lowest


def _node(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def _sketches(n: int):
    """Node, MinHash signature (a byte for each value) and band hashes of each text with words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in portions(batch["text"].map(len).to_numpy(), _PORTION):
                rows = []
                for i, text in zip(batch["id"].iloc[part], batch["text"].iloc[part], strict=True):
                    grams = ngram_set(text, n)
                    if len(grams):
                        low = _minhashes(grams)
                        bands = mixed((low.reshape(BANDS, ROWS).astype(np.uint64) * _WEIGHTS[:ROWS]).sum(1, np.uint64))
                        rows.append((i, _node(grams), mixed(low.astype(np.uint64)).astype(np.uint8).tobytes(),
                                     bands.view(np.int64)))
                if rows:
                    yield pd.DataFrame(rows, columns=["id", "node", "signature", "bands"])
    return run


def _least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """Matches that a pair needs after so many values to stay in play.

    With a uniform prior, the similarity after k matches in m values is
    Beta(k + 1, m - k + 1), whose tail above t is the chance of at most k
    successes in m + 1 trials of probability t.
    """
    t = threshold + (1 - threshold) / 256  # one-byte values also match by accident
    least = {}
    for m in range(_STEP, BANDS * ROWS + 1, _STEP):
        tail, k = 0.0, 0
        while (tail := tail + math.comb(m + 1, k) * t**k * (1 - t) ** (m + 1 - k)) < tolerance:
            k += 1
        least[m] = k
    return least


def _similar(left: pd.DataFrame, right: pd.DataFrame, threshold: float, least: dict[int, int]) -> np.ndarray:
    """Which pairs of two blocks have the threshold's similarity or more, as a matrix."""
    a, b = (np.stack([np.frombuffer(s, np.uint8) for s in side["signature"]]) for side in (left, right))
    i, j = (x.ravel() for x in np.indices((len(a), len(b)), np.int32))
    matches = np.zeros(len(i), np.int32)
    for m, needed in least.items():
        matches += (a[i, m - _STEP: m] == b[j, m - _STEP: m]).sum(1, dtype=np.int32)
        alive = matches >= needed
        i, j, matches = i[alive], j[alive], matches[alive]
    found = np.zeros((len(a), len(b)), bool)
    if len(i):
        sets = [np.frombuffer(g, np.uint64) for g in right["grams"]]
        size = np.array([len(s) for s in sets])
        vocabulary, coded = np.unique(np.concatenate(sets), return_inverse=True)
        start = np.cumsum(size) - size
        for row in np.unique(i):
            own = np.frombuffer(left["grams"].iloc[row], np.uint64)
            at = np.minimum(np.searchsorted(vocabulary, own), len(vocabulary) - 1)
            marked = np.zeros(len(vocabulary), np.int32)
            marked[at[vocabulary[at] == own]] = 1
            common = np.add.reduceat(marked[coded], start)
            verified = common >= threshold * (len(own) + size - common)
            columns = j[i == row]
            found[row, columns] = verified[columns]
    return found


def _linked(block: pd.DataFrame, threshold: float, least: dict[int, int]) -> pd.DataFrame:
    """Links of each node in one comparison task, and the smallest node it hangs together with."""
    block = block.drop_duplicates("node").reset_index(drop=True)
    first = block["block"] == block["low"]
    left, right = block[first], block[~first] if (block["low"] != block["high"]).any() else block[first]
    found = _similar(left, right, threshold, least) if len(left) and len(right) else np.zeros((len(left), len(right)), bool)
    n = len(block)
    near = np.zeros((n, n), bool)
    near[np.ix_(left.index, right.index)] = found
    near |= near.T
    np.fill_diagonal(near, False)
    links = near.astype(np.int64) @ block["copies"].to_numpy(np.int64)
    node = block["node"].to_numpy(np.int64)
    root, before = node, None
    while before is None or (root != before).any():
        before, root = root, np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max))
    return pd.DataFrame({"node": node, "links": links, "root": root})


def ngram_links(docs: DataFrame, id_column: str = "doc_id", text: str = "text", ngram: int = NGRAM,
                threshold: float = THRESHOLD) -> DataFrame:
    """Link documents whose word n-gram sets have the Jaccard similarity `threshold` or more.

    Returns one row per document: the id, `class_id` (smallest id among all
    documents reached over links) and `n_links` (other documents at that
    similarity, equal texts included).

    Words are split at ASCII white space and compared as they stand.  A text of
    fewer than `ngram` words counts as one gram.  Null, empty and blank texts
    have no links and are each their own class.  Repeated rows are linked with
    each other; null ids come last in a class.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), text_of(text).cast("binary").alias("text"))
    ids = texts.schema["id"].dataType.simpleString()
    keyed = texts.withColumn("row", F.struct("id"))
    sketches = written(
        keyed.select(F.to_json("row").alias("id"), "text")
        .mapInPandas(_sketches(ngram), "id string, node long, signature binary, bands array<long>")
        .select(F.from_json("id", f"id {ids}")["id"].alias("id"), "node", "signature", "bands"), "sketches")
    nodes = written(sketches.groupBy("node").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("signature").alias("signature"),
        F.first("bands").alias("bands")), "nodes")

    # Candidates: every node of a bucket hangs on the bucket's smallest node.
    buckets = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    hubs = written(buckets.groupBy("band", "value").agg(F.min("node").alias("hub"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "buckets")
    groups = written(components(
        buckets.join(hubs, ["band", "value"]).select(F.col("node").alias("a"), F.col("hub").alias("b"))), "candidates")

    # Comparison tasks: each pair of blocks of a group meets once.
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (
        groups.join(sizes, "root").join(nodes, "node")
        .select("node", "id", "root", "blocks", "copies", "signature", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    )

    def with_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in portions(batch["text"].map(len).to_numpy(), _PORTION):
                rows = batch.iloc[part]
                grams = [ngram_set(t, ngram) for t in rows["text"]]
                own = np.array([len(g) > 0 and _node(g) == n for g, n in zip(grams, rows["node"], strict=True)], bool)
                rows = rows.drop(columns="text").assign(grams=[g.tobytes() for g in grams])
                if own.any():
                    yield rows[own]

    columns = "node long, root long, blocks int, copies long, signature binary, block int"
    compared = (
        texts.join(members.withColumnRenamed("id", "member"), same(F.col("id"), F.col("member")))
        .select("node", "root", "blocks", "copies", "signature", "block", "text")
        .mapInPandas(with_grams, f"{columns}, grams binary")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    )
    least = _least_matches(threshold, TOLERANCE)
    links = written(compared.groupBy("root", "low", "high").applyInPandas(
        lambda block: _linked(block, threshold, least), "node long, links long, root long"), "links")
    classes = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = written(
        links.groupBy("node").agg(F.sum("links").alias("links")).where("links > 0")
        .join(classes, "node").join(
            nodes.join(classes, "node").groupBy("root").agg(F.min("id").alias("class_id")), "root")
        .select("node", "links", "class_id"), "linked-nodes")

    copies = nodes.where("copies > 1").select("node", "copies", F.col("id").alias("least_id"))
    facts = written(copies.join(linked, "node", "full"), "node-classes")
    with_words = sketches.select("id", "node").join(facts, "node", "left").select(
        "id", F.coalesce("class_id", "least_id", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))
    wordless = texts.where(~F.col("text").cast("string").rlike(r"[^\x20\x09-\x0D]")).select(
        "id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return with_words.unionByName(wordless).withColumnRenamed("id", id_column)
