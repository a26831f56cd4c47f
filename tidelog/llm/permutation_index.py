"""Approximate nearest neighbours with a permutation index.

Each vector is represented by its nearest pivots in order.  Pivots have
inverted files that list the vectors near them with the pivot's place in each
one's order.  A query adds up the files of its own pivots, which gives the
footrule distance between its order and every vector's; the nearest fraction by
that distance is ranked again on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.shared import written
from tidelog.session import ship_package

PIVOTS = 256  # vectors that the index is fitted on
PREFIX = 64  # nearest pivots that represent a vector
RERANKED = 0.3  # fraction of a block that is measured exactly
BLOCK = 8192  # vectors of one block of the index
QUERIES = 2048  # queries that meet a block at a time


def usable(vector: str | Column) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _orders(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, nearest first."""
    distance = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :prefix]


def _nearest(queries: pd.DataFrame, block: pd.DataFrame, pivots: np.ndarray, k: int, prefix: int,
             reranked: float) -> pd.DataFrame:
    """The best `k` of one block for each query."""
    block = block.sort_values("id", kind="stable")
    ids, vectors = block["id"].to_numpy(), np.stack(block["vector"].to_numpy()).astype(np.float64)
    order = _orders(vectors, pivots, prefix)
    prefix = order.shape[1]
    # Inverted files: for each pivot, the vectors that list it and at which place.
    by_pivot = np.argsort(order, axis=None, kind="stable")
    member, place = np.divmod(by_pivot, max(prefix, 1))
    border = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))
    depth = min(len(ids), max(4 * k, int(np.ceil(reranked * len(ids))))) + 1  # and the query itself
    asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    found = []
    for query, vector, own in zip(queries["id"], asked, _orders(asked, pivots, prefix), strict=True):
        footrule = np.full(len(ids), prefix * prefix)
        for at, pivot in enumerate(own):
            file = slice(border[pivot], border[pivot + 1])
            footrule[member[file]] -= prefix - np.abs(place[file] - at)
        # Ties go to the smaller id, which comes first.
        near = np.argsort(footrule, kind="stable")[:depth]
        near = near[ids[near] != query]
        distance = np.sqrt(((vectors[near] - vector) ** 2).sum(1))
        best = np.lexsort((ids[near], distance))[:k]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": distance[best]}))
    return pd.concat(found)


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector: str = "embedding",
           pivots: int = PIVOTS, prefix: int = PREFIX, reranked: float = RERANKED) -> DataFrame:
    """The `k` nearest of `vectors` for each of `queries` by Euclidean distance, except itself.

    Returns `query_id`, `rank` from 1, `vec_id` and `score` (the distance in
    double precision); ties go to the smaller id.  The index is fitted on
    `pivots` vectors, those whose id has the smallest hashes, and holds every
    vector.  It is searched in blocks, so that no task grows with the table.

    Rows with a null id, and vectors that are null, empty, zero or not finite,
    take no part.  Only vectors of equal length are compared.  Repeated rows
    count once.
    """
    ship_package(vectors.sparkSession)

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector}`").alias("vector")).where(
            F.col("id").isNotNull() & usable("vector")).withColumn("length", F.size("vector"))

    stored, asked = clean(vectors), clean(queries)
    sample = stored.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    by_length = {n: np.unique([r.vector for r in sample if r.length == n], axis=0) for n in {r.length for r in sample}}
    counts = stored.groupBy().agg(F.count("*").alias("n")).first()
    blocks, rounds = max(1, -(-counts.n // BLOCK)), max(1, -(-asked.count() // QUERIES))

    def spread(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    keys = ("length", "block", "round")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        length = int(left["length"].iloc[0])
        fitted = by_length.get(length, np.zeros((0, length)))
        share = reranked if len(fitted) else 1.0
        return _nearest(left.drop_duplicates("id"), right.drop_duplicates("id"), fitted, k, prefix, share)

    ids = stored.schema["id"].dataType.simpleString()
    found = written(
        spread(asked, "round", rounds, "block", blocks).groupBy(*keys)
        .cogroup(spread(stored, "block", blocks, "round", rounds).groupBy(*keys))
        .applyInPandas(compare, f"query_id {ids}, vec_id {ids}, score double"), "neighbours")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
