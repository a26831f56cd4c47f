"""Clustering around centroids that spares most vectors a scan of all centroids.

Each vector carries a lower bound on its distance to every centroid but its own.
When centroids move, the bound is loosened by what they can have come nearer, and
only vectors whose own centroid isn't surely the nearest are compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.shared import Rewritten
from tidelog.session import ship_package

_EXACT = 2.0**53  # integers below it are exact in double precision
_SLACK = 1e-9  # what rounding may take from a bound, relative to it


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer vectors, one row for each of `vectors`."""
    largest = max((np.abs(a).max(initial=0) for a in (vectors, centroids)), default=0)
    if 4.0 * largest * largest * vectors.shape[1] < _EXACT:
        v, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((v**2).sum(1)[:, None] + (c**2).sum(1) - 2 * v @ c.T).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], axis=1)


def approaches(before: np.ndarray, after: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to a vector of each cluster.

    The vectors of a cluster lie in a sphere around its old centroid.  Seen from
    the middle of another centroid's move, a point at angle t to the move comes
    nearer by at most the length of the move times cos t.  The plane through the
    move and the sphere's centre holds the smallest such angle of the sphere.
    """
    move, middle = after - before, (before + after) / 2
    length = np.linalg.norm(move, axis=1)
    to_centre = before[:, None] - middle[None]  # cluster, moved centroid
    away = np.linalg.norm(to_centre, axis=2)
    outside = (away > radii[:, None]) & (length > 0)
    angle = np.arccos(np.clip(np.divide((to_centre * move).sum(2), away * length, out=np.ones_like(away), where=outside), -1, 1))
    spread = np.arcsin(np.divide(radii[:, None], away, out=np.ones_like(away), where=outside))
    nearer = np.where(outside, length * np.maximum(np.cos(np.maximum(angle - spread, 0)), 0), length)
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1, initial=0) * (1 + _SLACK)


def _reassigned(vectors: np.ndarray, cluster: np.ndarray, lower: np.ndarray,
                centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid, exact squared distance and lower bound to the others, of each vector."""
    moved = vectors - centroids[cluster]
    distance = (moved * moved).sum(1)
    unsure = np.flatnonzero(~(np.sqrt(distance) < lower * (1 - _SLACK)))
    if len(unsure):
        cluster, lower = cluster.copy(), lower.copy()
        all_of = squared_distances(vectors[unsure], centroids)
        cluster[unsure] = nearest = all_of.argmin(1)  # the first of equal ones
        distance[unsure] = all_of[np.arange(len(unsure)), nearest]
        if len(centroids) > 1:
            lower[unsure] = np.sqrt(np.partition(all_of, 1, axis=1)[:, 1])
        else:
            lower[unsure] = np.inf
    return cluster, distance, lower


def _assign(rows: DataFrame, centroids: np.ndarray, nearer: np.ndarray) -> DataFrame:
    """`rows` (`id`, `vector`, `cluster`, `distance`, `lower`) assigned to moved centroids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
            cluster = batch["cluster"].to_numpy()
            found = _reassigned(vectors, cluster, batch["lower"].to_numpy() - nearer[cluster], centroids)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], *map(pa.array, found)], names=["id", "vector", "cluster", "distance", "lower"])

    return rows.mapInArrow(run, rows.schema)


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, id_column: str = "vec_id", vector: str = "vector",
                    seed: int = 0) -> DataFrame:
    """Assign integer vectors to `k` centroids after `rounds` rounds of moving those.

    The first centroids are the vectors with the smallest SHA-256 of
    `<seed>:<id>`, in that order.  A round assigns every vector to its nearest
    centroid (ties: the smaller number), then moves each centroid that has any
    to the floor of their mean; a last assignment follows.

    Returns `id_column`, `cluster`, `distance` (squared), `cluster_inertia` and
    `inertia` (distances summed over the cluster and over all) and `centroid`.
    Vectors must have one length; rows with a null id, a null vector or a null
    component take no part.  Repeated rows are vectors of their own.  With fewer than
    `k` vectors each starts a cluster.  The driver holds the centroids and their sums.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector}`").cast("array<long>").alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False)))
    state = Rewritten(spark, "cluster-state")
    # A bound below every distance has the first assignment compare all.
    rows = state.write(rows.withColumns({"cluster": F.lit(0).cast("long"), "distance": F.lit(0).cast("long"), "lower": F.lit(-1.0)}))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order, "vector").limit(k).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), len(first[0].vector) if first else 0)
    nearer, found = np.zeros(len(first)), []
    for turn in range(rounds + 1 if first else 0):
        rows = state.write(_assign(rows, centroids, nearer))
        sums = [F.sum(F.get("vector", F.lit(i))) for i in range(centroids.shape[1] if turn < rounds else 0)]
        found = rows.groupBy("cluster").agg(
            F.count("*").alias("n"), F.max("distance").alias("farthest"), F.sum("distance").alias("inertia"),
            F.array(*sums).alias("sums")).collect()
        if turn == rounds:
            break
        before, radii = centroids, np.zeros(len(centroids))
        centroids = before.copy()
        for r in found:
            centroids[r.cluster] = [s // r.n for s in r.sums]
            radii[r.cluster] = np.sqrt(r.farthest)
        nearer = approaches(before.astype(float), centroids.astype(float), radii)
    total = sum(r.inertia for r in found)
    clusters = spark.createDataFrame(
        [(r.cluster, r.inertia, total, centroids[r.cluster].tolist()) for r in found],
        "cluster long, cluster_inertia long, inertia long, centroid array<long>")
    return rows.join(F.broadcast(clusters), "cluster").select(  # one row for each of k clusters
        F.col("id").alias(id_column), F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia",
        "centroid")
