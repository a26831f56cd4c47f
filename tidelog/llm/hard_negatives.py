"""Hard negatives by inner product, found with an inverted multi-index.

Two codebooks, one for each half of the components, put every vector into a cell.
What a query can score in a cell is bounded by its scores with both codewords and
their radii.  A heap visits the cells by falling sum of these half bounds, until
no further cell can hold one of the best rows of the score windows asked for.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.centroids import squared_distances
from tidelog.llm.shared import written
from tidelog.session import ship_package

CODEWORDS = 8  # of each of the two codebooks
SAMPLE = 4096  # vectors that the codebooks and first bounds are fitted on
FILE = 1 << 16  # vectors of a cell that are held at a time
_SCORES = 1 << 22  # scores computed at a time
_EXACT = 2.0**53


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products between integer vectors."""
    if float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1] < _EXACT:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def _codebook(vectors: np.ndarray, size: int) -> np.ndarray:
    """At most `size` rounded means of the sampled vectors, after ten rounds of moving them."""
    if not len(vectors):
        return np.zeros((1, vectors.shape[1]), np.int64)
    centres = np.unique(vectors, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(size, len(centres))).astype(int)]
    for _ in range(10):
        near = squared_distances(vectors, centres).argmin(1)
        centres = np.stack([vectors[near == c].mean(0).round() if (near == c).any() else centres[c]
                            for c in range(len(centres))]).astype(np.int64)
    return centres


@dataclass
class Cells:
    """Codebooks of both halves, their radii, and how many vectors each cell holds."""

    codebooks: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    filled: np.ndarray

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.codebooks[0].shape[1]
        return vectors[:, :half], vectors[:, half:]

    def visited(self, query: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> list[int]:
        """Cells that may hold rows scoring from `lows` to `highs` of any window, best bounds first."""
        (best, most), (second, most_of_second) = [self._bounds(q[0], c, r) for q, c, r in zip(
            self.halves(query[None]), self.codebooks, self.radii, strict=True)]
        first_order, second_order = np.argsort(-most, kind="stable"), np.argsort(-most_of_second, kind="stable")
        heap, seen, found = [(-(most.max() + most_of_second.max()), 0, 0)], {(0, 0)}, []
        while heap:
            bound, i, j = heapq.heappop(heap)
            if -bound < lows.min():
                break  # all windows are certified
            a, b = first_order[i], second_order[j]
            if self.filled[a, b] and ((lows <= -bound) & (highs >= best[a] + second[b])).any():
                found.append(int(a * self.filled.shape[1] + b))
            for step in ((i + 1, j), (i, j + 1)):
                if step[0] < len(first_order) and step[1] < len(second_order) and step not in seen:
                    seen.add(step)
                    heapq.heappush(heap, (-(most[first_order[step[0]]] + most_of_second[second_order[step[1]]]), *step))
        return found

    @staticmethod
    def _bounds(query: np.ndarray, codebook: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score of the query's half with the vectors of each codeword."""
        length = np.linalg.norm(query.astype(float))
        middle = codebook.astype(float) @ query.astype(float)
        reach = length * (radii + 1e-9 * (np.linalg.norm(codebook.astype(float), axis=1) + radii)) + 1e-6
        return middle - reach, middle + reach


def _fitting(scores: np.ndarray, allowed: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> list[np.ndarray]:
    """For each window the places of its `k` best scores, ties in the given order."""
    at = np.flatnonzero(allowed)
    at = at[np.argsort(-scores[at], kind="stable")]
    falling = -scores[at]
    starts, ends = np.searchsorted(falling, -highs, "left"), np.searchsorted(falling, -lows, "right")
    return [at[s:min(s + k, e)] for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]


class _Index:
    """The stored cells of a table of vectors, and searches in it."""

    def __init__(self, rows: DataFrame, codewords: int):
        size = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
        padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector")))
        rows = rows.withColumn("vector", padded)
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
        self.ids = sample["id"].to_numpy()
        self.labels = sample["label"].to_numpy()
        self.sample = np.array(sample["vector"].tolist(), np.int64).reshape(len(sample), size)
        half = size // 2
        codebooks = tuple(_codebook(part, codewords) for part in (self.sample[:, :half], self.sample[:, half:]))

        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    vectors = np.stack(batch["vector"])
                    for name, part, codebook in zip("ab", (vectors[:, :half], vectors[:, half:]), codebooks, strict=True):
                        distance = squared_distances(part, codebook)
                        batch[name] = distance.argmin(1)
                        batch[f"radius_{name}"] = np.sqrt(distance.min(1))
                    yield batch

        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        self.rows = written(rows.mapInPandas(
            assign, f"{kinds}, a int, radius_a double, b int, radius_b double"), "inverted-files")
        radii, filled = tuple(np.zeros(len(c)) for c in codebooks), np.zeros([len(c) for c in codebooks], np.int64)
        for r in self.rows.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("radius_a").alias("ra"),
                                                 F.max("radius_b").alias("rb")).collect():
            filled[r.a, r.b] = r.n
            radii[0][r.a], radii[1][r.b] = max(radii[0][r.a], r.ra), max(radii[1][r.b], r.rb)
        self.cells = Cells(codebooks, radii, filled)

    def best(self, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The `k` best rows of each score window of each query.

        `queries` has `id`, `label`, `vector` and `windows` (array of `window`, `low`
        and `high`); rows of the same or of other labels count.  Returns
        `query`, `window`, `rank` from 1, `id` and `score`.
        """
        cells, ids, labels, sample, size = self.cells, self.ids, self.labels, self.sample, self.sample.shape[1]
        parts = -(-cells.filled.ravel() // FILE)

        def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                visits = []
                for r in batch.itertuples(index=False):
                    vector = np.zeros(size, np.int64)
                    vector[:len(r.vector)] = r.vector
                    lows, highs = (np.array([w[c] for w in r.windows], np.int64) for c in ("low", "high"))
                    # The sample already has k rows of most windows; what scores less isn't among the best.
                    scores = _products(vector[None], sample)[0]
                    for w, found in enumerate(_fitting(scores, ((labels == r.label) == same_label) & (ids != r.id), lows, highs, k)):
                        if len(found) == k:
                            lows[w] = scores[found[-1]]
                    windows = [{**w, "low": int(low)} for w, low in zip(r.windows, lows, strict=True)]
                    visits += [(cell, part, 1, r.id, r.label, vector, windows)
                               for cell in cells.visited(vector, lows, highs) for part in range(parts[cell])]
                yield pd.DataFrame(visits, columns=["cell", "part", "side", "id", "label", "vector", "windows"])

        kinds = {c: queries.schema[c].dataType.simpleString() for c in ("id", "label", "vector", "windows")}
        visits = queries.select("id", "label", "vector", "windows").mapInPandas(
            visit, "cell int, part int, side int, " + ", ".join(f"{c} {kind}" for c, kind in kinds.items()))
        cell = F.col("a") * cells.filled.shape[1] + F.col("b")
        files = self.rows.select(
            cell.cast("int").alias("cell"), "id", "label", "vector", F.lit(0).alias("side"),
            F.lit(None).cast(kinds["windows"]).alias("windows")).withColumn(
            "part", F.pmod(F.xxhash64("id"), F.get(F.lit(parts.clip(1).tolist()), F.col("cell"))).cast("int"))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            place, held = None, []
            for batch in batches:
                for (*now, side), rows in batch.groupby(["cell", "part", "side"]):
                    if now != place:
                        place, held = now, []
                    if side == 0:
                        held.append(rows)
                        continue
                    if len(held) != 1:
                        held = [pd.concat(held)]
                    # Sorted by id: repeated rows stand together.
                    yield from _scored(held[0][~held[0]["id"].duplicated()], rows, same_label, k)

        laid_out = files.unionByName(visits).repartition("cell", "part").sortWithinPartitions("cell", "part", "side", "id")
        found = laid_out.mapInPandas(search, f"query {kinds['id']}, window int, id {kinds['id']}, score long")
        rank = F.row_number().over(Window.partitionBy("query", "window").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _scored(file: pd.DataFrame, queries: pd.DataFrame, same_label: bool, k: int) -> Iterator[pd.DataFrame]:
    """The best rows of one part of a cell for each window of the queries that visit it."""
    ids, labels, vectors = file["id"].to_numpy(), file["label"].to_numpy(), np.stack(file["vector"])
    step = max(1, _SCORES // len(file))
    for start in range(0, len(queries), step):
        portion, found = queries.iloc[start:start + step], []
        for r, scores in zip(portion.itertuples(index=False), _products(np.stack(portion["vector"]), vectors), strict=True):
            lows, highs = (np.array([w[c] for w in r.windows], np.int64) for c in ("low", "high"))
            best = _fitting(scores, ((labels == r.label) == same_label) & (ids != r.id), lows, highs, k)
            found += [(r.id, w["window"], i, s) for w, at in zip(r.windows, best, strict=True)
                      for i, s in zip(ids[at].tolist(), scores[at].tolist(), strict=True)]
        if found:
            yield pd.DataFrame(found, columns=["query", "window", "id", "score"])


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, id_column: str = "vec_id", vector: str = "vector", label: str = "label",
                   codewords: int = CODEWORDS) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels in a window.

    Scores are inner products of integer vectors.  Positives are the anchor's
    first `positives` other rows of its label; negatives score from `low` to
    `high` percent of the positive.  Higher scores come first, ties by smaller
    id.  Returns `anchor_id`, `positive_id`, `rank` from 1, `negative_id`,
    `positive_score` and `negative_score`; pairs without negatives have no row.

    `anchors` are rows of `vectors`.  Rows with a null id, label, vector or
    component take no part, in either.  Repeated rows count once.  Shorter vectors are
    filled up with zeros.  The codebooks are fitted on `SAMPLE` vectors; every
    vector is in the index, and the results are exact.
    """
    ship_package(vectors.sparkSession)

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{label}`").alias("label"),
                         F.col(f"`{vector}`").cast("array<long>").alias("vector")).where(
            F.col("id").isNotNull() & F.col("label").isNotNull()
            & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False)))

    index, asked = _Index(clean(vectors), codewords), written(clean(anchors).distinct(), "anchors")
    ends = np.iinfo("int64")
    anywhere = F.array(F.struct(F.lit(0).alias("window"), F.lit(ends.min + 1).alias("low"), F.lit(ends.max).alias("high")))
    pairs = written(index.best(asked.withColumn("windows", anywhere), True, positives).select(
        F.col("query").alias("anchor_id"), F.col("rank").alias("window"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    windows = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(
        "window", F.ceil(F.col("positive_score") * low / 100).alias("low"),
        F.floor(F.col("positive_score") * high / 100).alias("high"))).alias("windows"))
    found = index.best(asked.join(windows, "id"), False, negatives).select(
        F.col("query").alias("anchor_id"), "window", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(pairs, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
