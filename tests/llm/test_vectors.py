"""Clustering and hard negatives against plain versions that compare everything."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tidelog.llm import centroids, hard_negatives


def grown(seed: int, n: int, dims: int = 6, groups: int = 5, ids=None) -> list[tuple]:
    """Integer vectors around a few centres, with repeated vectors and ties."""
    rnd = np.random.default_rng(seed)
    centres = rnd.integers(-90, 90, (groups, dims))
    vectors = centres[rnd.integers(0, groups, n)] + rnd.integers(-25, 25, (n, dims))
    vectors[n // 2: n // 2 + n // 10] = vectors[: n // 10]
    return [(int(i), v.tolist(), int(i) % 4) for i, v in zip(ids or range(n), vectors)]


def plain_clusters(rows, k, rounds, seed):
    rows = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), i, v) for i, v, _ in rows)
    vectors = np.array([v for *_, v in rows], np.int64)
    middle = vectors[:k].copy()

    def assign():
        return ((vectors[:, None] - middle[None]) ** 2).sum(2).argmin(1)

    for _ in range(rounds):
        near = assign()
        for c in set(near.tolist()):
            middle[c] = vectors[near == c].sum(0) // (near == c).sum()
    near = assign()
    distance = ((vectors - middle[near]) ** 2).sum(1)
    return {i: (int(c), int(d), int(distance[near == c].sum()), int(distance.sum()), middle[c].tolist())
            for (_, i, _), c, d in zip(rows, near, distance)}


@pytest.mark.parametrize(("n", "k", "rounds"), [(600, 12, 5), (5, 8, 2), (40, 1, 3)])
def test_clusters_equal_those_of_full_scans(spark, n, k, rounds):
    rows = grown(n, n)
    df = spark.createDataFrame([*rows, (None, [0] * 6, 0), (-1, None, 0), (-2, [None] * 6, 0)],
                               "vec_id long, vector array<long>, cluster int")
    found = {r.vec_id: tuple(r)[1:] for r in centroids.cluster_vectors(df, k, rounds, seed=3).collect()}
    assert found == plain_clusters(rows, k, rounds, 3)


def test_clusters_of_an_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert centroids.cluster_vectors(df, 4, 2).collect() == []


def test_other_centroids_come_no_nearer_than_the_bound():
    rnd = np.random.default_rng(5)
    for _ in range(200):
        before = rnd.normal(size=(4, 3)) * 5
        after = before + rnd.normal(size=(4, 3)) * rnd.choice([0.1, 1, 5])
        radii = rnd.random(4) * 6
        bound = centroids.approaches(before, after, radii)
        inside = rnd.normal(size=(500, 3))
        inside *= (rnd.random(500) ** 0.3 / np.linalg.norm(inside, axis=1))[:, None]
        for c in range(4):
            points = before[c] + inside * radii[c]
            nearer = np.linalg.norm(points[:, None] - before, axis=2) - np.linalg.norm(points[:, None] - after, axis=2)
            assert np.delete(nearer, c, axis=1).max() <= bound[c] + 1e-9
        assert (bound <= np.linalg.norm(after - before, axis=1).max() * (1 + 1e-6)).all()


def plain_negatives(rows, anchors, positives=5, negatives=10, low=30, high=90):
    found = set()
    for a, v, label in anchors:
        scored = sorted((-int(np.dot(v, w)), i, other) for i, w, other in rows if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p][:negatives]
            found |= {(a, i, rank + 1, n, -p, -s) for rank, (s, n, _) in enumerate(fitting)}
    return found


@pytest.mark.parametrize(("n", "dims", "file"), [(700, 6, 50), (30, 1, 1 << 16), (6, 3, 1 << 16)])
def test_negatives_equal_those_of_a_full_comparison(spark, monkeypatch, n, dims, file):
    monkeypatch.setattr(hard_negatives, "FILE", file)  # cells in several parts
    monkeypatch.setattr(hard_negatives, "SAMPLE", 100)
    rows = grown(n + 1, n, dims)
    anchors = [r for r in rows if r[0] % 9 == 0]
    odd = [rows[0], rows[1], (None, [1] * dims, 0), (-1, None, 0), (-2, [None] * dims, 0), (-3, [1] * dims, None)]
    df = spark.createDataFrame([(*r, 1, 1) for r in rows + odd], "vec_id long, vector array<long>, label int, window int, id int")
    found = hard_negatives.hard_negatives(df, df.where("vec_id % 9 = 0"), codewords=4).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_negatives(rows, anchors)


def test_negatives_of_an_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, vector array<long>, label int")
    assert hard_negatives.hard_negatives(df, df).collect() == []


def test_cells_are_visited_by_falling_bound_and_only_where_needed():
    rnd = np.random.default_rng(1)
    books = tuple(rnd.integers(-50, 50, (5, 2)) for _ in range(2))
    cells = hard_negatives.Cells(books, (np.full(5, 2.0), np.full(5, 3.0)), np.ones((5, 5), int))
    query = np.array([3, -4, 5, 12])
    exact = {a * 5 + b: books[0][a] @ query[:2] + books[1][b] @ query[2:] for a in range(5) for b in range(5)}
    reach = 5 * 2 + 13 * 3
    found = cells.visited(query, np.array([100]), np.array([300]))
    assert set(found) == {c for c, s in exact.items() if s + reach >= 100 and s - reach <= 300}
    assert [exact[c] for c in found] == sorted((exact[c] for c in found), reverse=True)
