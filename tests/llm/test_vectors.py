"""Vector compression and clustering against plain versions that compare everything, on random small vectors."""

import hashlib
import math

import numpy as np
import pytest

from wayfarer.llm import clusters, codebooks

ODD_VECTORS = [None, [math.nan] * 8, [None] * 8, [math.inf] * 8, [1.0] * 3, []]


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    v = np.concatenate([draw.normal(0, 0.2, (400, 8)), np.repeat(draw.normal(0, 0.2, (1, 8)), 60, 0), np.round(draw.normal(0, 1, (60, 8)))])
    return v[draw.permutation(len(v))]


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(1000 + i, v, "odd") for i, v in enumerate(ODD_VECTORS)]
    return spark.createDataFrame(rows, "vec_id long, v array<double>, code string").repartition(6)


def plain_codes(v: np.ndarray, parts: int, entries: int, rounds: int):
    width = v.shape[1] // parts
    pieces = v.reshape(len(v), parts, width)
    books = pieces[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        apart = ((pieces[:, :, None] - books[None]) ** 2).sum(3)
        code = apart.argmin(2)
        for p in range(parts if step < rounds else 0):
            for e in range(len(books[p])):
                if (code[:, p] == e).any():
                    own = pieces[code[:, p] == e, p]
                    books[p, e] = own.sum(0) // len(own)
    return code, apart.min(2).sum(1), books


@pytest.mark.parametrize("rounds", [0, 2, 6])
def test_codes_match_full_comparisons(table, vectors, rounds):
    whole = np.floor(vectors * 256).astype(np.int64)
    code, error, entries = plain_codes(whole, 4, 20, rounds)
    got, books = codebooks.compress(table, parts=4, entries=20, rounds=rounds)
    rows = {r.vec_id: (r.code, r.error) for r in got.collect()}
    assert rows == {i: ("".join(f"{c:02x}" for c in code[i]), error[i]) for i in range(len(vectors))}
    assert books.sha256() == hashlib.sha256(",".join(map(str, entries.ravel())).encode()).hexdigest()
    assert (((books.restore(code) - whole) ** 2).sum(1) == error).all()


def test_unmoved_entries_are_not_compared_again():
    part, entries = np.array([[0], [9], [5]]), np.array([[1], [8], [100]])
    code, error = codebooks.nearest(part, entries)
    entries = np.array([[1], [8], [4]])
    moved = np.array([False, False, True])
    assert [x.tolist() for x in codebooks.nearest_again(part, entries, moved, code, error)] == [[0, 1, 2], [1, 1, 1]]
    tie = np.array([[2], [8], [8]])
    assert codebooks.nearest_again(np.array([[8]]), tie, np.array([True, True, False]), np.array([2]), np.array([0]))[0].tolist() == [1]


def plain_clusters(v: np.ndarray, k: int, rounds: int):
    centroids = v[sorted(range(len(v)), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]].copy()
    for step in range(rounds + 1):
        apart = ((v[:, None] - centroids[None]) ** 2).sum(2)
        own = apart.argmin(1)
        for c in range(k if step < rounds else 0):
            if (own == c).any():
                centroids[c] = v[own == c].sum(0) // (own == c).sum()
    return own, apart.min(1), centroids


@pytest.mark.parametrize(("k", "rounds"), [(1, 2), (7, 3), (16, 8)])
def test_clusters_match_full_comparisons(table, vectors, k, rounds):
    own, apart, want = plain_clusters(np.floor(vectors * 64).astype(np.int64), k, rounds)
    got, centroids = clusters.cluster(table, clusters=k, rounds=rounds)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.collect()} == {i: (own[i], apart[i]) for i in range(len(vectors))}
    assert (centroids == want).all()


def test_bounds_hold_and_loosen_by_less_than_the_whole_move():
    draw = np.random.default_rng(4)
    spared = 0
    for _ in range(50):
        old = draw.integers(-100, 100, (6, 4))
        new = old + draw.integers(-9, 10, (6, 4))
        v = draw.normal(0, 80, (500, 4))
        apart = np.sqrt(((v[:, None] - old) ** 2).sum(2))
        own = apart.argmin(1)
        radius = np.array([apart[own == c, c].max(initial=0) for c in range(6)])
        looser = clusters.approach(old, new, radius)
        gained = apart - np.sqrt(((v[:, None] - new) ** 2).sum(2))
        gained[np.arange(500), own] = -np.inf
        assert (gained.max(1) <= looser[own] + 1e-9).all()
        steps = np.sqrt(((new - old) ** 2).sum(1))
        spared += sum(looser[c] < np.delete(steps, c).max() - 1e-9 for c in range(6))
        assert all(looser[c] <= np.delete(steps, c).max() + 1e-9 for c in range(6))
    assert spared > 50


def test_few_equal_huge_and_no_vectors(spark, table):
    same = spark.createDataFrame([(1, [1e300, -1e300]), (1, [1e300, -1e300]), (None, [0.0, 0.0])], "vec_id long, v array<double>")
    coded, books = codebooks.compress(same, parts=2)
    assert sorted((r.vec_id or 0, r.code, r.error) for r in coded.collect()) == [(0, "0202", 0), (1, "0000", 0), (1, "0000", 0)]
    found, centroids = clusters.cluster(same)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.collect()) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)] and len(centroids) == 3
    for nothing in (table.limit(0), table.where("v IS NULL")):
        assert codebooks.compress(nothing)[0].count() == 0 and clusters.cluster(nothing)[0].count() == 0
