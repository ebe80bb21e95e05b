"""Vector codes and groups of near-duplicate vectors against plain computation."""

from __future__ import annotations

import numpy as np
import pytest

from eventide.llm import vector_codes, vector_groups

KIND = "vec_id long, embedding array<float>, id string, n int, cell int"
ODD = [(900, None), (901, [0.0] * 12), (902, [float("nan")] + [1.0] * 11), (903, [None] + [1.0] * 11), (904, [float("inf")] + [1.0] * 11), (905, []), (906, [1.0, 2.0])]


def table(spark, rows):
    """Vectors beside columns that have the names of the operators' own."""
    return spark.createDataFrame([(i, v, "x", 1, 2) for i, v in rows], KIND).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 12))
    near = [c + draw.normal(size=12) * spread for c in centres for spread in (0.05, 0.1, 0.2, 0.4) for _ in range(15)]
    rows = [*near, *draw.normal(size=(100, 12)), *[centres[0]] * 80, *[centres[1] * 3] * 5]
    return [(int(i), np.float32(v).tolist()) for i, v in zip(draw.permutation(len(rows)), rows)]


def grouped_plainly(rows, cosine):
    points = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    near = {i: {j for j, y in points.items() if i != j and len(x) == len(y) and x @ y >= cosine} for i, x in points.items()}
    component = {i: i for i in points}
    for i in sorted(points):
        reached, new = {i}, {i}
        while new:
            new = {k for j in new for k in near[j]} - reached
            reached |= new
        component[i] = min(reached)
    return {i: (len(near[i]), component[i], component[i] == i) for i in points}


@pytest.mark.parametrize(("blocks", "cosine"), [((2048, 65_536), 0.9), ((10, 20), 0.9), ((10, 20), 0.98), ((40, 80), 0.5)])
def test_groups_match_all_pairs(spark, vectors, monkeypatch, blocks, cosine):
    monkeypatch.setattr(vector_groups, "BLOCK_ROWS", blocks)
    got = {r[0]: tuple(r)[1:] for r in vector_groups.similar_vectors(table(spark, vectors + ODD), cosine=cosine).collect()}
    want = grouped_plainly([*vectors, ODD[-1]], cosine) | {i: (0, i, True) for i, _ in ODD[:-1]}
    assert got == want
    assert max(n for n, _, _ in want.values()) > 80


def test_groups_without_vectors(spark):
    assert vector_groups.similar_vectors(table(spark, [])).collect() == []
    assert [tuple(r) for r in vector_groups.similar_vectors(table(spark, ODD[:2])).orderBy("vec_id").collect()] == [(900, 0, 900, True), (901, 0, 901, True)]


def coded_plainly(rows, parts, entries, rounds):
    ids, x = [i for i, _ in rows], np.array([np.floor(np.float64(v) * 256) for _, v in rows]).astype(int).reshape(len(rows), parts, -1)
    books = x[np.argsort(ids)[:entries]].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        away = np.array([[((books[p] - row[p]) ** 2).sum(axis=1) for p in range(parts)] for row in x])
        numbers = away.argmin(axis=2)
        for p in range(parts if left else 0):
            for k in set(numbers[:, p].tolist()):
                books[p, k] = x[numbers[:, p] == k, p].sum(axis=0) // (numbers[:, p] == k).sum()
    return books, {i: (bytes(n.tolist()), int(e)) for i, n, e in zip(ids, numbers, away.min(axis=2).sum(axis=1))}


@pytest.mark.parametrize(("parts", "entries"), [(4, 16), (2, 64), (12, 5)])
def test_codes_match_plain_quantisation(spark, vectors, parts, entries):
    rows = table(spark, vectors + ODD)
    books = vector_codes.train(rows, parts=parts, entries=entries)
    want_books, want = coded_plainly(vectors + [ODD[1]], parts, entries, 2)
    assert (books.entries == want_books).all()
    found = rows.select("vec_id", vector_codes.encode(books).alias("found")).select("vec_id", "found.*")
    got = {r.vec_id: r.code and (bytes(r.code), r.error) for r in found.collect()}
    assert got == want | {i: None for i, _ in ODD if i != 901}
    decoded = {r.vec_id: r.v for r in found.select("vec_id", vector_codes.decode(books).alias("v")).collect()}
    exact = {i: np.floor(np.float64(v) * 256) for i, v in vectors}
    assert all(((exact[i] - np.array(decoded[i]) * 256) ** 2).sum() == want[i][1] for i, _ in vectors)


def test_early_elimination_keeps_the_nearest_entry():
    draw = np.random.default_rng(4)
    for size in (1, 3, 4, 7):
        parts, entries = draw.integers(-4, 5, (300, size)), draw.integers(-4, 5, (20, size))
        away = ((parts[:, None] - entries) ** 2).sum(axis=2)
        numbers, distances = vector_codes.nearest_entries(parts, entries)
        assert (numbers == away.argmin(axis=1)).all() and (distances == away.min(axis=1)).all()


def test_codes_of_few_and_of_huge_vectors(spark):
    assert vector_codes.train(table(spark, [])).entries.shape[1] == 0
    rows = table(spark, [(1, [3e38] * 12), (2, [-3e38] * 12), (3, [0.5] * 12)])
    books = vector_codes.train(rows, parts=4)
    got = rows.select(vector_codes.encode(books)["error"]).collect()
    assert [r[0] for r in got] == [0, 0, 0]
