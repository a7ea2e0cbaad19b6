"""Vector codes against a plain version of the same rounds. All vectors are made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from martsmith.llm import vector_codes


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry."""
    ids = sorted(vectors)
    whole = np.floor(np.array([vectors[i] for i in ids], float) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        for last in range(rounds + 1):
            away = ((part[:, None] - book) ** 2).sum(2)
            nearest = away.argmin(1)
            if last < rounds:
                for e in set(nearest.tolist()):
                    own = part[nearest == e]
                    book[e] = own.sum(0) // len(own)
        codes.append(nearest)
        errors = errors + away.min(1)
        books.append(book)
    return {i: ("".join(f"{c[k]:02x}" for c in codes), int(errors[k])) for k, i in enumerate(ids)}, books


def test_codes_equal_those_of_the_plain_version(spark):
    draw = np.random.default_rng(4)
    middles = draw.normal(size=(30, 16))
    near = np.round((middles[draw.integers(0, 30, 3000)] + draw.normal(size=(3000, 16)) / 20) * 64) / 64  # coarse, so that ties occur
    vectors = {i: v.tolist() for i, v in enumerate(near)}
    vectors |= {5000 + i: near[0].tolist() for i in range(500)}
    rows = [(i, v, "old", i % 3 or None) for i, v in vectors.items()]
    rows += [(9001, None, "x", 1), (9002, [float("nan")] * 16, "x", 1), (9003, [1.0] * 15 + [None], "x", 1),
             (9004, [float("inf")] * 16, "x", 1), (9005, [1.0] * 3, "x", 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string, label int").repartition(5)
    found, books = vector_codes.compress_vectors(table, entries=200)
    expected, plain_books = plain_codes(vectors, 4, 200, 4)
    found = {r["vec_id"]: r for r in found.collect()}
    assert {i: (r["code"], r["error"]) for i, r in found.items()} == {**expected, 9005: (None, None)}
    assert all(found[i]["label"] == (i % 3 or None) for i in vectors)
    assert all((a == b).all() for a, b in zip(books, plain_books, strict=True))
    text = ",".join(str(x) for book in plain_books for row in book for x in row)
    assert vector_codes.codebook_digest(books) == hashlib.sha256(text.encode()).hexdigest()


def test_few_repeated_huge_and_no_vectors(spark):
    rows = [(2, [1e30, -1e30, 0.0, 0.0]), (1, [0.5, 0.5, 0.5, 0.5]), (1, [0.5, 0.5, 0.5, 0.5]), (None, [0.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found, books = vector_codes.compress_vectors(table, rounds=0)
    assert sorted((r["vec_id"] or 0, r["code"]) for r in found.collect()) == [(0, "00000101"), (1, "00000000"), (1, "00000000"), (2, "01010101")]
    assert len(books[0]) == 2
    empty, books = vector_codes.compress_vectors(table.limit(0))
    assert empty.count() == 0 and books == []
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(table, entries=257)


def test_balls_hold_their_points():
    draw = np.random.default_rng(5)
    points = np.r_[draw.integers(-900, 900, (700, 5)), np.zeros((300, 5), np.int64)]
    todo, leaves = [vector_codes.build_tree(points)], []

    def rows(ball):
        return ball.rows if ball.halves is None else np.r_[rows(ball.halves[0]), rows(ball.halves[1])]

    while todo:
        ball = todo.pop()
        own = points[rows(ball)]
        assert ball.count == len(own) and (ball.total == own.sum(0)).all()
        assert np.linalg.norm(own - ball.centre, axis=1).max() <= ball.radius + 1e-9
        todo += ball.halves or ()
        leaves += [] if ball.halves else [ball.rows]
    assert sorted(np.concatenate(leaves).tolist()) == list(range(1000))
