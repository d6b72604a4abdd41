"""Codes of made-up vectors against plain loops over Python integers."""

from __future__ import annotations

import math
import random

import numpy as np

from ledgerline.llm.vector_codes import codebooks_digest, encode, fit_codebooks, nearest


def _plain(rows, parts, entries, rounds):
    """(codebooks, {id: (code, error)}) by comparing every part with every entry."""
    kept = sorted(
        (i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)
    )
    size = len(kept[0][1]) // parts
    cut = {i: [v[p * size : (p + 1) * size] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def best(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), j) for j, e in enumerate(books[p]))

    for _ in range(rounds):
        groups = [[[] for _ in book] for book in books]
        for v in cut.values():
            for p, part in enumerate(v):
                groups[p][best(p, part)[1]].append(part)
        books = [
            [[sum(c) // len(g) for c in zip(*g, strict=True)] if g else e for g, e in zip(gs, book, strict=True)]
            for gs, book in zip(groups, books, strict=True)
        ]
    found = {i: [best(p, part) for p, part in enumerate(v)] for i, v in cut.items()}
    return books, {i: ("".join(f"{j:02x}" for _, j in f), sum(d for d, _ in f)) for i, f in found.items()}


def test_codes_match_plain_search(spark):
    rng = random.Random(5)
    rows = [(i, [round(rng.gauss(0, 0.3), 2) for _ in range(12)]) for i in rng.sample(range(10_000), 400)]
    rows += [(20_000 + i, rows[i][1]) for i in range(30)]  # equal vectors, hence ties
    rows += [(-4, None), (-3, [None] * 12), (-2, [math.nan] * 12), (-1, [math.inf] + [0.0] * 11), (-5, [0.0] * 11 + [-math.inf])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, code string").repartition(5)
    books, codes = _plain(rows, 4, 16, 2)
    found = fit_codebooks(table, parts=4, entries=16)
    assert found.tolist() == books
    got = {r.vec_id: (r.code, r.error) for r in encode(table, found, {"vec_id": "vec_id"}).collect()}
    assert got == codes


def test_search_looks_at_equal_distances():
    """Entries with equal sums, equal distances and duplicates: the first nearest one counts."""
    rng = np.random.default_rng(1)
    books = rng.integers(-3, 4, (5, 40, 3))
    vectors = rng.integers(-5, 6, (300, 5, 3))
    found, distance = nearest(vectors, books)
    every = ((vectors[:, :, None] - books[None]) ** 2).sum(3)
    assert (found == every.argmin(2)).all() and (distance == every.min(2)).all()


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    few = spark.createDataFrame([(None, [9.0, 9.0], 1), (2, [1.0, -1.0], None), (2, [1.0, -1.0], None), (3, [1.0], 1), (4, [0.0, 1e30], 1)], schema)
    books = fit_codebooks(few, parts=2, entries=2)
    # Both entries start equal: the first takes all parts in one round, and loses the equal ones to the second in the next.
    assert books.tolist() == [[[2304], [256]], [[2304], [-256]]]
    codes = [(r.vec_id, r.code) for r in encode(few, books, {"vec_id": "vec_id"}).collect()]
    assert sorted(codes, key=str) == [(2, "0101"), (2, "0101"), (None, "0000")]
    empty = few.limit(0)
    books = fit_codebooks(empty)
    assert encode(empty, books, {"vec_id": "vec_id", "label": "label"}).columns == ["vec_id", "label", "code", "error"]
    assert encode(empty, books, {"vec_id": "vec_id"}).count() == 0 and len(codebooks_digest(books)) == 64
