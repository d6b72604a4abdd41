"""Benchmark overlap against a word-by-word search."""

import random
import re

import pytest

from ledgerline.llm.decontaminate import benchmark_overlap

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    out = []
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for item, body in items:
            whole = words(body)
            size = min(window, len(whole))
            cuts = {tuple(whole[s : s + size]) for s in range(len(whole) - size + 1)} if whole else set()
            for s in range(len(own) - size + 1):
                if tuple(own[s : s + size]) in cuts:
                    hit |= set(range(s, s + size))
                    found.add(str(item) if item is not None else "")
        out.append((i, len(own), len(hit), sorted(found)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    """Made-up texts over few words, so that short passages repeat by chance."""
    rng = random.Random(5)
    draw = lambda n: [rng.choice(["the", "of", "Étude", "b", "c1", "D", "e"]) for _ in range(n)]
    items = [(n, " ".join(draw(n % 17 + 3))) for n in range(30)]
    items += [(30, "b"), (31, ""), (32, None), (None, "c1 c1 d"), (3, "e-e-e-e"), (33, " ".join(f"w{n}" for n in range(40)))]
    docs = [(n, " ".join(draw(rng.randrange(60)))) for n in range(60)]
    docs += [(60, None), (61, ""), (62, "?!"), (63, "x " * 50_000 + items[20][1]), (None, items[15][1]), (5, items[16][1])]
    docs += [(64, "Z " + ", ".join(f"W{n}" for n in range(5, 16))), (65, " ".join(f"w{n}" for n in range(9)))]
    return docs, items


@pytest.mark.parametrize("windows_per_pass", [500_000, 60])
def test_overlap(spark, tables, windows_per_pass):
    docs, items = tables
    found = benchmark_overlap(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, items int"),
        spark.createDataFrame(items, "item_id long, text string"),
        windows_per_pass=windows_per_pass,
    ).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=str) == expected(docs, items)
    for r in found:
        assert sum(b - a for a, b in zip(r.span_starts, r.span_ends, strict=True)) == r.n_hit


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id long, text string")
    assert benchmark_overlap(docs.limit(0), items).collect() == []
    assert {r.n_hit for r in benchmark_overlap(docs, items.limit(0)).collect()} == {0}
