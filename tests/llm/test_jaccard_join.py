"""Jaccard components against a comparison of all pairs."""

import random
import re

import pytest

from ledgerline.llm.jaccard_join import jaccard_components


def shingles(text, k=5):
    own = re.findall("[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(own[i : i + k]) for i in range(max(len(own) - k + 1, 1))} if own else set()


def expected(docs):
    sets = [(i, shingles(t)) for i, t in docs]
    lead = {i: i for i, _ in docs}

    def root(i):
        while lead[i] != i:
            i = lead[i]
        return i

    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root(i), root(j)))
                lead[high] = low
    return {(i, len(s), root(i)) for i, s in sets}


@pytest.fixture(scope="module")
def docs():
    """Made-up texts: chains of edited copies of all sizes, a shared passage, and odd rows."""
    rng = random.Random(11)
    word = lambda: "w" + str(rng.randrange(5000))
    passage = [word() for _ in range(90)]
    texts = []
    for size in [*range(1, 40), 60, 90, 150, 400]:
        text = [word() for _ in range(size)]
        for _ in range(7 if size < 60 else 25):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randrange(1, 3)):
                at = rng.randrange(len(text) + 1)
                text[at : at + rng.randrange(2)] = [word()] * rng.randrange(2)
            text = text or [word()]
    texts += [" ".join([word() for _ in range(40)] + passage) for _ in range(40)]
    texts += [texts[50].upper(), "  " + texts[60].replace(" ", "\n"), None, "", " \t", "a", "A", "word " * 30_000]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components(spark, docs):
    table = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, n int, token string")
    assert {tuple(r) for r in jaccard_components(table, filter_bits=1 << 12).collect()} == expected(docs)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(4, "a b c"), (4, "a b c"), (7, "a b c"), (7, "x y"), (9, "x y"), (None, "x y"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.component_id or 0) for r in jaccard_components(table).collect()))
    assert found == [(0, 0), (0, 4), (4, 4), (4, 4), (7, 4), (7, 4), (9, 4)]
    assert jaccard_components(table.limit(0)).collect() == []
