"""Text probabilities: the lattice against all segmentations, and scores against plain counts."""

import json
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import lattice


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    """All single bytes with and without a word end, and a few longer pieces."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = [chr(b) for b in plain] + [chr(256 + i) for i in range(256 - len(plain))]
    names += [x + "</w>" for x in names] + ["th", "the</w>", "the", "er</w>", "in", "ing</w>"]
    path = tmp_path_factory.mktemp("vocabulary") / "pieces.json"
    path.write_text(json.dumps({"model": {"vocab": {x: i for i, x in enumerate(names)}}}))
    return str(path)


def segmentations(word, scores):
    """Each way to cut a word: (log probability, pieces)."""
    if not word:
        yield 0.0, []
    for n in range(1, len(word) + 1):
        piece = (word[:n], n == len(word))
        if piece in scores:
            for p, rest in segmentations(word[n:], scores):
                yield scores[piece] + p, [piece, *rest]


def test_all_segmentations(vocabulary):
    pieces = lattice.vocabulary_pieces(vocabulary)
    assert len(pieces) == len(set(pieces)) == 518
    values = np.log(np.random.default_rng(0).dirichlet(np.ones(len(pieces))))
    scores = dict(zip(pieces, values, strict=True))
    words = [b"the", b"their", b"a", "thé".encode(), b"inthething", b"ththththther", b"in" * 3]
    model = lattice.Lattice.of(pieces, values)
    all_ways = [list(segmentations(x, scores)) for x in words]
    totals = [math.log(sum(math.exp(p) for p, _ in ways)) for ways in all_ways]
    assert np.allclose(lattice.word_scores(model, words), totals)
    expected = Counter()
    for total, ways in zip(totals, all_ways, strict=True):
        for p, used in ways:
            for piece in used:
                expected[piece] += math.exp(p - total)
    found = sum(lattice.expected_pieces(values, lattice.cuts(model, [words[i] for i in block])) for block in lattice.blocks(words))
    assert np.allclose(found, [expected[p] for p in pieces])


@pytest.mark.parametrize("most_shared_words", [2_000_000, 20])
def test_counts_and_scores(spark, vocabulary, most_shared_words):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["The", "ing", "thinger", "É", "er\tin", f"x{rng.randrange(40)}"]) for _ in range(rng.randrange(30))) for _ in range(50)]
    docs = [*enumerate(texts), (50, None), (51, ""), (52, "q" * 3000), (3, texts[3]), (None, "the")]
    learn = F.coalesce(F.col("doc_id") % 5 != 2, F.lit(True))
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n int")
    found = lattice.text_probabilities(table, learn, vocabulary, rounds=2, most_shared_words=most_shared_words).collect()
    tokens = lambda t: [*re.findall("[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), None]
    counts = Counter(x for i, t in docs if i is None or i % 5 != 2 for x in tokens(t))
    total = sum(counts.values())
    expected = sorted(
        (
            str(i),
            len(tokens(t)),
            sum(counts[x] > 0 for x in tokens(t)),
            total,
            round(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in tokens(t)), 6),
        )
        for i, t in docs
    )
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    assert lattice.text_probabilities(table.limit(0), learn, vocabulary).collect() == []


def test_nothing_to_learn_from(spark, vocabulary):
    table = spark.createDataFrame([(1, "the end")], "doc_id long, text string")
    assert math.isfinite(lattice.text_probabilities(table, F.lit(False), vocabulary, rounds=1).first().score)
