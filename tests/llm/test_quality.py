"""Quality scores: the linear-time identity, held-out accuracy and odd rows."""

import random
from itertools import combinations

import numpy as np

from ledgerline.llm import quality


def test_pair_sum_identity():
    rng = np.random.default_rng(1)
    x, weights, factors = rng.random((3, 7)), rng.normal(size=7), rng.normal(size=(7, 2))
    pairs = [sum(r[i] * r[j] * factors[i] @ factors[j] for i, j in combinations(range(7), 2)) for r in x]
    expected = 1 / (1 + np.exp(-(0.3 + x @ weights + np.array(pairs))))
    assert np.allclose(quality.FactorisationMachine(0.3, weights, factors).score(x), expected)


def test_held_out_accuracy(spark):
    """Made-up texts; the bad ones are shouted."""
    rng = random.Random(3)
    rows = []
    for i in range(200):
        text = " ".join(rng.choice(["lorem", "ipsum", "dolor", "amet"]) for _ in range(30))
        rows.append((i, text if i % 2 else text.upper().replace(" ", "!! "), None, i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int")
    machine = quality.fit(docs, docs.where("doc_id < 150").select("doc_id", "quality"), iterations=40)
    found = {r.doc_id: r.score for r in quality.score(docs, machine).collect()}
    assert np.mean([(found[i] >= 0.5) == i % 2 for i in range(150, 200)]) >= 0.95
    odd = spark.createDataFrame([(1, None, None), (2, "", 0), (2, "", 0)], "doc_id long, text string, n_chars long")
    assert all(0 <= r.score <= 1 for r in quality.score(odd, machine).collect())
    assert quality.score(odd.limit(0), machine).collect() == []
