"""Groups of near copies against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

from ledgerline.llm.near_copies import near_copies, sketch_values, sure_hits


def shingles(text, k=4):
    own = re.findall("[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(own[i : i + k]) for i in range(max(len(own) - k + 1, 1))) if own else frozenset()


def expected(docs):
    """(id, set size, smallest id reached, kept), by labels that spread until none changes."""
    sets = [shingles(t) for _, t in docs]
    label = [i for i, _ in docs]
    links = [
        (x, y)
        for x in range(len(docs))
        for y in range(x)
        if sets[x] and sets[y] and 100 * len(sets[x] & sets[y]) >= 80 * len(sets[x] | sets[y])
    ]
    changed = True
    while changed:
        changed = False
        for x, y in links:
            if label[x] != label[y]:
                label[x] = label[y] = min(label[x], label[y])
                changed = True
    return {(i, len(s), c, i == c) for (i, _), s, c in zip(docs, sets, label, strict=True)}


def _texts():
    rng = random.Random(3)
    word = lambda: "w" + str(rng.randrange(4000))
    common = [word() for _ in range(60)]
    texts = []
    for size in [*range(1, 30), 50, 66, 70, 82, 120, 500]:
        text = [word() for _ in range(size)]
        for _ in range(6 if size < 50 else 20):  # each copy is edited further, so the ends of a chain differ
            texts.append(" ".join(text))
            text = list(text)
            text[rng.randrange(len(text))] = word()
    for share in range(20, 45):  # one passage in texts that are similar to others just above or below the limit
        texts.append(" ".join(common + [word() for _ in range(share // 2)]))
    texts += [texts[40].upper(), texts[41].replace(" ", " \n\t"), None, "", " \r\n", "É é", "é é", "again " * 40_000]
    rng.shuffle(texts)
    return texts


def test_groups_match_all_pairs(spark):
    docs = list(enumerate(_texts(), 5))
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n int, key string")
    assert {tuple(r) for r in near_copies(table, filter_bits=1 << 10).collect()} == expected(docs)


def test_short_sketches_find_the_same(spark):
    docs = list(enumerate(_texts()))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    assert {tuple(r) for r in near_copies(table, size=64).collect()} == expected(docs)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(4, "a b c"), (4, "a b c"), (7, "a b c"), (7, "x y"), (None, "x y"), (None, "q"), (None, None), (9, None)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, 0, True), (0, 1, 0, True), (0, 1, 7, False), (4, 1, 4, True), (4, 1, 4, True), (7, 1, 4, False), (7, 1, 7, True), (9, 0, 9, True),
    ]
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sure_hits():
    assert sure_hits(10, 1.0) == 10
    assert 15 < sure_hits(64, 0.8) < 40
    assert sure_hits(64, 0.8, 1e-3) > sure_hits(64, 0.8)


def test_values_of_one_set_stay_where_they_are(spark):
    sets = spark.createDataFrame([(i, 3, [-7, 1000 + i, -5000 - i]) for i in range(300)], "set long, n long, sketch array<long>")
    kept = sketch_values(sets, spark.createDataFrame([(-7,)], "value long"), 1 << 20)
    assert sorted(tuple(r) for r in kept.collect()) == [(i, 3, -7) for i in range(300)]
