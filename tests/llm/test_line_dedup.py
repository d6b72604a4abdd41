"""Line deduplication against a search of all earlier lines."""

import random

import pytest

from ledgerline.llm.line_dedup import without_repeated_lines


def lines_of(text):
    return [(n, tuple(x.lower().split())) for n, x in enumerate((text or "").split("\n")) if x.split()]


def repeated(docs, size, long_line=10**9):
    """Lines (id, number) in a run of ``size`` lines, or a long line, that occurs earlier."""
    seen, out = set(), set()
    for i, text in sorted(docs):
        own = lines_of(text)
        for s in range(len(own)):
            for n in (size, 1):
                run = own[s : s + n]
                key = tuple(x for _, x in run)
                if len(run) == n and (n > 1 or len(key[0]) >= long_line):
                    if key in seen:
                        out |= {(i, number) for number, _ in run}
                    seen.add(key)
    return out


def deleted(spark, docs, **options):
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, runs string, place int")
    texts, out = dict(docs), set()
    for r in without_repeated_lines(table, **options).collect():
        if texts[r.doc_id] is None:
            assert r.text is None
            continue
        left = iter([*r.text.split("\n"), None] if r.n_deleted < r.n_lines else [None])
        line = next(left)
        for n, x in enumerate(texts[r.doc_id].split("\n")):
            if x == line:
                line = next(left)
            else:
                out.add((r.doc_id, n))
        assert line is None
    return {(i, n) for i, n in out if texts[i].split("\n")[n].split()}


@pytest.fixture(scope="module")
def docs():
    """Made-up documents of numbered lines, with passages copied from others."""
    rng = random.Random(7)
    texts = []
    for n in range(120):
        text = [f"line {n} {m}" for m in range(rng.randrange(1, 12))]
        if texts and n % 2:
            source = rng.choice(texts)
            a = rng.randrange(len(source))
            at = rng.randrange(len(text) + 1)
            text[at:at] = source[a : a + rng.randrange(1, 9)]
        texts.append(text)
    out = ["\n".join(t) for t in texts]
    out += [None, "", "\n\n", out[3].upper().replace(" ", "  "), "a\n\nb\n \nc", "A\nb\n\nC\nlast", "same\n" * 500]
    return list(enumerate(out))


def test_runs(spark, docs):
    found = deleted(spark, docs)
    assert found <= repeated(docs, 2)
    assert repeated(docs, 3) <= found
    whole = len(docs) - 4
    assert {n for i, n in found if i == whole} == {n for n, _ in lines_of(docs[3][1])}


def test_runs_whose_parts_occur_earlier(spark):
    """A run goes whole wherever earlier documents have a part of it among other lines."""
    lines = [[f"{x}{n}" for x in "abcd"] for n in range(12)]
    docs = []
    for a, b, c, d in lines:
        docs += [f"x {a}\n{b}\n{c}", f"{a}\n{b}\ny {a}", f"z\n{b}\n{c}\n{d}"]
    for a, b, c, d in lines:
        docs += [f"p {a}\n{a}\n{b}\n{c}\n{d}\nq {a}", f"r {a}\n{a}\n{b}\n{c}\n{d}\n{a}\n{b}\n{c}"]
    docs = list(enumerate(docs))
    found = deleted(spark, docs)
    assert repeated(docs, 3) <= found <= repeated(docs, 2)


def test_long_lines(spark, docs):
    long = "one two three four five six seven eight nine ten"
    docs = [(1, f"a\n{long}\nb"), (2, f"c\n{long}\nd"), (3, long), (4, "a\nx"), (5, long[:-3])]
    assert deleted(spark, docs) == {(2, 1), (3, 0)}


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb\nc"), (2, "a\nb\nc"), (2, "x"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.text or "") for r in without_repeated_lines(table).collect())
    assert found == [(0, ""), (0, "a\nb\nc"), (1, "a\nb\nc"), (1, "a\nb\nc"), (2, ""), (2, "x")]
    assert without_repeated_lines(table.limit(0)).collect() == []
