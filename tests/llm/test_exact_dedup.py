"""Exact duplicates against a plain grouping of the same rows."""

import hashlib
import re

from pyspark.sql import functions as F

from ledgerline.llm.exact_dedup import exact_duplicates

ROWS = [
    (5, "one  two\tthree"),
    (2, "one two three"),
    (9, "one two three "),
    (7, None),
    (4, ""),
    (8, "One two three"),
    (1, "x" * 200_000),
    (3, "x" * 200_000),
    (6, "a b"),
    (10, "a b"),
]


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(i)
    return {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }


def test_equal_but_for_white_space(spark):
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in ROWS], "doc_id long, text string, count int, key string")
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == expected(ROWS)


def test_texts_with_one_hash_stay_apart(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    found = exact_duplicates(docs, key=lambda text: F.length(text) % 2)
    assert {tuple(r) for r in found.collect()} == expected(ROWS)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in exact_duplicates(docs).collect())
    assert kept == [(0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True)]
    assert exact_duplicates(docs.limit(0)).collect() == []
