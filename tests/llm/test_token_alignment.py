"""Alignments of made-up texts against whole texts tokenised and compared token by token."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from ledgerline.llm.token_alignment import align_tokenizers


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _plain(texts, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    ways = []
    for text in texts:
        body = (" " + (text or "")).encode()
        if not text:
            ways.append(None)
            continue
        first, spans_a = a.encode(" " + text, add_special_tokens=False), []
        for token in first.tokens:  # one letter stands for one byte
            start = spans_a[-1][1] if spans_a else 0
            spans_a.append((start, start + len(token)))
        second, spans_b, joined = b.encode(text), [], b""
        for i in second:
            piece = b.id_to_piece(i)
            own = bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()
            spans_b.append((len(joined), len(joined) + len(own)))
            joined += own
        if joined != body:
            ways.append(None)
            continue
        links = [(x, y) for x, (s, e) in zip(first.ids, spans_a) for y, (t, f) in zip(second, spans_b) if s < f and t < e]
        cuts = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        groups, start = [], 0
        for cut in cuts:
            side = lambda ids, spans: ",".join(str(i) for i, (s, e) in zip(ids, spans) if start <= s and e <= cut)
            groups.append(side(first.ids, spans_a) + "|" + side(second, spans_b))
            start = cut
        ways.append((len(first.ids), len(second), groups, links))
    many = Counter(p for way in ways if way for p in set(way[3]))
    highest = {}
    for (x, _), n in many.items():
        highest[x] = max(highest.get(x, 0), n)
    return [
        (0, 0, 0, 0, 0, 0, "")
        if way is None
        else (
            way[0], way[1], len(way[2]), len(way[3]), sum(many[p] == highest[p[0]] for p in way[3]), sum(many[p] for p in way[3]),
            hashlib.sha256(";".join(way[2]).encode()).hexdigest(),
        )
        for way in ways
    ]


def _texts():
    rng = random.Random(8)
    parts = ["the", "Übergrößen", "naïve", "don't", "1234,56", "日本語", "«", "»", "unbelievable", " ", "　", "\n", "\t", " ", "  ", "—", "x" * 40, "<|endoftext|>", "</s>", "é", "🙂", "\u0085", "\r\n"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " ", " "]) for _ in range(rng.randrange(1, 30))) for _ in range(300)]
    return [*texts, None, "", " ", "   ", "a", "has ▁ inside", "\x00 zero", " led", "trail ", texts[0], "long words " * 20_000]


def test_alignment_matches_whole_texts(spark, files):
    texts = _texts()
    short = [t for t in texts if not t or len(t) < 10_000]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(short)], "doc_id long, text string, pairs int").repartition(4)
    expected = dict(enumerate(_plain(short, files)))
    for most_sent in (500_000, 40, 0):  # frequent pairs sent to all tasks, and more or all of them joined
        found = align_tokenizers(table, *files, most_sent=most_sent).collect()
        assert {r.doc_id: tuple(r)[1:] for r in found} == expected


def test_long_and_repeated_rows_and_empty_table(spark, files):
    rows = [(1, "long words " * 50_000), (2, "same"), (2, "same"), (None, "same")]
    found = align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string"), *files).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 4 and by_id[1].n_groups >= 100_000 and by_id[2].count_sum == 3 * by_id[2].n_links
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
