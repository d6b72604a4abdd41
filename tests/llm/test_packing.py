"""Packing: ids against whole-text tokenising, gapless sequences, and the number of sequences."""

import os
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from ledgerline.llm.packing import best_fit_plan, pack

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs():
    """Made-up texts with signs, digits, contractions and unusual white space."""
    rng = random.Random(3)
    parts = ["The", "there's", "x2,y3.", "É́té—.", "n'", "'s", "...'re", " ", " a", "😀!", "<|endoftext|>", "ΣΑΣ", "á.", "don't;", "3.14", "«le»,", "≠", "\x85", "\x1cq"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(200))) for _ in range(80)]
    return [*enumerate(texts), (80, None), (81, ""), (82, " \n "), (83, "word " * 30_000), (3, texts[3]), (None, "lost")]


@pytest.mark.parametrize("rows_per_rank_group", [1_000_000, 10])
def test_pieces_and_places(spark, docs, rows_per_rank_group):
    size = 128
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, rank int")
    found = pack(table, FILE, size=size, rows_per_rank_group=rows_per_rank_group).collect()
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    expected = []
    for i, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), size)):
            part = ids[start : start + size]
            expected.append((i, piece, start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected, key=str)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    assert len(sequences) <= 1.05 * sum(r.length for r in found) / size + 1


def test_plan_fits_as_well_as_best_fit(spark):
    rng = random.Random(1)
    lengths = [rng.choice([1, 7, 30, 31, 33, 50, 64, 99, 100]) for _ in range(3000)]
    plan = best_fit_plan({n: lengths.count(n) for n in set(lengths)}, 100)
    room = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(room) if r >= n]
        i = min(fits, key=lambda i: room[i]) if fits else len(room)
        if not fits:
            room.append(100)
        room[i] -= n
    used = {first + r // each for _, _, first, each, _ in plan for r in range(1)}
    assert max(used) + 1 <= len(room) * 1.01 + 1


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []
