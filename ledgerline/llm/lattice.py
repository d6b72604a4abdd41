"""Text probabilities that weight every way to cut a word into subwords.

The pieces are those of an existing tokenizer's vocabulary; their scores are
log probabilities learned from the corpus. A word's probability is the sum
over all its segmentations, taken by a forward recursion over its bytes in log
space. A word of the training texts is one more piece, itself: it keeps its
count there less a discount, and the discounts of all words are what the
lattice of the vocabulary's pieces shares out. Word probabilities are computed
once for each distinct word of the corpus, and documents are then scored by
joining their words.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as w
from ledgerline.workspace import checkpoint_root

_END = "</w>"
_LAST = np.uint64(0x5851F42D4C957F2D)


def vocabulary_pieces(tokenizer_file: str) -> list[tuple[bytes, bool]]:
    """(bytes, ends a word) of each entry of a byte-level vocabulary with word ends, in the order of its ids."""
    # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    pieces = []
    for text in sorted(vocabulary, key=vocabulary.get):
        body = text.removesuffix(_END)
        if body and all(c in byte for c in body):
            pieces.append((bytes(byte[c] for c in body), text.endswith(_END)))
    return pieces


class Lattice(NamedTuple):
    """Pieces by hash, with the natural logarithms of their probabilities."""

    keys: np.ndarray
    numbers: np.ndarray
    longest: int
    scores: np.ndarray  # by number
    seen: np.ndarray

    @classmethod
    def of(cls, pieces: list[tuple[bytes, bool]], scores: np.ndarray) -> Lattice:
        body = w.Words(
            np.frombuffer(b"".join(p for p, _ in pieces), np.uint8),
            *(np.concatenate([[0], np.cumsum([len(p) for p, _ in pieces])])[s] for s in (slice(-1), slice(1, None))),
            np.zeros(1, np.int64),
        )
        keys = w.word_hashes(body) ^ np.where([end for _, end in pieces], _LAST, np.uint64(0))
        order = np.argsort(keys)
        seen = np.zeros(1 << 20, bool)
        seen[keys >> np.uint64(44)] = True
        return cls(keys[order], order, max(len(p) for p, _ in pieces), scores, seen)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of pieces, -1 for other keys."""
        out = np.full(len(keys), -1, np.int64)
        maybe = np.flatnonzero(self.seen[keys >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
        out[maybe] = np.where(self.keys[at] == keys[maybe], self.numbers[at], -1)
        return out


def blocks(words: list[bytes], most: int = 100_000) -> Iterator[np.ndarray]:
    """Numbers of words of similar length, in blocks of bounded padded size."""
    size = np.array([len(x) for x in words])
    order = np.argsort(size, kind="stable")
    at = 0
    while at < len(order):
        end = at + 1
        step = max(1, most // max(int(size[order[at]]), 1))
        end = min(len(order), at + step)
        end = max(at + 1, int(np.searchsorted(size[order], 2 * size[order[at]] + 2, side="right")) if size[order[end - 1]] > 2 * size[order[at]] + 2 else end)
        yield order[at:end]
        at = end


class Cuts(NamedTuple):
    """Lengths of a block of words, and their subwords that are pieces: word, first byte, end and piece number of each."""

    size: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


def cuts(lattice: Lattice, words: list[bytes]) -> Cuts:
    """All subwords of the words that are pieces, by their ends and words."""
    size = np.array([len(x) for x in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    row = np.repeat(np.arange(len(words)), size)
    start = np.arange(len(data)) - (np.cumsum(size) - size)[row]
    left = size[row] - start
    parts = []
    for n in range(1, min(lattice.longest, int(size.max())) + 1):
        at = np.flatnonzero(left >= n)
        last = np.where(left[at] == n, _LAST, np.uint64(0))
        piece = lattice.find(w.word_hashes(w.Words(data, at, at + n, np.zeros(1, np.int64))) ^ last)
        found = piece >= 0
        at = at[found]
        parts.append((row[at], start[at], start[at] + n, piece[found]))
    row, start, end, piece = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(end * len(words) + row, kind="stable")
    return Cuts(*(x.astype(np.int32) for x in (size, row[order], start[order], end[order], piece[order])))


def _reach(scores: np.ndarray, row: np.ndarray, source: np.ndarray, target: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Log probability of getting from place 0 of each word to every place, over all ways; ``target``, then ``row`` ascend."""
    places = int(size.max()) + 1
    out = np.full((len(size), places), -np.inf)
    out[:, 0] = 0
    steps = np.searchsorted(target, np.arange(places + 1))
    for place in range(1, places):
        now = slice(steps[place], steps[place + 1])
        if now.start == now.stop:
            continue
        ways = out[row[now], source[now]] + scores[now]
        new = np.concatenate([[True], np.diff(row[now]) > 0])
        first = np.flatnonzero(new)
        top = np.maximum.reduceat(ways, first)
        top = np.where(np.isfinite(top), top, 0)
        with np.errstate(divide="ignore"):
            out[row[now][first], place] = top + np.log(np.add.reduceat(np.exp(ways - top[np.cumsum(new) - 1]), first))
    return out


def word_scores(lattice: Lattice, words: list[bytes]) -> np.ndarray:
    """Natural log probability of each word, over all its segmentations."""
    out = np.zeros(len(words))
    for block in blocks(words):
        c = cuts(lattice, [words[i] for i in block])
        out[block] = _reach(lattice.scores[c.piece], c.row, c.start, c.end, c.size)[np.arange(len(block)), c.size]
    return out


def expected_pieces(scores: np.ndarray, c: Cuts) -> np.ndarray:
    """How often each piece is used, over all segmentations of words that occur once each."""
    edge = scores[c.piece]
    before = _reach(edge, c.row, c.start, c.end, c.size)
    # What follows a place is reached from the end of the word backwards.
    to_start, to_end = c.size[c.row] - c.start, c.size[c.row] - c.end
    order = np.argsort(to_start.astype(np.int64) * len(c.size) + c.row, kind="stable")
    after = _reach(edge[order], c.row[order], to_end[order], to_start[order], c.size)
    whole = before[c.row, c.size[c.row]]
    used = np.flatnonzero(np.isfinite(whole))
    ways = (before[c.row, c.start] + edge + after[c.row, to_end])[used]
    return np.bincount(c.piece[used], np.exp(ways - whole[used]), minlength=len(scores))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (word, n, learned): words of a piece of text with their counts in all and in training texts."""
    for batch in batches:
        for piece in w.pieces(batch, "text", 12 << 20):
            words = w.split_words(piece.column("text"), w.NOT_SPACE)
            learn = np.repeat(piece.column("learn").to_numpy(zero_copy_only=False), np.diff(words.first))
            hashes, at, inverse = np.unique(w.word_hashes(words), return_index=True, return_inverse=True)
            body = words.data.tobytes()
            texts = [body[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict(
                {
                    "word": pa.array(texts, pa.binary()),
                    "hash": pa.array(hashes.view(np.int64)),
                    "n": pa.array(np.bincount(inverse, learn, len(hashes)).astype(np.int64)),
                }
            )


def _cut_words(shared) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each block of words, with the bytes of its arrays."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            for block in blocks(words):
                found = cuts(shared.value, [words[i] for i in block])
                yield pa.RecordBatch.from_pydict({k: pa.array([x.tobytes()], pa.binary()) for k, x in found._asdict().items()})

    return cut


def _expect(scores) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def expect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(scores.value))
        for batch in batches:
            for row in zip(*(batch.column(k) for k in Cuts._fields), strict=True):
                total += expected_pieces(scores.value, Cuts(*(np.frombuffer(x.as_buffer(), np.int32) for x in row)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"piece": pa.array(used), "n": pa.array(total[used])})

    return expect


def _score_words(shared, discount: float, kept: float, lattice_share: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (hash, n, score): log10 of a word's discounted share plus the lattice's share of the rest."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = word_scores(shared.value, batch.column("word").to_pylist()) + math.log(lattice_share)
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(batch.column("n").to_numpy() - discount, 0) * kept)
            found = np.logaddexp(whole, cut) / math.log(10)
            yield pa.RecordBatch.from_arrays([batch.column("hash"), batch.column("n"), pa.array(found)], names=["hash", "n", "score"])

    return score


def _score_texts(shared) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, n_words, n_known, counted, score, rare): sums over frequent words, and the hashes of the others."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counted, scores = shared.value
        shift = np.uint64(64 - max(16, int(len(hashes)).bit_length() + 4))
        seen = np.zeros(1 << (64 - int(shift)), bool)
        seen[hashes >> shift] = True
        for batch in batches:
            for piece in w.pieces(batch, "text"):
                words = w.split_words(piece.column("text"), w.NOT_SPACE)
                own = w.word_hashes(words)
                known = np.zeros(len(own), bool)
                number = np.zeros(len(own), np.int64)
                maybe = np.flatnonzero(seen[own >> shift])
                number[maybe] = np.minimum(np.searchsorted(hashes, own[maybe]), max(len(hashes) - 1, 0))
                known[maybe] = hashes[number[maybe]] == own[maybe]
                rows, number = words.rows, number[known]
                sums = lambda values, rows=rows[known]: np.bincount(rows, values, piece.num_rows).astype(float)
                cuts = np.concatenate([[0], np.cumsum(~known)])[words.first]
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": piece.column("id"),
                        "n_words": pa.array(np.diff(words.first), pa.int64()),
                        "n_known": pa.array(sums(None).astype(np.int64)),
                        "counted": pa.array(sums(counted[number])),
                        "score": pa.array(sums(scores[number])),
                        "rare": w.list_array(own[~known].view(np.int64), cuts),
                    }
                )

    return score


def text_probabilities(
    docs: DataFrame,
    learn: Column,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    rounds: int = 6,
    most_shared_words: int = 2_000_000,
) -> DataFrame:
    """For each document: (id, n_tokens, n_known, train_tokens, base_score, score).

    Texts are lower-cased (A-Z); tokens are the words between white space and
    one end. The model learns from the documents where ``learn`` holds:
    piece probabilities are fitted by ``rounds`` of expectation-maximisation
    over all their words, starting from the order of the vocabulary. ``score``
    is the log10 probability of the whole text. ``base_score`` is that of a
    count model with add-one smoothing, in which ``n_known`` of the tokens
    were seen and which has ``train_tokens`` in all.

    Words that make up more than one ``most_shared_words``-th of the training
    tokens, which are at most so many, are sent to all tasks; the others are joined.

    Null and empty texts consist of an end. Repeated rows are scored, and
    learned from, as often as they occur. Other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    ends = texts.where("learn").count()
    words = (
        texts.select("text", "learn")
        .mapInArrow(_count_words, "word binary, hash long, n long")
        .groupBy("word", "hash")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    many = lambda condition: F.count_if(condition)
    n = F.col("n")
    total, distinct, once, twice = words.agg(F.coalesce(F.sum("n"), F.lit(0)), many(n > 0), many(n == 1), many(n == 2)).first()
    train_tokens, distinct = total + ends, distinct + (ends > 0)

    # The lattice stands for words that are new or rare, so each known word counts once in fitting it.
    pieces = vocabulary_pieces(tokenizer_file)
    weight = 1 / (np.arange(len(pieces)) + 10.0)
    scores = np.log(weight / weight.sum())
    # Where pieces occur in words stays the same in all rounds; it is too much for memory.
    known = (
        words.where("n > 0")
        .select("word")
        .mapInArrow(_cut_words(spark.sparkContext.broadcast(Lattice.of(pieces, scores))), ", ".join(f"{k} binary" for k in Cuts._fields))
        .persist(StorageLevel.DISK_ONLY)
    )
    for _ in range(rounds):
        used = known.mapInArrow(_expect(spark.sparkContext.broadcast(scores)), "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n"))
        found = used.toArrow()  # at most one row for each piece
        weight = np.full(len(pieces), 0.01)
        weight[found["piece"].to_numpy()] += found["n"].to_numpy()
        scores = np.log(weight / weight.sum())
    known.unpersist()
    lattice = spark.sparkContext.broadcast(Lattice.of(pieces, scores))
    discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
    kept = 1 / max(train_tokens, 1)
    lattice_share = discount * distinct * kept if train_tokens else 0.5
    end_score = math.log10((ends - discount) * kept if ends else 0.5)
    table = words.mapInArrow(_score_words(lattice, discount, kept, lattice_share), "hash long, n long, score double").checkpoint()

    frequent = F.col("n") * most_shared_words > total
    shared = table.where(frequent).select(F.col("hash"), F.log10(F.col("n") + 1).alias("counted"), "score").toArrow()
    keys = shared["hash"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    arrays = [keys[order], *(shared[c].to_numpy()[order] for c in ("counted", "score"))]
    if not len(keys):
        arrays = [np.zeros(1, np.uint64), np.zeros(1), np.zeros(1)]
    schema = f"id {id_type}, n_words long, n_known long, counted double, score double, rare array<long>"
    scored = (
        texts.select("id", "text")
        .mapInArrow(_score_texts(spark.sparkContext.broadcast(arrays)), schema)
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    rare = (
        scored.select("row", F.explode("rare").alias("hash"))
        .join(table.where(~frequent), "hash")
        .groupBy("row")
        .agg(F.count_if(F.col("n") > 0).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_counted"), F.sum("score").alias("more"))
    )
    plus = lambda name, more: F.col(name) + F.coalesce(F.col(more), F.lit(0))
    end_counted = math.log10(ends + 1)
    n_tokens = F.col("n_words") + 1
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        n_tokens.alias("n_tokens"),
        (plus("n_known", "more_known") + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (plus("counted", "more_counted") + end_counted - n_tokens * math.log10(train_tokens + distinct + 1)).alias("base_score"),
        (plus("score", "more") + end_score).alias("score"),
    )
