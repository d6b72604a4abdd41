"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

Tokens are intervals of a text's bytes. All tokens of both kinds are sorted by
where they start; a group ends where the next start reaches the furthest end so
far, which is where tokens of both kinds end. Within a group, each start adds
the link between the tokens that cover it.

Neither tokenizer joins what stands on the two sides of a space between words,
so each distinct stretch from one such space to the next is tokenised and
aligned once, and texts are put together from their stretches.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as w
from ledgerline.workspace import checkpoint_root, new_work_dir

#: First bytes of the characters that may be white space outside ASCII.
_PERHAPS_SPACE = np.isin(w._BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_SPACE = "▁"


def _byte_level_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    letters from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def align(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Groups and links of two lists of adjoining intervals over the same range.

    Returns (place in a, place in b) of each link, and the first token of each
    group in a and in b.
    """
    start, end = np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b])
    kind = np.repeat([0, 1], [len(start_a), len(start_b)])
    order = np.lexsort((kind, start))
    start, kind = start[order], kind[order]
    reach = np.maximum.accumulate(end[order]) if len(order) else order
    breaks = np.ones(len(order), bool)
    breaks[1:] = start[1:] >= reach[:-1]
    # The tokens of both kinds that cover each start, once all that begin there are counted.
    last = np.ones(len(order), bool)
    last[:-1] = start[1:] != start[:-1]
    in_a, in_b = np.cumsum(kind == 0) - 1, np.cumsum(kind) - 1
    heads = np.flatnonzero(breaks)  # the a token of a group comes first, the b token that starts with it next
    return in_a[last], in_b[last], in_a[heads], in_b[heads] + 1


class _Vocabulary:
    """The bytes that each id stands for, in one array, and the ids as text followed by a sign."""

    def __init__(self, entries: list[bytes], signs: str):
        self.data = np.frombuffer(b"".join(entries), np.uint8)
        self.size = np.array([len(e) for e in entries])
        self.begin = np.cumsum(self.size) - self.size
        self.text = np.array([f"{i}{sign}" for i in range(len(entries)) for sign in signs], object)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, one after the other."""
        size = self.size[ids]
        before = np.cumsum(size) - size
        return self.data[np.repeat(self.begin[ids] - before, size) + np.arange(size.sum())]


def _flat_ids(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids, and the list that each belongs to."""
    many = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, many.sum()), np.repeat(np.arange(len(lists)), many)


class Aligner:
    """Alignments of stretches of text, each distinct one being tokenised once; up to about ``most`` are kept."""

    def __init__(self, first: str, second: bytes, most: int = 200_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(first)
        self.a.encode_special_tokens = True  # their names in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=second)
        letters = _byte_level_letters()
        entries = (self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size()))
        bytes_a = [bytes(letters[c] for c in entry) if all(c in letters for c in entry) else b"" for entry in entries]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError("a vocabulary with pieces that go on after a space cannot be aligned by words")
        bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.words_a, self.words_b = _Vocabulary(bytes_a, ",|"), _Vocabulary(bytes_b, ",;")
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.known = w.Numbering()
        self.counts = np.zeros((0, 4), np.int64)  # tokens a and b, groups, and whether both give back the text
        self.links = np.zeros(0, np.int64)
        self.link_ends = np.zeros(1, np.int64)
        self.groups: list[str] = []

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        a, of_a = _flat_ids([x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)])
        b, of_b = _flat_ids(self.b.encode([t[1:] for t in texts], num_threads=1))  # it puts the space before a text itself
        bodies = [t.encode() for t in texts]
        size = np.fromiter(map(len, bodies), np.int64, len(bodies))
        whole = np.ones(len(texts), bool)
        for ids, of, words in ((a, of_a, self.words_a), (b, of_b, self.words_b)):
            whole &= np.bincount(of, words.size[ids], len(texts)) == size
        for ids, of, words in ((a, of_a, self.words_a), (b, of_b, self.words_b)):
            data = np.frombuffer(b"".join([x for x, ok in zip(bodies, whole.tolist(), strict=True) if ok]), np.uint8)
            differ = words.joined(ids[whole[of]]) != data
            whole[np.repeat(np.flatnonzero(whole), size[whole])[differ]] = False
        a, of_a, b, of_b = a[whole[of_a]], of_a[whole[of_a]], b[whole[of_b]], of_b[whole[of_b]]
        ends = [np.cumsum(words.size[ids]) for ids, words in ((a, self.words_a), (b, self.words_b))]
        link_a, link_b, head_a, head_b = align(ends[0] - self.words_a.size[a], ends[0], ends[1] - self.words_b.size[b], ends[1])

        rows = lambda of: np.bincount(of, minlength=len(texts))
        self.links = np.concatenate([self.links, a[link_a] * len(self.words_b.size) + b[link_b]])
        self.link_ends = np.concatenate([self.link_ends, self.link_ends[-1] + np.cumsum(rows(of_a[link_a]))])
        self.counts = np.concatenate([self.counts, np.stack([rows(of_a), rows(of_b), rows(of_a[head_a]), whole], 1)])

        # Every id as text with the sign that follows it: a comma within a group, else the end of its side.
        parts, groups = [], []
        for ids, heads, words in ((a, head_a, self.words_a), (b, head_b, self.words_b)):
            begins = np.zeros(len(ids) + 1, np.int64)
            begins[heads] = 1
            begins[-1] = 1
            parts.append(words.text[ids * 2 + begins[1:]])
            groups.append(np.cumsum(begins[:-1]))
        order = np.argsort(np.concatenate([groups[0] * 2, groups[1] * 2 + 1]), kind="stable")
        parts = np.concatenate(parts)[order].tolist()
        length = np.bincount(np.concatenate([of_a, of_b])[order], np.fromiter(map(len, parts), np.int64, len(parts)), len(texts))
        joined, cuts = "".join(parts), np.cumsum([0, *length.astype(np.int64)]).tolist()
        self.groups += [joined[i : max(i, j - 1)] for i, j in zip(cuts, cuts[1:], strict=False)]
        self.known.add(hashes)

    def stretches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each stretch of all texts, and where each text's begin; empty texts have none."""
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = w.text_bytes(spaced)
        cuts = np.zeros(len(data), bool)
        inner = ~w.NOT_SPACE[data]
        cuts[1:-1] = (data[1:-1] == 0x20) & ~inner[:-2] & ~inner[2:] & ~_PERHAPS_SPACE[data[2:]]
        cuts[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cuts)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        units = w.Words(data, starts, ends, np.searchsorted(starts, offsets))
        distinct, at, inverse = np.unique(w.word_hashes(units), return_index=True, return_inverse=True)
        if len(self.known) > self.most:
            self.forget()
        new = self.known.missing(distinct)
        if len(new):
            body = data.tobytes()
            self.learn(distinct[new], [body[a:b].decode() for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)])
        return self.known.of(distinct)[inverse], units.first


_aligners: dict[int, Aligner] = {}


def _aligned(first, second) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times) of all texts."""

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        key = zlib.crc32(second.value, zlib.crc32(first.value.encode()))
        if key not in _aligners:
            _aligners[key] = Aligner(first.value, second.value)
        own = _aligners[key]
        for batch in batches:
            for piece in w.pieces(batch, "text", 1 << 20):
                units, begins = own.stretches(piece.column("text").fill_null(""))
                total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[begins])
                good = (total(1 - own.counts[units, 3]) == 0) & (np.diff(begins) > 0)
                row = np.repeat(np.arange(piece.num_rows), np.diff(begins))
                units_used, row = units[good[row]], row[good[row]]
                size = own.link_ends[units_used + 1] - own.link_ends[units_used]
                before = np.cumsum(size) - size
                links = own.links[np.repeat(own.link_ends[units_used] - before, size) + np.arange(size.sum())]
                order = np.lexsort((links, np.repeat(row, size)))
                links, of = links[order], np.repeat(row, size)[order]
                fresh = np.ones(len(links), bool)
                fresh[1:] = (links[1:] != links[:-1]) | (of[1:] != of[:-1])
                at = np.flatnonzero(fresh)
                lists = np.searchsorted(of[at], np.arange(piece.num_rows + 1))
                numbers, ends = units.tolist(), begins.tolist()
                digests = [
                    hashlib.sha256(";".join([own.groups[u] for u in numbers[a:b]]).encode()).hexdigest() if ok else ""
                    for a, b, ok in zip(ends, ends[1:], good.tolist(), strict=False)
                ]
                counts = [pa.array(np.where(good, total(own.counts[units, i]), 0)) for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("id"),
                        *counts,
                        pa.array(np.bincount(of, minlength=piece.num_rows)),
                        pa.array(digests, pa.string()),
                        w.list_array(links[at], lists),
                        w.list_array(np.diff(np.append(at, len(links))), lists),
                    ],
                    names=["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
                )

    return aligned


def _places(pairs: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the known pairs are, and which of ``pairs`` are among them."""
    at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
    return at, (known[at] == pairs) if len(known) else np.zeros(len(pairs), bool)


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The batch's pairs and times, and the row that each belongs to."""
    rows = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("pairs")).to_numpy())
    return batch.column("pairs").flatten().to_numpy(), batch.column("times").flatten().to_numpy(), rows


def _frequent_sums(sent) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace pairs and times by the sums (n_best, count_sum) over the pairs that were sent."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, many, best = sent.value
        for batch in batches:
            pairs, times, rows = _flat(batch)
            at, on = _places(pairs, known)
            sums = []
            for values in (best, many):
                total = np.zeros(batch.num_rows, np.int64)
                np.add.at(total, rows[on], times[on] * values[at[on]])
                sums.append(pa.array(total))
            kept = [c for c in batch.schema.names if c not in ("pairs", "times")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *sums], names=[*kept, "n_best", "count_sum"])

    return add


def _other_links(sent) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (row, pair, times) for the pairs that were not sent."""

    def others(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times, rows = _flat(batch)
            left = ~_places(pairs, sent.value[0])[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(rows[left])), pa.array(pairs[left]), pa.array(times[left])], names=["row", "pair", "times"]
            )

    return others


def _sent_from(counts: DataFrame, most: int) -> int:
    """The least power of two from which on no more than ``most`` pairs are as frequent."""
    powers = {r[0]: r[1] for r in counts.groupBy(F.floor(F.log2("many"))).count().collect()}  # at most 64 rows
    power = max(powers, default=0) + 1
    while power and (most := most - powers.get(power - 1, 0)) >= 0:
        power -= 1
    return 2**power


def align_tokenizers(
    docs: DataFrame, first_file: str, second_file: str, id_col: str = "doc_id", text_col: str = "text", most_sent: int = 500_000
) -> DataFrame:
    """For each document: (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256).

    ``first_file`` is a byte-level vocabulary (a) and ``second_file`` a piece
    model that puts a space before a text (b); both tokenise a space and the
    text. Two tokens are linked if they share a byte, and groups are the
    shortest stretches at whose ends tokens of both kinds end.

    A link counts as often as documents have a link of its two ids.
    ``count_sum`` adds that up over the document's links, and ``n_best`` of them
    have the highest count among all links of their a id. ``groups_sha256`` is
    the digest of all ids, by groups, as in ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that either tokenizer's tokens do not give
    back byte by byte, have no tokens: zeros and an empty digest. Repeated
    documents count as often as they occur. Other columns are not read.

    The ``most_sent`` most frequent pairs at most are sent to all tasks; links
    of the others are joined with their counts. The result is the same.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    with open(first_file, encoding="utf-8") as f:
        first = spark.sparkContext.broadcast(f.read())
    with open(second_file, "rb") as f:
        second = spark.sparkContext.broadcast(f.read())
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    columns = f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    path = new_work_dir(spark, "aligned")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    aligned = texts.mapInArrow(_aligned(first, second), f"{columns}, pairs array<long>, times array<long>")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    aligned = spark.read.parquet(path)

    from sentencepiece import SentencePieceProcessor

    of_a = F.floor(F.col("pair") / SentencePieceProcessor(model_proto=second.value).get_piece_size())
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("many")).checkpoint()
    highest = counts.groupBy(of_a.alias("a")).agg(F.max("many").alias("highest"))  # at most one row for each id of the vocabulary
    judged = counts.withColumn("a", of_a).join(F.broadcast(highest), "a").select("pair", "many", (F.col("many") == F.col("highest")).cast("long").alias("best"))
    sent_from = _sent_from(counts, most_sent)
    frequent = judged.where(F.col("many") >= sent_from).orderBy("pair").toArrow()
    sent = spark.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "many", "best")])

    sums = aligned.mapInArrow(_frequent_sums(sent), f"{columns}, row long, n_best long, count_sum long")
    rare = judged.where(F.col("many") < sent_from)
    if not rare.isEmpty():
        links = aligned.select("row", "pairs", "times").mapInArrow(_other_links(sent), "row long, pair long, times long")
        more = links.join(rare, "pair").groupBy("row").agg(*(F.sum(F.col("times") * F.col(c)).alias(c) for c in ("best", "many")))
        sums = (
            sums.join(more, "row", "left")
            .withColumn("n_best", F.col("n_best") + F.coalesce("best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("many", F.lit(0)))
        )
    return sums.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
