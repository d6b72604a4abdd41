"""Best-fit packing: tokenised documents in as few fixed-length sequences as possible.

The plan is made over counts, not documents: a histogram of piece lengths has
at most as many rows as a sequence has tokens. Best-fit decreasing is run over
it with groups of equally filled sequences, and each step becomes one row of a
plan: pieces of this length, with ranks from here to there, go to those
sequences. Pieces then take their places by their rank within their length.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import words as w
from ledgerline.workspace import checkpoint_root

_LETTER = ((w._BYTES | 0x20) >= 0x61) & ((w._BYTES | 0x20) <= 0x7A) & (w._BYTES < 0x80)
#: ASCII signs and digits that never share a token with a letter next to them.
_SIGN = (w._BYTES > 0x20) & (w._BYTES < 0x7F) & ~_LETTER & (w._BYTES != ord("'"))


class WordTokenizer:
    """Token ids of whole texts, each distinct word being tokenised once.

    Holds for vocabularies whose tokens never span white space. The ids of
    words seen before are kept, up to ``most`` words.
    """

    def __init__(self, body: str, most: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(body)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.known = w.Numbering()
        self.ids = np.zeros(1 << 16, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.begins = np.zeros(1, np.int32)

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        begins = self.begins[-1] + np.cumsum([len(x) for x in encoded], dtype=np.int32)
        if begins[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), begins[-1]), self.ids.dtype)])
        self.ids[self.begins[-1] : begins[-1]] = np.fromiter((i for x in encoded for i in x), self.ids.dtype)
        self.known.add(hashes)
        self.begins = np.concatenate([self.begins, begins])

    def encode(self, texts: pa.Array, last: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, ``last`` after each text's own, and where each text's begin."""
        units = w.split_words(texts, w.NOT_SPACE, cut=(_LETTER, _SIGN))
        distinct, at, inverse = np.unique(w.word_hashes(units), return_index=True, return_inverse=True)
        if len(self.known) > self.most:
            self.forget()
        new = self.known.missing(distinct)
        if len(new):
            body = units.data.tobytes()
            spans = zip(units.starts[at[new]].tolist(), units.ends[at[new]].tolist(), strict=True)
            self.learn(distinct[new], [body[a:b].decode() for a, b in spans])
        number = self.known.of(distinct)[inverse]
        begin, size = self.begins[number], self.begins[number + 1] - self.begins[number]
        before = np.concatenate([[0], np.cumsum(size)])
        rows = len(units.first) - 1
        begins = before[units.first] + np.arange(rows + 1)
        ids = np.full(begins[-1], last, np.uint32)
        own = np.ones(len(ids), bool)
        own[begins[1:] - 1] = False
        ids[own] = self.ids[np.repeat(begin - before[:-1], size) + np.arange(before[-1])]
        return ids, begins


_tokenizers: dict[int, WordTokenizer] = {}


def _cut(body, size: int, last: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, piece, start, length, ids_crc32) of every document."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        key = zlib.crc32(body.value.encode())
        if key not in _tokenizers:
            _tokenizers[key] = WordTokenizer(body.value)
        for batch in batches:
            for part in w.pieces(batch, "text", 1 << 20):
                ids, begins = _tokenizers[key].encode(part.column("text"), last)
                counts = -(-np.diff(begins) // size)
                row = np.repeat(np.arange(part.num_rows), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * size
                length = np.minimum(np.diff(begins)[row] - start, size)
                at = begins[row] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": part.column("id").take(pa.array(row)),
                        "piece": pa.array(piece, pa.int32()),
                        "start": pa.array(start, pa.int64()),
                        "length": pa.array(length, pa.int64()),
                        "ids_crc32": pa.array(crc, pa.int64()),
                    }
                )

    return cut


def best_fit_plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first rank, first sequence, pieces per sequence, offset), lengths descending.

    Pieces of one length are numbered from 0. A row holds for the ranks up to
    the next row of its length: rank r goes to sequence
    first + (r - first rank) // pieces, at offset + (r - first rank) % pieces * length.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, how many)
    rooms: list[int] = []  # the rooms that have runs, ascending

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in free:
                free[room] = []
                bisect.insort(rooms, room)
            free[room].append((first, many))

    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, todo = 0, counts[length]
        while todo:
            i = bisect.bisect_left(rooms, length)
            if i < len(rooms):
                room = rooms[i]
                first, many = free[room].pop()
                if not free[room]:
                    del free[room], rooms[i]
            else:
                room, first, many = size, opened, -(-todo // (size // length))
                opened += many
            each = room // length
            full = min(many, todo // each)
            if full:
                plan.append((length, rank, first, each, size - room))
                rank, todo = rank + full * each, todo - full * each
                leave(room - each * length, first, full)
            if full < many and todo:
                plan.append((length, rank, first + full, todo, size - room))
                leave(room - todo * length, first + full, 1)
                full, todo = full + 1, 0
            leave(room, first + full, many - full)
    return plan


def _place(plan) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace a piece's rank within its length by its sequence and offset."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, first, each, offset = plan.value
        span = int(rank.max(initial=0)) + 1
        steps = length * span + rank
        for batch in batches:
            own, r = (batch.column(c).to_numpy() for c in ("length", "rank"))
            step = np.searchsorted(steps, own * span + np.minimum(r, span - 1), side="right") - 1
            r = r - rank[step]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")),
                    pa.array(first[step] + r // each[step]),
                    pa.array(offset[step] + r % each[step] * own),
                ],
                names=["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return place


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 2048,
    last: int = 0,
    rows_per_rank_group: int = 1_000_000,
) -> DataFrame:
    """For each piece: (id, piece, start, length, ids_crc32, sequence_id, offset).

    A document is its text's token ids and the id ``last``. Only a document
    longer than ``size`` is cut, into pieces of that length and a rest.
    ``start`` counts the document's ids before the piece; ``ids_crc32`` is the
    CRC-32 of the piece's ids as little-endian 32-bit numbers. The pieces of a
    sequence follow each other from offset 0 without gaps.

    The tokenizer file is read on the driver; its vocabulary must not have
    tokens that span white space. Null and empty texts are one token long.
    Repeated documents are packed as often as they occur. Other columns are
    not read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        body = spark.sparkContext.broadcast(f.read())
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    columns = f"id {id_type}, piece int, start long, length long, ids_crc32 long"
    pieces = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(_cut(body, size, last), columns)
        .checkpoint()
    )
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    plan = np.array(sorted(best_fit_plan(counts, size)) or np.zeros((0, 5)), np.int64).reshape(-1, 5).T
    # Ranks within a length: rows are numbered in groups of bounded size, and groups are offset by those before.
    groups = max(1, -(-sum(counts.values()) // rows_per_rank_group))
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = grouped.groupBy("length", "part").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    ranked = (
        grouped.withColumn("own", F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece")))
        .join(before, ["length", "part"])
        .withColumn("rank", F.col("before") + F.col("own") - 1)
        .select("id", "piece", "start", "length", "ids_crc32", "rank")
    )
    placed = ranked.mapInArrow(_place(spark.sparkContext.broadcast(plan)), columns + ", sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)
