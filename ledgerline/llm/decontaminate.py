"""Benchmark decontamination: documents that contain passages of benchmark items.

A prefix-filtered set join for containment. Every item is cut into windows of
consecutive words. A document that contains a window contains all its short
shingles, so one of them, the rarest, is enough to find it (the prefix of a
containment join has length one). Hits on those shingles are checked against
the text's bounds and then word by word over the whole window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as w
from ledgerline.workspace import checkpoint_root

_SHINGLE = 3
_FOUND = "id {id}, n_words long, n_hit long, span_starts array<int>, span_ends array<int>, items array<string>"


def _item_windows(size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (item, words): every run of ``size`` words, or all words of a shorter item."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in w.pieces(batch, "text"):
                words = w.split_words(piece.column("text"), w.ALPHANUMERIC)
                hashes = w.word_hashes(words)
                items, windows = [], []
                for item, a, b in zip(piece.column("item").to_pylist(), words.first, words.first[1:], strict=False):
                    for s in range(a, max(b - size, a) + 1 if b > a else a):
                        items.append(item)
                        windows.append(hashes[s : min(s + size, b)].tobytes())
                yield pa.RecordBatch.from_pydict({"item": items, "words": pa.array(windows, pa.binary())})

    return cut


class WindowIndex:
    """Windows of one length, found by their rarest shingle."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        self.size = windows.shape[1]
        self.k = min(_SHINGLE, self.size)
        steps = self.size - self.k + 1
        grams = np.stack([w.run_hashes(row, self.k) for row in windows]).reshape(-1, steps)
        values, inverse, counts = np.unique(grams, return_inverse=True, return_counts=True)
        rarest = np.lexsort((values[inverse].reshape(grams.shape), counts[inverse].reshape(grams.shape)))[:, 0]
        keys = grams[np.arange(len(grams)), rarest]
        order = np.argsort(keys, kind="stable")
        self.windows, self.items, self.offsets = windows[order], items[order], rarest[order]
        self.keys, self.begins, self.counts = np.unique(keys[order], return_index=True, return_counts=True)
        self.shift = np.uint64(64 - max(16, int(len(self.keys)).bit_length() + 5))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[self.keys >> self.shift] = True

    def find(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and window number of every occurrence inside a text."""
        runs = w.run_hashes(hashes, self.k)
        at = np.flatnonzero(self.seen[runs >> self.shift])
        key = np.minimum(np.searchsorted(self.keys, runs[at]), len(self.keys) - 1)
        hit = self.keys[key] == runs[at]
        at, key = at[hit], key[hit]
        each = self.counts[key]
        window = np.repeat(self.begins[key] - np.concatenate([[0], np.cumsum(each)[:-1]]), each) + np.arange(each.sum())
        row = np.repeat(np.searchsorted(first, at, side="right") - 1, each)
        start = np.repeat(at, each) - self.offsets[window]
        inside = (start >= first[row]) & (start + self.size <= first[row + 1])
        start, window = start[inside], window[inside]
        same = np.ones(len(start), bool)
        for j in range(self.size):
            same[same] = hashes[start[same] + j] == self.windows[window[same], j]
        return start[same], window[same]


def _indexes(block: pa.Table) -> list[WindowIndex]:
    lengths = pc.binary_length(block["words"]).to_numpy() // 8
    items = block["item"].to_numpy()
    out = []
    for size in np.unique(lengths):
        own = np.flatnonzero(lengths == size)
        body = b"".join(block["words"].take(own).to_pylist())
        out.append(WindowIndex(np.frombuffer(body, np.uint64).reshape(-1, size), items[own]))
    return out


def _mark(indexes, keep_text: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the occurrences of the indexed windows to what earlier passes found in each text."""

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in w.pieces(batch, "text"):
                words = w.split_words(piece.column("text"), w.ALPHANUMERIC)
                hashes = w.word_hashes(words)
                starts, ends, items = [], [], {}
                for column, out in (("span_starts", starts), ("span_ends", ends)):
                    known = piece.column(column)
                    sizes = pc.list_value_length(known).to_numpy(zero_copy_only=False)
                    out.append(np.repeat(words.first[:-1], sizes) + known.flatten().to_numpy(zero_copy_only=False))
                for row, known in enumerate(piece.column("items").to_pylist()):
                    if known:
                        items[row] = set(known)
                for index in indexes.value:
                    start, window = index.find(hashes, words.first)
                    starts.append(start)
                    ends.append(start + index.size)
                    rows = np.searchsorted(words.first, start, side="right") - 1
                    for row, item in set(zip(rows.tolist(), index.items[window].tolist(), strict=True)):
                        items.setdefault(row, set()).add(item)
                depth = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(depth, np.concatenate(starts).astype(np.int64), 1)
                np.add.at(depth, np.concatenate(ends).astype(np.int64), -1)
                hit = np.concatenate([[False], np.cumsum(depth[:-1]) > 0, [False]])
                # Runs of hit words, cut where a text ends.
                edge = np.zeros(len(hashes) + 1, bool)
                edge[words.first] = True
                begin = np.flatnonzero(hit[1:-1] & (~hit[:-2] | edge[:-1]))
                end = np.flatnonzero(hit[1:-1] & (~hit[2:] | edge[1:])) + 1
                spans = np.searchsorted(begin, words.first)
                base = np.repeat(words.first[:-1], np.diff(spans))
                covered = np.concatenate([[0], np.cumsum(hit[1:-1])])[words.first]
                out = {
                    "id": piece.column("id"),
                    "n_words": pa.array(np.diff(words.first), pa.int64()),
                    "n_hit": pa.array(np.diff(covered), pa.int64()),
                    "span_starts": w.list_array((begin - base).astype(np.int32), spans),
                    "span_ends": w.list_array((end - base).astype(np.int32), spans),
                    "items": pa.array([sorted(items.get(i, ())) for i in range(piece.num_rows)], pa.list_(pa.string())),
                }
                yield pa.RecordBatch.from_pydict(out | ({"text": piece.column("text")} if keep_text else {}))

    return mark


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    windows_per_pass: int = 500_000,
) -> DataFrame:
    """For each document: (id, n_words, n_hit, span_starts, span_ends, items).

    Texts are lower-cased (A-Z) and cut into words of digits, letters and
    non-ASCII characters. A document word is hit if it lies in an occurrence
    of ``window`` consecutive words of an item, or of all words of a shorter
    item. Spans are the runs of hit words, as word numbers with the end left
    out; ``items`` are the ids, as text, of the items with occurring windows.

    Documents are never shuffled. Benchmark windows are sent to all tasks,
    ``windows_per_pass`` at most at a time; a larger benchmark takes more
    passes over the documents, which are checkpointed in between.

    Texts that are null or have no word are never hit, and items without words
    hit nothing. Items that share an id count as one, a null id as ''. Repeated
    documents each get their result. Other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    windows = (
        benchmark.select(
            F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text")
        )
        .mapInArrow(_item_windows(window), "item string, words binary")
        .distinct()
        .checkpoint()
    )
    passes = max(1, -(-windows.count() // windows_per_pass))
    none = F.array().cast("array<int>")
    found = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        none.alias("span_starts"),
        none.alias("span_ends"),
        F.array().cast("array<string>").alias("items"),
    )
    schema = _FOUND.format(id=docs.select(id_col).schema[0].dataType.simpleString())
    for i in range(passes):
        block = windows.where(F.pmod(F.xxhash64("item", "words"), F.lit(passes)) == i).toArrow()
        last = i == passes - 1
        indexes = spark.sparkContext.broadcast(_indexes(block))
        found = found.mapInArrow(_mark(indexes, not last), schema + ("" if last else ", text string"))
        if not last:
            found = found.checkpoint()
    return found.withColumnRenamed("id", id_col)
