"""Compact codes for embedding vectors: one small number for each part of a vector.

Vectors are cut into equal parts, and every part position has a codebook of
typical parts. A vector's code names the nearest entry for each of its parts.
Components are integers (256ths, rounded down), so that sums and distances are
exact, and results do not depend on how the rows are spread over tasks.

The nearest entry is found by equal-average search: entries are sorted by the
sum of their components, and the search goes outward from the part's own sum.
Two parts of d components whose sums are g apart are at a squared distance of
g * g / d or more, so it ends where that exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 256
_NONE = np.iinfo(np.int64).max
#: Vectors searched at once.
_ROWS = 4096


def _limit(parts: int, size: int) -> int:
    """Components below this keep every sum and squared distance within 64 bits."""
    return (1 << 30) // max(size, isqrt(parts * size) + 1)


def nearest(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry for each part of each vector, and its squared distance.

    ``vectors`` is (vectors, parts, components) and ``books`` (parts, entries,
    components), both of integers. Of equally near entries the first counts.
    """
    parts, entries, size = books.shape
    sums = books.sum(2)
    order = np.argsort(sums, axis=1, kind="stable")
    by_sum = np.take_along_axis(books, order[:, :, None], 1).reshape(-1, size)
    sums, order = np.take_along_axis(sums, order, 1).ravel(), order.ravel()
    own = vectors.sum(2)
    above = np.stack([np.searchsorted(sums[p * entries : (p + 1) * entries], own[:, p]) + p * entries for p in range(parts)], 1).ravel()
    first = np.tile(np.arange(parts) * entries, len(vectors))
    below, last = above - 1, first + entries
    own, flat = own.ravel(), vectors.reshape(-1, size)

    best, found = np.full(len(flat), _NONE), np.zeros(len(flat), np.int64)
    row = np.arange(len(flat))
    while len(row):
        up = np.where(above < last, sums[np.minimum(above, len(sums) - 1)] - own, _NONE)
        down = np.where(below >= first, own - sums[np.maximum(below, 0)], _NONE)
        gap = np.minimum(up, down)
        near = best[row]
        # An unbounded best distance stands for none: the first entry is always looked at.
        on = (gap != _NONE) & ((near == _NONE) | (np.where(gap == _NONE, 0, gap) ** 2 <= np.where(near == _NONE, 0, near) * size))
        row, own, above, below, first, last, near = (x[on] for x in (row, own, above, below, first, last, near))
        rising = (up <= down)[on]
        at = np.where(rising, above, below)
        distance = ((flat[row] - by_sum[at]) ** 2).sum(1)
        better = (distance < near) | ((distance == near) & (order[at] < found[row]))
        best[row[better]], found[row[better]] = distance[better], order[at[better]]
        above, below = above + rising, below - ~rising
    return found.reshape(-1, parts), best.reshape(-1, parts)


def _blocks(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as integers, cut into parts."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            block = batch.slice(at, _ROWS)
            flat = pc.cast(block.column("vector").flatten(), pa.float64()).to_numpy(zero_copy_only=False)
            yield block, np.floor(flat * _SCALE).astype(np.int64).reshape(block.num_rows, parts, -1)


def _part_sums(books: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (slot, many, sums): how many parts of a task are nearest to each used entry, and their sums."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, size = books.shape
        many, sums = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, size), np.int64)
        for _, vectors in _blocks(batches, parts):
            slot = (nearest(vectors, books)[0] + np.arange(parts) * entries).ravel()
            many += np.bincount(slot, minlength=len(many))
            np.add.at(sums, slot, vectors.reshape(-1, size))
        used = np.flatnonzero(many)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1) * size, pa.int32()), pa.array(sums[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(many[used]), lists], names=["slot", "many", "sums"])

    return add


def _codes(books: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the vector by its code and its squared distance to what the code stands for."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = len(books)
        for block, vectors in _blocks(batches, parts):
            found, distance = nearest(vectors, books)
            digits = found.astype(np.uint8).tobytes().hex()
            codes = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            kept = [c for c in block.schema.names if c != "vector"]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in kept), pa.array(codes, pa.string()), pa.array(distance.sum(1))], names=[*kept, "code", "error"]
            )

    return encode


def usable(vector: Column, parts: int, size: int) -> Column:
    """Whether the vector has ``parts * size`` components, all of them finite and small enough to be exact."""
    limit = _limit(parts, size) / _SCALE
    return F.coalesce((F.size(vector) == parts * size) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < limit)), F.lit(False))


def _vectors(table: DataFrame, vector_col: str, books: np.ndarray, *others: Column) -> DataFrame:
    parts, _, size = books.shape
    return table.where(usable(F.col(vector_col), parts, size)).select(*others, F.col(vector_col).alias("vector"))


def fit_codebooks(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2
) -> np.ndarray:
    """Codebooks for the table's vectors: integers in the shape (parts, entries, components).

    They start as the parts of the usable vectors with the smallest ids. In
    each round every entry becomes the mean, rounded down, of the parts nearest
    to it; an entry without parts stays. All usable vectors take part.

    The vector length is that of the smallest id whose vector has finite
    components only. Vectors that are null, of another length, or hold a null,
    non-finite or huge component (from half a million on, for 64 components)
    are left out. With fewer vectors than ``entries`` the codebooks are as
    short; without any they are empty. At most 256 entries fit a code.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    first_ids = [F.col(id_col).asc_nulls_last(), vector]
    one = table.where((F.size(vector) > 0) & finite).orderBy(*first_ids).select(F.size(vector)).first()
    if one is None:
        return np.zeros((parts, 0, 1), np.int64)
    if one[0] % parts:
        raise ValueError(f"vectors of {one[0]} components cannot be cut into {parts} equal parts")
    size = one[0] // parts
    starts = table.where(usable(vector, parts, size)).orderBy(*first_ids).limit(entries).select(vector).collect()
    books = np.floor(np.array([r[0] for r in starts], float) * _SCALE).astype(np.int64).reshape(-1, parts, size).swapaxes(0, 1)
    books = np.ascontiguousarray(books)
    if not len(starts):
        return books
    for _ in range(rounds):
        sums = _vectors(table, vector_col, books).mapInArrow(_part_sums(books), "slot long, many long, sums array<long>")
        totals = sums.groupBy("slot").agg(F.sum("many"), *(F.sum(F.col("sums")[i]) for i in range(size))).collect()
        books = books.copy()
        for slot, many, *total in totals:  # at most one row for each entry
            books[slot // books.shape[1], slot % books.shape[1]] = [t // many for t in total]
    return books


def encode(table: DataFrame, books: np.ndarray, keep: dict[str, str], vector_col: str = "embedding") -> DataFrame:
    """For each usable vector: the ``keep`` columns, ``code`` and ``error``.

    ``keep`` maps columns of the table to their names in the result. ``code``
    has two hex digits for each part; ``error`` is the squared distance between
    the vector and the entries that its code names, in 256ths squared. Rows that
    ``fit_codebooks`` leaves out have no row here; repeated rows are coded alike.
    """
    others = [F.col(c).alias(name) for c, name in keep.items()]
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in table.select(*others).schema]
    rows = _vectors(table, vector_col, books, *others)
    if not books.shape[1]:
        rows = rows.limit(0)
    return rows.mapInArrow(_codes(books), ", ".join([*types, "code string", "error long"]))


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
