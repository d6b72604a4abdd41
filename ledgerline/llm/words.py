"""Words and word shingles of whole Arrow text columns, without per-word Python.

Texts are handled as one buffer of UTF-8 bytes. A word is a maximal run of
bytes from a 256-entry class table; since every byte of a multi-byte
character is 0x80 or more, such classes never cut a character. Words get
64-bit polynomial hashes from one running sum over the buffer, and shingles
are hashed from the hashes of their words. All arrays are sized by the piece
of text in hand (see ``pieces``), so memory stays bounded for any table.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
#: Digits, letters (a-z, to be used after lower-casing) and all non-ASCII characters.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
#: Everything but the space and the control characters tab to carriage return.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: A-Z to a-z; all other bytes stay.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 0x20, _BYTES).astype(np.uint8)

_SEED = np.random.Generator(np.random.PCG64(20240229))
_CODE = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 20
_STEP = 0xD1342543DE82EF95
_powers: list[np.ndarray] = []


class Words(NamedTuple):
    """Words of a run of texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray  # the texts' bytes, one after the other
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) <= n:
        size = 1 << max(20, int(n).bit_length())
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size + 1, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[:] = tables
    return _powers[0], _powers[1]


def release_memory() -> None:
    """Give freed memory back to the system, which idle Python workers would otherwise keep."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(ctypes.CDLL(None), "malloc_trim"):
        ctypes.CDLL(None).malloc_trim(0)


def pieces(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``most_bytes`` of text, never inside a row."""
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)
    release_memory()


class Numbering:
    """Numbers words by their hashes in the order in which they are added, in flat arrays."""

    def __init__(self):
        self.hashes = np.zeros(0, np.uint64)  # ascending
        self.numbers = np.zeros(0, np.int32)

    def __len__(self) -> int:
        return len(self.hashes)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes, given in ascending order, that have no number yet."""
        at = np.searchsorted(self.hashes, hashes)
        there = at < len(self.hashes)
        there[there] = self.hashes[at[there]] == hashes[there]
        return np.flatnonzero(~there)

    def add(self, hashes: np.ndarray) -> None:
        """Number these missing hashes, given in ascending order."""
        at = np.searchsorted(self.hashes, hashes)
        self.numbers = np.insert(self.numbers, at, np.arange(len(hashes), dtype=np.int32) + np.int32(len(self)))
        self.hashes = np.insert(self.hashes, at, hashes)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of known hashes."""
        return self.numbers[np.searchsorted(self.hashes, hashes)]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets where each begins; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, classes: np.ndarray, cut: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """Words of the given byte class in every text, after lower-casing A-Z.

    With ``cut``, words are also cut between a byte of one of its two classes
    and a neighbour of the other.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = classes[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[heads]
    stops = inside[:-1] & ~inside[1:]
    if cut is not None:
        one, other = cut[0][data], cut[1][data]
        between = (one[:-1] & other[1:]) | (other[:-1] & one[1:])
        begins[1:] |= between
        stops[:-1] |= between
    stops[heads[1:] - 1] = inside[heads[1:] - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands."""
    out = np.empty(len(words.starts), np.uint64)
    at = 0
    while at < len(out):
        begin = words.starts[at]
        to = max(at + 1, int(np.searchsorted(words.ends, begin + _BLOCK, side="right")))
        end = words.ends[to - 1]
        power, inverse = _power_tables(int(end - begin))
        total = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(_CODE[words.data[begin:end]] * power[: end - begin], out=total[1:])
        local = words.starts[at:to] - begin
        out[at:to] = (total[words.ends[at:to] - begin] - total[local]) * inverse[local]
        at = to
    return mix(out)


def run_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of the k consecutive words from each word on, whatever texts they belong to."""
    total = np.zeros(max(len(hashes) - k + 1, 0), np.uint64)
    factor = 1
    for j in range(k):
        factor = factor * _STEP % 2**64
        total += hashes[j : j + len(total)] * np.uint64(factor)
    return mix(total)


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of k consecutive words of each text, and where each text's begin.

    A text of fewer than k words, but not none, gives one shingle of all its words.
    """
    counts = np.diff(first)
    usable = np.maximum(counts - k + 1, 0)
    few = np.flatnonzero((counts > 0) & (counts < k))
    usable[few] = 1
    begins = np.concatenate([[0], np.cumsum(usable)])
    position = np.arange(begins[-1]) - np.repeat(begins[:-1] - first[:-1], usable)
    runs = run_hashes(hashes, k)
    if not len(few):
        return runs[position], begins
    wholes = counts[few].astype(np.uint64)
    factor = 1
    for j in range(k - 1):
        factor = factor * _STEP % 2**64
        has = counts[few] > j
        wholes[has] += hashes[first[few[has]] + j] * np.uint64(factor)
    out = np.zeros(len(position), np.uint64)
    whole = np.zeros(len(position), bool)
    whole[begins[few]] = True
    out[~whole] = runs[position[~whole]]
    out[whole] = mix(wholes)
    return out, begins


def distinct_per_row(hashes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and where each text's begin."""
    hashes = hashes.copy()
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[begins[:-1][np.diff(begins) > 0]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[begins]


def list_array(values: np.ndarray, begins: np.ndarray) -> pa.ListArray:
    """An Arrow list per text from flat values."""
    return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(values))


def group_hashes(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A hash of each group of consecutive words; ``begins`` has where groups begin, and none is empty."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    sizes = np.diff(np.append(begins, len(hashes)))
    place = np.arange(len(hashes)) - np.repeat(begins, sizes)
    powers, _ = _power_tables(int(sizes.max()))
    return mix(np.add.reduceat(hashes * powers[place], begins) + sizes.astype(np.uint64))
