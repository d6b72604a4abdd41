"""Line deduplication: runs of lines that an earlier document has already.

Winnowing over line hashes. Every run of ``gram`` lines is hashed, and of each
``window`` consecutive hashes the smallest is a fingerprint. Equal runs of
gram + window - 1 lines therefore always have a fingerprint in common. A
fingerprint's first occurrence may stand among other lines than a later one, so
each is also taken together with the lines of the windows that chose it. Both
are joined with their first occurrence, the match is extended both ways as far
as the lines agree, and the later run is deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as w
from ledgerline.workspace import checkpoint_root


def _fingerprints(
    gram: int, window: int, long_line: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, version, lines, numbers, prints, places): line hashes, their line numbers, fingerprints and where they are."""

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in w.pieces(batch, "text"):
                words = w.split_words(piece.column("text"), w.NOT_SPACE)
                rows = words.rows
                breaks = np.flatnonzero(words.data == 0x0A)
                line = np.searchsorted(breaks, words.starts)
                fresh = np.ones(len(rows), bool)
                fresh[1:] = (line[1:] != line[:-1]) | (rows[1:] != rows[:-1])
                begins = np.flatnonzero(fresh)
                hashes = w.group_hashes(w.word_hashes(words), begins)
                sizes = np.diff(np.append(begins, len(rows)))
                first = np.searchsorted(rows[begins], np.arange(piece.num_rows + 1))
                _, offsets = w.text_bytes(piece.column("text"))
                number = line[begins] - np.searchsorted(breaks, offsets[rows[begins]])

                runs = w.run_hashes(hashes, gram)
                ends = np.repeat(first[1:], np.diff(first))
                inside = np.arange(len(runs)) + gram <= ends[: len(runs)]
                chosen = np.zeros(len(hashes), bool)
                windows = np.zeros(0, np.int64)
                rank = np.where(inside, runs, np.uint64(2**64 - 1))
                if len(rank) >= window:
                    least = np.lib.stride_tricks.sliding_window_view(rank, window).argmin(axis=1) + np.arange(len(rank) - window + 1)
                    whole = np.arange(len(least)) + window - 1 + gram <= ends[: len(least)]
                    chosen[least[whole]] = True
                    windows = np.flatnonzero(whole)
                # Texts with fewer runs than a window: all of them.
                few = np.repeat(np.diff(first) < gram + window - 1, np.diff(first))
                chosen[: len(runs)] |= few[: len(runs)] & inside
                at = np.flatnonzero(chosen)
                alone = np.flatnonzero(sizes >= long_line)
                places = np.concatenate([at, windows, alone])
                prints = np.concatenate([runs[at], w.run_hashes(hashes, gram + window - 1)[windows], hashes[alone]])
                order = np.argsort(places, kind="stable")
                places, prints = places[order], prints[order]
                cuts = np.searchsorted(places, first)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": piece.column("id"),
                        "version": piece.column("version"),
                        "lines": w.list_array(hashes.view(np.int64), first),
                        "numbers": w.list_array(number.astype(np.int32), first),
                        "prints": w.list_array(prints.view(np.int64), cuts),
                        "places": w.list_array((places - np.repeat(first[:-1], np.diff(cuts))).astype(np.int32), cuts),
                    }
                )

    return choose


def _agreeing(own: np.ndarray, old: np.ndarray) -> int:
    """How many elements agree before the first that differ, or before the shorter one ends."""
    most = min(len(own), len(old))
    at, step = 0, 16
    while at < most:
        end = min(at + step, most)
        differ = np.flatnonzero(own[at:end] != old[at:end])
        if len(differ):
            return at + int(differ[0])
        at, step = end, 2 * step
    return most


def _runs(own: np.ndarray, old: np.ndarray, matches: list[dict], widest: int) -> Iterator[tuple[int, int]]:
    """Runs of equal lines (first, end) around matched places; a match is at most ``widest`` lines."""
    done = 0
    for a, b in sorted((m["place"], m["other_place"]) for m in matches):
        if a + widest <= done:
            continue
        end = a + _agreeing(own[a:], old[b:])
        yield a - _agreeing(own[:a][::-1], old[:b][::-1]), end
        done = max(done, end)


def _extend(widest: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, version, runs): what two texts have in common around their matches, as numbers of lines."""

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            columns = (batch.column(c) for c in ("lines", "numbers", "other_lines", "matches"))
            for lines, numbers, other, matches in zip(*columns, strict=True):
                number = numbers.values.to_numpy()
                found = _runs(lines.values.to_numpy(), other.values.to_numpy(), matches.as_py(), widest)
                out.append([{"first": int(number[a]), "last": int(number[b - 1])} for a, b in found])
            runs = pa.array(out, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("version"), runs], names=["id", "version", "runs"])

    return extend


def _delete(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, text, n_lines, n_deleted, carried) without the lines of the given runs."""
    for batch in batches:
        texts, counts, deleted = [], [], []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
            lines = text.split("\n") if text is not None else []
            gone = np.zeros(len(lines), bool)
            for run in runs or ():
                gone[run["first"] : run["last"] + 1] = True
            texts.append("\n".join(x for x, out in zip(lines, gone, strict=True) if not out) if runs else text)
            counts.append(len(lines))
            deleted.append(int(gone.sum()))
        yield pa.RecordBatch.from_pydict(
            {
                "id": batch.column("id"),
                "text": pa.array(texts, pa.string()),
                "n_lines": pa.array(counts, pa.int32()),
                "n_deleted": pa.array(deleted, pa.int32()),
                "carried": batch.column("carried"),
            }
        )


def without_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    gram: int = 2,
    window: int = 2,
    long_line: int = 10,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """For each document: (id, text without repeated runs, n_lines, n_deleted), and the columns ``carry``.

    Lines are equal if they have the same words, whatever their case (A-Z) and
    white space; lines without words are passed over, and go only with a run
    around them. A run is deleted if it occurs earlier, in a document with a
    smaller id or further up in the same one. Runs of fewer than ``gram`` lines
    stay, unless a line of ``long_line`` words or more is among them; of
    gram + window - 1 lines and more, none is missed.

    A null text stays null, an emptied one becomes ''. Rows that repeat an id
    and its text share one fate. A row without an id keeps its lines and
    costs no other row any. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    text = F.col(text_col)
    carried = F.struct(*carry) if carry else F.struct(F.lit(0).alias("none"))
    carried_type = docs.select(carried.alias("c")).schema[0].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("version"), carried.alias("carried"))
    columns = f"id {id_type}, version long, lines array<long>, numbers array<int>, prints array<long>, places array<int>"
    found = texts.drop("carried").mapInArrow(_fingerprints(gram, window, long_line), columns).checkpoint()
    key = ["id", "version"]
    prints = (
        found.where("id is not null")
        .select(*key, F.explode(F.arrays_zip("prints", "places")).alias("x"))
        .select(*key, F.col("x.prints").alias("print"), F.col("x.places").alias("place"))
    )
    # Stored, so that the join can deal a very common line to several tasks.
    first = (
        prints.groupBy("print")
        .agg(F.min(F.struct(*key, "place")).alias("o"), F.count(F.lit(1)).alias("many"))
        .where("many > 1")
        .select("print", *(F.col(f"o.{c}").alias(f"other_{c}") for c in (*key, "place")))
        .checkpoint()
    )
    itself = F.expr("id = other_id and version = other_version and place = other_place")
    matches = (
        prints.join(first, "print")
        .where(~itself)
        .groupBy(*key, "other_id", "other_version")
        .agg(F.collect_set(F.struct("place", "other_place")).alias("matches"))
    )
    lines = found.select(*key, "lines", "numbers").dropDuplicates(key)
    other = found.select(*(F.col(c).alias(f"other_{c}") for c in (*key, "lines")))
    runs = (
        matches.join(lines, key)
        .join(other, ["other_id", "other_version"])
        .select(*key, "lines", "numbers", "other_lines", "matches")
        .mapInArrow(_extend(gram + window - 1), f"id {id_type}, version long, runs array<struct<first: int, last: int>>")
        .groupBy(*key)
        .agg(F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs"))
    )
    return (
        texts.join(runs, key, "left")
        .select("id", "text", "runs", "carried")
        .mapInArrow(_delete, f"id {id_type}, text string, n_lines int, n_deleted int, carried {carried_type}")
        .select(F.col("id").alias(id_col), F.col("text").alias(text_col), "n_lines", "n_deleted", *(F.col(f"carried.{c}") for c in carry))
    )
