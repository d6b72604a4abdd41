"""Removing given clients' records from delivered files, leaving all else as written.

A file's text is cut where its records begin and end, and put together again
without the erased ones. So values, order, repeats, line ends and everything
around the records stay as they were delivered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterable, Iterator
from typing import NamedTuple
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.deploy import ship_package

ID = "Id_Client"
_RECORD = "Client"
_SPACE = re.compile(r"[ \t\r\n]*")


class Erased(NamedTuple):
    """A file's text without the erased records, and what became of its records."""

    body: str | None
    erased: int
    kept: int
    withheld: list[str]


def whole_number(text: str) -> int | None:
    """The id as a whole number, white space around it ignored, None if it is none."""
    return int(text) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", text, re.ASCII) else None


def _lines(body: str) -> tuple[list[str], list[str]]:
    """The lines with their ends (CR LF or LF), and without them."""
    ended = re.findall(r"[^\n]*\n|[^\n]+", body)
    return ended, [line.removesuffix("\n").removesuffix("\r") for line in ended]


def erase_csv(body: str, delimiter: str, ids: Collection[int]) -> Erased:
    """Lines after the header, the first line that is not empty, whose id matches are left out."""
    ended, lines = _lines(body)
    places, out, erased, kept = None, [], 0, 0
    for full, line in zip(ended, lines, strict=True):
        if line and places is None:
            places = [i for i, name in enumerate(line.split(delimiter)) if name.lower() == ID.lower()]
        elif line:
            values = line.split(delimiter)
            if any(i < len(values) and whole_number(values[i]) in ids for i in places):
                erased += 1
                continue
            kept += 1
        out.append(full)
    return Erased("".join(out), erased, kept, [])


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


class _Object(list):
    """A JSON object as its (key, value) pairs, so that repeated keys are all seen."""


_DECODER = json.JSONDecoder(object_pairs_hook=_Object, parse_constant=_no_number, parse_int=str, parse_float=str)


def _names_client(record: _Object, ids: Collection[int]) -> bool:
    return any(key.lower() == ID.lower() and isinstance(value, str) and whole_number(value) in ids for key, value in record)


def _array(body: str) -> list[tuple[int, int, object]] | None:
    """(begin, end, value) of the elements if the text is one JSON array, else None."""
    at = _SPACE.match(body).end()
    if body[at : at + 1] != "[":
        return None
    elements, at = [], _SPACE.match(body, at + 1).end()
    try:
        while body[at : at + 1] != "]" or elements:
            value, end = _DECODER.raw_decode(body, at)
            elements.append((at, end, value))
            at = _SPACE.match(body, end).end()
            if body[at : at + 1] == "]":
                break
            if body[at : at + 1] != ",":
                return None
            at = _SPACE.match(body, at + 1).end()
    except (ValueError, RecursionError):
        return None
    return elements if _SPACE.fullmatch(body, at + 1) else None


def erase_json(body: str, ids: Collection[int]) -> Erased:
    """Objects of an array, or of one line each, whose id matches are left out.

    In a file of lines, those that are not empty and no complete object are withheld.
    """
    elements = _array(body)
    if elements is not None:
        gone = [isinstance(v, _Object) and _names_client(v, ids) for _, _, v in elements]
        kept = sum(isinstance(v, _Object) for _, _, v in elements) - sum(gone)
        if not any(gone):
            return Erased(body, 0, kept, [])
        left = [e for e, g in zip(elements, gone, strict=True) if not g]
        # Each record but the last is followed by what stood between it and the next one.
        between = body[elements[0][1] : elements[1][0]] if len(elements) > 1 else ""
        middle = between.join(body[a:b] for a, b, _ in left)
        return Erased(body[: elements[0][0]] + middle + body[elements[-1][1] :], sum(gone), kept, [])
    out, withheld, erased, kept = [], [], 0, 0
    for full, line in zip(*_lines(body), strict=True):
        if line:
            try:
                record = _DECODER.decode(line)
            except (ValueError, RecursionError):
                record = None
            if not isinstance(record, _Object):
                withheld.append(line)
                continue
            if _names_client(record, ids):
                erased += 1
                continue
            kept += 1
        out.append(full)
    return Erased("".join(out), erased, kept, withheld)


def erase_xml(body: str, ids: Collection[int]) -> Erased:
    """``Client`` elements under the root of which any id matches are left out; a text not well formed is withheld."""
    data = body.encode()
    records: list[list] = []  # begin, end, texts of the ids
    path: list[str] = []
    texts: list[str] = []
    parser = expat.ParserCreate(encoding="utf-8")

    def start(name: str, _attributes: dict) -> None:
        path.append(name.rpartition(":")[2])
        if len(path) == 2 and path[1] == _RECORD:
            records.append([parser.CurrentByteIndex, None, []])
        texts.clear()

    def end(_name: str) -> None:
        if len(path) == 3 and path[1:] == [_RECORD, ID]:
            records[-1][2].append("".join(texts))
        if len(path) == 2 and path[1] == _RECORD:
            at = parser.CurrentByteIndex  # of the end tag, or of an element that closes itself
            records[-1][1] = data.index(b">", at) + 1 if data[at : at + 2] == b"</" else _tag_end(data, at)
        path.pop()

    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, texts.append
    try:
        parser.Parse(data, True)
    except expat.ExpatError:
        return Erased(None, 0, 0, [body])
    out, at, erased = [], 0, 0
    for begin, finish, own in records:
        if any(whole_number(text) in ids for text in own):
            out.append(data[at:begin])
            at, erased = finish, erased + 1
    return Erased(b"".join([*out, data[at:]]).decode(), erased, len(records) - erased, [])


def _tag_end(data: bytes, at: int) -> int:
    """Where the tag that begins here ends; a ``>`` in an attribute's quotes does not count."""
    return re.compile(rb"""(?:[^>"']|"[^"]*"|'[^']*')*>""").match(data, at).end()


def _eraser(ids: frozenset[int]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def erase(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # one file at a time
                row = batch.slice(i, 1)
                kind, delimiter, body = (row.column(c)[0].as_py() for c in ("source_kind", "delimiter", "body"))
                body = body or ""
                if kind == "csv":
                    found = erase_csv(body, delimiter or ",", ids)
                else:
                    found = erase_json(body, ids) if kind == "json" else erase_xml(body, ids)
                columns = [row.column(c) for c in row.schema.names if c not in ("delimiter", "body")]
                new = [
                    pa.array([found.body], pa.string()),
                    pa.array([found.erased], pa.int64()),
                    pa.array([found.kept], pa.int64()),
                    pa.array([found.withheld], pa.list_(pa.string())),
                ]
                names = [c for c in row.schema.names if c not in ("delimiter", "body")]
                yield pa.RecordBatch.from_arrays([*columns, *new], names=[*names, "body", "erased", "kept", "withheld"])

    return erase


def erase_clients(files: DataFrame, ids: Collection[int]) -> DataFrame:
    """Each file's text without the records of the given clients.

    ``files`` has ``source_kind`` (csv, json or xml), ``delimiter`` and
    ``body``; other columns stay. Adds ``erased`` and ``kept`` (records) and
    ``withheld``: lines that are no complete JSON object, or the text of an XML
    file that is not well formed, whose ``body`` is then NULL. Ids match as
    whole numbers, so that 0010001 is client 10001.
    """
    ship_package(files.sparkSession)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.drop("delimiter", "body").schema)
    return files.mapInArrow(_eraser(frozenset(ids)), f"{schema}, body string, erased long, kept long, withheld array<string>")
