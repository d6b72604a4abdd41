"""XML client documents as nested values, and their flattening.

A delivered XML file has a root (``Clients``) holding one ``Client`` per
record. Each client has leaves ``Id_Client`` and ``HTT_TVA`` and one or more
``MetaData`` subtrees of ``MetaTransaction`` blocks with leaves ``Ville``,
``Date_End_contrat``, ``TypeProd`` and repeated ``produit``.

Documents are parsed whole with a strict parser, in batches of an Arrow UDF:
Spark's own XML functions keep only the tags of a given schema, lose the order
of different tags, and accept text after the root. Here every leaf tag of a
block is kept, in document order, and a document that is not well formed is
flagged instead of failing the job. Leaf text is trimmed; attributes, namespace
prefixes and text between child tags are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.deploy import ship_package

_BLOCK = "struct<Ville:string,Date_End_contrat:string,TypeProd:string,produit:array<string>>"
_CLIENT = f"struct<Id_Client:array<string>,HTT_TVA:array<string>,MetaData:array<array<{_BLOCK}>>>"
_PARSED = f"array<struct<client:{_CLIENT},metadata_json:string,metadata_lists:string>>"


def _tree(body: str) -> tuple[str, list, list[str]]:
    """The root element as (local name, child elements, texts); an ``ExpatError`` if not well formed."""
    top: tuple[str, list, list[str]] = ("", [], [])
    path = [top]

    def start(name: str, _attributes: dict) -> None:
        element = (name.rpartition(":")[2], [], [])
        path[-1][1].append(element)
        path.append(element)

    parser = expat.ParserCreate(encoding="utf-8")
    parser.StartElementHandler = start
    parser.EndElementHandler = lambda _name: path.pop()
    parser.CharacterDataHandler = lambda text: path[-1][2].append(text)
    parser.Parse(body.encode(), True)
    return top[1][0]


def _leaves(element: tuple) -> dict[str, list[str]]:
    """Trimmed texts of the element's children by tag, tags in order of their first occurrence."""
    out: dict[str, list[str]] = {}
    for name, _children, texts in element[1]:
        out.setdefault(name, []).append("".join(texts).strip())
    return out


def _client(element: tuple) -> dict:
    texts = _leaves(element)
    subtrees = [
        [_leaves(block) for block in child[1] if block[0] == "MetaTransaction"] for child in element[1] if child[0] == "MetaData"
    ]
    first = lambda block, tag: block.get(tag, [None])[0]
    blocks = [
        [{t: first(b, t) for t in ("Ville", "Date_End_contrat", "TypeProd")} | {"produit": b.get("produit", [])} for b in subtree]
        for subtree in subtrees
    ]
    lists = single = None
    if subtrees:
        text = lambda blocks: json.dumps({"MetaTransaction": blocks}, ensure_ascii=False, separators=(",", ":"))
        lists = text(subtrees[-1])
        single = text([{tag: v[0] if len(v) == 1 else v for tag, v in block.items()} for block in subtrees[-1]])
    client = {"Id_Client": texts.get("Id_Client", []), "HTT_TVA": texts.get("HTT_TVA", []), "MetaData": blocks}
    return {"client": client, "metadata_json": single, "metadata_lists": lists}


def _in_pieces(records: Callable[[list], list], most_characters: int = 1 << 20) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    """A function that parses texts a piece at a time, as parsed documents take many times the memory of their text.

    ``records`` makes a document's result from the elements under its root.
    Texts that are NULL or not well formed give None.
    """

    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for bodies in batches:
            out, characters = [], 0
            for body in bodies:
                try:
                    out.append(None if body is None else records(_tree(body)[1]))
                except expat.ExpatError:
                    out.append(None)
                characters += len(body or "")
                if characters >= most_characters:
                    yield pd.Series(out, dtype=object)
                    out, characters = [], 0
            yield pd.Series(out, dtype=object)

    return parse


def _parser(row_tag: str):
    parse = _in_pieces(lambda elements: [_client(x) for x in elements if x[0] == row_tag])
    return F.pandas_udf(parse, _PARSED, F.PandasUDFType.SCALAR_ITER).asNondeterministic()  # so that no filter runs the parser again


def _value(element: tuple):
    """Trimmed text of a leaf, else the children by tag, those of a repeated tag in a list."""
    if not element[1]:
        return "".join(element[2]).strip()
    out: dict[str, list] = {}
    for child in element[1]:
        out.setdefault(child[0], []).append(_value(child))
    return {tag: v[0] if len(v) == 1 else v for tag, v in out.items()}


def _named_fields(element: tuple) -> list[dict]:
    """The record's fields as (name, value): the first of each tag, and the last MetaData as in ``nested_to_json``."""
    fields: dict[str, str] = {}
    for child in element[1]:
        if child[0].lower() == "metadata":
            fields[child[0]] = _client(("", [("MetaData", *child[1:])], []))["metadata_json"]
        elif child[0] not in fields:
            value = _value(child)
            fields[child[0]] = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return [{"name": name, "value": value} for name, value in fields.items()]


def xml_named_fields(body: Column) -> Column:
    """Every element under the root as a list of (name, value) fields, NULL for a text that is not well formed.

    A leaf's value is its trimmed text, that of an element with children their
    JSON text.
    """
    parse = _in_pieces(lambda elements: [_named_fields(x) for x in elements])
    fields = F.pandas_udf(parse, "array<array<struct<name:string,value:string>>>", F.PandasUDFType.SCALAR_ITER)
    return fields.asNondeterministic()(body)


def parse_documents(df: DataFrame, body: str = "body", row_tag: str = "Client") -> DataFrame:
    """Add ``_doc`` (the root's ``row_tag`` children) and ``parsed_ok`` for an XML text column."""
    ship_package(df.sparkSession)
    return df.withColumn("_doc", _parser(row_tag)(F.col(body))).withColumn("parsed_ok", F.col("_doc").isNotNull())


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def xml_parse_column(df: DataFrame, body: str = "body", key: str = "file_id", row_tag: str = "Client") -> DataFrame:
    """(key, parsed_ok, clients): each document's clients in document order.

    ``clients`` is NULL when the document is not well formed, and empty for
    an empty root.
    """
    return parse_documents(df, body, row_tag).select(key, "parsed_ok", F.col("_doc.client").alias("clients"))


def xml_explode_records(parsed: DataFrame, key: str = "file_id") -> DataFrame:
    """One row per client of each well-formed document: key, 1-based position, client."""
    return parsed.where("parsed_ok").select(
        key, F.posexplode("clients").alias("_pos", "client")
    ).select(key, (F.col("_pos") + 1).cast("int").alias("position"), "client")


def explode_record_ids(parsed: DataFrame, key: str = "file_id") -> DataFrame:
    """(key, position, Id_Client, HTT_TVA): first text of each leaf."""
    rows = xml_explode_records(parsed, key)
    return rows.select(
        key,
        "position",
        F.get("client.Id_Client", 0).alias("Id_Client"),
        F.get("client.HTT_TVA", 0).alias("HTT_TVA"),
    )


def last_metadata(client: Column) -> Column:
    """The last MetaData subtree (a list of blocks), NULL when there is none."""
    return F.try_element_at(client.getField("MetaData"), F.lit(-1))


def xml_repeated_tags(rows: DataFrame, key: str = "file_id") -> DataFrame:
    """Per client: MetaTransaction count, joined products and product count."""
    blocks = last_metadata(F.col("client"))
    products = F.coalesce(
        F.flatten(F.transform(blocks, lambda b: b.getField("produit"))), _empty_strings()
    )
    return rows.select(
        key,
        "position",
        F.when(blocks.isNull(), F.lit(0)).otherwise(F.size(blocks)).cast("int").alias("entries"),
        F.array_join(products, ",").alias("products"),
        F.size(products).cast("int").alias("product_count"),
    )


def raw_clients(parsed: DataFrame, key: str = "file_id") -> DataFrame:
    """(key, position, client, metadata_json, metadata_lists) for each client of well-formed documents."""
    return (
        parsed.where("parsed_ok")
        .select(key, F.posexplode("_doc").alias("_pos", "_record"))
        .select(key, (F.col("_pos") + 1).cast("int").alias("position"), "_record.*")
    )


def nested_to_json(clients: DataFrame, key: str = "file_id", collapse_singletons: bool = True) -> DataFrame:
    """(key, position, metadata_json) for each client of ``raw_clients``.

    The compact JSON text ``{"MetaTransaction":[...]}`` of the last MetaData
    subtree, NULL when there is none. Blocks keep document order and have all
    their leaf tags; one seen once in a block is a string, a repeated one an
    array of strings (with ``collapse_singletons=False`` every leaf is an
    array, which suits readers that parse with an array schema).
    """
    text = "metadata_json" if collapse_singletons else "metadata_lists"
    return clients.select(key, "position", F.col(text).alias("metadata_json"))


def flatten_record(clients: DataFrame, key: str | None = "file_id") -> DataFrame:
    """One text per field: first Id_Client and HTT_TVA, JSON of the last MetaData."""
    keep = [key, "position"] if key else []
    return clients.select(
        *keep,
        F.get("client.Id_Client", 0).alias("Id_Client"),
        F.get("client.HTT_TVA", 0).alias("HTT_TVA"),
        F.col("metadata_json").alias("MetaData"),
    )
