"""Brute-force XML client records with Python's DOM parser, for tests."""

from __future__ import annotations

import json
import xml.dom.minidom as minidom
from xml.parsers.expat import ExpatError


def _local(name: str) -> str:
    return name.split(":")[-1]


def _elements(node):
    return [c for c in node.childNodes if c.nodeType == c.ELEMENT_NODE]


def _text(node) -> str:
    parts = []
    for c in node.childNodes:
        if c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE):
            parts.append(c.data)
    return "".join(parts).strip()


def parse_clients(body: str, row_tag: str = "Client"):
    """None when not well formed, else a list of clients as nested dicts.

    A client is {"Id_Client": [texts], "HTT_TVA": [texts], "MetaData": [[block, ...], ...]}
    where a block maps each leaf tag to its list of texts, in document order.
    """
    try:
        doc = minidom.parseString(body.encode("utf-8"))
    except ExpatError:
        return None
    clients = []
    for child in _elements(doc.documentElement):
        if _local(child.tagName) != row_tag:
            continue
        rec = {"Id_Client": [], "HTT_TVA": [], "MetaData": []}
        for field in _elements(child):
            name = _local(field.tagName)
            if name in ("Id_Client", "HTT_TVA"):
                rec[name].append(_text(field))
            elif name == "MetaData":
                blocks = []
                for block in _elements(field):
                    if _local(block.tagName) != "MetaTransaction":
                        continue
                    leaves: dict[str, list[str]] = {}
                    for leaf in _elements(block):
                        leaves.setdefault(_local(leaf.tagName), []).append(_text(leaf))
                    blocks.append(leaves)
                rec["MetaData"].append(blocks)
        clients.append(rec)
    return clients


def metadata_json(client) -> dict | None:
    """The parsed JSON object expected for the client's last MetaData."""
    if not client["MetaData"]:
        return None
    blocks = []
    for leaves in client["MetaData"][-1]:
        blocks.append({k: (v[0] if len(v) == 1 else v) for k, v in leaves.items()})
    return {"MetaTransaction": blocks}


def _first(values):
    return values[0] if values else None


def flat(client):
    """(Id_Client, HTT_TVA, MetaData as parsed JSON)."""
    return _first(client["Id_Client"]), _first(client["HTT_TVA"]), metadata_json(client)


def as_json_value(text):
    return None if text is None else json.loads(text)
