"""XML document parsing and flattening against a brute-force DOM walk."""

from __future__ import annotations

import json

import duckdb
import pandas as pd
import pytest

from ledgerline.operators import nested
from ledgerline.plans import landing_tables
from tests.xml_reference import as_json_value, flat, parse_clients

# Made-up documents covering the dirty cases of delivered files.
EDGE_DOCS = [
    (
        1,
        """<?xml version="1.0" encoding="UTF-8"?>
<Clients>
  <Client seq="1">stray text
    <Id_Client type="a"> 007 </Id_Client>
    <Id_Client>8</Id_Client>
    <HTT_TVA></HTT_TVA>
    <MetaData>
      <MetaTransaction><x:Ville xmlns:x="urn:x"> Quai &amp; Port </x:Ville><Date_End_contrat>2020-01-01 00:00:00</Date_End_contrat></MetaTransaction>
      <MetaTransaction><TypeProd>L</TypeProd><produit>a</produit><produit> b "q" \\ </produit></MetaTransaction>
    </MetaData>
    <MetaData><MetaTransaction><Ville>Second</Ville><Old_Date_End_contrat>2021-01-01 00:00:00</Old_Date_End_contrat></MetaTransaction></MetaData>
  </Client>
  <Client><Id_Client>9</Id_Client><HTT_TVA/></Client>
  <Client><HTT_TVA>1|0</HTT_TVA><MetaData><MetaTransaction><TypeProd>T</TypeProd><produit>solo</produit></MetaTransaction></MetaData></Client>
</Clients>""",
    ),
    (2, "<Clients>\n</Clients>"),
    (3, "<Clients><Client><Id_Client>1</Id_Client></Clients>"),
    (4, "<Clients><Client><Id_Client>1</Id_Client></Client><Client><Id_Client>2</Id_Client>"),
    (
        5,
        "<Clients><Client><MetaData><MetaTransaction><Old_Date_End_contrat>2019-01-01 00:00:00</Old_Date_End_contrat>"
        "<Segment>gold</Segment><Date_End_contrat>2030-01-01 00:00:00</Date_End_contrat></MetaTransaction></MetaData></Client></Clients>",
    ),
    (6, "<Clients><Client/></Clients> text after the root"),
    (7, "<Clients><Client/></Clients><Clients><Client/></Clients>"),
]


def _tables(spark, folder):
    rows = duckdb.sql(f"SELECT file_id, body FROM read_parquet('{folder}/xml_landing.parquet')").fetchall()
    return rows


def _expected(rows):
    exp = {}
    for file_id, body in rows:
        exp[file_id] = parse_clients(body)
    return exp


@pytest.fixture(scope="module", params=["edge", "sf001", "odd"])
def docs(request, spark):
    if request.param == "edge":
        rows = EDGE_DOCS
    else:
        rows = _tables(spark, request.getfixturevalue(request.param))
    df = spark.createDataFrame(rows, "file_id bigint, body string")
    return df, _expected(rows)


def test_parse_column(docs):
    df, exp = docs
    got = {r.file_id: r for r in nested.xml_parse_column(df).collect()}
    assert set(got) == set(exp)
    for fid, clients in exp.items():
        row = got[fid]
        assert row.parsed_ok == (clients is not None)
        if clients is None:
            assert row.clients is None
            continue
        assert len(row.clients) == len(clients)
        for c, e in zip(row.clients, clients):
            assert c.Id_Client == e["Id_Client"]
            assert c.HTT_TVA == e["HTT_TVA"]
            assert len(c.MetaData) == len(e["MetaData"])
            for md, emd in zip(c.MetaData, e["MetaData"]):
                assert [b.produit for b in md] == [blk.get("produit", []) for blk in emd]
                assert [b.Ville for b in md] == [blk.get("Ville", [None])[0] for blk in emd]


def test_flatten_and_json(docs):
    df, exp = docs
    clients = nested.raw_clients(nested.parse_documents(df))
    got = {(r.file_id, r.position): r for r in nested.flatten_record(clients).collect()}
    js = {(r.file_id, r.position): r.metadata_json for r in nested.nested_to_json(clients).collect()}
    want = {}
    for fid, cl in exp.items():
        for i, c in enumerate(cl or [], start=1):
            want[(fid, i)] = flat(c)
    assert set(got) == set(want)
    for key, (idc, htt, meta) in want.items():
        r = got[key]
        assert (r.Id_Client, r.HTT_TVA) == (idc, htt)
        assert as_json_value(r.MetaData) == meta
        assert as_json_value(js[key]) == meta
        if r.MetaData is not None:
            assert '": ' not in r.MetaData and '", ' not in r.MetaData
            assert json.dumps(meta, ensure_ascii=False, separators=(",", ":"), sort_keys=True) == json.dumps(
                json.loads(r.MetaData), ensure_ascii=False, separators=(",", ":"), sort_keys=True
            )


def test_repeated_tags_and_explode(docs):
    df, exp = docs
    parsed = nested.xml_parse_column(df)
    rows = {(r.file_id, r.position): r for r in nested.xml_repeated_tags(nested.xml_explode_records(parsed)).collect()}
    ids = {(r.file_id, r.position): (r.Id_Client, r.HTT_TVA) for r in nested.explode_record_ids(parsed).collect()}
    for fid, cl in exp.items():
        for i, c in enumerate(cl or [], start=1):
            last = c["MetaData"][-1] if c["MetaData"] else []
            products = [p for blk in last for p in blk.get("produit", [])]
            r = rows[(fid, i)]
            assert (r.entries, r.products, r.product_count) == (len(last), ",".join(products), len(products))
            assert ids[(fid, i)] == (c["Id_Client"][0] if c["Id_Client"] else None, c["HTT_TVA"][0] if c["HTT_TVA"] else None)
    assert len(rows) == sum(len(cl or []) for cl in exp.values())


def test_table_jobs_cover_every_client(spark, sf001):
    n = landing_tables.flatten_record(spark, sf001).count()
    expected = sum(len(c or []) for c in _expected(_tables(spark, sf001)).values())
    assert n == expected


def test_json_without_collapsing_singletons(spark):
    df = spark.createDataFrame([EDGE_DOCS[0]], "file_id bigint, body string")
    clients = nested.raw_clients(nested.parse_documents(df))
    rows = nested.nested_to_json(clients, collapse_singletons=False).orderBy("position").collect()
    third = json.loads(rows[2].metadata_json)
    assert third == {"MetaTransaction": [{"TypeProd": ["T"], "produit": ["solo"]}]}
    assert rows[1].metadata_json is None


def test_every_leaf_tag_in_document_order(spark):
    df = spark.createDataFrame([d for d in EDGE_DOCS if d[0] > 4], "file_id bigint, body string")
    parsed = nested.parse_documents(df)
    assert {r.file_id: r.parsed_ok for r in parsed.collect()} == {5: True, 6: False, 7: False}
    text = nested.flatten_record(nested.raw_clients(parsed)).first().MetaData
    assert list(json.loads(text)["MetaTransaction"][0]) == ["Old_Date_End_contrat", "Segment", "Date_End_contrat"]


def test_parsed_documents_leave_in_pieces():
    texts = ["<a><b/></a>", None, "<a>", "<a/>", "<a><b/><b/></a>"]
    pieces = nested._in_pieces(len, most_characters=12)(iter([pd.Series(texts)]))
    assert [list(x) for x in pieces] == [[1, None, None], [0, 2], []]
