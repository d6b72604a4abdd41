"""The four sample clients of the source system, delivered in CSV, JSON and XML.

The rows are small copies of the source system's sample deliveries: CSV with
'#' separators, decimal commas, CRLF line ends and no final newline; one
pretty-printed JSON array with quoted ids and escaped metadata; XML with
decimal points and repeated MetaTransaction and produit tags. Every format
must give the same report.
"""

from __future__ import annotations

import json
import os

import pytest

from ledgerline.operators.report import contract_report
from ledgerline.sources.files import read_csv, read_json, read_xml

# (id, net, rate, city, end date, product type, products): the sample clients.
CLIENTS = [
    ("1", "100,5", "0,19", "Paris", "2020-12-23", "Laitier", ["yaourt", "laitcoco"]),
    ("2", "120,546", "0,20", "Alger", "2023-12-23", "Boison", ["coca", "fanta"]),
    ("3", "123,6", "0,201", "Dakar", "2020-12-23", "Laitier", ["yaourt"]),
    ("4", "5,546", "0,15", "Abidjan", "2024-12-23", "Laitier", ["laitcoco"]),
]
# Expected report as of 2023-12-23: TTC, end date, status.
EXPECTED = {
    "1": (119.6, "2020-12-23", "Expired"),
    "2": (144.66, "2023-12-23", "Active"),
    "3": (148.44, "2020-12-23", "Expired"),
    "4": (6.38, "2024-12-23", "Active"),
}


def _meta(city, end, kind, products):
    return json.dumps(
        {"MetaTransaction": [{"Ville": city, "Date_End_contrat": f"{end} 00:00:00"}, {"TypeProd": kind, "produit": products}]},
        separators=(",", ":"),
    )


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    root = tmp_path_factory.mktemp("sample")
    lines = ["Id_Client#HTT_TVA#MetaData"] + [
        f"{cid}#{net}|{rate}#{_meta(city, end, kind, prods)}" for cid, net, rate, city, end, kind, prods in CLIENTS
    ]
    os.makedirs(root / "csv")
    (root / "csv" / "data.csv").write_bytes("\r\n".join(lines).encode("utf-8"))
    records = [
        {"Id_Client": cid, "HTT_TVA": f"{net}|{rate}", "MetaData": _meta(city, end, kind, prods)}
        for cid, net, rate, city, end, kind, prods in CLIENTS
    ]
    os.makedirs(root / "json")
    (root / "json" / "data.json").write_text(json.dumps(records, indent=2), encoding="utf-8")
    blocks = []
    for cid, net, rate, city, end, kind, prods in CLIENTS:
        produits = "".join(f"<produit>{p}</produit>" for p in prods)
        blocks.append(
            f"<Client><Id_Client>{cid}</Id_Client><HTT_TVA>{net.replace(',', '.')}|{rate.replace(',', '.')}</HTT_TVA>"
            f"<MetaData><MetaTransaction><Ville>{city}</Ville><Date_End_contrat>{end} 00:00:00</Date_End_contrat>"
            f"</MetaTransaction><MetaTransaction><TypeProd>{kind}</TypeProd>{produits}</MetaTransaction></MetaData></Client>"
        )
    os.makedirs(root / "xml")
    (root / "xml" / "data.xml").write_text("<Clients>" + "".join(blocks) + "</Clients>", encoding="utf-8")
    return str(root)


def _report(df):
    rows = contract_report(df, "2023-12-23").collect()
    return {r.Id_Client: (r.TTC, r.Date_End_contrat, r.Contrat_Status) for r in rows}


def test_same_report_in_every_format(spark, deliveries):
    csv = _report(read_csv(spark, f"{deliveries}/csv", "#"))
    js = _report(read_json(spark, f"{deliveries}/json"))
    xml_records, bad = read_xml(spark, f"{deliveries}/xml")
    xml = _report(xml_records)
    assert bad.count() == 0
    assert csv == js == xml == EXPECTED


def test_all_expired_from_the_day_after_the_last_end(spark, deliveries):
    rows = contract_report(read_csv(spark, f"{deliveries}/csv", "#"), "2024-12-24").collect()
    assert {r.Contrat_Status for r in rows} == {"Expired"}
