"""Erasure of clients from delivered files; the broken lines and files are made up for the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.operators.erasure import erase_clients, erase_csv, erase_json, erase_xml
from ledgerline.plans.erasure import client_data_erasure, landed_texts
from ledgerline.sources.sinks import write_files

IDS = {7}


def test_csv_lines_stay_as_written():
    body = "\r\nHTT_TVA#Id_Client\r\n1#7\r\n2# 007 \n3#77\r\n\n#\nx#7.0\n4#7"
    assert erase_csv(body, "#", IDS) == ("\r\nHTT_TVA#Id_Client\r\n3#77\r\n\n#\nx#7.0\n", 3, 3, [])
    assert erase_csv("", "#", IDS) == ("", 0, 0, [])


def test_json_arrays_and_lines():
    body = '[\n {"Id_Client": 7},\n {"Id_Client": "8", "p": 1.50},\n {"Id_Client": "8", "Id_Client": "07"},\n {"p": "é"}\n]\n'
    assert erase_json(body, IDS) == ('[\n {"Id_Client": "8", "p": 1.50},\n {"p": "é"}\n]\n', 2, 2, [])
    assert erase_json('[{"Id_Client":7}]', IDS) == ("[]", 1, 0, [])
    assert erase_json("[]", IDS) == ("[]", 0, 0, [])
    lines = '{"Id_Client":"7"}\r\n\n{"Id_Client":"8"}\r\n{"Id_Client":"7\n{"Id_Client":"8"} x\n[1]'
    assert erase_json(lines, IDS) == ('\n{"Id_Client":"8"}\r\n', 1, 1, ['{"Id_Client":"7', '{"Id_Client":"8"} x', "[1]"])


def test_xml_keeps_everything_else():
    one = "<Client><Id_Client>%s</Id_Client><a>é &gt;</a></Client>"
    body = f"<?xml version='1.0'?>\n<Clients> x {one % 8}{one % ' 07 '}\n<Client a='>'/><Client><Id_Client>8</Id_Client><Id_Client>7</Id_Client></Client > {one % 9}</Clients>"
    left = f"<?xml version='1.0'?>\n<Clients> x {one % 8}\n<Client a='>'/> {one % 9}</Clients>"
    assert erase_xml(body, IDS) == (left, 2, 3, [])
    assert erase_xml("<Clients><Client></Clients>", IDS) == (None, 0, 0, ["<Clients><Client></Clients>"])


def test_second_run_erases_nothing(spark, sf001, tmp_path):
    found = client_data_erasure(spark, sf001, output=str(tmp_path))
    total = found.agg(F.sum("erased"), F.sum("kept"), F.sum("withheld"), F.count("*")).first()
    assert all(total) and spark.read.parquet(f"{tmp_path}/withheld").count() == total[2]
    rows = []
    for r in landed_texts(spark, sf001).drop("body").collect():
        path = f"{tmp_path}/files/{r.folder}/{r.file_name}"
        if os.path.exists(path):
            with open(path, encoding="utf-8", newline="") as f:
                rows.append((*r, f.read()))
    again = erase_clients(spark.createDataFrame(rows, landed_texts(spark, sf001).schema), [10001])
    assert again.agg(F.sum("erased"), F.sum("kept"), F.sum(F.size("withheld"))).first() == (0, total[1], 0)


def test_files_are_written_whole(spark, tmp_path):
    files = spark.createDataFrame([("a/b", "x.txt", "é\r\n", 1), ("a", "y.txt", "", 2), ("a", "z.txt", None, 3)], "folder string, file_name string, body string, n int")
    assert sorted(r.n for r in write_files(files, f"file://{tmp_path}").collect()) == [1, 2, 3]
    found = {os.path.relpath(os.path.join(d, f), tmp_path): open(os.path.join(d, f), "rb").read() for d, _, fs in os.walk(tmp_path) for f in fs}
    assert found == {"a/b/x.txt": "é\r\n".encode(), "a/y.txt": b""}
