"""Readers on small hand-made delivered files (made up for the tests, but for the sample client 1)."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from ledgerline.operators.report import EMPTY_MESSAGE, contract_report, require_rows
from ledgerline.sources.files import read_csv, read_json, read_xml
from ledgerline.sources.sinks import write_json_lines


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    meta = '{"MetaTransaction":[{"Ville":"Paris","Date_End_contrat":"2020-12-23 00:00:00"},{"TypeProd":"Laitier","produit":["yaourt","laitcoco"]}]}'
    _write(f"{root}/csv", "a.csv", f"Id_Client#HTT_TVA#MetaData\r\n1#100,5|0,19#{meta}\r\n 2 #  #x\r\n3\r\n\r\n4#5,546|0,15")
    _write(f"{root}/csv", "b.csv", "Id_Client#HTT_TVA#MetaData\n")
    arr = json.dumps([{"Id_Client": "1", "HTT_TVA": "100,5|0,19", "MetaData": meta}, {"Id_Client": 7, "MetaData": "{}", "Canal": "web"}], indent=2)
    _write(f"{root}/json_arrays", "a.json", arr.replace("\n", "\r\n"))
    _write(f"{root}/json_arrays", "b.json", '{"Id_Client":"5","HTT_TVA":"1|0"}\n{"Id_Client":"6","HTT_TVA":"2|0"}\n')
    _write(f"{root}/json_lines", "a.json", '{"Id_Client":"8","HTT_TVA":"1|0","MetaData":"{}"}\n\n{"Id_Client":"9","HTT_TV\n')
    _write(
        f"{root}/xml",
        "a.xml",
        '<?xml version="1.0"?>\n<Clients><Client seq="1"><Id_Client> 007 </Id_Client><Id_Client>8</Id_Client>'
        "<HTT_TVA>100.5|0.19</HTT_TVA><MetaData><MetaTransaction><Ville>Paris</Ville>"
        "<Date_End_contrat>2020-12-23 00:00:00</Date_End_contrat></MetaTransaction>"
        "<MetaTransaction><TypeProd>Laitier</TypeProd><produit>yaourt</produit></MetaTransaction></MetaData></Client>"
        "<Client><Id_Client>2</Id_Client><HTT_TVA/></Client></Clients>",
    )
    _write(f"{root}/xml", "b.xml", "<Clients><Client><Id_Client>1</Id_Client></Clients>")
    _write(f"{root}/xml", "c.xml", "<Clients></Clients>")
    return root


def test_csv_reader(spark, landing):
    rows = [tuple(r) for r in read_csv(spark, f"{landing}/csv", "#").collect()]
    assert len(rows) == 4
    by_id = {r[0]: r for r in rows}
    assert set(by_id) == {"1", " 2 ", "3", "4"}
    assert by_id[" 2 "][1] == "  " and by_id["3"][1] is None and by_id["4"][2] is None
    assert by_id["1"][2].startswith('{"MetaTransaction"')


def test_csv_binds_by_each_files_header(spark, tmp_path):
    _write(f"{tmp_path}/csv", "a.csv", "Id_Client\tHTT_TVA\tMetaData\n1\t2|0\t{}\n\t\t\n")
    _write(f"{tmp_path}/csv", "b.csv", "\r\nMetaData\tCanal\tid_client\r\n{}\tweb\t5\r\n\t\r\n")
    contract = read_csv(spark, f"{tmp_path}/csv", "\t", columns=["Id_Client", "HTT_TVA", "MetaData"], file_column="file")
    assert sorted(map(tuple, contract.collect()), key=str) == [
        ("1", "2|0", "{}", "a.csv"), ("5", None, "{}", "b.csv"), (None, None, None, "a.csv"), (None, None, None, "b.csv"),
    ]
    every = read_csv(spark, f"{tmp_path}/csv", "\t")
    assert every.columns == ["Id_Client", "HTT_TVA", "MetaData", "Canal"]
    assert every.where("Canal = 'web'").count() == 1


@pytest.mark.parametrize("whole_bytes", [0, 1 << 20])
@pytest.mark.parametrize("column", ["file_name", "file_path"])
def test_csv_rows_name_their_file(spark, landing, column, whole_bytes):
    rows = read_csv(spark, f"{landing}/csv", "#", file_column=column, columns=["Id_Client"], whole_bytes=whole_bytes)
    assert sorted(tuple(r) for r in rows.collect()) == [(" 2 ", "a.csv"), ("1", "a.csv"), ("3", "a.csv"), ("4", "a.csv")]


def test_csv_report_flagship_values(spark, landing):
    out = {r.Id_Client: r for r in contract_report(read_csv(spark, f"{landing}/csv", "#"), "2023-12-23").collect()}
    assert out["1"].TTC == 119.6 and out["1"].Date_End_contrat == "2020-12-23" and out["1"].Contrat_Status == "Expired"
    assert out["4"].TTC == 6.38 and out["4"].Contrat_Status == "Active"


def test_json_multiline_and_lines(spark, landing):
    arrays = {(r.Id_Client, r.HTT_TVA, r.Canal) for r in read_json(spark, f"{landing}/json_arrays").collect()}
    assert arrays == {("1", "100,5|0,19", None), ("7", None, "web"), ("5", "1|0", None)}
    lines = [tuple(r) for r in read_json(spark, f"{landing}/json_lines", multiline=False).collect()]
    assert ("8", "1|0", "{}", None) in lines
    assert (None, None, None, None) in lines
    assert len(lines) == 2


def test_xml_reader_and_bad_files(spark, landing):
    records, bad = read_xml(spark, f"{landing}/xml", file_column="file_name")
    rows = {r.Id_Client: r for r in records.collect()}
    assert set(rows) == {"007", "2"}
    assert rows["2"].HTT_TVA == "" and rows["2"].MetaData is None
    assert json.loads(rows["007"].MetaData) == {
        "MetaTransaction": [
            {"Ville": "Paris", "Date_End_contrat": "2020-12-23 00:00:00"},
            {"TypeProd": "Laitier", "produit": "yaourt"},
        ]
    }
    assert [r.file_name for r in bad.collect()] == ["b.xml"]


def test_json_export_round_trip(spark, landing, tmp_path):
    records, _ = read_xml(spark, f"{landing}/xml")
    back = write_json_lines(records, str(tmp_path / "export"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, records.collect()), key=str)


def test_empty_input_fails(spark, landing):
    with pytest.raises(ValueError, match=EMPTY_MESSAGE):
        require_rows(read_csv(spark, f"{landing}/csv/b.csv", "#"))


def test_count_non_empty_fails_on_zero_rows(spark):
    from pyspark.errors import PySparkException

    from ledgerline.operators.checks import count_non_empty

    empty = spark.createDataFrame([], "Id_Client string, HTT_TVA string")
    with pytest.raises(PySparkException, match=EMPTY_MESSAGE):
        count_non_empty(empty).collect()
    assert count_non_empty(spark.createDataFrame([("1", None)], "Id_Client string, HTT_TVA string")).first().row_count == 1


def test_large_csv_files_are_split_and_read_alike(spark, tmp_path):
    """Made-up files: reordered headers, a repeated header line, blank and empty-valued lines, CR LF."""
    (tmp_path / "a.csv").write_bytes(b"\r\nb\ta\r\n" + b"".join(b"%d\tx %d\r\n\n" % (i, i) for i in range(3000)) + b"b\ta\n\t\n")
    (tmp_path / "b.csv").write_bytes(b"A\tc\n" + b"".join(b"y%d\t\n" % i for i in range(2000)) + b"last")
    (tmp_path / "c.csv").write_bytes(b"a\n1\n")
    (tmp_path / "empty.csv").write_bytes(b"")
    rows = lambda df: sorted(map(repr, df.collect()))
    whole = read_csv(spark, str(tmp_path), "\t", file_column="file")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4096")
    try:
        split = read_csv(spark, str(tmp_path), "\t", file_column="file", whole_bytes=100)
        assert split.columns == whole.columns
        assert rows(split) == rows(whole)
        assert len(rows(whole)) == 3002 + 2001 + 1
        one = read_csv(spark, f"{tmp_path}/a.csv", "\t", columns=["a"], whole_bytes=100)
        assert one.select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.set(setting, before)


def test_tiny_csv_files_share_tasks(spark, tmp_path):
    """Made-up files: one row each, one without rows, an empty one and one that is not tiny."""
    for i in range(64):
        _write(str(tmp_path), f"{i}.csv", f"Id_Client#HTT_TVA\n{i}#\n")
    _write(str(tmp_path), "header.csv", "Id_Client#MetaData\r\n")
    _write(str(tmp_path), "empty.csv", "")
    _write(str(tmp_path), "larger.csv", "Id_Client\n" + "".join(f"{i:0200}\n" for i in range(64, 2064)))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4194304")  # a task for each file
    try:
        rows = read_csv(spark, str(tmp_path), "#", file_column="file").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(setting, before)
    assert rows[0].__fields__ == ["Id_Client", "HTT_TVA", "MetaData", "file", "task"]
    assert sorted(int(r.Id_Client) for r in rows) == list(range(2064))
    assert all(r.HTT_TVA is None and r.MetaData is None for r in rows)
    assert len({r.task for r in rows if r.file != "larger.csv"}) == 8
