"""Repair of quarantined records."""

from datetime import datetime

from ledgerline.plans import contracts
from ledgerline.workspace import version_path


def test_repair_reads_values_written_differently(spark, tmp_path):
    """Made-up records: those with readable values join the report, once however often the job runs."""
    date = lambda value, colon=":": f'{{"Date_End_contrat"{colon}"{value}"}}'
    good = date("2030-01-02 00:00:00")
    cases = [  # price, metadata, TTC, end date; None where the record was valid at once
        ("10|0.5", good, None, None),
        ("1.234,5|20%", good, 1481.4, "2030-01-02"),
        ("1,234.5|0,2", good, 1481.4, "2030-01-02"),
        ("1.234.567,5| 10 % ", good, 1358024.25, "2030-01-02"),
        ("10%|0.5", good, None, "2030-01-02"),
        ("10|0.5", date("2021-3-4 0:0:0"), 15.0, "2021-03-04"),
        ("10|0.5", date("2021-03-04T23:59:59", " :\n "), 15.0, "2021-03-04"),
        ("10|0.5", date("2021-02-30"), 15.0, None),
        ("10|0.5", date("2021-02-03 24:00:00"), 15.0, None),
        (None, None, None, None),
    ]
    sent = datetime(2024, 1, 1)
    rows = [(str(n), price, metadata, "csv", "f", sent, sent) for n, (price, metadata, *_) in enumerate(cases)]
    columns = "Id_Client string, HTT_TVA string, MetaData string, source_kind string, source_file string, sent_at timestamp_ntz, received_at timestamp_ntz"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "contract_records.parquet"))

    output = str(tmp_path / "repaired")
    for version in range(2):
        found = {int(r.Id_Client): (r.TTC, r.Date_End_contrat) for r in contracts.quarantine_repair(spark, str(tmp_path), output=output).collect()}
        assert found == {n: tuple(case[2:]) for n, case in enumerate(cases) if n}
        table = spark.read.parquet(version_path(output, version))
        assert sorted(int(r.Id_Client) for r in table.where("is_valid = 'true'").collect()) == [0, 1, 2, 3, 5, 6]
        assert {int(r.Id_Client): r.reasons for r in table.where("is_valid = 'false'").collect()} == {
            4: ["price"], 7: ["end_date"], 8: ["end_date"], 9: ["price", "end_date"]
        }
