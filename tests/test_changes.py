"""Changes between two states, and churn, on small records made up for the tests."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators.aggregates import client_churn_by_city
from ledgerline.operators.records import contract_changes


def _meta(city, end):
    return f'{{"MetaTransaction":[{{"Ville":"{city}","Date_End_contrat":"{end} 00:00:00"}}]}}'


def _table(spark, rows):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [(c, p, m, day(sent), day(received)) for c, p, m, sent, received in rows]
    return spark.createDataFrame(rows, "Id_Client string, HTT_TVA string, MetaData string, sent_at timestamp_ntz, received_at timestamp_ntz")


def test_contract_changes(spark):
    old, new = _meta("Paris", "2024-05-01"), _meta("Paris", "2026-05-01")
    table = _table(
        spark,
        [
            ("new", "1|0", new, 11, 11),
            ("renewed", "1|0", old, 1, 1),
            ("renewed", "1|0", new, 11, 12),
            ("same", None, old, 1, 1),
            ("same", None, _meta("Lyon", "2024-05-01"), 11, 11),
            ("late", "1|0", old, 5, 5),
            ("late", "2|0", old, 3, 12),
            ("after", "1|0", new, 20, 20),
        ],
    )
    found = sorted(map(tuple, contract_changes(table, "2024-01-10", "2024-01-20").collect()))
    assert found == [
        ("new", "insert", "1|0", 1.0, "2026-05-01", "Active", None, None, None, None),
        ("renewed", "update", "1|0", 1.0, "2026-05-01", "Active", "1|0", 1.0, "2024-05-01", "Expired"),
    ]
    assert contract_changes(table, "2024-01-20", "2024-01-20").count() == 0


def test_client_churn(spark):
    gone, stays, long_gone = "2024-06-01", "2025-01-01", "2023-12-31"
    rows = [("a", " PARIS", gone), ("a", "Paris", gone), ("b", "Paris", gone), ("b", "Lyon", stays), ("c", "Lyon", long_gone)]
    table = _table(spark, [(c, None, _meta(city, end), 1, 1) for c, city, end in rows] + [("d", None, None, 1, 1)])
    found = {r.city: (r.active_before, r.churned, r.churn_share) for r in client_churn_by_city(table, "2025-01-01").collect()}
    assert found == {"paris": (2, 1, 0.5), "lyon": (1, 0, 0.0), None: (1, 0, 0.0)}
