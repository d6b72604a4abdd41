"""Property tests: separators agree, rows and columns survive, exports round-trip."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import parse_decimal, price_incl_tax_expr
from ledgerline.operators.report import contract_report
from ledgerline.sources.sinks import write_json_lines

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

amounts = st.decimals(min_value=Decimal("-100000"), max_value=Decimal("100000"), places=3, allow_nan=False)
rates = st.decimals(min_value=Decimal("0"), max_value=Decimal("1"), places=3, allow_nan=False)


@SETTINGS
@given(st.lists(st.tuples(amounts, rates), min_size=1, max_size=200))
def test_comma_and_point_forms_agree(spark, pairs):
    rows = []
    for net, rate in pairs:
        point = f"{net}|{rate}"
        rows.append((point, point.replace(".", ",")))
    df = spark.createDataFrame(rows, "p string, c string")
    out = df.select(price_incl_tax_expr("p").alias("a"), price_incl_tax_expr("c").alias("b"), parse_decimal(F.split("p", r"\|")[0]).alias("n")).collect()
    for r, (net, _rate) in zip(out, pairs):
        assert r.a == r.b
        assert r.n == float(net)


texts = st.one_of(st.none(), st.text(max_size=40))


@SETTINGS
@given(st.lists(st.tuples(texts, texts, texts, texts), min_size=0, max_size=60))
def test_report_keeps_rows_and_extra_columns(spark, rows):
    df = spark.createDataFrame(rows, "Id_Client string, HTT_TVA string, MetaData string, extra string")
    out = contract_report(df, "2025-01-01")
    assert out.columns == ["Id_Client", "HTT_TVA", "TTC", "Date_End_contrat", "Contrat_Status", "extra"]
    got = sorted(((r.Id_Client, r.HTT_TVA, r.extra) for r in out.collect()), key=repr)
    assert got == sorted(((a, b, d) for a, b, _c, d in rows), key=repr)
    assert all(r.Contrat_Status in ("Active", "Expired") for r in out.collect())


@SETTINGS
@given(st.lists(st.tuples(texts, texts, texts), min_size=1, max_size=60))
def test_json_export_round_trip(spark, tmp_path_factory, rows):
    df = spark.createDataFrame(rows, "Id_Client string, HTT_TVA string, MetaData string")
    back = write_json_lines(df, str(tmp_path_factory.mktemp("export")))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
