"""Column expressions on hand-made values (made up for the tests), with ANSI mode on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import (
    city_expr,
    date_failure_reason,
    decimal_style,
    end_date_text,
    is_json_object,
    metadata_value,
    net_text,
    normalized_id,
    parse_decimal,
    parsed_metadata,
    price_failure_reason,
    price_incl_tax_expr,
    products_expr,
    rate_text,
    status_expr,
    whole_number_id,
)
from ledgerline.functions.text import fold_spelling_text

PRICES = [
    (None, None),
    ("", None),
    ("10", None),
    ("10|", None),
    ("abc|0,2", None),
    ("1.234,5|0,2", None),
    ("10|0,2|99", 12.0),
    (" 10,0 | 0.2 ", 12.0),
    ("1e2|0", 100.0),
    ("1,005|0", 1.01),
    ("-1,005|0", -1.01),
    ("100,5|0,19", 119.6),
    ("120,546|0,20", 144.66),
    ("123,6|0,201", 148.44),
    ("5,546|0,15", 6.38),
    ("7d|0", None),
    ("NaN|0", None),
    ("Infinity|0", None),
    ("10|20%", None),
    ("10\t|0.2\t", 12.0),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_price_incl_tax(spark, ansi):
    df = spark.createDataFrame(PRICES, "p string, expected double")
    rows = df.select("p", "expected", price_incl_tax_expr("p").alias("ttc")).collect()
    for r in rows:
        assert r.ttc == r.expected, r


def test_split_keeps_text(spark, ansi):
    df = spark.createDataFrame([("10|",), ("10",), ("",), (None,), ("a|b|c",)], "p string")
    got = [(r.h, r.t) for r in df.select(net_text("p").alias("h"), rate_text("p").alias("t")).collect()]
    assert got == [("10", ""), ("10", None), ("", None), (None, None), ("a", "b")]


def test_parse_decimal(spark, ansi):
    vals = [("1,234", 1.234), ("1.234", 1.234), ("1.234,5", None), ("20%", None), ("", None), (" -2,5 ", -2.5), ("+3", 3.0), (".5", 0.5)]
    df = spark.createDataFrame(vals, "t string, e double")
    for r in df.select("e", parse_decimal("t").alias("v")).collect():
        assert r.v == r.e


DATES = [
    ('{"Date_End_contrat":"2021-03-03 23:59:59"}', "2021-03-03", "Expired"),
    ('{"Date_End_contrat":"2021-03-04 00:00:00"}', "2021-03-04", "Active"),
    ('{"Old_Date_End_contrat":"2020-01-01 00:00:00"}', "2020-01-01", "Expired"),
    ('junk Date_End_contrat":"2020-01-01 00:00:00"', "2020-01-01", "Expired"),
    ('{"Date_End_contrat": "2020-01-01 00:00:00"}', None, "Active"),
    ('{"Date_End_contrat":"2020-01-01"}', None, "Active"),
    ('{"Date_End_contrat":"2020-01-01T00:00:00"}', None, "Active"),
    ('{"Date_End_contrat":"2020-02-30 00:00:00"}', None, "Active"),
    ('{"Date_End_contrat":"2020-1-1 0:0:0"}', None, "Active"),
    ('{"Date_End_contrat":"2020-01-01 24:00:00"}', None, "Active"),
    ("{}", None, "Active"),
    (None, None, "Active"),
]


def test_end_date_and_status(spark, ansi):
    df = spark.createDataFrame(DATES, "m string, d string, s string")
    out = df.select(
        "d", "s", end_date_text("m").alias("end"), status_expr(end_date_text("m"), "2021-03-04").alias("status")
    ).collect()
    for r in out:
        assert (r.end, r.status) == (r.d, r.s)


def test_metadata_value_is_plain_text(spark):
    rows = [
        ('{"Ville":"Paris","x":1}', "Ville", "Paris"),
        ('{"Ville":""}', "Ville", ""),
        ('{"ville":"Paris"}', "Ville", ""),
        ('{"Ville": "Paris"}', "Ville", ""),
        ('{"Ville":"a\\"b"}', "Ville", "a\\"),
        (None, "Ville", None),
        ('{"Ville":"Par', "Ville", ""),
        ('{"Ville":"Par\n","x":1}', "Ville", ""),
        ('{"Ville":"Par\u2028","Ville":"Lyon"}', "Ville", "Lyon"),
        ('{"A.b":"x","AXb":"y"}', "A.b", "x"),
    ]
    df = spark.createDataFrame(rows, "m string, k string, e string")
    for r in df.collect():
        got = df.where(F.col("m").eqNullSafe(r.m)).select(metadata_value("m", r.k).alias("v")).first().v
        assert got == r.e


def test_failure_reasons(spark):
    df = spark.createDataFrame(
        [(None, None), ("", "{}"), ("10", 'x Date_End_contrat": "x"'), ("n/a|0,2", '{"Date_End_contrat":"bad"}'), ("10|x", '{"Date_End_contrat":"2020-01-01 00:00:00"}'), ("10|0,2", None)],
        "p string, m string",
    )
    got = [(r.a, r.b) for r in df.select(price_failure_reason("p").alias("a"), date_failure_reason("m").alias("b")).collect()]
    assert got == [
        ("missing", "missing"),
        ("empty", "no_key"),
        ("no_rate", "no_key"),
        ("bad_net", "bad_format"),
        ("bad_rate", "ok"),
        ("ok", "missing"),
    ]


def test_decimal_style(spark):
    df = spark.createDataFrame([("1,2|0,2",), ("1.2|0.2",), ("1.234,5|0",), ("10|20",), (None,)], "p string")
    assert [r.s for r in df.select(decimal_style("p").alias("s")).collect()] == ["comma", "point", "both", "none", "null"]


def test_json_object_and_entries(spark):
    rows = [
        ('{"MetaTransaction":[{"TypeProd":"L","produit":"a"},{"Ville":" Paris ","produit":[" b ","", "c"]}]}', "paris", ["a", "b", "c"]),
        ('{"MetaTransaction":[{"Ville":"X"}', None, None),
        ('{"a":1} trailing', None, None),
        ("[1]", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "m string, city string, products array<string>")
    out = df.select(
        is_json_object("m").alias("ok"),
        city_expr(parsed_metadata("m")).alias("c"),
        products_expr(parsed_metadata("m")).alias("p"),
    ).collect()
    assert [r.ok for r in out] == [True, False, False, False, False]
    assert [r.c for r in out] == [r[1] for r in rows]
    assert [r.p for r in out] == [r[2] for r in rows]


def test_ids(spark):
    df = spark.createDataFrame([("0010001",), (" 10001 ",), ("10001.5",), ("",), ("abc",), ("1 0 001",)], "i string")
    out = df.select(normalized_id("i").alias("n"), whole_number_id("i").alias("w")).collect()
    assert [r.n for r in out] == ["10001", "10001", "10001.5", "", "abc", "10001"]
    assert [None if r.w is None else int(r.w) for r in out] == [10001, 10001, None, None, None, None]


def test_fold_spelling_text():
    assert fold_spelling_text("Breuvages") == "breuvage"
    assert fold_spelling_text(" Épicerie".strip()) == "epicerie"
    assert fold_spelling_text("SURGELÉS") == "surgele"
    assert fold_spelling_text("ss") == "s"
    assert fold_spelling_text(None) is None


def test_filter_client_by_text_or_number(spark):
    from ledgerline.operators.report import filter_client

    df = spark.createDataFrame([("0010001",), (" 10001 ",), ("10001",), ("10001.5",), ("x",)], "Id_Client string")
    assert sorted(r.Id_Client for r in filter_client(df, 10001).collect()) == [" 10001 ", "0010001", "10001"]
    assert [r.Id_Client for r in filter_client(df, "10001").collect()] == ["10001"]


def test_text_that_only_looks_right(spark):
    """Made-up metadata: chained objects, a product that starts like a list, a date followed by a line feed."""
    from ledgerline.functions.metadata import end_date_text, is_json_object, parsed_metadata, products_expr

    rows = [
        (1, '{"a":1}{"b":2}'),
        (2, '{"MetaTransaction":[{"produit":"[promo] lait"},{"produit":["a","}{"]}]}'),
        (3, '{"Date_End_contrat":"2025-01-01 00:00:00\n"}'),
        (4, '{"a":1},{"b":2}'),
        (5, '{"a":1}}'),
        (6, '{"a":1} x {"b":2}'),
        (7, '{"a":1}],[{"b":2}'),
    ]
    df = spark.createDataFrame(rows, "id int, MetaData string")
    out = df.select("id", is_json_object().alias("ok"), products_expr(parsed_metadata()).alias("p"), end_date_text().alias("d"))
    found = {r.id: r for r in out.collect()}
    assert [i for i in found if found[i].ok] == [2]
    assert found[2].p == ["[promo] lait", "a", "}{"]
    assert found[3].d is None
