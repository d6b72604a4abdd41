"""Record identity, linkage, spelling and approximate jobs against brute force."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import approx, checks, linkage, records as rec, spelling
from ledgerline.plans import contracts
from ledgerline.plans.tables import records


@pytest.mark.parametrize("slices", [1, 40])
def test_record_versions_independent_of_slicing(spark, odd, slices):
    recs = records(spark, odd)
    base = sorted(map(tuple, rec.record_versions(recs).collect()), key=str)
    other = sorted(map(tuple, rec.record_versions(recs, slices=slices).collect()), key=str)
    assert base == other


def test_busy_client_spreads_over_slices(spark):
    """A made-up client with half of all rows is numbered as if in one piece, by several tasks."""
    rows = []
    for n in range(2000):
        client = "busy" if n % 2 else (None if n % 10 == 0 else f"c{n % 300}")
        price = None if n % 7 == 0 else f"{n % 50}|0.5"
        sent = datetime(2024, 1, 1) + timedelta(hours=n * 37 % 1000)
        rows += [(client, price, f"m{n % 900}", "csv", "f", sent, sent)] * (2 if n % 11 == 0 else 1)
    columns = "Id_Client string, HTT_TVA string, MetaData string, source_kind string, source_file string, sent_at timestamp_ntz, received_at timestamp_ntz"
    table = spark.createDataFrame(rows, columns)

    expected, last = [], {}
    for client, price, _, _, _, sent, _ in sorted(set(rows), key=lambda r: (r[5], r[1] is not None, r[1] or "")):
        ttc = int(price.split("|")[0]) * 1.5 if price else None
        version, previous = last.get(client, (0, None))
        last[client] = (version + 1, ttc)
        expected.append((client, version + 1, sent, price, ttc, previous))
    found = rec.record_versions(table, slices=16).collect()
    assert Counter((r.Id_Client, r.version, r.sent_at, r.HTT_TVA, r.TTC, r.previous_ttc) for r in found) == Counter(expected)

    sizes = rec.timeline_slices(table, 16).groupBy("slice").agg(F.count("*").alias("n"), F.count_if(F.col("Id_Client") == "busy").alias("busy")).collect()
    assert max(r.n for r in sizes) < len(set(rows)) / 5
    assert sum(r.busy > 0 for r in sizes) >= 6


def _union_find_groups(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_norm, by_record = defaultdict(list), defaultdict(list)
    for cid, htt, meta in rows:
        find(cid)
        by_norm["".join(cid.split()).lstrip("0") if cid else cid].append(cid)
        if htt is not None and meta is not None:
            by_record[(htt, meta)].append(cid)
    for group in list(by_norm.values()) + list(by_record.values()):
        for other in group[1:]:
            union(group[0], other)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    out = {}
    for group in members.values():
        root = min(group)
        for x in group:
            out[x] = (root, len(group))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_client_record_linkage(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = duckdb.sql(
        f"SELECT Id_Client, HTT_TVA, MetaData FROM read_parquet('{tables_dir}/contract_records.parquet')"
    ).fetchall()
    expected = _union_find_groups(rows)
    got = {r.Id_Client: (r.group_id, r.group_size) for r in contracts.client_record_linkage(spark, tables_dir).collect()}
    assert got == expected


def test_connected_components_long_chain(spark):
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(300)], "node string")
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(299) if i != 149], "a string, b string")
    labels = {r.node: r.component for r in linkage.connected_components(nodes, edges).collect()}
    assert {labels[f"n{i:04d}"] for i in range(150)} == {"n0000"}
    assert {labels[f"n{i:04d}"] for i in range(150, 300)} == {"n0150"}


def _fold(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))
    return plain[:-1] if plain.endswith("s") else plain


def test_spelling_variants(spark, sf001):
    recs = records(spark, sf001)
    raw = [r.raw for r in recs.select(spelling.raw_product_type_expr(spelling.parsed_metadata("MetaData")).alias("raw")).collect()]
    counts = Counter(x for x in raw if x is not None)
    want = defaultdict(lambda: [set(), 0])
    for text, n in counts.items():
        want[_fold(text)][0].add(text)
        want[_fold(text)][1] += n
    got = {r.folded: (r.variants, r.rows) for r in contracts.product_type_spelling_variants(spark, sf001).collect()}
    assert got == {k: (sorted(v[0]), v[1]) for k, v in want.items()}


def test_approx_distinct_within_bounds(spark, sf001):
    recs = records(spark, sf001)
    est = {r.city: r.clients_est for r in approx.approx_distinct_clients_by_city(recs).collect()}
    from ledgerline.operators.aggregates import with_city_and_type

    exact = {
        r.city: r.n
        for r in with_city_and_type(recs).groupBy("city").agg(F.count_distinct("Id_Client").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for city, n in exact.items():
        if n < 100:
            assert est[city] == n, city
        else:
            assert abs(est[city] - n) <= 0.05 * n, city


def test_approx_top_products_within_bounds(spark, sf001):
    recs = records(spark, sf001)
    exact = {r.product: r.occurrences for r in contracts.product_counts(spark, sf001).collect()}
    total = sum(exact.values())
    got = approx.approx_top_products(recs, 10).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.occurrences_est - exact[r.product]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[9]
    listed = {r.product for r in got}
    for p, n in exact.items():
        if n > kth + 0.002 * total:
            assert p in listed


def test_approx_quantiles_within_rank_error(spark, sf001):
    recs = records(spark, sf001)
    from ledgerline.operators.aggregates import with_city_and_type
    from ledgerline.functions import price_incl_tax_expr

    values = defaultdict(list)
    for r in with_city_and_type(recs).select("product_type", price_incl_tax_expr().alias("t")).collect():
        if r.t is not None:
            values[r.product_type].append(r.t)
    for r in approx.approx_ttc_quantiles(recs).collect():
        vals = sorted(values[r.product_type])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r.product_type, q)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_stratified_sample(spark, sf001):
    recs = records(spark, sf001)
    a = checks.stratified_status_sample(recs, 0.05, seed=11)
    b = checks.stratified_status_sample(recs, 0.05, seed=11)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    strata = {r.Contrat_Status: r.rows for r in contracts.status_counts(spark, sf001).collect()}
    got = Counter(r.Contrat_Status for r in a.collect())
    for status, n in strata.items():
        assert abs(got[status] - n * 0.05) <= 4 * math.sqrt(n * 0.05) + 1


def test_sample_does_not_depend_on_how_files_are_split(spark, sf001, tmp_path):
    path = str(tmp_path / "records")
    records(spark, sf001).limit(5000).repartition(2).write.option("parquet.block.size", 1 << 16).parquet(path)
    drawn = []
    for size in ("128m", "64k"):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        recs = spark.read.parquet(path)
        drawn.append((recs.rdd.getNumPartitions(), _rows(checks.stratified_status_sample(recs, 0.1, seed=5))))
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert drawn[0][0] < drawn[1][0]
    assert drawn[0][1] == drawn[1][1] != []


def test_upsert_continues_from_the_stored_table(spark, tmp_path):
    # Records made up for the test: (client, price, day sent).
    state = str(tmp_path / "state")
    deliveries = [
        [("A", "1|0", 2), ("B", "2|0", 2)],
        [("C", "3|0", 1), ("A", "4|0", 1), ("B", "5|0", 3)],  # A's is older than the stored one
        [("C", "3|0", 1), ("A", "4|0", 1), ("B", "5|0", 3)],
    ]
    found = []
    for i, rows in enumerate(deliveries):
        folder = str(tmp_path / f"delivery{i}")
        day = "make_timestamp_ntz(2024, 1, day, 0, 0, 0)"
        spark.createDataFrame(rows, "Id_Client string, HTT_TVA string, day int").selectExpr(
            "Id_Client", "HTT_TVA", "'{}' MetaData", f"{day} sent_at", f"{day} received_at"
        ).write.parquet(f"{folder}/contract_records.parquet")
        current = contracts.current_contract_upsert(spark, folder, state=state)
        found.append({r.Id_Client: r.HTT_TVA for r in current.collect()})
    merged = {"A": "1|0", "B": "5|0", "C": "3|0"}
    assert found == [{"A": "1|0", "B": "2|0"}, merged, merged]


def test_current_contract_merge_is_order_independent(spark, odd):
    recs = records(spark, odd)
    one = rec.merge_current_contracts(None, recs)
    halves = recs.randomSplit([0.5, 0.5], seed=3)
    two = rec.merge_current_contracts(rec.merge_current_contracts(None, halves[1]), halves[0])
    again = rec.merge_current_contracts(two, recs)
    assert _rows(one) == _rows(two) == _rows(again)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)
