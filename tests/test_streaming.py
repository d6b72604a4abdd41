"""Streaming jobs over a small made-up record feed, stopped and restarted."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import aggregates as agg
from ledgerline.operators import records as rec
from ledgerline.operators.report import contract_report
from ledgerline.streaming import jobs
from ledgerline.streaming.sources import RECORD_SCHEMA, record_stream

META = '{{"MetaTransaction":[{{"Ville":"V","Date_End_contrat":"{d} 00:00:00"}},{{"TypeProd":"T","produit":["p"]}}]}}'


def _feed_rows():
    t0 = dt.datetime(2024, 3, 1, 8, 0, 0)
    rows = []
    for i in range(40):
        sent = t0 + dt.timedelta(hours=7 * i)
        recv = sent + dt.timedelta(days=20 if i % 9 == 0 else 0, minutes=5)
        end = (dt.date(2025, 1, 1) + dt.timedelta(days=3 * i - 40)).isoformat()
        cid = "10001" if i % 3 == 0 else f"{i % 7:05d}"
        rows.append((cid, f"{i},5|0,2", META.format(d=end), "csv", f"f{i % 4}.csv", sent, recv))
    rows += [rows[4], rows[4], rows[11]]  # redelivered copies
    rows.append(("00002", None, None, "xml", "g.xml", t0, t0 + dt.timedelta(hours=1)))
    return rows


@pytest.fixture(scope="module")
def feed_table(spark):
    return spark.createDataFrame(_feed_rows(), RECORD_SCHEMA)


def _run(spark, table, work, start):
    """Land the table in 3 arrival-ordered slices, restarting the job after each."""
    feed, checkpoint = f"{work}/feed", f"{work}/checkpoint"
    cuts = [dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 1)]
    bounds = [(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)]
    for lo, hi in bounds:
        cond = F.lit(True)
        if lo:
            cond &= F.col("received_at") >= F.lit(lo).cast("timestamp_ntz")
        if hi:
            cond &= F.col("received_at") < F.lit(hi).cast("timestamp_ntz")
        table.where(cond).coalesce(1).write.mode("append").parquet(feed)
        query = start(record_stream(spark, feed, max_files_per_trigger=1), checkpoint)
        query.awaitTermination()
        assert query.exception() is None


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_report_stream_equals_batch(spark, feed_table, tmp_path):
    out = str(tmp_path / "report")
    _run(spark, feed_table, str(tmp_path), lambda s, c: jobs.start_contract_report(s, out, c))
    assert _rows(spark.read.parquet(out)) == _rows(contract_report(feed_table).select(*jobs.REPORT_COLUMNS))


def test_dedup_stream_equals_distinct(spark, feed_table, tmp_path):
    out = str(tmp_path / "dedup")
    _run(spark, feed_table, str(tmp_path), lambda s, c: jobs.start_dedup(s, out, c))
    assert _rows(jobs.passed_records(spark, out)) == _rows(rec.dedup_records(feed_table))


def test_dedup_stream_keeps_late_records(spark, feed_table, tmp_path):
    """The newest records arrive first, the others weeks behind them."""
    feed, out, checkpoint = (str(tmp_path / x) for x in ("feed", "dedup", "checkpoint"))
    newest = F.col("received_at") >= F.lit(dt.datetime(2024, 3, 20)).cast("timestamp_ntz")
    for part in (newest, ~newest, newest):
        feed_table.where(part).coalesce(1).write.mode("append").parquet(feed)
        jobs.start_dedup(record_stream(spark, feed, max_files_per_trigger=1), out, checkpoint).awaitTermination()
    assert _rows(jobs.passed_records(spark, out)) == _rows(rec.dedup_records(feed_table))


def test_status_counts_stream(spark, feed_table, tmp_path):
    out = str(tmp_path / "counts")
    _run(spark, feed_table, str(tmp_path), lambda s, c: jobs.start_status_counts(s, out, c))
    assert _rows(spark.read.parquet(out)) == _rows(agg.status_counts(feed_table))


def test_daily_sent_counts_stream(spark, feed_table, tmp_path):
    changes = str(tmp_path / "changes")
    _run(spark, feed_table, str(tmp_path), lambda s, c: jobs.start_daily_sent_counts(s, changes, c))
    got = jobs.daily_sent_counts(spark.read.option("basePath", changes).parquet(changes))
    want = feed_table.groupBy(F.to_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("Id_Client").alias("clients")
    )
    assert _rows(got) == _rows(want)


def test_current_contract_stream_equals_batch(spark, feed_table, tmp_path):
    state = str(tmp_path / "state")
    _run(spark, feed_table, str(tmp_path), lambda s, c: jobs.start_current_contract_upsert(s, state, c, compact_every=2))
    got = rec.current_contract_report(jobs.current_contracts(spark, state))
    assert _rows(got) == _rows(rec.current_contract_report(rec.merge_current_contracts(None, feed_table)))


def test_expiring_alerts_stream(spark, feed_table, tmp_path):
    out = str(tmp_path / "alerts")
    _run(spark, feed_table, str(tmp_path), lambda s, c: jobs.start_expiring_alerts(s, out, c, days=30))
    assert _rows(spark.read.parquet(out)) == _rows(agg.expiring_contracts_window(feed_table, days=30))


def test_dedup_reads_only_the_dates_of_a_batch(spark, feed_table, tmp_path):
    out = str(tmp_path / "dedup")
    _run(spark, feed_table, str(tmp_path), lambda s, c: jobs.start_dedup(s, out, c))
    day = dt.date(2024, 3, 2)
    found = jobs._passed_on(spark, out, [day])
    assert {r.received_at.date() for r in found.collect()} == {day}
    assert all("arrival_date=2024-03-02" in f for r in found.select("_metadata.file_path").collect() for f in r)


def test_daily_counts_wait_for_the_whole_allowance(spark, tmp_path):
    """With a day allowed, a record of the day before that comes an hour behind the newest one counts."""
    feed, changes, checkpoint = (str(tmp_path / x) for x in ("feed", "changes", "checkpoint"))
    at = dt.datetime(2024, 5, 10, 0, 30)
    for i, sent in enumerate([at, at, at - dt.timedelta(hours=1)]):  # the watermark moves after the first batch
        row = (str(i), None, None, "csv", "f", sent, sent)
        spark.createDataFrame([row], RECORD_SCHEMA).write.mode("append").parquet(feed)
        jobs.start_daily_sent_counts(record_stream(spark, feed), changes, checkpoint, "1 day").awaitTermination()
    got = jobs.daily_sent_counts(spark.read.option("basePath", changes).parquet(changes))
    assert sorted((r.day.day, r.rows) for r in got.collect()) == [(9, 1), (10, 2)]
