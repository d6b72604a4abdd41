"""Streaming jobs that crash after writing a batch but before committing it.

The sink write succeeds and then the job fails (a simulated lost driver),
so the batch is replayed on restart. The replay must neither lose nor repeat
rows: the final output equals the batch result.
"""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerline.operators import aggregates as agg
from ledgerline.operators import records as rec
from ledgerline.streaming import jobs
from ledgerline.streaming.sources import record_stream
from tests.test_streaming import _feed_rows, _rows


class _CrashOnce:
    """Replacement for DataFrameWriter.parquet: the n-th call writes, then raises."""

    def __init__(self, n: int):
        self.n = n
        self.calls = 0
        self.original = DataFrameWriter.parquet

    def method(self):
        def parquet(writer, path, *args, **kwargs):
            self.original(writer, path, *args, **kwargs)
            self.calls += 1
            if self.calls == self.n:
                raise RuntimeError("simulated crash after the sink write")

        return parquet


@pytest.fixture()
def table(spark):
    from ledgerline.streaming.sources import RECORD_SCHEMA

    return spark.createDataFrame(_feed_rows(), RECORD_SCHEMA)


def _run_with_crash(spark, table, tmp_path, start, monkeypatch, crash_at=2):
    feed, checkpoint = str(tmp_path / "feed"), str(tmp_path / "checkpoint")
    table.coalesce(3).write.parquet(feed)
    crash = _CrashOnce(crash_at)
    monkeypatch.setattr(DataFrameWriter, "parquet", crash.method())
    query = start(record_stream(spark, feed, max_files_per_trigger=1), checkpoint)
    with pytest.raises(Exception):
        query.awaitTermination()
    assert crash.calls >= crash_at
    monkeypatch.setattr(DataFrameWriter, "parquet", crash.original)
    query = start(record_stream(spark, feed, max_files_per_trigger=1), checkpoint)
    query.awaitTermination()
    assert query.exception() is None


def test_status_counts_recover(spark, table, tmp_path, monkeypatch):
    out = str(tmp_path / "counts")
    _run_with_crash(spark, table, tmp_path, lambda s, c: jobs.start_status_counts(s, out, c), monkeypatch)
    assert _rows(spark.read.parquet(out)) == _rows(agg.status_counts(table))


def test_daily_counts_recover(spark, table, tmp_path, monkeypatch):
    changes = str(tmp_path / "changes")
    _run_with_crash(spark, table, tmp_path, lambda s, c: jobs.start_daily_sent_counts(s, changes, c), monkeypatch)
    got = jobs.daily_sent_counts(spark.read.option("basePath", changes).parquet(changes))
    want = table.groupBy(F.to_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("Id_Client").alias("clients")
    )
    assert _rows(got) == _rows(want)


def test_current_contracts_recover(spark, table, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    _run_with_crash(
        spark, table, tmp_path, lambda s, c: jobs.start_current_contract_upsert(s, state, c, compact_every=2), monkeypatch
    )
    got = rec.current_contract_report(jobs.current_contracts(spark, state))
    assert _rows(got) == _rows(rec.current_contract_report(rec.merge_current_contracts(None, table)))


def _failing_filter(marker: str, after):
    """A filter that passes every row but raises, while ``marker`` exists, for rows received after ``after``."""
    from pyspark.sql import types as T

    @F.udf(T.BooleanType())
    def check(received_at):
        import os

        if os.path.exists(marker) and received_at is not None and received_at > after:
            raise RuntimeError("simulated executor failure inside a micro-batch")
        return True

    return check


@pytest.mark.parametrize("job", ["report", "dedup"])
def test_file_sinks_recover_from_a_failed_batch(spark, table, tmp_path, job):
    from ledgerline.operators.report import contract_report

    feed, checkpoint, out = str(tmp_path / "feed"), str(tmp_path / "checkpoint"), str(tmp_path / "out")
    marker = tmp_path / "fail"
    marker.write_text("made up for the test")
    arrivals = sorted(r.received_at for r in table.select("received_at").collect())
    cutoff = arrivals[len(arrivals) // 2]
    # The feed lands in arrival order, one file after another (the stream
    # reads records in received_at order).
    bounds = [arrivals[0], arrivals[len(arrivals) // 3], arrivals[2 * len(arrivals) // 3], None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.col("received_at") >= F.lit(lo)
        if hi is not None:
            cond = cond & (F.col("received_at") < F.lit(hi))
        table.where(cond).coalesce(1).write.mode("append").parquet(feed)
    check = _failing_filter(str(marker), cutoff)

    def start():
        stream = record_stream(spark, feed, max_files_per_trigger=1)
        stream = stream.where(check(F.col("received_at")))
        if job == "report":
            return jobs.start_contract_report(stream, out, checkpoint)
        return jobs.start_dedup(stream, out, checkpoint)

    query = start()
    with pytest.raises(Exception):
        query.awaitTermination()
    marker.unlink()
    query = start()
    query.awaitTermination()
    assert query.exception() is None
    want = contract_report(table).select(*jobs.REPORT_COLUMNS) if job == "report" else rec.dedup_records(table)
    got = spark.read.parquet(out) if job == "report" else jobs.passed_records(spark, out)
    assert _rows(got) == _rows(want)
