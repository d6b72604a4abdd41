"""Streaming jobs over contract records.

Each ``start_*`` function takes a streaming DataFrame, a sink folder and a
checkpoint folder, starts the query and returns it. ``trigger_once=True``
processes what is available and stops (a scheduled incremental run);
otherwise the query keeps running on a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import DEFAULT_AS_OF
from ledgerline.functions import end_date_text, status_expr
from ledgerline.operators.aggregates import expiring_contracts_window
from ledgerline.operators.records import RECORD_COLUMNS, merge_current_contracts
from ledgerline.operators.report import contract_report
from ledgerline.sources.sinks import write_table
from ledgerline.streaming.sources import RECORD_SCHEMA
from ledgerline.workspace import latest_complete_version, version_path

REPORT_COLUMNS = [
    "Id_Client",
    "HTT_TVA",
    "TTC",
    "Date_End_contrat",
    "Contrat_Status",
    "source_kind",
    "source_file",
    "sent_at",
    "received_at",
]

_ARRIVAL = "arrival_date"


def _trigger(writer, trigger_once: bool, interval: str):
    return writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime=interval)


def _append_files(df: DataFrame, output: str, checkpoint: str, trigger_once: bool, interval: str, partition_by=()) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger_once, interval).start()


def start_contract_report(
    records: DataFrame, output: str, checkpoint: str, as_of=DEFAULT_AS_OF, trigger_once: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Append one report row per arriving record (exactly once, across restarts).

    ``as_of`` is fixed, not the processing date, so a record's row does not
    depend on when it arrived.
    """
    report = contract_report(records, as_of).select(*REPORT_COLUMNS)
    return _append_files(report, output, checkpoint, trigger_once, interval)


def start_expiring_alerts(
    records: DataFrame,
    output: str,
    checkpoint: str,
    as_of=DEFAULT_AS_OF,
    days: int = 30,
    trigger_once: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append an alert for each arriving record still active on ``as_of`` that ends within ``days``."""
    alerts = expiring_contracts_window(records, as_of, days)
    return _append_files(alerts, output, checkpoint, trigger_once, interval)


def start_status_counts(
    records: DataFrame, output: str, checkpoint: str, as_of=DEFAULT_AS_OF, trigger_once: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Keep the count of records per status; the table at ``output`` is replaced each batch.

    The running counts live in the checkpointed state store; each batch
    writes the complete (two-row) result, so replaying a batch rewrites the
    same table.
    """
    status = status_expr(end_date_text("MetaData"), as_of).alias("Contrat_Status")
    counts = records.groupBy(status).agg(F.count(F.lit(1)).alias("rows"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, trigger_once, interval).start()


def start_dedup(
    records: DataFrame, output: str, checkpoint: str, trigger_once: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Pass each record unless an identical one was already passed.

    A copy has the arrival time of its original, so the table at ``output`` is
    kept by arrival date, and a batch is compared only with the dates that it
    holds: its cost follows the batch, however much was passed before. Records
    may arrive in any order and however late. A batch replayed after a failure
    adds only what it had not written yet. ``passed_records`` reads the table.
    """
    spark = records.sparkSession

    def add_new(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*RECORD_COLUMNS).dropDuplicates().withColumn(_ARRIVAL, F.to_date("received_at"))
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(output)
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            days = [r[0] for r in batch.select(F.to_date("received_at")).distinct().collect()]
            passed = _passed_on(spark, output, days).select(*(F.col(c).alias(f"_passed_{c}") for c in RECORD_COLUMNS))
            same = [F.col(c).eqNullSafe(F.col(f"_passed_{c}")) for c in RECORD_COLUMNS]
            fresh = fresh.join(passed, same, "left_anti")
        fresh.hint("rebalance", _ARRIVAL).write.mode("append").partitionBy(_ARRIVAL).parquet(output)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add_new)
    return _trigger(writer, trigger_once, interval).start()


def _passed_on(spark: SparkSession, output: str, days: list) -> DataFrame:
    """Passed records that arrived on these dates (None: without an arrival time); other dates' files are not read."""
    table = spark.read.schema(f"{RECORD_SCHEMA}, {_ARRIVAL} date").parquet(output)
    known = [d for d in days if d is not None]
    wanted = F.col(_ARRIVAL).isin(known) if known else F.lit(False)
    return table.where(wanted | F.col(_ARRIVAL).isNull() if None in days else wanted)


def passed_records(spark: SparkSession, output: str) -> DataFrame:
    """The records that ``start_dedup`` has passed."""
    return spark.read.schema(f"{RECORD_SCHEMA}, {_ARRIVAL} date").parquet(output).drop(_ARRIVAL)


def start_daily_sent_counts(
    records: DataFrame,
    changes: str,
    checkpoint: str,
    allowed_lateness: str = "60 days",
    trigger_once: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Per sent day and client, the running record count, as a change log.

    A day's per-client counts are kept in state until the newest day seen is
    more than ``allowed_lateness`` after the end of the day, then finalised and
    dropped. Each batch's updated counts are written
    to ``<changes>/batch_id=<n>`` (replaced if the batch is replayed);
    ``daily_sent_counts`` folds the log into one row per day.
    """
    # The event time is the start of the sent day, so one state entry per
    # (day, client) holds until the day can no longer receive rows.
    event = records.withColumn("_day_start", F.to_date("sent_at").cast("timestamp"))
    counts = (
        event.withWatermark("_day_start", f"{allowed_lateness} 1 day")  # a day's last record is a day behind its start
        .groupBy("_day_start", "Id_Client")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.to_date("_day_start").alias("day"), "Id_Client", "n")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, trigger_once, interval).start()


def daily_sent_counts(changes: DataFrame) -> DataFrame:
    """Fold the change log of ``start_daily_sent_counts`` into (day, rows, clients).

    Counts only grow, so a (day, client) pair's current count is its
    largest logged value.
    """
    latest = changes.groupBy("day", "Id_Client").agg(F.max("n").alias("n"))
    return latest.groupBy("day").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("clients")
    )


def start_current_contract_upsert(
    records: DataFrame,
    state: str,
    checkpoint: str,
    compact_every: int = 10,
    trigger_once: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Merge each batch into a current-state table keyed by Id_Client (merge on read).

    The state folder holds a compacted base (``base/v<n>``) and one change
    set per batch (``changes/batch_id=<n>``: the batch's latest record per
    client). A batch writes only its own change set, so its cost follows the
    batch size, not the table size; every ``compact_every`` batches the
    change sets are folded into a new base. Merging is ``max`` over the
    record ordering, which is order-independent and idempotent: a replayed
    batch rewrites the same change set, and re-applying it changes nothing.
    ``current_contracts`` reads the table.
    """
    spark = records.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_current_contracts(None, batch).write.mode("overwrite").parquet(
            f"{state}/changes/batch_id={batch_id}"
        )
        if compact_every and (batch_id + 1) % int(compact_every) == 0:
            compact_current_contracts(spark, state, batch_id)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, trigger_once, interval).start()


def _current_parts(spark, state: str, upto: int | None) -> list[DataFrame]:
    """Base and change sets making up the table after batch ``upto`` (None: latest).

    When compacting into version ``upto`` only bases strictly below it are
    read, so a replayed compaction never reads the folder it overwrites.
    """
    base_version = latest_complete_version(spark, f"{state}/base", below=upto)
    parts = []
    if base_version is not None:
        parts.append(spark.read.parquet(version_path(f"{state}/base", base_version)))
    changes_path = f"{state}/changes"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(changes_path)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        changes = spark.read.option("basePath", changes_path).parquet(changes_path)
        cond = F.lit(True)
        if base_version is not None:
            cond = cond & (F.col("batch_id") > base_version)
        if upto is not None:
            cond = cond & (F.col("batch_id") <= upto)
        parts.append(changes.where(cond).drop("batch_id"))
    return parts


def _fold(parts: list[DataFrame]) -> DataFrame:
    current = None
    for part in parts:
        current = merge_current_contracts(current, part)
    return current


def current_contracts(spark, state: str) -> DataFrame:
    """The current-state table of ``start_current_contract_upsert``: base plus later changes."""
    parts = _current_parts(spark, state, None)
    if not parts:
        raise ValueError(f"no current-state table under {state}")
    return _fold(parts)


def compact_current_contracts(spark, state: str, upto: int) -> DataFrame:
    """Fold the base and the change sets up to batch ``upto`` into base version ``upto``."""
    return write_table(_fold(_current_parts(spark, state, upto)), version_path(f"{state}/base", upto))


def start_incremental_report(
    landed: DataFrame, output: str, checkpoint: str, as_of=DEFAULT_AS_OF, trigger_once: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Append the report rows of each newly landed file exactly once.

    ``landed`` comes from ``sources.landing_stream``; the file sources
    record every processed file in the checkpoint, so a restarted run
    skips files already reported and picks up the rest.
    """
    report = contract_report(landed, as_of).select(
        "source_kind", "file_name", "Id_Client", "HTT_TVA", "TTC", "Date_End_contrat", "Contrat_Status"
    )
    return _append_files(report, output, checkpoint, trigger_once, interval)
