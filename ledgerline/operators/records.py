"""Record identity: redeliveries, versions and the current contract per client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import DEFAULT_AS_OF
from ledgerline.functions import as_of_column, end_date_text, price_incl_tax_expr, status_expr
from ledgerline.operators.linkage import record_digest
from ledgerline.operators.report import contract_report
from ledgerline.workspace import checkpoint_root

RECORD_COLUMNS = [
    "Id_Client",
    "HTT_TVA",
    "MetaData",
    "source_kind",
    "source_file",
    "sent_at",
    "received_at",
]


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per distinct record (all columns equal, NULL equal to NULL)."""
    return records.distinct()


def exact_duplicate_records(records: DataFrame) -> DataFrame:
    """Each set of identical records with two or more members, with ``copies``."""
    cols = records.columns
    return (
        records.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def conflicting_client_records(records: DataFrame) -> DataFrame:
    """Clients with two or more distinct (HTT_TVA, MetaData) pairs.

    Pairs are counted by their SHA-256 digest, so the distinct-count shuffle
    moves 32 bytes per row rather than the metadata text.
    """
    version = record_digest()
    return (
        records.groupBy("Id_Client")
        .agg(
            F.count_distinct(version).alias("versions"),
            F.count(F.lit(1)).alias("rows"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
        .where(F.col("versions") >= 2)
    )


def timeline_slices(records: DataFrame, slices: int | None = None) -> DataFrame:
    """Distinct records (Id_Client, sent_at, received_at, HTT_TVA, TTC, slice), cut evenly along client and time.

    The other columns are compared by digest, so no metadata text is shuffled.
    ``slices`` defaults to the session's number of shuffle partitions.
    """
    checkpoint_root(records.sparkSession)
    columns = ["Id_Client", "sent_at", "received_at", "HTT_TVA"]
    digest = record_digest("MetaData", "source_file", "source_kind").alias("_digest")
    distinct = records.select(*columns, digest).distinct()
    keys = [*columns, "_digest"]
    cut = distinct.repartitionByRange(slices, *keys) if slices else distinct.repartitionByRange(*keys)
    # Stored: a record must stay in its slice however often the table is read.
    return cut.select(*columns, price_incl_tax_expr().alias("TTC"), F.spark_partition_id().alias("slice")).checkpoint()


def record_versions(records: DataFrame, slices: int | None = None) -> DataFrame:
    """Number each client's distinct records in time order, with the previous TTC.

    Order within a client: sent_at, received_at, HTT_TVA, NULL first. Records
    that differ only in other columns are versions of their own.

    A client may hold a large share of all rows, so rows are never windowed per
    client alone but numbered inside even slices (``timeline_slices``). Only
    clients that go on from one slice into the next, at most one per cut, need
    an offset and the price carried over.
    """
    order = ["sent_at", "received_at", "HTT_TVA"]
    table = timeline_slices(records, slices)
    spread = (
        table.groupBy("Id_Client")
        .agg(F.min("slice").alias("_from"), F.max("slice").alias("_to"))
        .where("_from < _to")
        .select(F.col("Id_Client").alias("_client"))
    )
    parts = (
        table.join(F.broadcast(spread), F.col("Id_Client").eqNullSafe(F.col("_client")))
        .groupBy("Id_Client", "slice")
        .agg(F.count(F.lit(1)).alias("_n"), F.max_by("TTC", F.struct(*order)).alias("_last"))
    )
    earlier = Window.partitionBy("Id_Client").orderBy("slice")
    offsets = parts.select(
        F.col("Id_Client").alias("_client"),
        F.col("slice").alias("_part"),
        (F.sum("_n").over(earlier) - F.col("_n")).alias("_offset"),
        F.lag("_last").over(earlier).alias("_carried"),
    )
    in_slice = Window.partitionBy("Id_Client", "slice").orderBy(*(F.col(c).asc_nulls_first() for c in order))
    ranked = table.withColumns({"_place": F.row_number().over(in_slice), "_previous": F.lag("TTC").over(in_slice)})
    same = F.col("Id_Client").eqNullSafe(F.col("_client")) & (F.col("slice") == F.col("_part"))
    return ranked.join(F.broadcast(offsets), same, "left").select(
        "Id_Client",
        (F.coalesce("_offset", F.lit(0)) + F.col("_place")).cast("int").alias("version"),
        *order,
        "TTC",
        F.when(F.col("_place") == 1, F.col("_carried")).otherwise(F.col("_previous")).alias("previous_ttc"),
    )


def latest_record_key() -> Column:
    """Ordering of a client's records: latest sent, then received, then text.

    Struct comparison puts NULL fields lowest, as required for HTT_TVA and
    MetaData.
    """
    return F.struct("sent_at", "received_at", "HTT_TVA", "MetaData")


def latest_per_client(records: DataFrame) -> DataFrame:
    """Each client's latest record, as (Id_Client, sent_at, received_at, HTT_TVA, MetaData).

    ``max`` over the ordering struct is commutative, associative and
    idempotent, so merging batches in any order or grouping, with repeats,
    gives the same state. It is a partial aggregate: a hot client costs one
    row per task before the shuffle.
    """
    return records.groupBy("Id_Client").agg(F.max(latest_record_key()).alias("_k")).select(
        "Id_Client", "_k.sent_at", "_k.received_at", "_k.HTT_TVA", "_k.MetaData"
    )


def merge_current_contracts(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` records into a current-state table keyed by Id_Client.

    New clients are inserted; a client's row is replaced only by a record
    that sorts later (``latest_record_key``), so a late record with an older
    ``sent_at`` never replaces a newer one.
    """
    cols = ["Id_Client", "sent_at", "received_at", "HTT_TVA", "MetaData"]
    both = incoming.select(*cols) if current is None else current.select(*cols).unionByName(incoming.select(*cols))
    return latest_per_client(both)


def current_contract_report(state: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report columns of a current-state table."""
    return contract_report(state, as_of).select(
        "Id_Client", "HTT_TVA", "TTC", "Date_End_contrat", "Contrat_Status", "sent_at", "received_at"
    )


def contract_changes(records: DataFrame, since: str, until: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How clients' current contracts differ between two arrival times.

    The states compared are each client's latest record among those received
    before ``since`` and before ``until``. A client without an old state is an
    ``insert``, one whose price text, TTC, end date or status differs an
    ``update``; others give no row. Both states come from one aggregation.
    """
    fields = ["HTT_TVA", "TTC", "Date_End_contrat", "Contrat_Status"]
    since, until = (F.lit(x).cast("timestamp_ntz") for x in (since, until))
    latest = lambda before: F.max(F.when(F.col("received_at") < before, latest_record_key()))
    states = records.where(F.col("received_at") < until).groupBy("Id_Client").agg(latest(since).alias("_old"), latest(until).alias("_new"))

    def report(state: str) -> Column:
        end = end_date_text(F.col(f"{state}.MetaData"))
        values = [F.col(f"{state}.HTT_TVA"), price_incl_tax_expr(F.col(f"{state}.HTT_TVA")), end, status_expr(end, as_of)]
        return F.struct(*(v.alias(c) for v, c in zip(values, fields, strict=True)))

    new = F.col("_old").isNull()
    both = states.select("Id_Client", new.alias("_insert"), F.when(~new, report("_old")).alias("_old"), report("_new").alias("_new"))
    return both.where(F.col("_insert") | ~F.col("_old").eqNullSafe(F.col("_new"))).select(
        "Id_Client",
        F.when(F.col("_insert"), "insert").otherwise("update").alias("change"),
        "_new.*",
        *(F.col(f"_old.{c}").alias(f"old_{c}") for c in fields),
    )


def source_file_quality(records: DataFrame) -> DataFrame:
    """Per delivered batch file: rows, redelivered copies, usable prices and dates.

    Exact copies always share their file, so records are first grouped by
    all columns (collapsing copies map-side), then by file: two algebraic
    aggregations, whatever the size of a file.
    """
    grouped = records.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    flagged = grouped.select(
        "source_file",
        "source_kind",
        "Id_Client",
        "_n",
        price_incl_tax_expr().isNotNull().alias("_priced"),
        end_date_text("MetaData").isNotNull().alias("_dated"),
    )
    n = F.col("_n")
    return flagged.groupBy("source_file", "source_kind").agg(
        F.sum(n).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.sum(F.when(F.col("_priced"), n).otherwise(0)).cast("long").alias("priced_rows"),
        F.sum(F.when(F.col("_dated"), n).otherwise(0)).cast("long").alias("dated_rows"),
        F.count_distinct("Id_Client").alias("clients"),
    )


def client_renewals(records: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clients whose contract ended before ``as_of`` and was followed by a later one.

    Per client id text, the distinct valid end dates are taken in order; each
    end date before ``as_of`` that has a later end date after it counts as a
    renewal. Returns renewals, the first such expired end, the client's last
    end date and the average gap in days to the next end date. The window
    runs over distinct (client, end date) pairs, which are bounded by the
    calendar rather than by a client's number of records.
    """
    end = F.to_date(end_date_text("MetaData"), "yyyy-MM-dd")
    dates = records.select("Id_Client", end.alias("d")).distinct()
    w = Window.partitionBy("Id_Client").orderBy(F.col("d").asc_nulls_first())
    pairs = dates.select(
        "Id_Client",
        "d",
        F.lead("d").over(w).alias("_next"),
        F.max("d").over(Window.partitionBy("Id_Client")).alias("_last"),
    )
    renewed = pairs.where((F.col("d") < as_of_column(as_of)) & F.col("_next").isNotNull())
    # Dates, not text, in the aggregate buffers: a hash aggregate, no sort.
    return renewed.groupBy("Id_Client").agg(
        F.count(F.lit(1)).alias("renewals"),
        F.date_format(F.min("d"), "yyyy-MM-dd").alias("first_expired_end"),
        F.date_format(F.max("_last"), "yyyy-MM-dd").alias("last_end"),
        F.avg(F.datediff("_next", "d")).alias("avg_gap_days"),
    )
