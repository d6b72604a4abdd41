"""Jobs over the landed contract records table (``contract_records``).

Each job has the signature ``(spark, tables_dir, **parameters)`` and returns
a lazy DataFrame; jobs that must persist a result write it (to ``output``,
or to a fresh folder under the shared checkpoint folder) and return what
was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import DEFAULT_AS_OF
from ledgerline.operators import aggregates as agg
from ledgerline.operators import approx, checks, learning, linkage, records as rec, report, spelling
from ledgerline.plans.tables import EXPECTED_VALUES, read_table, records
from ledgerline.functions import metadata_value
from ledgerline.deploy import ship_package
from ledgerline.sources.sinks import write_table
from ledgerline.workspace import latest_complete_version, new_work_dir, version_path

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


def _out(spark: SparkSession, output: str | None, purpose: str) -> str:
    return output or new_work_dir(spark, purpose)


# --- the report and its steps -------------------------------------------------


def contract_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Flagship: records -> report (TTC, end date, status), written as a table.

    Fails with 'DataFrame is empty' when there are no records.
    """
    recs = report.require_rows(records(spark, tables_dir))
    out = report.contract_report(recs, as_of).select(*REPORT_COLUMNS)
    return write_table(out, _out(spark, output, "contract_report"))


def split_price_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with text columns HTT and TVA added."""
    return report.split_price_tax(records(spark, tables_dir))


def parse_decimal_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, packed price, and the net price and rate parsed as doubles."""
    split = report.split_price_tax(records(spark, tables_dir).select("Id_Client", "HTT_TVA"))
    parsed = report.parse_decimal_comma(split)
    return parsed.select("Id_Client", "HTT_TVA", F.col("HTT").alias("htt"), F.col("TVA").alias("tva"))


def price_incl_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with TTC added."""
    return report.price_incl_tax(records(spark, tables_dir))


def extract_metadata_field(spark: SparkSession, tables_dir: str, key: str = "Date_End_contrat") -> DataFrame:
    """Id, metadata and the first quoted value after ``key``."""
    return records(spark, tables_dir).select(
        "Id_Client", "MetaData", metadata_value("MetaData", key).alias("value")
    )


def contract_end_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with Date_End_contrat added and MetaData dropped."""
    return report.contract_end_date(records(spark, tables_dir))


def contract_status(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Id, packed price, end date and status on ``as_of``."""
    recs = records(spark, tables_dir).select("Id_Client", "HTT_TVA", "MetaData")
    return report.contract_status(report.contract_end_date(recs), as_of)


def project_columns(spark: SparkSession, tables_dir: str, keep=("Id_Client", "HTT_TVA"), drop=()) -> DataFrame:
    """Records with only the named columns kept (or the named ones dropped)."""
    return report.project_columns(records(spark, tables_dir), keep, drop)


def filter_client(spark: SparkSession, tables_dir: str, client_id: int = 10001, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report rows of one client, by numeric id."""
    recs = report.filter_client(records(spark, tables_dir), client_id)
    return report.contract_report(recs, as_of).select(*REPORT_COLUMNS)


def count_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count; fails with 'DataFrame is empty' when there are none."""
    return checks.count_non_empty(records(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First ``n`` report rows in a repeatable order."""
    return checks.preview_rows(report.contract_report(records(spark, tables_dir), as_of), n)


# --- grouped reports -------------------------------------------------------------


def status_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report rows per status on ``as_of``."""
    return agg.status_counts(records(spark, tables_dir), as_of)


def status_by_city(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report rows per (city, status); NULL city is its own group."""
    return agg.status_by_city(records(spark, tables_dir), as_of)


def ttc_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, priced rows, TTC total and average per city."""
    return agg.ttc_by_city(records(spark, tables_dir))


def ttc_by_product_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, priced rows, TTC total and average per product type."""
    return agg.ttc_by_product_type(records(spark, tables_dir))


def city_product_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and TTC total per (city, product type) pair."""
    return agg.city_product_matrix(records(spark, tables_dir))


def expiry_month_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and TTC total per end month (``yyyy-MM``)."""
    return agg.expiry_month_histogram(records(spark, tables_dir))


def monthly_sent_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, priced records, TTC total and clients per sent month and source kind."""
    return agg.monthly_sent_value(records(spark, tables_dir))


def tax_rate_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and priced rows per parsed tax rate."""
    return agg.tax_rate_distribution(records(spark, tables_dir))


def price_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per first reason a record has no TTC (or ``ok``)."""
    return agg.price_failure_reasons(records(spark, tables_dir))


def date_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per first reason a record has no end date (or ``ok``)."""
    return agg.date_failure_reasons(records(spark, tables_dir))


def decimal_separator_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (source kind, decimal separator style) of the packed price."""
    return agg.decimal_separator_usage(records(spark, tables_dir))


def product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and listing records per product."""
    return agg.product_counts(records(spark, tables_dir))


def client_contract_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per client id text: rows, TTC total, status mix, end-date range, last sent."""
    return agg.client_contract_summary(records(spark, tables_dir), as_of)


def top_clients_by_ttc(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` clients with the greatest TTC total."""
    return agg.top_clients_by_ttc(records(spark, tables_dir), k)


def clients_multiple_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients whose records name two or more cities."""
    return agg.clients_multiple_cities(records(spark, tables_dir))


def arrival_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day and source kind: rows, distinct clients, late rows."""
    return agg.arrival_daily_counts(records(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, threshold_hours: float = 24.0) -> DataFrame:
    """Records received more than ``threshold_hours`` after they were sent."""
    return agg.late_arrivals(records(spark, tables_dir), threshold_hours)


def expiring_contracts_window(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Report rows active on ``as_of`` that end within ``days`` days."""
    return agg.expiring_contracts_window(records(spark, tables_dir), as_of, days)


def value_at_risk_by_city(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """TTC value of active contracts ending within ``days`` days, per city and product type."""
    return agg.value_at_risk_by_city(records(spark, tables_dir), as_of, days)


def client_churn_by_city(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of clients active a year before a date that have no active contract on it, per city."""
    return agg.client_churn_by_city(records(spark, tables_dir), as_of)


def status_change_between_dates(
    spark: SparkSession, tables_dir: str, date_from=DEFAULT_AS_OF, date_to="2026-01-01"
) -> DataFrame:
    """Rows whose status flips from Active to Expired between two dates."""
    return agg.status_change_between_dates(records(spark, tables_dir), date_from, date_to)


def monthly_status_snapshots(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Active and Expired counts on the first day of each month of ``year``."""
    return agg.monthly_status_snapshots(records(spark, tables_dir), year)


def metadata_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per key path of the metadata JSON; NULL for unparsable text."""
    return agg.metadata_key_inventory(records(spark, tables_dir))


def product_type_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-type spellings grouped by their folded form (case, accents, padding, trailing s)."""
    ship_package(spark)
    return spelling.product_type_spelling_variants(records(spark, tables_dir))


# --- record identity ---------------------------------------------------------------


def dedup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct record."""
    return rec.dedup_records(records(spark, tables_dir))


def exact_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each set of identical records with two or more copies."""
    return rec.exact_duplicate_records(records(spark, tables_dir))


def conflicting_client_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients with two or more distinct (HTT_TVA, MetaData) pairs."""
    return rec.conflicting_client_records(records(spark, tables_dir))


def source_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch file: rows, redelivered copies, priced and dated rows, clients."""
    return rec.source_file_quality(records(spark, tables_dir))


def client_renewals(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clients with an expired contract followed by a later one, with the gap."""
    return rec.client_renewals(records(spark, tables_dir), as_of)


def record_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's distinct records numbered in time order, with the previous TTC."""
    return rec.record_versions(records(spark, tables_dir))


def current_contract_upsert(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, state: str | None = None
) -> DataFrame:
    """Merge the records into a current-state table keyed by Id_Client.

    ``state`` is the table's folder, by default a new one. Each call reads its
    latest complete version and writes the next: new clients are inserted, and
    a client's row is replaced only by a later record, so merging the same
    records again changes nothing. Returns the report columns of the new state.
    """
    root = _out(spark, state, "current_contracts")
    version = latest_complete_version(spark, root)
    current = None if version is None else spark.read.parquet(version_path(root, version))
    merged = rec.merge_current_contracts(current, records(spark, tables_dir))
    written = write_table(merged, version_path(root, 0 if version is None else version + 1))
    return rec.current_contract_report(written, as_of)


def contract_change_feed(
    spark: SparkSession,
    tables_dir: str,
    since: str = "2024-10-01 00:00:00",
    until: str = "2024-11-01 00:00:00",
    as_of=DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Changes of clients' current contracts between two arrival times, written as a table to load elsewhere."""
    changes = rec.contract_changes(records(spark, tables_dir), since, until, as_of)
    return write_table(changes, _out(spark, output, "contract_changes"))


# --- checks --------------------------------------------------------------------------


def contract_validation_quarantine(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """Valid rows to a report table, the rest (with reasons) to a quarantine table.

    Returns both groups with their validity and reasons.
    """
    root = _out(spark, output, "validation")
    validated = checks.validate_records(records(spark, tables_dir), as_of)
    staged = write_table(validated, f"{root}/validated", partition_by=["is_valid"])
    write_table(staged.where("is_valid").select(*REPORT_COLUMNS), f"{root}/report")
    write_table(
        staged.where(~F.col("is_valid")).select(
            "Id_Client", "HTT_TVA", "MetaData", "source_kind", "source_file", "sent_at", "received_at", "reasons"
        ),
        f"{root}/quarantine",
    )
    return staged.select("Id_Client", "HTT_TVA", "MetaData", "source_file", "received_at", "is_valid", "reasons")


def quarantine_repair(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Bring quarantined records into the report whose price or end date is readable after all.

    Each run writes one new version of the table under ``output``, in which
    ``is_valid=true`` is the report, with the repaired records, and
    ``is_valid=false`` the quarantine, with the reasons that remain. Both
    change together once the version is complete, so a job that runs again
    adds no record twice. Returns the records that were set aside.
    """
    root = _out(spark, output, "repair")
    repaired = checks.repair_records(checks.validate_records(records(spark, tables_dir), as_of), as_of)
    latest = latest_complete_version(spark, root)
    table = write_table(repaired, version_path(root, 0 if latest is None else latest + 1), partition_by=["is_valid"])
    return table.where(~F.col("was_valid")).select(
        *rec.RECORD_COLUMNS, "TTC", "Date_End_contrat", "Contrat_Status", "reasons"
    )


def expected_values_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected TTC, end date and status per client compared with the report."""
    expected = read_table(spark, tables_dir, EXPECTED_VALUES)
    return checks.expected_values_check(expected, records(spark, tables_dir))


def stratified_status_sample(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Bernoulli sample of report rows with the same fraction per status."""
    return checks.stratified_status_sample(records(spark, tables_dir), fraction, seed, as_of)


def partitioned_report_export(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """Report written partitioned by status and end year, replacing the folder."""
    out = report.contract_report(records(spark, tables_dir), as_of).withColumn(
        "end_year", F.substring("Date_End_contrat", 1, 4).try_cast("int")
    )
    cols = ["Id_Client", "HTT_TVA", "TTC", "Date_End_contrat", "Contrat_Status", "end_year", "source_file", "received_at"]
    return write_table(out.select(*cols), _out(spark, output, "report_export"), partition_by=["Contrat_Status", "end_year"])


# --- approximate and learned ---------------------------------------------------------


def approx_distinct_clients_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client ids per city (HLL sketch)."""
    return approx.approx_distinct_clients_by_city(records(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most listed products from a frequent-items sketch."""
    return approx.approx_top_products(records(spark, tables_dir), k)


def approx_ttc_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of TTC per product type, with exact counts."""
    return approx.approx_ttc_quantiles(records(spark, tables_dir))


def client_record_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of client ids linked by normalised id or shared records."""
    return linkage.client_record_linkage(records(spark, tables_dir))


def kmeans_price_segments(spark: SparkSession, tables_dir: str, k: int = 6, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each priced contract with an end date, with its price segment."""
    return learning.kmeans_price_segments(records(spark, tables_dir), k=k, as_of=as_of)


def product_type_classifier(spark: SparkSession, tables_dir: str, split_at: str = "2024-11-01") -> DataFrame:
    """Held-out accuracy of predicting the product type from products and city."""
    ship_package(spark)
    return learning.product_type_classifier(records(spark, tables_dir), split_at)


def ttc_anomaly_scores(spark: SparkSession, tables_dir: str, threshold: float = 3.5) -> DataFrame:
    """Each contract's robust price z-score within its product type, city and rate."""
    return learning.ttc_anomaly_scores(records(spark, tables_dir), threshold)
