"""Data checks: emptiness guard, expected values, validation, previews, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import DEFAULT_AS_OF
from ledgerline.functions import (
    end_date_text,
    lenient_end_date_text,
    lenient_price_expr,
    price_incl_tax_expr,
    status_expr,
)
from ledgerline.operators.report import EMPTY_MESSAGE, contract_report


def count_non_empty(df: DataFrame) -> DataFrame:
    """One row ``row_count``; the job fails with 'DataFrame is empty' on zero rows.

    The guard is evaluated inside the same aggregate job (``raise_error``),
    so counting and checking cost one pass.
    """
    n = F.count(F.lit(1))
    return df.agg(n.alias("row_count")).select(
        F.when(F.col("row_count") > 0, F.col("row_count"))
        .otherwise(F.raise_error(F.lit(EMPTY_MESSAGE)).cast("long"))
        .alias("row_count")
    )


def preview_rows(report: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` report rows in a repeatable order, with a 1-based ``rank``.

    Sorted by Id_Client, sent_at, received_at, source_file, HTT_TVA,
    Date_End_contrat, NULL first; Spark keeps only ``n`` rows per task.
    """
    order = ["Id_Client", "sent_at", "received_at", "source_file", "HTT_TVA", "Date_End_contrat"]
    keys = [F.col(c).asc_nulls_first() for c in order]
    top = report.orderBy(*keys).limit(int(n))
    rank = F.row_number().over(Window.orderBy(*keys)).cast("int")
    return top.select(
        rank.alias("rank"),
        "Id_Client",
        "HTT_TVA",
        "TTC",
        "Date_End_contrat",
        "Contrat_Status",
        "source_file",
        "sent_at",
        "received_at",
    )


def validate_records(records: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add ``TTC``, ``Date_End_contrat``, ``Contrat_Status``, ``reasons`` and ``is_valid``.

    ``reasons`` lists ``price`` when TTC is NULL and ``end_date`` when the
    end date is NULL, in that order; a row is valid when it has none.
    """
    return _with_verdict(records.withColumns({"TTC": price_incl_tax_expr(), "Date_End_contrat": end_date_text("MetaData")}), as_of)


def _with_verdict(priced: DataFrame, as_of) -> DataFrame:
    reasons = F.filter(
        F.array(
            F.when(F.col("TTC").isNull(), F.lit("price")),
            F.when(F.col("Date_End_contrat").isNull(), F.lit("end_date")),
        ),
        lambda r: r.isNotNull(),
    )
    return priced.withColumns(
        {"Contrat_Status": status_expr("Date_End_contrat", as_of), "reasons": reasons}
    ).withColumn("is_valid", F.size("reasons") == 0)


def repair_records(validated: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Read the missing prices and end dates of ``validate_records`` again, by wider rules.

    Values that were there stay. ``was_valid`` is the first verdict; status,
    ``reasons`` and ``is_valid`` are those after the repair.
    """
    read = {
        "was_valid": F.col("is_valid"),
        "TTC": F.coalesce("TTC", lenient_price_expr()),
        "Date_End_contrat": F.coalesce("Date_End_contrat", lenient_end_date_text("MetaData")),
    }
    return _with_verdict(validated.withColumns(read), as_of)


def expected_values_check(expected: DataFrame, records: DataFrame) -> DataFrame:
    """Compare expected TTC, end date and status per client with the report.

    One row per expected row (repeats kept). The report is first reduced to
    counts per (Id_Client, TTC, end date), so a client with many records
    joins as a handful of rows. The join is an inner join, so adaptive
    execution may split a hot client on either side (or broadcast the
    expectations when they are small); expected rows without any report row
    are added back afterwards with zero counts and fail. Status is decided
    per expected row's own ``as_of``.
    """
    report = contract_report(records, None).select("Id_Client", "TTC", "Date_End_contrat")
    summary = report.groupBy("Id_Client", "TTC", "Date_End_contrat").agg(F.count(F.lit(1)).alias("_n"))
    exp = expected.select(
        F.monotonically_increasing_id().alias("_row"),
        "Id_Client",
        "as_of",
        F.col("TTC").alias("_exp_ttc"),
        F.col("Date_End_contrat").alias("_exp_end"),
        F.col("Contrat_Status").alias("_exp_status"),
    )
    end = F.to_date("Date_End_contrat", "yyyy-MM-dd")
    status = F.when(end < F.col("as_of"), F.lit("Expired")).otherwise(F.lit("Active"))

    def matches(cond):
        return F.sum(F.when(cond, F.col("_n")).otherwise(0)).cast("long")

    matched = exp.join(summary, "Id_Client", "inner").groupBy("_row").agg(
        F.sum("_n").cast("long").alias("matched_rows"),
        matches(F.col("TTC").eqNullSafe(F.col("_exp_ttc"))).alias("ttc_matches"),
        matches(F.col("Date_End_contrat").eqNullSafe(F.col("_exp_end"))).alias("end_matches"),
        matches(status.eqNullSafe(F.col("_exp_status"))).alias("status_matches"),
    )
    counts = ["matched_rows", "ttc_matches", "end_matches", "status_matches"]
    out = exp.select("_row", "Id_Client", "as_of").join(matched, "_row", "left").select(
        "Id_Client", "as_of", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )
    passed = (
        (F.col("matched_rows") > 0)
        & (F.col("ttc_matches") == F.col("matched_rows"))
        & (F.col("end_matches") == F.col("matched_rows"))
        & (F.col("status_matches") == F.col("matched_rows"))
    )
    return out.withColumn("passed", passed)


def stratified_status_sample(
    records: DataFrame, fraction: float = 0.01, seed: int = 42, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Bernoulli sample of report rows with the same fraction per status.

    ``records`` are read from Parquet files. Each row is drawn by a hash of
    the seed, its file and its place there, so the same seed and files give
    the same rows however the files are split into tasks. The draw comes
    before the report, which is then computed for the drawn rows only.
    """
    steps = 1 << 40
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    drawn = records.where(F.pmod(place, F.lit(steps)) < int(fraction * steps))
    return contract_report(drawn, as_of).select(
        "Id_Client", "HTT_TVA", "TTC", "Date_End_contrat", "Contrat_Status", "source_file", "received_at"
    )
