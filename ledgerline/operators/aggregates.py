"""Grouped reports over contract records.

All aggregates here are algebraic (count, sum, min, max, distinct counts),
so Spark combines them map-side before the shuffle: a client or city that
holds a large share of the rows costs one partial row per task, not a hot
reducer. Money is summed as DECIMAL(38,2), which is exact for two-decimal
prices and gives the same total whatever the partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import DEFAULT_AS_OF
from ledgerline.functions import (
    as_of_column,
    city_expr,
    date_failure_reason,
    decimal_style,
    end_date_text,
    is_json_object,
    parse_decimal,
    parsed_metadata,
    price_failure_reason,
    price_incl_tax_expr,
    product_type_expr,
    products_expr,
    rate_text,
    status_expr,
)
from ledgerline.operators.report import contract_report


def money_sum(c: Column | str) -> Column:
    """Sum of two-decimal amounts as a double; NULL when none.

    Exact but for amounts of 1e36 and more, which are added as doubles.
    """
    col = F.col(c) if isinstance(c, str) else c
    amount = col.try_cast("decimal(38,2)")
    exact = F.sum(amount).cast("double")
    huge = F.sum(F.when(amount.isNull(), col))
    return F.coalesce(exact + huge, exact, huge)


def with_city_and_type(df: DataFrame, metadata: str = "MetaData") -> DataFrame:
    """Add ``city`` and ``product_type`` from the parsed metadata."""
    return (
        df.withColumn("_entries", parsed_metadata(metadata))
        .withColumns({"city": city_expr("_entries"), "product_type": product_type_expr("_entries")})
        .drop("_entries")
    )


def status_counts(records: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report rows per ``Contrat_Status``."""
    status = status_expr(end_date_text("MetaData"), as_of)
    return records.groupBy(status.alias("Contrat_Status")).agg(F.count(F.lit(1)).alias("rows"))


def status_by_city(records: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report rows per (city, status); NULL city is its own group."""
    base = with_city_and_type(records.select("MetaData"))
    return base.groupBy(
        "city", status_expr(end_date_text("MetaData"), as_of).alias("Contrat_Status")
    ).agg(F.count(F.lit(1)).alias("rows"))


def client_churn_by_city(records: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per city, clients active a year before ``as_of`` and how many of them no longer are.

    A client counts in each city where it had an active contract, and has
    churned when none of its contracts, in any city, is active on ``as_of``.
    """
    now = as_of_column(as_of)
    active = lambda day: F.bool_or(status_expr(end_date_text("MetaData"), day) == "Active")
    clients = with_city_and_type(records.select("Id_Client", "MetaData")).groupBy("Id_Client", "city").agg(
        active(F.add_months(now, -12)).alias("_before"), active(now).alias("_now")
    )
    stays = F.bool_or("_now").over(Window.partitionBy("Id_Client"))  # over a client's cities, not its records
    counts = clients.withColumn("_stays", stays).where("_before").groupBy("city").agg(
        F.count(F.lit(1)).alias("active_before"), F.count_if(~F.col("_stays")).alias("churned")
    )
    return counts.withColumn("churn_share", F.col("churned") / F.col("active_before"))


def _ttc_stats(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("TTC").alias("priced"),
        money_sum("TTC").alias("ttc_sum"),
    ).withColumn("ttc_avg", F.col("ttc_sum") / F.nullif(F.col("priced"), F.lit(0)))


def ttc_by_city(records: DataFrame) -> DataFrame:
    """Rows, priced rows, total and average TTC per city."""
    base = with_city_and_type(records.select("HTT_TVA", "MetaData")).withColumn(
        "TTC", price_incl_tax_expr()
    )
    return _ttc_stats(base, "city").select("city", "rows", "priced", "ttc_sum", "ttc_avg")


def ttc_by_product_type(records: DataFrame) -> DataFrame:
    """Rows, priced rows, total and average TTC per product type."""
    base = with_city_and_type(records.select("HTT_TVA", "MetaData")).withColumn(
        "TTC", price_incl_tax_expr()
    )
    return _ttc_stats(base, "product_type").select(
        "product_type", "rows", "priced", "ttc_sum", "ttc_avg"
    )


def city_product_matrix(records: DataFrame) -> DataFrame:
    """Rows and TTC total for every (city, product type) pair that occurs."""
    base = with_city_and_type(records.select("HTT_TVA", "MetaData")).withColumn(
        "TTC", price_incl_tax_expr()
    )
    return base.groupBy("city", "product_type").agg(
        F.count(F.lit(1)).alias("rows"), money_sum("TTC").alias("ttc_sum")
    )


def expiry_month_histogram(records: DataFrame) -> DataFrame:
    """Rows and TTC total per end month (``yyyy-MM``); NULL end dates grouped."""
    base = records.select(
        F.substring(end_date_text("MetaData"), 1, 7).alias("end_month"),
        price_incl_tax_expr().alias("TTC"),
    )
    return base.groupBy("end_month").agg(
        F.count(F.lit(1)).alias("rows"), money_sum("TTC").alias("ttc_sum")
    )


def tax_rate_distribution(records: DataFrame) -> DataFrame:
    """Rows and priced rows per parsed tax rate; NULL rate is its own row."""
    base = records.select(
        parse_decimal(rate_text("HTT_TVA")).alias("tva"), price_incl_tax_expr().alias("TTC")
    )
    return base.groupBy("tva").agg(F.count(F.lit(1)).alias("rows"), F.count("TTC").alias("priced"))


def price_failure_reasons(records: DataFrame) -> DataFrame:
    """Rows per first reason the price is missing (``ok`` when it is not)."""
    return records.groupBy(price_failure_reason("HTT_TVA").alias("reason")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def date_failure_reasons(records: DataFrame) -> DataFrame:
    """Rows per first reason the end date is missing (``ok`` when it is not)."""
    return records.groupBy(date_failure_reason("MetaData").alias("reason")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def decimal_separator_usage(records: DataFrame) -> DataFrame:
    """Rows per (source kind, decimal separator style) of the packed price."""
    return records.groupBy("source_kind", decimal_style("HTT_TVA").alias("style")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def product_counts(records: DataFrame) -> DataFrame:
    """Listings and listing contracts per product.

    Each row is exploded once over its distinct products, carrying how many
    times the product appears in it, so both counts come from one shuffle.
    """
    products = products_expr(parsed_metadata("MetaData"))
    # explode skips rows without products; no filter on the parsed list, so
    # the parse is not pushed below the input's repartitioning.
    per_row = records.select(products.alias("p"))
    counted = per_row.select(
        F.explode(
            F.transform(
                F.array_distinct("p"),
                lambda x: F.struct(
                    x.alias("product"), F.size(F.filter("p", lambda y: y == x)).alias("n")
                ),
            )
        ).alias("e")
    )
    return counted.groupBy(F.col("e.product").alias("product")).agg(
        F.sum("e.n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("contracts")
    )


def client_contract_summary(records: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per client id text: rows, TTC total, status mix, end-date range, last sent."""
    report = contract_report(records, as_of)
    return report.groupBy("Id_Client").agg(
        F.count(F.lit(1)).alias("rows"),
        money_sum("TTC").alias("ttc_sum"),
        F.count(F.when(F.col("Contrat_Status") == "Active", 1)).alias("active_rows"),
        F.count(F.when(F.col("Contrat_Status") == "Expired", 1)).alias("expired_rows"),
        # min/max over DATE values (fixed width) keep this a hash aggregate;
        # over the text they would force a sort-based one.
        F.date_format(F.min(F.to_date("Date_End_contrat", "yyyy-MM-dd")), "yyyy-MM-dd").alias("first_end"),
        F.date_format(F.max(F.to_date("Date_End_contrat", "yyyy-MM-dd")), "yyyy-MM-dd").alias("last_end"),
        F.max("sent_at").alias("last_sent"),
    )


def top_clients_by_ttc(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with the greatest TTC total, ties by id.

    A partial aggregate per client, then Spark's top-k (TakeOrderedAndProject)
    keeps only ``k`` rows per task before the final merge.
    """
    totals = (
        records.select("Id_Client", price_incl_tax_expr().alias("TTC"))
        .groupBy("Id_Client")
        .agg(
            money_sum("TTC").alias("ttc_sum"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("ttc_sum").isNotNull())
    )
    top = totals.orderBy(F.desc("ttc_sum"), F.asc("Id_Client")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("ttc_sum"), F.asc("Id_Client")))
    return top.select(rank.cast("int").alias("rank"), "Id_Client", "ttc_sum", "rows")


def clients_multiple_cities(records: DataFrame) -> DataFrame:
    """Clients whose records name two or more distinct cities."""
    # NULL cities stay in the distinct pairs and are skipped by collect_list,
    # so no filter on the parsed city makes the scan parse twice.
    pairs = with_city_and_type(records.select("Id_Client", "MetaData")).select("Id_Client", "city").distinct()
    return (
        pairs.groupBy("Id_Client")
        .agg(F.array_sort(F.collect_list("city")).alias("cities"))
        .withColumn("city_count", F.size("cities"))
        .where(F.col("city_count") >= 2)
        .select("Id_Client", "city_count", "cities")
    )


def arrival_daily_counts(records: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per arrival day and source kind: rows, distinct clients, late rows."""
    late = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("received_at")) > late_after_hours * 3_600_000_000
    return records.groupBy(F.to_date("received_at").alias("day"), "source_kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("Id_Client").alias("clients"),
        F.count(F.when(late, 1)).alias("late_rows"),
    )


def late_arrivals(records: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Records received more than ``threshold_hours`` after they were sent."""
    delay = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("received_at")) / 1e6 / 3600.0
    return (
        records.select("Id_Client", "source_file", "sent_at", "received_at")
        .withColumn("delay_hours", delay)
        .where(F.col("delay_hours") > float(threshold_hours))
    )


def expiring_contracts_window(records: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Report rows still active on ``as_of`` that end within ``days`` days."""
    start = as_of_column(as_of)
    end = F.to_date("Date_End_contrat", "yyyy-MM-dd")
    report = contract_report(records, as_of)
    return (
        report.where((end >= start) & (end < F.date_add(start, int(days))))
        .withColumn("days_left", F.datediff(end, start).cast("int"))
        .select(
            "Id_Client", "HTT_TVA", "TTC", "Date_End_contrat", "days_left", "source_file", "received_at"
        )
    )


def status_change_between_dates(
    records: DataFrame, date_from=DEFAULT_AS_OF, date_to="2026-01-01"
) -> DataFrame:
    """Rows whose status differs between two dates (Active, then Expired)."""
    end_text = end_date_text("MetaData")
    base = records.select("Id_Client", "HTT_TVA", end_text.alias("Date_End_contrat"))
    out = base.withColumns(
        {
            "status_from": status_expr("Date_End_contrat", date_from),
            "status_to": status_expr("Date_End_contrat", date_to),
        }
    )
    return out.where(F.col("status_from") != F.col("status_to"))


def monthly_status_snapshots(records: DataFrame, year: int = 2025) -> DataFrame:
    """Active and Expired counts on the first day of each month of ``year``.

    Each record is reduced to the first snapshot index at which it is
    expired (13 = never), counted, and the counts are accumulated over the
    12 snapshot dates. No record is duplicated per month.
    """
    end = F.to_date(end_date_text("MetaData"), "yyyy-MM-dd")
    first_idx = (
        F.when(end.isNull(), F.lit(13))
        .when(end < F.lit(_dt.date(year, 1, 1)), F.lit(1))
        .when(F.year(end) == year, F.month(end) + 1)
        .otherwise(F.lit(13))
    )
    counts = records.select(first_idx.alias("idx")).groupBy("idx").agg(F.count(F.lit(1)).alias("n"))
    months = records.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("m"))
    # 12 snapshot dates x at most 13 index counts: a fixed-size product.
    grid = months.join(F.broadcast(counts), on=F.lit(True), how="inner")
    per_month = grid.groupBy("m").agg(
        F.sum(F.when(F.col("idx") <= F.col("m"), F.col("n")).otherwise(0)).alias("expired"),
        F.sum("n").alias("total"),
    )
    as_of = F.make_date(F.lit(year), F.col("m"), F.lit(1))
    rows = per_month.select(
        as_of.alias("as_of"),
        F.explode(
            F.array(
                F.struct(F.lit("Active").alias("Contrat_Status"), (F.col("total") - F.col("expired")).alias("rows")),
                F.struct(F.lit("Expired").alias("Contrat_Status"), F.col("expired").alias("rows")),
            )
        ).alias("s"),
    )
    return rows.select("as_of", "s.Contrat_Status", F.col("s.rows").cast("long").alias("rows")).where(
        F.col("rows") > 0
    )


def metadata_key_inventory(records: DataFrame, metadata: str = "MetaData") -> DataFrame:
    """Records per key path of the metadata JSON; NULL path for unparsable text."""
    m = F.col(metadata)
    top = F.json_object_keys(m)
    entries = F.from_json(m, "MetaTransaction array<string>").getField("MetaTransaction")
    nested = F.flatten(
        F.transform(
            F.coalesce(entries, F.array().cast("array<string>")),
            lambda e: F.coalesce(F.json_object_keys(e), F.array().cast("array<string>")),
        )
    )
    paths = F.array_distinct(
        F.concat(top, F.transform(nested, lambda k: F.concat(F.lit("MetaTransaction."), k)))
    )
    keyed = records.select(
        F.when(is_json_object(m), paths).otherwise(F.array(F.lit(None).cast("string"))).alias("paths")
    )
    # A plain explode first filters out empty lists, which would work out the paths of each record again.
    paths = F.transform("paths", lambda p: F.struct(p.alias("key_path")))
    each = keyed.select(F.explode_outer(paths).alias("path")).where("path is not null").select("path.key_path")
    return each.groupBy("key_path").agg(F.count(F.lit(1)).alias("rows"))


def monthly_sent_value(records: DataFrame) -> DataFrame:
    """Booked value per month sent (``yyyy-MM`` of sent_at) and source kind.

    rows counts records (repeats included), priced those with a TTC,
    ttc_sum their exact total, clients the distinct client id texts.
    """
    base = records.select(
        F.date_format("sent_at", "yyyy-MM").alias("sent_month"),
        "source_kind",
        "Id_Client",
        price_incl_tax_expr().alias("TTC"),
    )
    return base.groupBy("sent_month", "source_kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("TTC").alias("priced"),
        money_sum("TTC").alias("ttc_sum"),
        F.count_distinct("Id_Client").alias("clients"),
    )


def value_at_risk_by_city(records: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Value of contracts still active on ``as_of`` that end within ``days`` days.

    Per (city, product type), NULL groups included: rows counts such
    records (repeats included), ttc_sum their exact TTC total (NULL when
    none is priced) and clients the distinct client id texts.
    """
    start = as_of_column(as_of)
    end = F.to_date(end_date_text("MetaData"), "yyyy-MM-dd")
    base = with_city_and_type(records.select("Id_Client", "HTT_TVA", "MetaData")).select(
        "city", "product_type", "Id_Client", price_incl_tax_expr().alias("TTC"), end.alias("_end")
    )
    ending = base.where((F.col("_end") >= start) & (F.col("_end") < F.date_add(start, int(days))))
    return ending.groupBy("city", "product_type").agg(
        F.count(F.lit(1)).alias("rows"),
        money_sum("TTC").alias("ttc_sum"),
        F.count_distinct("Id_Client").alias("clients"),
    )
