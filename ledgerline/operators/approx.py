"""Approximate analytics with bounded memory per group.

Each estimate is a mergeable sketch built map-side (HyperLogLog, frequent
items, quantile summaries), so only fixed-size sketches cross the shuffle
however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import parsed_metadata, price_incl_tax_expr, products_expr
from ledgerline.operators.aggregates import with_city_and_type


def approx_distinct_clients_by_city(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct client ids per city (HLL sketch, about 0.8% error).

    Small counts are exact in practice: the sketch keeps individual hashes
    until it holds several hundred of them.
    """
    base = with_city_and_type(records.select("Id_Client", "MetaData"))
    return base.groupBy("city").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("Id_Client", lg_config_k)).alias("clients_est")
    )


def approx_top_products(records: DataFrame, k: int = 10, max_items_tracked: int = 10000) -> DataFrame:
    """The ``k`` most listed products from a frequent-items sketch.

    Count error is at most about 3.5 / ``max_items_tracked`` of all listings.
    """
    items = records.select(
        F.explode(products_expr(parsed_metadata("MetaData"))).alias("product")
    )
    top = items.agg(
        F.expr(f"approx_top_k(product, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    rows = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").cast("string").alias("product"),
        F.col("t.count").cast("long").alias("occurrences_est"),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("occurrences_est"), F.asc("product")))
    return rows.select(rank.cast("int").alias("rank"), "product", "occurrences_est")


def approx_ttc_quantiles(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 of TTC per product type, with exact ``n``.

    Rank error is at most ``n / accuracy`` per group.
    """
    base = with_city_and_type(records.select("HTT_TVA", "MetaData")).select(
        "product_type", price_incl_tax_expr().alias("TTC")
    )
    # NULL prices are skipped by the aggregates themselves (no row filter on
    # the parsed price, which would run the parse twice).
    q = F.percentile_approx("TTC", [0.5, 0.9, 0.99], accuracy)
    return (
        base.groupBy("product_type")
        .agg(F.count("TTC").alias("n"), q.alias("q"))
        .where(F.col("n") > 0)
        .select(
            "product_type",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )
