"""Product-type spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import parsed_metadata, raw_product_type_expr
from ledgerline.functions.text import fold_spelling


def raw_type_counts(records: DataFrame) -> DataFrame:
    """Rows per trimmed raw TypeProd spelling; rows without one form the NULL group.

    The NULL group is kept here and dropped after folding: a filter on the
    parsed spelling would be pushed down to the scan and parse every row a
    second time.
    """
    raw = raw_product_type_expr(parsed_metadata("MetaData"))
    return records.select(raw.alias("raw")).groupBy("raw").agg(F.count(F.lit(1)).alias("rows"))


def spelling_folds(records: DataFrame) -> DataFrame:
    """(raw, folded) for each distinct raw spelling.

    The records are first reduced to distinct spellings, so the Python fold
    runs on a few values, not on every row.
    """
    folded = raw_type_counts(records).select("raw", fold_spelling("raw").alias("folded"))
    return folded.where(F.col("folded").isNotNull())


def product_type_spelling_variants(records: DataFrame) -> DataFrame:
    """Spellings that differ only by case, accents, padding or a trailing s."""
    counts = raw_type_counts(records).withColumn("folded", fold_spelling("raw"))
    return (
        counts.groupBy("folded")
        .agg(
            F.array_sort(F.collect_list("raw")).alias("variants"),
            F.sum("rows").cast("long").alias("rows"),
        )
        .where(F.col("folded").isNotNull())
    )
