"""Exact duplicates: documents whose texts are equal but for white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.workspace import checkpoint_root


def normalized_text(text: str) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[ \\t-\\r]+", " ")


def content_key(text: Column) -> Column:
    """128-bit content hash."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key: Callable[[Column], Column] = content_key
) -> DataFrame:
    """For each row: (id, keep_id, group_size, kept, text_sha256).

    Rows are grouped by a 128-bit hash of the normalised text and, inside
    that, by the text itself, so that two texts with one hash stay apart. The
    row with the smallest id stays. Both counts are combined before the
    shuffle, so a text that makes up a third of the table costs one row per task.

    Null and empty texts are equal. Rows that repeat an id and its text share
    one fate. A row without an id is kept only if no row with its text has one.
    An empty table gives an empty result; other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), normalized_text(text_col).alias("text"))
    keyed = texts.withColumn("key", key(F.col("text")))
    equal = keyed.groupBy("key", "text").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = equal.select("key", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")).checkpoint()

    clashing = groups.groupBy("key").count().where("count > 1").select("key")
    if clashing.isEmpty():
        found = keyed.select("id", "key").join(groups, "key")
    else:  # different texts with one hash: those keys are joined by the text as well
        found = (
            keyed.select("id", "key").join(groups.join(clashing, "key", "left_anti"), "key").drop("key")
        ).unionByName(
            keyed.join(clashing, "key", "left_semi")
            .join(equal.join(clashing, "key", "left_semi"), ["key", "text"])
            .withColumn("text_sha256", F.sha2("text", 256))
            .drop("key", "text")
        )
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
