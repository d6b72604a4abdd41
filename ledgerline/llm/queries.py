"""The corpus operators applied to a folder of tables, with production parameters.

Each function takes (spark, folder) and reads ``documents``, ``benchmark``,
``labels`` or ``pages`` from it whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.deploy import ship_package
from ledgerline.llm import (
    decontaminate,
    exact_dedup,
    jaccard_join,
    language,
    lattice,
    line_dedup,
    packing,
    quality,
    token_alignment,
    url_rules,
    vector_codes,
)
from ledgerline.llm import near_copies as sketches
from ledgerline.workspace import checkpoint_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in 10-word passages of benchmark items, and of which items."""
    found = decontaminate.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(_table(spark, folder, "documents"), tokenizer)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those whose texts are equal but for white space."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of 80 per cent equal five-word shingles."""
    return jaccard_join.jaccard_components(_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the runs of lines that occur earlier."""
    return line_dedup.without_repeated_lines(_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = language.remainder("doc_id", 4) == 2
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    held_out = language.remainder("doc_id", 5) == 0
    machine = quality.fit(docs, _table(spark, folder, "labels").where(~held_out))
    return quality.score(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(_table(spark, folder, "pages"))


def text_probabilities(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Probability of every document, by a model learned from six sevenths of them."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    held_out = language.remainder("doc_id", 7) == 2
    found = lattice.text_probabilities(_table(spark, folder, "documents"), ~held_out, tokenizer)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def compact_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as sixteen small numbers, with the error of its code and that of its label's vectors."""
    table = _table(spark, folder, "embeddings")
    books = vector_codes.fit_codebooks(table)
    checkpoint_root(spark)
    coded = vector_codes.encode(table, books, {"vec_id": "vec_id", "label": "label"}).checkpoint()
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")).checkpoint()
    if totals.count() <= 1_000_000:
        totals = F.broadcast(totals)
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of 80 per cent equal four-word shingles, one of each group being kept."""
    return sketches.near_copies(_table(spark, folder, "documents"))


def aligned_tokenizers(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two public tokenizers cut each document, and how usual the links between their tokens are."""
    files = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokenizers(
        _table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model")
    )
