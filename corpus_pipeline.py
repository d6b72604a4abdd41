"""Prepare a folder's documents for training, from raw texts to packed sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps; the
last one returns the place of every piece in a training sequence.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.deploy import ship_package
from ledgerline.llm.decontaminate import benchmark_overlap
from ledgerline.llm.jaccard_join import jaccard_components
from ledgerline.llm.language import UNKNOWN, fit, identify
from ledgerline.llm.line_dedup import without_repeated_lines
from ledgerline.llm.packing import pack
from ledgerline.workspace import checkpoint_root, new_work_dir

#: Up to so many ids are sent to all tasks instead of shuffling the documents.
_MOST_SENT_IDS = 1_000_000


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones."""
    checkpoint_root(docs.sparkSession)
    ids = rejected.select("doc_id").distinct().checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= _MOST_SENT_IDS else ids, "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the table labels; null texts and texts without any letter go.

    Where the table labels none, no other document goes.
    """
    ship_package(spark)
    model = fit(docs)
    if not model.family:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _without(docs, identify(docs, model).where(F.col("lang_pred") == UNKNOWN))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the runs of lines that earlier ones have; documents that had nothing else go."""
    ship_package(spark)
    other = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    found = without_repeated_lines(docs, carry=other)
    left = found.where((F.col("n_deleted") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    if "n_chars" in other:
        left = left.withColumn("n_chars", F.when(F.col("n_deleted") == 0, F.col("n_chars")).otherwise(F.length("text")))
    return left.select(docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by similar five-word shingles."""
    ship_package(spark)
    return _without(docs, jaccard_components(docs).where("component_id != doc_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no passage of a benchmark item."""
    ship_package(spark)
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return _without(docs, benchmark_overlap(docs, benchmark).where("n_hit > 0"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    ship_package(spark)
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("similar", one_of_similar),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each one's result written to the shared work folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = new_work_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
