"""Streaming sources: landed record files and landed delivery files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.landing import csv_records
from ledgerline.operators.nested import parse_documents, raw_clients, flatten_record
from ledgerline.sources.config import SourceConfig, resolve
from ledgerline.sources.files import CONTRACT_FIELDS, CONTRACT_JSON_SCHEMA

RECORD_SCHEMA = (
    "Id_Client string, HTT_TVA string, MetaData string, source_kind string, "
    "source_file string, sent_at timestamp_ntz, received_at timestamp_ntz"
)
CSV_SCHEMA = "Id_Client string, HTT_TVA string, MetaData string"


def record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Contract records landing as Parquet files in ``path``."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _source_stream(spark: SparkSession, cfg: SourceConfig, root: str | None, max_files: int | None) -> DataFrame:
    path = resolve(cfg, root)
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if cfg.kind == "csv" and cfg.header:
        files = reader.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
        df = csv_records(files, CONTRACT_FIELDS, cfg.delimiter)
    elif cfg.kind == "csv":
        df = reader.schema(CSV_SCHEMA).options(
            sep=cfg.delimiter, header="false", quote="", mode="PERMISSIVE"
        ).csv(path)
        df = df.withColumn("file_name", F.col("_metadata.file_name"))
    elif cfg.kind == "json":
        df = reader.schema(CONTRACT_JSON_SCHEMA).options(
            multiLine=str(cfg.multiline).lower(), mode="PERMISSIVE"
        ).json(path)
        df = df.withColumn("file_name", F.col("_metadata.file_name"))
    else:
        files = reader.text(path, wholetext=True).select(
            F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body")
        )
        df = flatten_record(raw_clients(parse_documents(files, "body", cfg.row_tag), "file_name"), "file_name")
    return df.select(F.lit(cfg.kind).alias("source_kind"), "file_name", "Id_Client", "HTT_TVA", "MetaData")


def landing_stream(
    spark: SparkSession, sources: Sequence[SourceConfig], root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Records of files landing in every source folder, as one stream.

    (source_kind, file_name, Id_Client, HTT_TVA, MetaData); each folder is
    read with its own format and options. XML files that are not well
    formed yield no rows.
    """
    streams = [_source_stream(spark, cfg, root, max_files_per_trigger) for cfg in sources]
    return reduce(lambda a, b: a.unionByName(b), streams)
