"""Input tables of the contract jobs, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORDS = "contract_records"
CSV_LANDING = "csv_landing"
JSON_LANDING = "json_landing"
XML_LANDING = "xml_landing"
PARTNER_LANDING = "partner_landing"
READER_CONFIGS = "reader_configs"
EXPECTED_VALUES = "expected_values"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed contract records."""
    return read_table(spark, tables_dir, RECORDS)
