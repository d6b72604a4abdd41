"""Jobs over landing inventories stored as tables (one row per delivered file).

``csv_landing``, ``json_landing`` and ``xml_landing`` hold each delivered
file's folder, name and whole text (``body``). These jobs work on the text
directly, without staging files: line-level quarantines and the XML
document reshaping steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import nested
from ledgerline.plans import landing
from ledgerline.plans.tables import CSV_LANDING, JSON_LANDING, XML_LANDING, read_table


def csv_short_row_quarantine(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """CSV data lines with fewer fields than their header, written as a table."""
    return landing.csv_short_row_quarantine(read_table(spark, tables_dir, CSV_LANDING), output)


def json_corrupt_line_quarantine(
    spark: SparkSession, tables_dir: str, folder: str = "landing/json/lines", output: str | None = None
) -> DataFrame:
    """Lines of JSON Lines files in ``folder`` that are not complete objects."""
    files = read_table(spark, tables_dir, JSON_LANDING).where(F.col("folder") == folder)
    return landing.json_corrupt_line_quarantine(files, output)


def _xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, XML_LANDING).select("file_id", "body")


def xml_parse_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, parsed_ok, clients) for every delivered XML document."""
    return nested.xml_parse_column(_xml(spark, tables_dir))


def xml_explode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, position, Id_Client, HTT_TVA) per client of well-formed documents."""
    return nested.explode_record_ids(nested.xml_parse_column(_xml(spark, tables_dir)))


def xml_repeated_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, position, entries, products, product_count) per client."""
    rows = nested.xml_explode_records(nested.xml_parse_column(_xml(spark, tables_dir)))
    return nested.xml_repeated_tags(rows)


def nested_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, position, metadata_json) per client."""
    return nested.nested_to_json(nested.raw_clients(nested.parse_documents(_xml(spark, tables_dir))))


def flatten_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, position, Id_Client, HTT_TVA, MetaData) per client."""
    return nested.flatten_record(nested.raw_clients(nested.parse_documents(_xml(spark, tables_dir))))
