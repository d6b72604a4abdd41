"""Erasing clients on request from everything that was delivered."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.erasure import erase_clients
from ledgerline.plans.tables import CSV_LANDING, JSON_LANDING, XML_LANDING, read_table
from ledgerline.sources.sinks import write_files, write_table
from ledgerline.workspace import new_work_dir


def landed_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed files: (source_kind, file_id, folder, file_name, delimiter, body)."""

    def files(kind: str, table: str) -> DataFrame:
        delimiter = F.col("delimiter") if kind == "csv" else F.lit(None).cast("string").alias("delimiter")
        return read_table(spark, tables_dir, table).select(F.lit(kind).alias("source_kind"), "file_id", "folder", "file_name", delimiter, "body")

    return files("csv", CSV_LANDING).unionByName(files("json", JSON_LANDING)).unionByName(files("xml", XML_LANDING))


def client_data_erasure(spark: SparkSession, tables_dir: str, ids: Collection[int] = (10001,), output: str | None = None) -> DataFrame:
    """Write every landed file anew without the given clients' records, and count what was done per file.

    The new files are ``<output>/files/<folder>/<file_name>``. Lines and files
    that cannot be read are withheld from them, since they may hold an erased
    client's data, and are listed in ``<output>/withheld`` for review by hand.
    """
    out = output or new_work_dir(spark, "erasure")
    done = write_table(write_files(erase_clients(landed_texts(spark, tables_dir), ids), f"{out}/files"), f"{out}/done")
    withheld = done.select("source_kind", "file_id", "folder", "file_name", F.explode("withheld").alias("text"))
    write_table(withheld, f"{out}/withheld")
    return done.select("source_kind", "file_id", "erased", "kept", F.size("withheld").cast("long").alias("withheld"))
