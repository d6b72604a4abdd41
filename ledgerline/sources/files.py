"""Readers for landed CSV, JSON and XML contract files.

Every reader takes a folder, glob or file path that Spark can read (local,
HDFS, object store) and returns a lazy DataFrame of text columns, plus the
name of the file each row came from. JSON Lines and large CSV files split
within a file; one-document-per-file JSON and XML scale by file count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.landing import csv_first_lines, csv_header_names, csv_headers, csv_line_records, csv_records
from ledgerline.operators.nested import flatten_record, parse_documents, raw_clients

CONTRACT_JSON_SCHEMA = "Id_Client string, HTT_TVA string, MetaData string, Canal string"
CONTRACT_FIELDS = ["Id_Client", "HTT_TVA", "MetaData"]


def _with_file(df: DataFrame, file_column: str | None) -> DataFrame:
    if not file_column:
        return df
    return df.withColumn(file_column, F.col("_metadata.file_name"))


def _lines_of_large_files(spark: SparkSession, path: str, more_than: int) -> DataFrame:
    """Lines that are not empty of files above a size: (file_path, file_name, at_start, place, line).

    ``place`` ascends within the part of a file that one task reads, and is the
    same in every pass over this table.
    """
    text = spark.read.text(path, lineSep="\n").where(F.col("_metadata.file_size") > more_than)
    return text.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        (F.col("_metadata.file_block_start") == 0).alias("at_start"),
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    ).where("line != ''")


def _tiny_files_together(files: DataFrame, tiny_bytes: int = 256 << 10, together: int = 8) -> DataFrame:
    """The same files (as ``read_whole_files`` gives them), with fewer tasks for tiny ones.

    Spark packs files into tasks as if each had ``spark.sql.files.openCostInBytes``
    (4 MB) more than it has, so a folder of tiny files gets a task for every few
    of them, and starting tasks costs more than reading. Here up to ``together``
    such tasks become one, but no fewer than the session can run at once. With
    Spark's default settings it still reads less than one task may.
    """
    tiny = files.where(F.col("bytes") <= tiny_bytes)
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, tiny.rdd.getNumPartitions() // together)
    return tiny.coalesce(tasks).union(files.where(F.col("bytes") > tiny_bytes))


def read_csv(
    spark: SparkSession,
    path: str,
    delimiter: str = ",",
    header: bool = True,
    schema: str | None = None,
    quote: str = "",
    file_column: str | None = None,
    columns: Sequence[str] | None = None,
    whole_bytes: int = 32 << 20,
) -> DataFrame:
    """Delimited text files as an all-text table.

    Values bind by each file's own header line (``header=True``), whatever the
    order of its columns. The table has ``columns``, or else every column that
    a header names, which takes a job over the files to find. Every value
    stays text. Empty fields and fields missing from short rows are NULL;
    other values are kept exactly, spaces included. CR LF and LF both end a
    line and empty lines are skipped. Quoting is off by default (``quote=""``)
    because landed files never quote, so a value that starts with a double
    quote is kept as written.

    Files of up to ``whole_bytes`` are read whole, in one pass. Larger ones are
    read as lines, which Spark splits among tasks, after a pass that finds
    their header lines; the result is the same.

    For files with quotes, give a ``quote`` or a ``schema``: each file's header
    must then name the schema's columns in its order or is an error, and lines
    of delimiters and white space only are skipped.
    """
    if header and not schema and not quote:
        name = [F.col("file_name").alias(file_column)] if file_column else []
        files = _tiny_files_together(read_whole_files(spark, path).where(F.col("bytes") <= whole_bytes))
        lines = _lines_of_large_files(spark, path, whole_bytes)
        heads = csv_first_lines(lines, delimiter)
        names = list(columns) if columns else csv_header_names(csv_headers(files, delimiter).unionByName(heads.select("header")))
        small = csv_records(files.select(*name, "body"), names, delimiter)
        kept = [file_column] if file_column else []
        file = ["_file"] if file_column else []
        large = csv_line_records(lines.withColumnRenamed("file_name", "_file"), heads, file, names, delimiter)
        return small.union(large).select(*names, *kept)
    reader = spark.read.options(
        sep=delimiter,
        header=str(bool(header)).lower(),
        inferSchema="false",
        quote=quote,
        mode="PERMISSIVE",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    )
    if schema:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return _with_file(reader.csv(path), file_column)


def read_json(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    schema: str | None = CONTRACT_JSON_SCHEMA,
    file_column: str | None = None,
) -> DataFrame:
    """JSON contract files.

    ``multiline=True`` (the default) reads one JSON document per file: a
    top-level array gives one row per element, and a file that holds one
    object per line gives its first object only. ``multiline=False`` reads
    one record per line; a line that is not a complete object gives a row of
    NULLs. Fields bind by name; a JSON number read as text keeps its digits.
    Pass ``schema=None`` to infer the columns instead.
    """
    reader = spark.read.options(multiLine=str(bool(multiline)).lower(), mode="PERMISSIVE")
    if schema:
        reader = reader.schema(schema)
    return _with_file(reader.json(path), file_column)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: (file_name, file_path, bytes, body)."""
    df = spark.read.text(path, wholetext=True)
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("bytes"),
        F.col("value").alias("body"),
    )


def read_xml_documents(spark: SparkSession, path: str, row_tag: str = "Client") -> DataFrame:
    """Parsed XML files: (file_name, file_path, bytes, parsed_ok, _doc)."""
    return parse_documents(read_whole_files(spark, path), "body", row_tag).drop("body")


def xml_records(parsed: DataFrame, key: str = "file_name") -> DataFrame:
    """Flat client records of well-formed parsed documents.

    (key, position, Id_Client, HTT_TVA, MetaData): the first text of each
    leaf ('' when empty, NULL when absent) and the JSON text of the last
    MetaData subtree.
    """
    return flatten_record(raw_clients(parsed, key), key)


def read_xml(
    spark: SparkSession, path: str, row_tag: str = "Client", file_column: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """XML client files as flat records, and the files that are not well formed.

    Each file is parsed as a whole, so a file that is not well formed yields
    no rows at all (rather than a partial record) and is listed in the
    second result as (file_name, file_path).
    """
    parsed = read_xml_documents(spark, path, row_tag)
    records = xml_records(parsed, "file_name")
    cols = CONTRACT_FIELDS if not file_column else [*CONTRACT_FIELDS, F.col("file_name").alias(file_column)]
    bad = parsed.where(~F.col("parsed_ok")).select("file_name", "file_path")
    return records.select(*cols), bad
