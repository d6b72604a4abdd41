"""Writers: report tables, partitioned exports and JSON exports.

Writes go through Spark's committers, so a task retried after a lost
executor never leaves a partial or duplicated file behind, and
``mode("overwrite")`` replaces the target folder's contents as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    A partitioned write is first rebalanced on the partition columns (Spark's
    ``REBALANCE`` hint): without it every task would write one small file
    per partition value it happens to hold; with it, adaptive execution
    groups each value's rows into files of the advisory size and splits a
    value that holds a large share of the rows across several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        # Replace the whole folder, whatever the session's overwrite mode.
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    writer.parquet(path)
    reader = df.sparkSession.read
    if partition_by:
        reader = reader.schema(df.schema).option("basePath", path)
    return reader.parquet(path).select(*df.columns)


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per line at ``path`` (replacing it) and read it back.

    NULL fields are written as JSON null, so writing then reading keeps
    NULL and ``''`` apart.
    """
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.schema(df.schema).option("multiLine", "false").json(path)


def _file_writer(root: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os
        import uuid

        from pyarrow import fs as filesystems

        local = root.startswith("file:") or "://" not in root
        base = "/" + root.removeprefix("file:").lstrip("/") if local else root
        fs, base = (filesystems.LocalFileSystem(), base) if local else filesystems.FileSystem.from_uri(base)
        for batch in batches:
            for folder, name, body in zip(*(batch.column(c) for c in ("folder", "file_name", "body")), strict=True):
                if not body.is_valid:
                    continue
                path = f"{base}/{folder}/{name}"
                fs.create_dir(os.path.dirname(path), recursive=True)
                unfinished = f"{os.path.dirname(path)}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(unfinished) as out:
                    out.write(body.as_buffer())
                fs.move(unfinished, path)
            yield batch.drop_columns(["body"])

    return write


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row's ``body`` as the file ``<root>/<folder>/<file_name>``, as the rows are read.

    Returns the other columns, one row per file; the files are written when that
    result is (store it, and read it from there). A file appears under its name
    only once it is complete, so a task that runs again does no harm. Rows
    without a body write no file. Texts become UTF-8 bytes as they are.
    """
    binary = files.withColumn("body", F.col("body").cast("binary"))
    return binary.mapInArrow(_file_writer(root), binary.drop("body").schema)
