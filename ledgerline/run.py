"""Command-line entry point: the contract report for one source descriptor.

    spark-submit --py-files ledgerline.zip ledgerline/run.py \\
        -rt csv -rc /configs/reader_csv.json --output /data/out/contract_report

``-rt`` is the format (exactly ``csv``, ``json`` or ``xml``) and ``-rc`` the
JSON source descriptor (see ``sources.config``), the same two settings the
source system's launcher took. The report is written as a Parquet table at
``--output``. An XML descriptor with ``testPath`` also exports the flat
records there as JSON Lines. The status date is today unless ``--as-of``
is given; the run fails with 'DataFrame is empty' when the source has no
rows.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerline.operators.report import contract_report, require_rows
from ledgerline.sources.config import parse_descriptor, scan
from ledgerline.sources.sinks import write_json_lines, write_table


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="ledgerline.run", description="Contract report for one source.")
    parser.add_argument("-rt", "--reader-type", required=True, help="csv, json or xml")
    parser.add_argument("-rc", "--reader-config", required=True, help="path of the JSON source descriptor")
    parser.add_argument("--output", required=True, help="folder for the report table (replaced)")
    parser.add_argument("--as-of", default=None, help="status date yyyy-MM-dd (default: today)")
    parser.add_argument("--root", default=None, help="folder that relative descriptor paths are taken under")
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace):
    """Read the descriptor, scan the source, write and return the report."""
    descriptor = "\n".join(r.value for r in spark.read.text(args.reader_config, wholetext=True).collect())
    config = parse_descriptor(args.reader_type, descriptor)
    records = scan(spark, config, args.root)
    if config.kind == "xml" and config.test_path:
        export = config.test_path
        if args.root and "://" not in export and not export.startswith("/"):
            export = f"{args.root.rstrip('/')}/{export}"
        records = write_json_lines(records, export)
    return write_table(contract_report(require_rows(records), args.as_of), args.output)


def main(argv=None) -> int:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("ledgerline-contract-report").getOrCreate()
    report = run(spark, args)
    print(f"wrote {report.count()} report rows to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
