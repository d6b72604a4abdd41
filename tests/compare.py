"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "contract_records",
    "csv_landing",
    "json_landing",
    "xml_landing",
    "reader_configs",
    "expected_values",
)


def duckdb_rows(tables_dir: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    return v


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, tables_dir: str, sql: str, digits: int = 12, show: int = 5):
    """Return a list of problems (empty when the results agree as multisets)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark={s_cols} duckdb={d_cols}")
        return problems
    a = Counter(tuple(_norm(v, digits) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in d_rows)
    if a != b:
        only_s = list((a - b).elements())
        only_d = list((b - a).elements())
        problems.append(
            f"rows differ: spark={len(s_rows)} duckdb={len(d_rows)} "
            f"only_spark={len(only_s)} only_duckdb={len(only_d)}\n"
            f"  spark-only: {only_s[:show]}\n  duckdb-only: {only_d[:show]}"
        )
    return problems
