"""The contract report: price split, tax-inclusive price, end date, status.

Each step adds or drops named columns only, so row count is kept and extra
input columns pass through. The chain is row-local: one stage, no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import DEFAULT_AS_OF
from ledgerline.functions import (
    end_date_text,
    net_text,
    parse_decimal,
    price_incl_tax_expr,
    rate_text,
    status_expr,
    whole_number_id,
)

EMPTY_MESSAGE = "DataFrame is empty"


def split_price_tax(df: DataFrame, packed: str = "HTT_TVA") -> DataFrame:
    """Add text columns ``HTT`` (before the first pipe) and ``TVA`` (after it)."""
    return df.withColumns({"HTT": net_text(packed), "TVA": rate_text(packed)})


def parse_decimal_comma(df: DataFrame, columns: Sequence[str] = ("HTT", "TVA")) -> DataFrame:
    """Replace text columns written with a decimal comma or point by doubles."""
    return df.withColumns({c: parse_decimal(c) for c in columns})


def price_incl_tax(df: DataFrame, packed: str = "HTT_TVA") -> DataFrame:
    """Add ``TTC = round(HTT + TVA * HTT, 2)``; drop ``HTT`` and ``TVA`` if present."""
    return df.withColumn("TTC", price_incl_tax_expr(packed)).drop("HTT", "TVA")


def contract_end_date(df: DataFrame, metadata: str = "MetaData") -> DataFrame:
    """Add ``Date_End_contrat`` (``yyyy-MM-dd`` text) and drop the metadata."""
    return df.withColumn("Date_End_contrat", end_date_text(metadata)).drop(metadata)


def contract_status(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add ``Contrat_Status``: Expired before ``as_of``, else Active (``None``: today)."""
    return df.withColumn("Contrat_Status", status_expr("Date_End_contrat", as_of))


def contract_report(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Records -> report with ``TTC``, ``Date_End_contrat`` and ``Contrat_Status``.

    ``MetaData`` is dropped; every other input column passes through, with
    the three new columns placed after ``HTT_TVA``.
    """
    derived = {
        "TTC": price_incl_tax_expr("HTT_TVA"),
        "Date_End_contrat": end_date_text("MetaData"),
    }
    out = df.withColumns(derived).withColumn(
        "Contrat_Status", status_expr("Date_End_contrat", as_of)
    )
    head = ["Id_Client", "HTT_TVA", "TTC", "Date_End_contrat", "Contrat_Status"]
    rest = [c for c in df.columns if c not in head and c != "MetaData"]
    return out.select(*head, *rest)


def report_columns(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Same derivation as ``contract_report`` but keeps ``MetaData``."""
    return df.withColumns(
        {
            "TTC": price_incl_tax_expr("HTT_TVA"),
            "Date_End_contrat": end_date_text("MetaData"),
        }
    ).withColumn("Contrat_Status", status_expr("Date_End_contrat", as_of))


def require_rows(df: DataFrame) -> DataFrame:
    """Fail with 'DataFrame is empty' when ``df`` has no rows.

    ``isEmpty`` stops at the first row found, so the check costs one small
    job whatever the input size.
    """
    if df.isEmpty():
        raise ValueError(EMPTY_MESSAGE)
    return df


def project_columns(
    df: DataFrame, keep: Sequence[str] | None = ("Id_Client", "HTT_TVA"), drop: Sequence[str] = ()
) -> DataFrame:
    """Keep columns by name (case-insensitive, in the given order), or drop them.

    Keeping a missing column is an error; dropping one is not.
    """
    by_lower = {c.lower(): c for c in df.columns}
    if keep:
        missing = [k for k in keep if k.lower() not in by_lower]
        if missing:
            raise ValueError(f"columns not found: {missing}")
        df = df.select(*[F.col(by_lower[k.lower()]) for k in keep])
        by_lower = {c.lower(): c for c in df.columns}
    to_drop = [by_lower[d.lower()] for d in drop if d.lower() in by_lower]
    return df.drop(*to_drop) if to_drop else df


def filter_client(df: DataFrame, client_id: int | str, column: str = "Id_Client") -> DataFrame:
    """Rows of one client.

    A numeric ``client_id`` matches ids that, trimmed, read as that whole
    number: ``0010001`` and `` 10001 `` match 10001; ``10001.5``, ``''`` and
    non-numeric ids never match. A text ``client_id`` matches the id text
    exactly (this form is pushed down to the Parquet scan).
    """
    if isinstance(client_id, str):
        return df.where(F.col(column) == client_id)
    return df.where(whole_number_id(column) == F.lit(int(client_id)).cast("decimal(38,0)"))
