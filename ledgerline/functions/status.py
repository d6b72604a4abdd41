"""Active / Expired status on a chosen date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.prices import _col

def as_of_column(as_of=None) -> Column:
    """The status date as a DATE column; ``None`` means today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, _dt.date):
        return F.lit(as_of)
    return F.lit(_dt.date.fromisoformat(str(as_of)))


def status_expr(end_date: Column | str = "Date_End_contrat", as_of=None) -> Column:
    """``Expired`` when the end date is before ``as_of``, else ``Active``.

    A NULL end date and an end date equal to ``as_of`` are both Active.
    """
    end = F.to_date(_col(end_date), "yyyy-MM-dd")
    return F.when(end < as_of_column(as_of), F.lit("Expired")).otherwise(F.lit("Active"))
