"""Client id helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.prices import _col


def normalized_id(client_id: Column | str = "Id_Client") -> Column:
    """Id with all white space and leading zeros removed."""
    no_space = F.regexp_replace(_col(client_id), r"\s", "")
    return F.regexp_replace(no_space, r"^0+", "")


def whole_number_id(client_id: Column | str = "Id_Client") -> Column:
    """Id read as a whole number after trimming, NULL when it is not one."""
    trimmed = F.regexp_replace(_col(client_id), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("decimal(38,0)"))
