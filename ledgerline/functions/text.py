"""Spelling folding for product-type names.

Folding needs Unicode canonical decomposition, which Spark SQL has no
built-in for. It runs as an Arrow-batched pandas UDF, and callers apply it
only to the distinct spellings (a handful of values), never per record.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_spelling_text(text: str | None) -> str | None:
    """Lower-case, drop accents (NFD, combining marks removed), drop one trailing 's'."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.lower())
    plain = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return plain[:-1] if plain.endswith("s") else plain


@F.pandas_udf(T.StringType())
def fold_spelling(values: pd.Series) -> pd.Series:
    """Vectorised ``fold_spelling_text``."""
    return values.map(fold_spelling_text, na_action="ignore")
