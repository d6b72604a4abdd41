"""Contract metadata held as JSON text.

Two kinds of access, both as in the source system:

* a plain text match (``metadata_value``) that works on any text, valid JSON
  or not, used for the contract end date;
* a structured parse (``parsed_metadata``) for the city, product type and
  product list, used only when the text is a JSON object.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.prices import _col

END_DATE_KEY = "Date_End_contrat"
# yyyy-MM-dd HH:mm:ss with two-digit fields and a 24-hour clock.
_DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

_LENIENT_DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T]([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9])?\z"

# Each MetaTransaction entry; ``produit`` stays raw text because it is a
# list in most records and a lone string in others.
ENTRY_SCHEMA = "Ville string, Date_End_contrat string, TypeProd string, produit string"
METADATA_SCHEMA = f"MetaTransaction:array<struct<{ENTRY_SCHEMA}>>"
#: Follows the text in a two-element array, so that a parser must reach it.
_END = "_end"
_END_TEXT = f',{{"{_END}":"1"}}]'


def metadata_value(metadata: Column | str = "MetaData", key: str = END_DATE_KEY) -> Column:
    """Text between the first ``key":"`` and the next double quote on its line.

    An occurrence without such a quote is passed over. ``''`` when there is
    none, NULL when the text is NULL. The match is plain text: case matters, a
    space after the colon defeats it, a longer key ending in ``key`` matches,
    and escapes are not decoded.
    """
    return F.regexp_extract(_col(metadata), re.escape(key) + '":"(.*?)"', 1)


def _valid_date_time(value: Column) -> Column:
    return value.rlike(_DATE_TIME_PATTERN) & F.try_to_date(
        F.substring(value, 1, 10), "yyyy-MM-dd"
    ).isNotNull()


def end_date_text(metadata: Column | str = "MetaData") -> Column:
    """Contract end date as ``yyyy-MM-dd`` text, NULL unless strictly valid.

    The value must be a real time written exactly ``yyyy-MM-dd HH:mm:ss``;
    bare dates, an ISO ``T``, unpadded fields and impossible dates give NULL.
    """
    value = metadata_value(metadata, END_DATE_KEY)
    return F.when(_valid_date_time(value), F.substring(value, 1, 10))


def lenient_end_date_text(metadata: Column | str = "MetaData") -> Column:
    """``end_date_text`` that also reads other ways to write a real date.

    White space may surround the colon after the key. The date may have single
    digits and stand alone, or be followed by a space or ``T`` and a time.
    """
    value = F.regexp_extract(_col(metadata), re.escape(END_DATE_KEY) + r'"\s*:\s*"(.*?)"', 1)
    part = lambda n: F.regexp_extract(value, _LENIENT_DATE_PATTERN, n)
    date = F.concat_ws("-", part(1), F.lpad(part(2), 2, "0"), F.lpad(part(3), 2, "0"))
    return F.when(value.rlike(_LENIENT_DATE_PATTERN) & F.try_to_date(date, "yyyy-MM-dd").isNotNull(), date)


def date_failure_reason(metadata: Column | str = "MetaData") -> Column:
    """First reason the end date is missing, or ``ok``."""
    m = _col(metadata)
    return (
        F.when(m.isNull(), F.lit("missing"))
        .when(F.instr(m, END_DATE_KEY + '":"') == 0, F.lit("no_key"))
        .when(~_valid_date_time(metadata_value(m, END_DATE_KEY)), F.lit("bad_format"))
        .otherwise(F.lit("ok"))
    )


def _alone(m: Column, fields: str = "") -> Column:
    """The text parsed as the first of two elements, NULL unless it is one complete JSON value.

    Text that goes on after the value, or holds several, ends the array early
    or lengthens it.
    """
    both = F.from_json(F.concat(F.lit("["), m, F.lit(_END_TEXT)), f"array<struct<{fields}{_END}:string>>")
    first = lambda x: F.when((F.size(x) == 2) & F.get(x, 1).getField(_END).isNotNull(), F.get(x, 0))
    return F.get(F.transform(F.array(both), first), 0)  # the text is parsed once for all uses of ``x``


def is_json_object(metadata: Column | str = "MetaData") -> Column:
    """True when the text is one complete JSON object."""
    m = _col(metadata)
    return F.json_object_keys(m).isNotNull() & _alone(m).isNotNull()


def parsed_metadata(metadata: Column | str = "MetaData") -> Column:
    """``MetaTransaction`` entries of a JSON object, NULL for other text.

    One parse per row rejects text that is malformed, cut off, no object, or
    goes on after the object's closing brace.
    """
    return _alone(_col(metadata), f"{METADATA_SCHEMA},").getField("MetaTransaction")


def first_entry_field(entries: Column, field: str) -> Column:
    """``field`` of the first entry that has it (not NULL), white space trimmed."""
    holding = F.filter(entries, lambda e: e.getField(field).isNotNull())
    return _trim_space(F.get(holding, 0).getField(field))


def _trim_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def city_expr(entries: Column | str = "entries") -> Column:
    """Ville of the first entry holding one, trimmed and lower-cased."""
    return F.lower(first_entry_field(_col(entries), "Ville"))


def raw_product_type_expr(entries: Column | str = "entries") -> Column:
    """TypeProd of the first entry holding one, trimmed."""
    return first_entry_field(_col(entries), "TypeProd")


def product_type_expr(entries: Column | str = "entries") -> Column:
    """TypeProd of the first entry holding one, trimmed and lower-cased."""
    return F.lower(raw_product_type_expr(entries))


def products_expr(entries: Column | str = "entries") -> Column:
    """Every ``produit`` of every entry, trimmed, empty ones skipped.

    A lone string counts as a one-item list.
    """
    e = _col(entries)

    def items(entry: Column) -> Column:
        raw = entry.getField("produit")
        listed = F.when(raw.startswith("["), F.from_json(raw, "array<string>"))
        return F.coalesce(listed, F.array(raw))

    flat = F.flatten(F.transform(e, items))
    trimmed = F.transform(flat, _trim_space)
    return F.filter(trimmed, lambda p: p.isNotNull() & (p != ""))
