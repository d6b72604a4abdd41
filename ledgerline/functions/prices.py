"""Packed price field: ``net|rate`` with a decimal comma or point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent number with an optional sign, after commas became
# points and surrounding white space was removed.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(packed: Column | str) -> Column:
    # At most three parts: net, rate, and an ignored remainder.
    return F.split(_col(packed), r"\|", 3)


def net_text(packed: Column | str = "HTT_TVA") -> Column:
    """Text before the first pipe; the whole text when there is none."""
    return F.get(_parts(packed), 0)


def rate_text(packed: Column | str = "HTT_TVA") -> Column:
    """Text between the first and second pipe; NULL without a pipe."""
    return F.get(_parts(packed), 1)


def parse_decimal(text: Column | str) -> Column:
    """Text with a decimal comma or point as a double, NULL if not a number.

    Every comma becomes a point, so ``1,234`` is 1.234 and ``1.234,5`` is
    NULL. Spark's own cast would also accept ``7d``, ``NaN`` or
    ``Infinity``; the pattern check keeps only plain decimal and exponent
    numbers.
    """
    cleaned = F.regexp_replace(F.translate(_col(text), ",", "."), _EDGE_SPACE, "")
    return F.when(cleaned.rlike(NUMBER_PATTERN), cleaned.try_cast("double"))


def price_incl_tax_expr(packed: Column | str = "HTT_TVA") -> Column:
    """``round(HTT + TVA * HTT, 2)`` in doubles, half away from zero.

    Spark rounds a double through its shortest decimal text, so 1.005 gives
    1.01. NULL when either part is not a number.
    """
    htt = parse_decimal(net_text(packed))
    tva = parse_decimal(rate_text(packed))
    return F.round(htt + tva * htt, 2)


def _with_one_mark(text: Column) -> Column:
    """Where text has both ',' and '.', the one that comes last is the decimal mark; the other is dropped."""
    comma, point = (F.instr(F.reverse(text), mark) for mark in (",", "."))
    both = (comma > 0) & (point > 0)
    return F.when(both & (comma < point), F.replace(text, F.lit("."))).when(both, F.replace(text, F.lit(","))).otherwise(text)


def lenient_price_expr(packed: Column | str = "HTT_TVA") -> Column:
    """``price_incl_tax_expr`` that also reads thousands separators and rates in per cent (``1.234,5|20%``)."""
    rate = rate_text(packed)
    is_percent = rate.rlike(r"%\s*\z")
    number = parse_decimal(_with_one_mark(F.regexp_replace(rate, r"%\s*\z", "")))
    tva = F.when(is_percent, number / 100).otherwise(number)
    htt = parse_decimal(_with_one_mark(net_text(packed)))
    return F.round(htt + tva * htt, 2)


def decimal_style(packed: Column | str = "HTT_TVA") -> Column:
    """Which decimal separators the packed text uses."""
    c = _col(packed)
    has_comma = F.instr(c, ",") > 0
    has_point = F.instr(c, ".") > 0
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(has_comma & has_point, F.lit("both"))
        .when(has_comma, F.lit("comma"))
        .when(has_point, F.lit("point"))
        .otherwise(F.lit("none"))
    )


def price_failure_reason(packed: Column | str = "HTT_TVA") -> Column:
    """First reason the tax-inclusive price is missing, or ``ok``."""
    c = _col(packed)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(c == "", F.lit("empty"))
        .when(F.instr(c, "|") == 0, F.lit("no_rate"))
        .when(parse_decimal(net_text(c)).isNull(), F.lit("bad_net"))
        .when(parse_decimal(rate_text(c)).isNull(), F.lit("bad_rate"))
        .otherwise(F.lit("ok"))
    )
