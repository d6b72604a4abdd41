"""Column expressions over contract record fields.

Every function here returns a ``pyspark.sql.Column`` built from Spark
built-ins, so it runs inside whole-stage code generation and never leaves
the JVM. Dirty text gives NULL rather than an error, whether or not ANSI
mode is on.
"""

from ledgerline.functions.prices import (
    net_text,
    rate_text,
    parse_decimal,
    price_incl_tax_expr,
    lenient_price_expr,
    decimal_style,
    price_failure_reason,
)
from ledgerline.functions.metadata import (
    metadata_value,
    end_date_text,
    lenient_end_date_text,
    date_failure_reason,
    is_json_object,
    parsed_metadata,
    first_entry_field,
    city_expr,
    product_type_expr,
    raw_product_type_expr,
    products_expr,
)
from ledgerline.functions.status import as_of_column, status_expr
from ledgerline.functions.ids import normalized_id, whole_number_id

__all__ = [
    "net_text",
    "rate_text",
    "parse_decimal",
    "price_incl_tax_expr",
    "lenient_price_expr",
    "decimal_style",
    "price_failure_reason",
    "metadata_value",
    "end_date_text",
    "lenient_end_date_text",
    "date_failure_reason",
    "is_json_object",
    "parsed_metadata",
    "first_entry_field",
    "city_expr",
    "product_type_expr",
    "raw_product_type_expr",
    "products_expr",
    "as_of_column",
    "status_expr",
    "normalized_id",
    "whole_number_id",
]
