"""Column expressions built from Spark's own functions (no Python UDFs)."""

from custvalue.functions.money import (
    format_pounds,
    round_half_even,
    round_half_up,
    safe_divide,
)
from custvalue.functions.parsing import (
    INVOICE_DATE_FORMAT,
    customer_id_long,
    is_cancelled,
    line_total,
    nan_to_null,
    parse_invoice_date,
    price_decimal,
    try_parse_invoice_date,
    year_month,
)

__all__ = [
    "INVOICE_DATE_FORMAT",
    "customer_id_long",
    "format_pounds",
    "is_cancelled",
    "line_total",
    "nan_to_null",
    "parse_invoice_date",
    "price_decimal",
    "round_half_even",
    "round_half_up",
    "safe_divide",
    "try_parse_invoice_date",
    "year_month",
]
