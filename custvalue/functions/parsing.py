"""Parsing and typing of raw invoice fields, as Spark column expressions.

All expressions are zone-less: invoice times are local wall-clock times and are
parsed straight into ``timestamp_ntz`` without consulting the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from custvalue.schemas import LINE_TOTAL, PRICE

# Invoice time text, e.g. ``3/7/2023 9:05``: month, day and hour without zero padding.
INVOICE_DATE_FORMAT = "M/d/yyyy H:mm"
_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_invoice_date(c: Column | str) -> Column:
    """Parse ``M/d/yyyy H:mm`` text to ``timestamp_ntz``; null when it is not a valid time.

    For untrusted text (arriving files): the pattern is checked first and the
    fields are put in the order of a cast, so an invalid value (month 13,
    ``yesterday``) gives null without consulting any time zone.
    """
    c = _col(c)
    ordered = F.regexp_replace(c, _DATE_PATTERN, "$3-$1-$2 $4:$5")
    return F.when(c.rlike(_DATE_PATTERN), ordered.try_cast("timestamp_ntz"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Wall-clock seconds from ``start`` to ``end`` (zone-less timestamps), as a double.

    ``unix_timestamp`` of a ``timestamp_ntz`` counts seconds of its wall clock
    from 1970-01-01 00:00 without consulting any time zone, so daylight-saving
    changes never shift the result. Sub-second parts are dropped.
    """
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))).cast("double")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (floor), zone-less."""
    return F.floor(seconds_between(start, end) / 86400.0).cast("int")


EPOCH_NTZ = "1970-01-01 00:00:00"


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less timestamp (its wall clock)."""
    return F.unix_timestamp(_col(ts)).cast("double")


def parse_invoice_date(c: Column | str, fmt: str = INVOICE_DATE_FORMAT) -> Column:
    """Parse invoice time text with Spark's own parser; a non-null value that does not parse
    fails the job (whether or not the session runs in ANSI mode).

    ``to_timestamp_ntz`` is zone-less and stays inside whole-stage codegen.
    """
    c = _col(c)
    parsed = F.to_timestamp_ntz(c, F.lit(fmt))
    return F.when(
        parsed.isNull() & c.isNotNull(),
        F.raise_error(F.concat(F.lit("unparsable InvoiceDate: "), c)),
    ).otherwise(parsed)


def nan_to_null(c: Column | str) -> Column:
    """Floating NaN becomes null, so it counts as missing like a null does."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def price_decimal(c: Column | str) -> Column:
    """Unit price as its exact value at 4 decimals; NaN becomes null."""
    return nan_to_null(c).cast(PRICE)


def customer_id_long(c: Column | str) -> Column:
    """Customer number truncated to an integer; null and NaN give null."""
    return nan_to_null(c).cast("bigint")


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price, exact, as ``decimal(38,4)``; null if either is null."""
    return (_col(quantity).cast("decimal(20,0)") * _col(price)).cast(LINE_TOTAL)


def is_cancelled(invoice_no: Column | str) -> Column:
    """True when the invoice number starts with upper-case ``C``; a null invoice is not cancelled."""
    return F.coalesce(_col(invoice_no).startswith("C"), F.lit(False))


def year_month(ts: Column | str) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")


def utc_instant_as_ntz(ts: Column | str) -> Column:
    """The UTC wall clock of an instant, zone-less."""
    seconds = F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000)
    return F.lit(EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
