"""Rounding, currency formatting and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_SYMBOL = "£"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, scale: int = 2) -> Column:
    """Banker's rounding, used for the stored revenue figure."""
    return F.bround(_col(c), scale)


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round half away from zero, used for report figures."""
    return F.round(_col(c), scale)


def format_pounds(c: Column | str, scale: int = 2) -> Column:
    """Format an amount as ``£1,234.50``: rounded half away from zero, ``,`` every three digits."""
    rounded = F.round(_col(c), scale)
    return F.concat(F.lit(CURRENCY_SYMBOL), F.format_number(rounded, scale))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(
        F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")),
        F.lit(0.0),
    )


def ratio_half_up(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` decimals, exactly.

    ``numerator * 10**scale`` and ``denominator`` must be whole numbers (counts,
    sums of whole numbers, or sums of amounts with at most ``scale`` decimals).
    The division is an exact integer division, so no intermediate rounding can
    move a value across a half. Returns ``decimal(38, scale)``; null when the
    denominator is 0 or null.
    """
    num = (_col(numerator).cast("decimal(38,4)") * F.lit(10**scale)).cast("decimal(38,0)")
    den = _col(denominator).cast("decimal(38,0)")
    twice = F.lit(2) * F.abs(num) + F.abs(den)
    step = F.lit(2) * F.abs(den)
    quotient = (twice - F.pmod(twice, step)) / step
    signed = F.when((num < 0) != (den < 0), -quotient).otherwise(quotient)
    return F.when(den != 0, (signed / F.lit(10**scale)).cast(f"decimal(38,{scale})"))
