"""Number formatting for display.

Rounding is half away from zero and uses exact decimal arithmetic, never doubles, so 1.005
is formatted as 1.01. Output is not padded, cannot overflow a format mask, and never shows negative zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_number,
    lit,
    regexp_replace,
    try_divide,
    try_mod,
    when,
)

from staymart.functions.measures import as_column
from staymart.functions.text import NOT_AVAILABLE, coalesce_label

_EXACT_DECIMAL_TYPE = "decimal(34,2)"


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Return the exact quotient rounded to ``decimals`` places, or null when the denominator is 0.

    Decimal division rounds its own result, so double rounding could treat 0.4999999 as 0.5. The quotient is
    instead truncated to one extra digit, which is sufficient for rounding half away from zero.
    """
    scaled = as_column(numerator).cast(_EXACT_DECIMAL_TYPE) * 10 ** (decimals + 1)
    divisor = as_column(denominator).cast(_EXACT_DECIMAL_TYPE)
    truncated_quotient = try_divide(scaled - try_mod(scaled, divisor), divisor).cast(
        "decimal(30,0)"
    )
    return F.round(truncated_quotient * lit(Decimal(1).scaleb(-decimals - 1)), decimals)


def format_decimal(
    value: Column | str, decimals: int = 0, *, unit: str = "", signed: bool = False
) -> Column:
    """Format ``value`` with thousands separators, prefixed by its sign and ``unit``: '1,034.5', '+0.0', '-$12'."""
    rounded = F.round(as_column(value), decimals)
    sign = when(rounded < 0, "-").otherwise("+" if signed else "")
    return concat(sign, lit(unit), format_number(F.abs(rounded), decimals))


def format_dollars(amount: Column | str, decimals: int = 0) -> Column:
    """Format ``amount`` as dollars: '$1,234,568', '$0', '-$12'."""
    return format_decimal(amount, decimals, unit="$")


def format_growth(
    current: str, previous: str, decimals: int, *, signed: bool = False
) -> Column:
    """Format the percentage change from ``previous`` without separators: '1250.00%', or 'N/A' if undefined."""
    growth_pct = rounded_ratio(
        (col(current) - col(previous)) * 100, previous, decimals
    ).cast("string")
    formatted = regexp_replace(growth_pct, "^(?!-)", "+") if signed else growth_pct
    return coalesce_label(concat(formatted, lit("%")), NOT_AVAILABLE)
