"""Money totals, ratios and period-over-period comparisons."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, try_divide, when

MONEY = "decimal(18,2)"
CENT = Decimal("0.01")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return col(value) if isinstance(value, str) else value


def cast_money(value: Column | str) -> Column:
    """Cast ``value`` to the decimal type used for all money totals."""
    return as_column(value).cast(MONEY)


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def money_sum(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of ``amount`` over rows matching ``where``, or 0 if none match.

    Sums integer cents because Spark widens decimal sums to a type that is slow to update.
    """
    cents = (as_column(amount) * 100).cast("bigint")
    return cast_money(
        coalesce_zero(F.sum(cents if where is None else when(where, cents))) * CENT
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two counts or money values, returning a double, or null if the denominator is 0.

    Both operands are first scaled to whole cents, which doubles represent exactly. Equal fractions such as
    0.30 / 3 and 0.10 / 1 therefore produce the same double and tie when ranked.
    """
    numerator_cents, denominator_cents = (
        (as_column(operand) * 100).cast("double")
        for operand in (numerator, denominator)
    )
    return try_divide(numerator_cents, denominator_cents)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return ratio(as_column(part) * 100, total)


def growth_percent(value: Column | str, previous: Column | str) -> Column:
    """Return the percent change from ``previous`` to ``value``, or null if ``previous`` is 0 or null."""
    return percent(as_column(value) - as_column(previous), previous)


def prior_year_value(column: str, year_window: WindowSpec) -> Column:
    """Return ``column`` for the previous calendar year, or null if the window has no row for that year."""
    return when(
        lag("year").over(year_window) == col("year") - 1, lag(column).over(year_window)
    )


def status(passed: Column, failure_label: Column | str = "FAIL") -> Column:
    """Return 'OK' if the check passed, otherwise ``failure_label``."""
    return when(passed, "OK").otherwise(failure_label)
