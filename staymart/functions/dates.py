"""Date arithmetic. Source timestamps are timezone-naive local times, so the session time zone does not apply."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    expr,
    last_day,
    lit,
    make_date,
    month,
    year,
)

from staymart.periods import DateRange


def date_literal(day: date) -> Column:
    """Return ``day`` as a date literal. ``lit`` fails for years before 1000, which a source typo can produce."""
    return expr(f"DATE '{day.isoformat()}'")


def date_in_range(date_col: str, date_range: DateRange) -> Column:
    """Check whether a date falls within ``date_range``, inclusive."""
    return col(date_col).between(
        date_literal(date_range.first), date_literal(date_range.last)
    )


def date_key(date_col: Column | str) -> Column:
    """Convert a date to its YYYYMMDD calendar dimension key."""
    return (year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)).cast(
        "bigint"
    )


def date_from_key(key_col: str) -> Column:
    """Convert a YYYYMMDD key to a date."""
    return expr(
        f"make_date({key_col} div 10000, {key_col} div 100 % 100, {key_col} % 100)"
    )


def is_on_or_before(ts_col: str, day: date) -> Column:
    """Check whether a timestamp falls on or before ``day``."""
    return col(ts_col) < date_add(date_literal(day), 1).cast("timestamp_ntz")


def timestamp_in_range(ts_col: str, date_range: DateRange) -> Column:
    """Check whether a timestamp falls within ``date_range``. The column is not cast, to allow predicate pushdown."""
    return (
        col(ts_col) >= date_literal(date_range.first).cast("timestamp_ntz")
    ) & is_on_or_before(ts_col, date_range.last)


def quarter_start(year_col: str, quarter_col: str) -> Column:
    """Return the first day of a quarter."""
    return make_date(year_col, col(quarter_col) * 3 - 2, lit(1))


def quarter_end(year_col: str, quarter_col: str) -> Column:
    """Return the last day of a quarter."""
    return last_day(make_date(year_col, col(quarter_col) * 3, lit(1)))


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one across year boundaries."""
    return year(date_col) * 12 + month(date_col) - 1


def month_start(index_col: str) -> Column:
    """Convert a :func:`month_index` value to the first day of that month."""
    return expr(f"make_date({index_col} div 12, {index_col} % 12 + 1, 1)")
