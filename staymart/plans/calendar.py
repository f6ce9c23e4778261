"""The calendar dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    create_map,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    dayofyear,
    last_day,
    lit,
    month,
    quarter,
    right,
    rpad,
    try_element_at,
    when,
    year,
)

from staymart.functions.dates import date_key, date_in_range, date_literal
from staymart.periods import DateRange
from staymart.plans.schema import DIM_DATE, NotLoadedError
from staymart.storage.store import Transaction, Snapshot, WriteResult

# Annual festivals as (MM-dd, name, is_holiday).
FESTIVALS = (
    ("01-01", "New Year's Day", True),
    ("01-15", "Martin Luther King Jr. Day (US)", False),
    ("02-14", "Valentine's Day", True),
    ("03-08", "International Women's Day", False),
    ("03-17", "St. Patrick's Day", True),
    ("04-01", "April Fool's Day", True),
    ("04-22", "Earth Day", False),
    ("05-01", "May Day / Labour Day", True),
    ("05-05", "Cinco de Mayo", True),
    ("06-19", "Juneteenth (US)", False),
    ("07-01", "Canada Day", True),
    ("07-04", "Independence Day (US)", True),
    ("07-14", "Bastille Day (France)", True),
    ("10-03", "German Unity Day", False),
    ("10-31", "Halloween", True),
    ("11-01", "All Saints' Day", True),
    ("11-11", "Veterans / Armistice Day", True),
    ("12-24", "Christmas Eve", True),
    ("12-25", "Christmas Day", True),
    ("12-26", "Boxing Day", True),
    ("12-31", "New Year's Eve", True),
)

SUNDAY, SATURDAY = 1, 7
NAME_WIDTH = 9


def calendar_days(spark: SparkSession, span: DateRange) -> DataFrame:
    """Build the calendar dimension with one row of reporting attributes per date in ``span``.

    Weekday numbering starts on Sunday. Weeks are seven-day blocks from 1 January, not ISO weeks. Month
    and day names are right-padded to the length of the longest name to align in printed output.
    """
    date_col = col("full_date")
    month_day = right(date_col.cast("string"), lit(5))
    festival_names = create_map(
        *(lit(value) for festival in FESTIVALS for value in festival[:2])
    )
    holidays = [
        festival_date for festival_date, _, is_holiday in FESTIVALS if is_holiday
    ]
    dates_df = spark.range(0, span.days, 1, 1).select(
        date_add(date_literal(span.first), col("id").cast("int")).alias("full_date")
    )
    return dates_df.select(
        date_key(date_col).alias("date_key"),
        date_col,
        year(date_col).alias("year"),
        quarter(date_col).alias("quarter"),
        month(date_col).alias("month"),
        rpad(date_format(date_col, "MMMM"), NAME_WIDTH, " ").alias("month_name"),
        dayofmonth(date_col).alias("day_of_month"),
        dayofyear(date_col).alias("day_of_year"),
        dayofweek(date_col).alias("day_of_week"),
        rpad(date_format(date_col, "EEEE"), NAME_WIDTH, " ").alias("day_name"),
        _flag(dayofweek(date_col).isin(SUNDAY, SATURDAY)).alias("is_weekend"),
        _flag(month_day.isin(holidays)).alias("is_holiday"),
        ceil(dayofyear(date_col) / 7).cast("int").alias("week_of_year"),
        last_day(date_col).alias("last_day_of_month"),
        try_element_at(festival_names, month_day).alias("festival_event"),
    )


def get_calendar_range(warehouse: Snapshot) -> DateRange:
    """Return the date range covered by the warehouse's calendar dimension."""
    if "calendar" not in warehouse.state:
        raise NotLoadedError(
            f"{warehouse.store.folder.location} holds no warehouse; run an initial load first"
        )
    return DateRange.parse(warehouse.state["calendar"])


def load_calendar(draft: Transaction, span: DateRange) -> WriteResult:
    """Overwrite the calendar dimension with the dates in ``span``."""
    draft.state["calendar"] = str(span)
    return draft.replace(DIM_DATE, calendar_days(draft.store.spark, span))


def widen_calendar(draft: Transaction, span: DateRange) -> WriteResult:
    """Append missing dates so that the calendar dimension covers ``span`` and stays contiguous."""
    current_range = get_calendar_range(draft)
    target_range = DateRange(
        min(current_range.first, span.first), max(current_range.last, span.last)
    )
    draft.state["calendar"] = str(target_range)
    dates_df = calendar_days(draft.store.spark, target_range)
    return draft.append(
        DIM_DATE, dates_df.filter(~date_in_range("full_date", current_range))
    )


def _flag(condition: Column) -> Column:
    return when(condition, "Y").otherwise("N")
