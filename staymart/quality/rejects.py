"""Identify source rows that a full load excludes from the fact tables, with a reject reason for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_date, to_json, when

from staymart.catalog import job
from staymart.functions.dates import timestamp_in_range
from staymart.operators.joins import counted, join_lookup
from staymart.periods import CALENDAR, DateRange
from staymart.plans.calendar import get_calendar_range
from staymart.plans.schema import DIM_DATE
from staymart.plans.steps import LogEntry, load_stage
from staymart.sources.extract import Extract, get_extract_columns
from staymart.sources.schema import BOOKING_DETAIL, GUEST_SERVICE, SourceTable
from staymart.storage.store import TableStore
from staymart.storage.table import Table

FACT_REJECTS = Table(
    "fact_rejects",
    {
        "source_table": "string",
        "parent_id": "bigint",
        "item_id": "bigint",
        "event_at": "timestamp_ntz",
        "reason": "string",
        "source_row": "string",
    },
    key=("source_table", "parent_id", "item_id", "event_at"),
)


def find_rejected_rows(extract: Extract, date_range: DateRange = CALENDAR) -> DataFrame:
    """Return each distinct booking line or usage row that produces no fact, with its reason and full row as JSON.

    The first matching reason is reported: a missing booking, room or service, guest or hotel, in that order;
    then 'outside_calendar'; then 'same_day_use'. Together, the facts and rejects account for all distinct source rows.
    """
    booking_lines = (
        extract["booking_detail"]
        .distinct()
        .join(
            _build_existence_flags(extract, "booking", parent="guest"),
            "booking_id",
            "left",
        )
        .join(
            _build_existence_flags(extract, "room", parent="hotel"), "room_id", "left"
        )
    )
    service_usage = (
        _with_first_daily_use(extract["guest_service"])
        .join(_build_existence_flags(extract, "guest"), "guest_id", "left")
        .join(
            _build_existence_flags(extract, "service", parent="hotel"),
            "service_id",
            "left",
        )
    )
    same_day_reason = when(col("usage_date") > col("first_use"), "same_day_use")
    return _build_rejects(
        booking_lines, BOOKING_DETAIL, ("booking", "room", "guest", "hotel"), date_range
    ).union(
        _build_rejects(
            service_usage,
            GUEST_SERVICE,
            ("service", "guest", "hotel"),
            date_range,
            same_day_reason,
        )
    )


@job
def fact_load_rejects(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows that a full load skips, to explain row count mismatches found during verification."""
    with load_stage(TableStore(spark, warehouse_dir), "fact_quarantine") as (txn, log):
        date_range = get_calendar_range(txn) if txn.was_written(DIM_DATE) else CALENDAR
        write_result = txn.replace(
            FACT_REJECTS,
            find_rejected_rows(Extract.current(spark, source_dir), date_range),
        )
        log.append(LogEntry.of("fact_quarantine", write_result))
    return write_result.read().drop("source_row")


def _build_existence_flags(
    extract: Extract, table: str, parent: str | None = None
) -> DataFrame:
    """Return the ids of ``table`` with a ``has_<table>`` flag, plus ``has_<parent>`` where the parent row exists."""
    df = extract[table].withColumn(f"has_{table}", lit(True))
    if parent is None:
        return df.select(f"{table}_id", f"has_{table}")
    df = df.join(_build_existence_flags(extract, parent), f"{parent}_id", "left")
    return df.select(f"{table}_id", f"has_{table}", f"has_{parent}")


def _with_first_daily_use(guest_service: DataFrame) -> DataFrame:
    """Deduplicate usage rows and add the ``first_use`` timestamp where a guest used a service repeatedly in a day."""
    usage = guest_service.withColumn("day", to_date("usage_date"))
    grain = ["guest_id", "service_id", "day"]
    daily = usage.groupBy(*grain).agg(
        F.min("usage_date").alias("first_use"), F.max("usage_date").alias("last_use")
    )
    # Few days have repeat usage. Joining only those keeps the lookup side small and lets Spark split a skewed day.
    return join_lookup(
        usage.distinct(),
        counted(daily.filter("first_use < last_use").drop("last_use")),
        grain,
        "left",
    )


def _build_rejects(
    df: DataFrame,
    table: SourceTable,
    parents: tuple[str, ...],
    date_range: DateRange,
    *extra_reasons: Column,
) -> DataFrame:
    reason = coalesce(
        *(when(col(f"has_{parent}").isNull(), f"no_{parent}") for parent in parents),
        when(~timestamp_in_range(table.dated_by, date_range), "outside_calendar"),
        *extra_reasons,
    )
    source_row = to_json(
        struct(
            *(
                col(name).cast("string").alias(name)
                for name in get_extract_columns(table.name)
            )
        )
    )
    rejects = df.select(
        lit(table.name), *table.key[:2], table.dated_by, reason, source_row
    )
    return rejects.toDF(*FACT_REJECTS.columns).filter("reason IS NOT NULL")
