"""Incrementally aggregate daily revenue per hotel from the booking line and service usage streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.catalog import job
from staymart.functions.measures import MONEY, coalesce_zero
from staymart.operators.sets import union_all
from staymart.session import run_concurrently
from staymart.sources.extract import Extract
from staymart.sources.schema import BOOKING_DETAIL, GUEST_SERVICE
from staymart.storage.store import Transaction, TableStore, WriteResult
from staymart.storage.table import Partition, Table
from staymart.streaming.jobs import StreamJob
from staymart.streaming.ledgers import (
    BOOKING_PARTITION,
    USAGE_DAY_PARTITION,
    define_state_table,
)

_MEASURES = {
    "checkins": "bigint",
    "room_revenue": MONEY,
    "uses": "bigint",
    "facility_revenue": MONEY,
}

COUNTED_LINES = define_state_table(
    "counted_lines", BOOKING_DETAIL, BOOKING_PARTITION, "checkin_date", "duration_days"
)
COUNTED_USAGE = define_state_table(
    "counted_uses", GUEST_SERVICE, USAGE_DAY_PARTITION, "total_amount"
)

DAILY_REVENUE = Table(
    "daily_takings",
    {"hotel_id": "bigint", "business_day": "date", **_MEASURES},
    key=("hotel_id", "business_day"),
    partition=Partition.by_day("business_day"),
)


def _update_daily_revenue(draft: Transaction, arrived: Extract) -> WriteResult:
    """Deduplicate the batch against the state tables and add the new rows to the stored daily totals.

    Rows with an unknown room or service are not marked as processed, so they count if redelivered once it exists.
    """
    key = list(DAILY_REVENUE.key)
    valid_lines = arrived["booking_detail"].join(
        arrived["room"], "room_id", "left_semi"
    )
    valid_usage = arrived["guest_service"].join(
        arrived["service"], "service_id", "left_semi"
    )
    append_tasks = [
        partial(draft.append_new, COUNTED_LINES, valid_lines),
        partial(draft.append_new, COUNTED_USAGE, valid_usage),
    ]
    new_lines, new_usage = (
        result.read() for result in run_concurrently(arrived.spark, append_tasks)
    )
    room_revenue = new_lines.join(arrived["room"], "room_id").selectExpr(
        "hotel_id",
        "date(checkin_date) AS business_day",
        "1L AS checkins",
        "duration_days * price AS room_revenue",
    )
    facility_revenue = new_usage.join(arrived["service"], "service_id").selectExpr(
        "hotel_id",
        "date(usage_date) AS business_day",
        "1L AS uses",
        "total_amount AS facility_revenue",
    )
    deltas = union_all([room_revenue, facility_revenue])
    existing = draft.read_matching(DAILY_REVENUE, deltas)
    totals = (
        union_all([existing, deltas])
        .groupBy(*key)
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in _MEASURES))
    )
    return draft.upsert(DAILY_REVENUE, totals, replaced=existing)


DAILY_HOTEL_REVENUE = StreamJob(
    "daily_hotel_revenue",
    feeds={
        "booking_detail": tuple(COUNTED_LINES.columns),
        "guest_service": tuple(COUNTED_USAGE.columns),
    },
    tables=[COUNTED_LINES, COUNTED_USAGE, DAILY_REVENUE],
    merge=_update_daily_revenue,
)


@job
def stream_daily_hotel_revenue(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    days_per_folder: int | None = None,
) -> DataFrame:
    """Return check-ins, facility usage and revenue per hotel and day.

    Late-arriving rows update past days, and duplicates are counted once.
    """
    snapshot = DAILY_HOTEL_REVENUE.catch_up(
        source_dir, TableStore(spark, store_dir), days_per_folder=days_per_folder
    )
    return snapshot.read(DAILY_REVENUE)
