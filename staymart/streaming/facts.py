"""Incrementally update both fact tables as booking lines and service usage records arrive.

Each row is joined to the other source tables as of its arrival. If its booking, guest, room, service
or hotel does not exist yet, the row is skipped and is retried only if it is redelivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.catalog import job
from staymart.functions.dates import date_key
from staymart.plans.schema import FACT_BOOKING_ROOM, FACT_FACILITY_BOOKING
from staymart.plans.star import SourceStar
from staymart.sources.extract import Extract
from staymart.storage.store import Transaction, TableStore, WriteResult
from staymart.storage.table import Partition, Table
from staymart.streaming.jobs import StreamJob

LIVE_ROOM_FACTS = Table(
    "live_room_facts",
    FACT_BOOKING_ROOM.types_of(
        "booking_id",
        "room_id",
        "guest_id",
        "hotel_id",
        "date_key",
        "duration_days",
        "amount",
    ),
    key=FACT_BOOKING_ROOM.key,
    partition=Partition.by_id("booking_id"),
)

LIVE_FACILITY_FACTS = Table(
    "live_facility_facts",
    FACT_FACILITY_BOOKING.types_of(
        *FACT_FACILITY_BOOKING.key, "hotel_id", "quantity", "unit_price", "amount"
    ),
    key=FACT_FACILITY_BOOKING.key,
    partition=Partition.by_day(
        "make_date(date_key div 10000, date_key div 100 % 100, date_key % 100)"
    ),
).with_columns(usage_date="timestamp_ntz")


def _append_room_facts(draft: Transaction, arrived: Extract) -> WriteResult:
    existing_df = draft.read_matching(LIVE_ROOM_FACTS, arrived["booking_detail"])
    new_df = SourceStar(arrived).room_facts.join(
        existing_df, list(LIVE_ROOM_FACTS.key), "left_anti"
    )
    return draft.append(LIVE_ROOM_FACTS, new_df)


def _upsert_facility_facts(draft: Transaction, arrived: Extract) -> WriteResult:
    key_cols = list(LIVE_FACILITY_FACTS.key)
    usage_df = arrived["guest_service"].withColumn("date_key", date_key("usage_date"))
    existing_df = draft.read_matching(LIVE_FACILITY_FACTS, usage_df).selectExpr(
        *key_cols, "usage_date AS stored_use"
    )
    facts_df = SourceStar(arrived).facility_facts.join(existing_df, key_cols, "left")
    return draft.upsert(
        LIVE_FACILITY_FACTS,
        facts_df.filter("stored_use IS NULL OR usage_date < stored_use"),
    )


ROOM_FACTS = StreamJob(
    "room_facts",
    feeds={
        "booking_detail": ("booking_id", "room_id", "checkin_date", "duration_days")
    },
    tables=[LIVE_ROOM_FACTS],
    merge=_append_room_facts,
)

FACILITY_FACTS = StreamJob(
    "facility_facts",
    feeds={
        "guest_service": (
            "guest_id",
            "service_id",
            "usage_date",
            "quantity",
            "total_amount",
        )
    },
    tables=[LIVE_FACILITY_FACTS],
    merge=_upsert_facility_facts,
)


@job
def stream_room_facts(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load each booking line as a room fact exactly once, even with duplicate or late deliveries."""
    return ROOM_FACTS.catch_up(source_dir, TableStore(spark, store_dir)).read(
        LIVE_ROOM_FACTS
    )


@job
def stream_facility_facts(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    days_per_folder: int | None = None,
) -> DataFrame:
    """Upsert one facility fact per guest, service and day, keeping the earliest usage regardless of arrival order."""
    snapshot = FACILITY_FACTS.catch_up(
        source_dir, TableStore(spark, store_dir), days_per_folder=days_per_folder
    )
    return snapshot.read(LIVE_FACILITY_FACTS).drop("usage_date")
