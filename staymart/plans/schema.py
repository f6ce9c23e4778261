"""Star schema definitions: a calendar, four dimensions and two fact tables.

Facts store source IDs alongside surrogate keys, and room facts include the booking's payment as of load time,
so most reports need no joins. Facts are partitioned by year, so a single-year report reads one partition.
"""

from __future__ import annotations

from staymart.fields import Field, flag, identifier, price, text
from staymart.storage.store import Snapshot
from staymart.storage.table import Partition, Table

FACT_YEAR_PARTITION = Partition("year", "int(date_key div 10000)")

DIM_DATE = Table.declared(
    "dim_date",
    key=("date_key",),
    fields=(
        identifier("date_key"),
        Field("full_date", "date", unique=True),
        Field("year", "int", 4),
        Field("quarter", "int", 1),
        Field("month", "int", 2),
        text("month_name", 20),
        Field("day_of_month", "int", 2),
        Field("day_of_year", "int", 3),
        Field("day_of_week", "int", 1),
        text("day_name", 20),
        flag("is_weekend"),
        flag("is_holiday"),
        Field("week_of_year", "int", 2),
        Field("last_day_of_month", "date"),
        text("festival_event", 100, required=False),
    ),
)

DIM_GUEST = Table.declared(
    "dim_guest",
    key=("guest_key",),
    fields=(
        identifier("guest_key"),
        identifier("guest_id"),
        text("guest_full_name", 101),
        text("state", 100, required=False),
        text("country", 100, required=False),
        text("region", 100, required=False),
    ),
)

DIM_HOTEL = Table.declared(
    "dim_hotel",
    key=("hotel_key",),
    fields=(
        identifier("hotel_key"),
        identifier("hotel_id"),
        text("city", 100, required=False),
        text("region", 100, required=False),
        text("state", 100, required=False),
        text("country", 100, required=False),
        text("postal_code", 20, required=False),
        Field("rating", "decimal(2,1)", required=False),
        text("email", 100, required=False),
        text("phone", 25, required=False),
    ),
)

DIM_ROOM = Table.declared(
    "dim_room",
    key=("room_key",),
    fields=(
        identifier("room_key"),
        identifier("room_id"),
        text("room_type", 50, required=False),
        Field("bed_count", "int", 2, required=False),
        Field("effective_date", "date"),
        Field("expiry_date", "date", required=False),
        flag("current_flag"),
    ),
)

DIM_FACILITY = Table.declared(
    "dim_facility",
    key=("facility_key",),
    fields=(
        identifier("facility_key"),
        identifier("facility_id"),
        text("facility_name", 100),
        text("facility_type", 100),
    ),
)

FACT_BOOKING_ROOM = Table.declared(
    "fact_booking_room",
    key=("booking_id", "room_id"),
    fields=(
        identifier("booking_id"),
        identifier("room_id"),
        identifier("guest_id"),
        identifier("hotel_id"),
        identifier("guest_key"),
        identifier("hotel_key"),
        identifier("room_key"),
        identifier("date_key"),
        Field("duration_days", "int", 3),
        price("room_price_per_night"),
        Field("amount", "decimal(12,2)"),
        Field("payment_date", "date"),
        text("payment_method", 50, required=False),
        Field("loaded_on", "date"),
        Field("year", "int", 4),
    ),
    partition=FACT_YEAR_PARTITION,
)

FACT_FACILITY_BOOKING = Table.declared(
    "fact_facility_booking",
    key=("guest_id", "service_id", "date_key"),
    fields=(
        identifier("guest_id"),
        identifier("service_id"),
        identifier("date_key"),
        identifier("hotel_id"),
        identifier("guest_key"),
        identifier("facility_key"),
        identifier("hotel_key"),
        Field("quantity", "int", 3),
        price("unit_price"),
        Field("amount", "decimal(12,2)"),
        Field("loaded_on", "date"),
        Field("year", "int", 4),
    ),
    partition=FACT_YEAR_PARTITION,
)

FACT_TABLES = (FACT_BOOKING_ROOM, FACT_FACILITY_BOOKING)

REFRESHED_TABLES = (DIM_GUEST, DIM_HOTEL, DIM_ROOM, DIM_FACILITY, *FACT_TABLES)
"""Tables updated by an incremental load: all except the calendar."""

STAR_TABLES = (DIM_DATE, *REFRESHED_TABLES)


class NotLoadedError(RuntimeError):
    """Raised when a job requires a warehouse table that has not been loaded."""


def require_loaded(warehouse: Snapshot, *tables: Table) -> Snapshot:
    """Return ``warehouse``, raising if any of ``tables`` was never written so that it is not mistaken for empty."""
    if missing := [table.name for table in tables if not warehouse.was_written(table)]:
        raise NotLoadedError(
            f"{warehouse.store.folder.location} lacks {', '.join(missing)}; load the warehouse first"
        )
    return warehouse
