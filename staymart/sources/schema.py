"""Schemas and constraints for the ten tables of the booking database.

Readers, the script loader and the source checks are all derived from these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from staymart.fields import Field, identifier, price, text

# Allowed values for the booking database's enumerated columns.
PAYMENT_METHODS = ("Credit Card", "Debit Card", "Cash", "Bank Transfer")
ROOM_TYPES = ("Single", "Double", "Suite", "Deluxe", "Family")
SERVICE_TYPES = (
    "Recreation",
    "Business",
    "Dining",
    "Wellness",
    "Transport",
    "Convenience",
)


@dataclass(frozen=True)
class SourceTable:
    """A source table definition.

    Extracts of transactional tables include ``entered_at``, the time at which a row became visible.
    The other tables are master data, whose history is stored as dated snapshots.
    For the two tables that facts are built from, ``dated_by`` names the event time column.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    is_transactional: bool = False
    dated_by: str | None = None

    @property
    def columns(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def script_name(self) -> str:
        """The table's name in INSERT scripts, in lower case."""
        return self.name.replace("_", "")

    @property
    def foreign_keys(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.parent)


def _foreign_key(parent: str) -> Field:
    return identifier(f"{parent}_id", parent=parent)


HOTEL = SourceTable(
    "hotel",
    key=("hotel_id",),
    fields=(
        identifier("hotel_id"),
        text("email", 100, required=False, unique=True),
        text("phone", 25),
        Field("rating", "decimal(2,1)", required=False, bounds=(1, 5)),
        text("city", 100),
        text("region", 100, required=False),
        text("state", 100),
        text("country", 100),
        text("postal_code", 20),
    ),
)

GUEST = SourceTable(
    "guest",
    key=("guest_id",),
    fields=(
        identifier("guest_id"),
        text("first_name", 50),
        text("last_name", 50),
        text("email", 100, required=False, unique=True),
        text("phone", 25),
        text("city", 100),
        text("region", 100, required=False),
        text("state", 100),
        text("country", 100),
        text("postal_code", 20, required=False),
    ),
)

JOBS = SourceTable(
    "jobs",
    key=("job_id",),
    fields=(
        identifier("job_id"),
        text("job_title", 100, unique=True),
        price("min_salary"),
        price("max_salary"),
    ),
)

DEPARTMENT = SourceTable(
    "department",
    key=("department_id",),
    fields=(
        identifier("department_id"),
        text("department_name", 100),
        _foreign_key("hotel"),
    ),
)

ROOM = SourceTable(
    "room",
    key=("room_id",),
    fields=(
        identifier("room_id"),
        text("room_type", 50, allowed=ROOM_TYPES),
        Field("bed_count", "int", 2),
        price("price"),
        _foreign_key("hotel"),
    ),
)

SERVICE = SourceTable(
    "service",
    key=("service_id",),
    fields=(
        identifier("service_id"),
        text("description", 255, required=False),
        text("service_name", 100),
        price("service_price"),
        text("service_type", 100, allowed=SERVICE_TYPES),
        _foreign_key("hotel"),
    ),
)

BOOKING = SourceTable(
    "booking",
    key=("booking_id",),
    fields=(
        identifier("booking_id"),
        price("total_price"),
        text("payment_method", 50, allowed=PAYMENT_METHODS),
        Field("payment_date", "date"),
        _foreign_key("guest"),
    ),
    is_transactional=True,
)

EMPLOYEE = SourceTable(
    "employee",
    key=("employee_id",),
    fields=(
        identifier("employee_id"),
        text("first_name", 50),
        text("last_name", 50),
        text("email", 100, unique=True),
        identifier("job_id", parent="jobs"),
        _foreign_key("department"),
    ),
)

BOOKING_DETAIL = SourceTable(
    "booking_detail",
    key=("booking_id", "room_id"),
    fields=(
        _foreign_key("booking"),
        _foreign_key("room"),
        Field("duration_days", "int", 3),
        Field("checkin_date", "timestamp_ntz"),
        Field("checkout_date", "timestamp_ntz"),
        Field("num_of_guest", "int", 2),
    ),
    is_transactional=True,
    dated_by="checkin_date",
)

GUEST_SERVICE = SourceTable(
    "guest_service",
    key=("guest_id", "service_id", "usage_date"),
    fields=(
        _foreign_key("guest"),
        _foreign_key("service"),
        Field("booking_date", "date"),
        Field("usage_date", "timestamp_ntz"),
        Field("quantity", "int", 3),
        price("total_amount"),
    ),
    is_transactional=True,
    dated_by="usage_date",
)

LOAD_ORDER = (
    (HOTEL, GUEST, JOBS),
    (DEPARTMENT, ROOM, SERVICE, BOOKING),
    (EMPLOYEE, BOOKING_DETAIL, GUEST_SERVICE),
)
"""All tables grouped into dependency tiers, with each table's parents in earlier tiers."""

TABLES = {table.name: table for tier in LOAD_ORDER for table in tier}

MASTER_TABLES = (HOTEL, GUEST, ROOM, SERVICE)

EXTRACTED_TABLES = (*MASTER_TABLES, BOOKING, BOOKING_DETAIL, GUEST_SERVICE)
"""The tables that the warehouse is built from. Staff tables are not extracted."""
