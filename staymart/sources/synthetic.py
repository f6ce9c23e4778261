"""Generate a synthetic booking database of any size, for testing a cluster or a change without real guest data.

Values are derived by hashing the row number, so tables are generated in parallel, are deterministic across
runs, and have referential integrity without joins. Keys are unique by construction and all declared constraints hold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_sub,
    element_at,
    floor,
    get,
    greatest,
    lit,
    lpad,
    pmod,
    when,
    xxhash64,
)

from staymart.periods import CALENDAR, RUN_DATE, DateRange
from staymart.sources.extract import Extract, get_extract_columns
from staymart.sources.schema import PAYMENT_METHODS, ROOM_TYPES, SERVICE_TYPES

ACTIVITY_RANGE = DateRange(CALENDAR.first, RUN_DATE)

JOB_COUNT = 15
DEPARTMENTS_PER_HOTEL = 5
EMPLOYEES_PER_HOTEL = 30
ROOMS_PER_HOTEL = 50
SERVICES_PER_HOTEL = 10


@dataclass(frozen=True)
class Volumes:
    """Row counts for the tables that are not sized per hotel."""

    hotels: int = 20
    guests: int = 10_000
    bookings: int = 70_000
    lines: int = 80_000
    uses: int = 60_000

    def __post_init__(self) -> None:
        if (
            self.lines > self.bookings * self.rooms
            or self.uses > self.guests * self.services * ACTIVITY_RANGE.days
        ):
            raise ValueError(
                "there are not enough distinct keys for that many lines or uses"
            )

    @property
    def rooms(self) -> int:
        return self.hotels * ROOMS_PER_HOTEL

    @property
    def services(self) -> int:
        return self.hotels * SERVICES_PER_HOTEL

    def times(self, factor: float) -> Volumes:
        return replace(
            self,
            **{name: math.ceil(count * factor) for name, count in vars(self).items()},
        )


def generate_synthetic_extract(spark: SparkSession, volumes: Volumes) -> Extract:
    """Return an extract that lazily generates all ten source tables."""

    def generate_table(name: str) -> DataFrame:
        row_count, exprs = _SPEC_BUILDERS[name](volumes, col("id"))
        columns = (
            exprs[column].cast(dtype).alias(column)
            for column, dtype in get_extract_columns(name).items()
        )
        return spark.range(row_count).select(*columns)

    return Extract(spark, generate_table)


TableSpec = tuple[int, dict[str, Column]]


def _build_hotel_spec(volumes: Volumes, row: Column) -> TableSpec:
    return volumes.hotels, {
        "hotel_id": row + 1,
        "rating": _random_int(row, "rating", 35, 50) / 10,
        **_generate_contact_columns(row, "hotel"),
    }


def _build_guest_spec(volumes: Volumes, row: Column) -> TableSpec:
    return volumes.guests, {
        "guest_id": row + 1,
        **_generate_contact_columns(row, "guest"),
    }


def _build_jobs_spec(volumes: Volumes, row: Column) -> TableSpec:
    min_salary = _random_int(row, "salary", 30_000, 50_000)
    return JOB_COUNT, {
        "job_id": row + 1,
        "job_title": _label("Job ", row + 1),
        "min_salary": min_salary,
        "max_salary": min_salary + _random_int(row, "salary range", 10_000, 30_000),
    }


def _build_department_spec(volumes: Volumes, row: Column) -> TableSpec:
    return volumes.hotels * DEPARTMENTS_PER_HOTEL, {
        "department_id": row + 1,
        "department_name": _label("Department ", row % DEPARTMENTS_PER_HOTEL + 1),
        "hotel_id": floor(row / DEPARTMENTS_PER_HOTEL) + 1,
    }


def _build_employee_spec(volumes: Volumes, row: Column) -> TableSpec:
    department_offset = floor(row / EMPLOYEES_PER_HOTEL) * DEPARTMENTS_PER_HOTEL
    return volumes.hotels * EMPLOYEES_PER_HOTEL, {
        "employee_id": row + 1,
        "job_id": _random_int(row, "job", 1, JOB_COUNT),
        "department_id": department_offset
        + _random_int(row, "department", 1, DEPARTMENTS_PER_HOTEL),
        **_generate_contact_columns(row, "employee"),
    }


def _build_room_spec(volumes: Volumes, row: Column) -> TableSpec:
    room_type = _random_choice(row, "room type", ROOM_TYPES)
    return volumes.rooms, {
        "room_id": row + 1,
        "room_type": room_type,
        "bed_count": when(room_type == "Single", 1).otherwise(
            _random_int(row, "beds", 2, 4)
        ),
        "price": _random_int(row, "room price", 8_000, 50_000) / 100,
        "hotel_id": floor(row / ROOMS_PER_HOTEL) + 1,
    }


def _build_service_spec(volumes: Volumes, row: Column) -> TableSpec:
    index_in_hotel = row % SERVICES_PER_HOTEL
    return volumes.services, {
        "service_id": row + 1,
        "description": lit(None),
        "service_name": _label("Service ", index_in_hotel + 1),
        "service_price": _generate_service_price(row),
        "service_type": get(
            lit(list(SERVICE_TYPES)), (index_in_hotel % len(SERVICE_TYPES)).cast("int")
        ),
        "hotel_id": floor(row / SERVICES_PER_HOTEL) + 1,
    }


def _build_booking_spec(volumes: Volumes, row: Column) -> TableSpec:
    payment_date = date_sub(
        _generate_checkin_date(row), _random_int(row, "lead time", -7, 90).cast("int")
    )
    return volumes.bookings, {
        "booking_id": row + 1,
        "total_price": _random_int(row, "total", 10_000, 250_000) / 100,
        "payment_method": _random_choice(row, "payment", PAYMENT_METHODS),
        "payment_date": payment_date,
        "guest_id": _random_int(row, "guest", 1, volumes.guests),
        "entered_at": _generate_checkin_date(row),
    }


def _build_booking_detail_spec(volumes: Volumes, row: Column) -> TableSpec:
    """Assign lines to bookings round-robin, with consecutive room IDs within each booking."""
    booking_index = row % volumes.bookings
    line_index = floor(row / volumes.bookings)
    nights = _random_int(row, "nights", 1, 14).cast("int")
    return volumes.lines, {
        "booking_id": booking_index + 1,
        "room_id": (_random_int(booking_index, "room", 1, volumes.rooms) + line_index)
        % volumes.rooms
        + 1,
        "duration_days": nights,
        "checkin_date": _generate_checkin_date(booking_index),
        "checkout_date": date_add(_generate_checkin_date(booking_index), nights),
        "num_of_guest": _random_int(row, "people", 1, 5),
        "entered_at": _generate_checkin_date(booking_index),
    }


def _build_guest_service_spec(volumes: Volumes, row: Column) -> TableSpec:
    """Assign service usage to guests round-robin, sampling each round from a disjoint range of (day, service) slots."""
    round_count = max(math.ceil(volumes.uses / volumes.guests), 1)
    slots_per_round = volumes.services * ACTIVITY_RANGE.days // round_count
    slot = floor(row / volumes.guests) * slots_per_round + _random_int(
        row, "slot", 0, slots_per_round - 1
    )
    service_index = slot % volumes.services
    day = _add_days(ACTIVITY_RANGE.first, floor(slot / volumes.services))
    quantity = _random_int(row, "quantity", 1, 3)
    return volumes.uses, {
        "guest_id": row % volumes.guests + 1,
        "service_id": service_index + 1,
        "booking_date": greatest(
            date_sub(day, _random_int(row, "notice", 0, 60).cast("int")),
            lit(ACTIVITY_RANGE.first),
        ),
        "usage_date": day,
        "quantity": quantity,
        "total_amount": quantity * _generate_service_price(service_index),
        "entered_at": day,
    }


_SPEC_BUILDERS = {
    "hotel": _build_hotel_spec,
    "guest": _build_guest_spec,
    "jobs": _build_jobs_spec,
    "department": _build_department_spec,
    "employee": _build_employee_spec,
    "room": _build_room_spec,
    "service": _build_service_spec,
    "booking": _build_booking_spec,
    "booking_detail": _build_booking_detail_spec,
    "guest_service": _build_guest_service_spec,
}


def _generate_contact_columns(row: Column, entity: str) -> dict[str, Column]:
    city_id = _random_int(row, f"{entity} city", 0, 9_999)
    return {
        "first_name": _label("First", _random_int(row, "first name", 1, 500)),
        "last_name": _label("Last", _random_int(row, "last name", 1, 2_000)),
        "email": concat(_label(entity, row + 1), lit("@mail.example")),
        "phone": _label("+999 ", row + 1),
        "city": _label("City ", city_id),
        "region": lit(None),
        "state": _label("State ", city_id % 500),
        "country": _label("Country ", city_id % 50),
        "postal_code": lpad(city_id.cast("string"), 5, "0"),
    }


def _generate_service_price(service_index: Column) -> Column:
    return _random_int(service_index, "service price", 1_500, 20_000) / 100


def _generate_checkin_date(booking_index: Column) -> Column:
    return _add_days(
        ACTIVITY_RANGE.first,
        _random_int(booking_index, "check-in", 0, ACTIVITY_RANGE.days - 1),
    )


def _add_days(start: date, days: Column) -> Column:
    return date_add(lit(start), days.cast("int"))


def _random_int(row: Column, salt: str, min_value: int, max_value: int) -> Column:
    return pmod(xxhash64(row, lit(salt)), lit(max_value - min_value + 1)) + min_value


def _random_choice(row: Column, salt: str, choices: Sequence[str]) -> Column:
    return element_at(
        lit(list(choices)), _random_int(row, salt, 1, len(choices)).cast("int")
    )


def _label(prefix: str, number: Column) -> Column:
    return concat(lit(prefix), number.cast("string"))
