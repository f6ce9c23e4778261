"""Source filters, measures and dimension lookups for the room and facility fact tables.

Transactions are aggregated to the fact grain before any join, so redelivered rows are deduplicated
map-side. Rooms and services are joined to hotels before being joined to transactions, and guests
are looked up only for the bookings of the lines being loaded. Every table grows with the business,
so none is broadcast unless it is known to be small. Otherwise Spark shuffles both sides and splits
partitions skewed by hot keys such as the walk-in account.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, to_date, year

from staymart.functions.dates import date_key, date_from_key, timestamp_in_range
from staymart.functions.measures import cast_money
from staymart.operators.integrity import ForeignKey, count_valid_rows, count_orphans
from staymart.operators.joins import broadcast_if_small, join_lookup
from staymart.operators.sets import union_all
from staymart.periods import DateRange
from staymart.plans.calendar import get_calendar_range
from staymart.plans.dimensions import (
    FACILITIES,
    GUESTS,
    HOTELS,
    ROOMS,
    Dimension,
    next_key,
)
from staymart.plans.schema import (
    DIM_DATE,
    DIM_FACILITY,
    DIM_HOTEL,
    DIM_ROOM,
    FACT_BOOKING_ROOM,
    FACT_FACILITY_BOOKING,
)
from staymart.sources.extract import Extract
from staymart.sources.schema import BOOKING_DETAIL, SERVICE, SourceTable
from staymart.storage.store import Transaction, Snapshot, WriteResult
from staymart.storage.table import Table


class BrokenForeignKeyError(ValueError):
    """Raised when fact rows reference dimension or source rows that do not exist."""


def deduplicate_booking_lines(booking_detail_df: DataFrame) -> DataFrame:
    """Deduplicate booking lines by booking and room, and add the check-in date as ``day``."""
    lines_df = booking_detail_df.drop("entered_at").withColumn(
        "day", to_date("checkin_date")
    )
    return lines_df.dropDuplicates(list(BOOKING_DETAIL.key))


def deduplicate_daily_usage(guest_service_df: DataFrame) -> DataFrame:
    """Return the earliest usage record per guest, service and ``day``. Timestamp ties are treated as duplicates."""
    return guest_service_df.groupBy(
        "guest_id", "service_id", to_date("usage_date").alias("day")
    ).agg(
        F.min("usage_date").alias("usage_date"),
        min_by("quantity", "usage_date").alias("quantity"),
        min_by("total_amount", "usage_date").alias("amount"),
    )


def get_booking_lines_in_range(
    booking_detail_df: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return deduplicated booking lines with a check-in date in ``date_range``."""
    return _with_calendar_keys(
        deduplicate_booking_lines(
            booking_detail_df.filter(timestamp_in_range("checkin_date", date_range))
        )
    )


def get_daily_usage_in_range(
    guest_service_df: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return the earliest usage record per guest, service and day in ``date_range``."""
    return _with_calendar_keys(
        deduplicate_daily_usage(
            guest_service_df.filter(timestamp_in_range("usage_date", date_range))
        )
    )


def build_room_facts(
    lines_df: DataFrame,
    bookings_df: DataFrame,
    guests_df: DataFrame,
    rooms_df: DataFrame,
) -> DataFrame:
    """Join booking lines to bookings, guests and rooms, and compute the amount as nights times room price."""
    joined_df = join_lookup(
        lines_df.join(bookings_df, "booking_id"), guests_df, ["guest_id"]
    )
    return (
        join_lookup(joined_df, rooms_df, ["room_id"])
        .withColumn("amount", cast_money(col("duration_days") * col("price")))
        .withColumnRenamed("price", "room_price_per_night")
    )


def build_facility_facts(
    usage_df: DataFrame, guests_df: DataFrame, services_df: DataFrame
) -> DataFrame:
    """Join usage records to guests and services, keeping the amount originally charged."""
    facts_df = join_lookup(
        usage_df.join(guests_df, "guest_id"), services_df, ["service_id"]
    )
    return facts_df.withColumnRenamed("service_price", "unit_price")


def _find_unloaded_lines(warehouse: Snapshot, extract: Extract) -> DataFrame:
    """Return booking lines that are not yet in the fact table.

    The anti join reuses the partitioning from deduplication, and only new lines reach the lookups.
    """
    lines_df = get_booking_lines_in_range(
        extract["booking_detail"], get_calendar_range(warehouse)
    )
    return lines_df.join(
        warehouse.read(FACT_BOOKING_ROOM), list(BOOKING_DETAIL.key), "left_anti"
    )


def _find_unloaded_usage(warehouse: Snapshot, extract: Extract) -> DataFrame:
    usage_df = get_daily_usage_in_range(
        extract["guest_service"], get_calendar_range(warehouse)
    )
    existing_df = warehouse.read(FACT_FACILITY_BOOKING).withColumn(
        "day", date_from_key("date_key")
    )
    return usage_df.join(existing_df, ["guest_id", "service_id", "day"], "left_anti")


def _build_new_room_facts(warehouse: Snapshot, extract: Extract) -> DataFrame:
    guests_df = _get_key_mapping(warehouse, GUESTS)
    rooms_df = _join_surrogate_keys(warehouse, extract, ROOMS)
    return build_room_facts(
        _find_unloaded_lines(warehouse, extract),
        extract["booking"],
        guests_df,
        rooms_df,
    )


def _build_new_facility_facts(warehouse: Snapshot, extract: Extract) -> DataFrame:
    guests_df = _get_key_mapping(warehouse, GUESTS)
    services_df = _join_surrogate_keys(warehouse, extract, FACILITIES)
    return build_facility_facts(
        _find_unloaded_usage(warehouse, extract), guests_df, services_df
    )


def _find_room_candidates(warehouse: Snapshot, extract: Extract) -> DataFrame:
    lines_df = _find_unloaded_lines(warehouse, extract).join(
        extract["booking"], "booking_id", "left_semi"
    )
    return lines_df.join(extract["room"], "room_id").withColumn(
        "amount", cast_money(col("duration_days") * col("price"))
    )


def _find_facility_candidates(warehouse: Snapshot, extract: Extract) -> DataFrame:
    return _find_unloaded_usage(warehouse, extract).join(
        extract["service"], "service_id", "left_semi"
    )


@dataclass(frozen=True)
class Fact:
    """A fact table, the dimensions and source table it references, and its incremental load logic.

    ``find_candidates`` returns all source rows not yet loaded; ``find_new`` returns those whose dimensions are loaded.
    """

    name: str
    table: Table
    dimensions: tuple[Dimension, ...]
    origin: SourceTable
    find_candidates: Callable[[Snapshot, Extract], DataFrame]
    find_new: Callable[[Snapshot, Extract], DataFrame]

    @property
    def dimension_tables(self) -> tuple[Table, ...]:
        return (DIM_DATE, *(dimension.table for dimension in self.dimensions))

    def keys_to_dimensions(
        self, facts_df: DataFrame, warehouse: Snapshot
    ) -> list[ForeignKey]:
        """Return the foreign keys from ``facts_df`` to the stored dimensions, including the calendar."""
        return [
            self._foreign_key(facts_df, table, warehouse.read(table))
            for table in self.dimension_tables
        ]

    def key_to_origin(self, facts_df: DataFrame, extract: Extract) -> ForeignKey:
        """Return the foreign key from ``facts_df`` to the source table, deduplicating transactional source keys."""
        keys_df = extract[self.origin.name].select(*self.origin.key)
        return self._foreign_key(
            facts_df,
            self.origin,
            keys_df.distinct() if self.origin.is_transactional else keys_df,
        )

    def _foreign_key(
        self, facts_df: DataFrame, parent: Table | SourceTable, parent_df: DataFrame
    ) -> ForeignKey:
        labels = {"child": self.table.name, "parent": parent.name}
        depends_on_room_or_service = parent in (
            DIM_HOTEL,
            DIM_ROOM,
            DIM_FACILITY,
            SERVICE,
        )
        return ForeignKey(
            facts_df,
            parent_df,
            parent.key,
            labels,
            is_coarse=depends_on_room_or_service,
        )


ROOM_FACT = Fact(
    "room",
    FACT_BOOKING_ROOM,
    (GUESTS, HOTELS, ROOMS),
    BOOKING_DETAIL,
    _find_room_candidates,
    _build_new_room_facts,
)
FACILITY_FACT = Fact(
    "facility",
    FACT_FACILITY_BOOKING,
    (GUESTS, HOTELS, FACILITIES),
    SERVICE,
    _find_facility_candidates,
    _build_new_facility_facts,
)
FACTS = (ROOM_FACT, FACILITY_FACT)


def append_facts(
    draft: Transaction, fact: Fact, extract: Extract, run_date: date
) -> WriteResult:
    """Append new facts, including late-arriving ones. Existing facts are never updated.

    New facts use current prices and reference each room's current version.
    """
    return draft.append(
        fact.table, fact.find_new(draft, extract).withColumn("loaded_on", lit(run_date))
    )


def require_foreign_keys(
    warehouse: Snapshot, extract: Extract, added: Sequence[tuple[Fact, WriteResult]]
) -> None:
    """Raise :class:`BrokenForeignKeyError` if any ``added`` fact references a missing dimension or source row.

    Valid rows are counted in a single pass. Foreign keys are checked individually only on a row count mismatch.
    """
    if not added:
        return
    foreign_keys, valid_count_dfs = [], []
    for fact, write_result in added:
        facts_df = write_result.read()
        fact_foreign_keys = [
            *fact.keys_to_dimensions(facts_df, warehouse),
            fact.key_to_origin(facts_df, extract),
        ]
        foreign_keys += fact_foreign_keys
        valid_count_dfs.append(count_valid_rows(fact_foreign_keys))
    (valid_row_count,) = union_all(valid_count_dfs).agg(F.sum("count")).first()
    if valid_row_count != sum(write_result.row_count for _, write_result in added):
        violations = count_orphans(foreign_keys).filter("orphan_rows > 0").collect()
        raise BrokenForeignKeyError(
            "; ".join(
                f"{row.orphan_rows} row(s) of {row.child} match no {row.parent}"
                for row in violations
            )
        )


def _with_calendar_keys(df: DataFrame) -> DataFrame:
    return df.withColumns({"date_key": date_key("day"), "year": year("day")})


def _join_surrogate_keys(
    warehouse: Snapshot, extract: Extract, dimension: Dimension
) -> DataFrame:
    """Add the dimension's surrogate key and the hotel surrogate key to source rooms or services."""
    join_key = f"{dimension.source}_id"
    keys_df = _get_key_mapping(warehouse, dimension).withColumnRenamed(
        dimension.rule.natural_key, join_key
    )
    lookup_df = (
        extract[dimension.source]
        .join(_get_key_mapping(warehouse, HOTELS), "hotel_id")
        .join(keys_df, join_key)
    )
    return broadcast_if_small(lookup_df, most_rows=next_key(warehouse, dimension.table))


def _get_key_mapping(warehouse: Snapshot, dimension: Dimension) -> DataFrame:
    return dimension.current_members(warehouse).select(
        dimension.rule.natural_key, dimension.rule.surrogate_key
    )
