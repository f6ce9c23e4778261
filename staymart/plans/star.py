"""Read interface to the star schema, backed by a stored warehouse or derived from the source on the fly."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from staymart.functions.dates import date_in_range, date_from_key, timestamp_in_range
from staymart.functions.measures import cast_money, money_sum
from staymart.periods import CALENDAR, DateRange
from staymart.plans.calendar import calendar_days, get_calendar_range
from staymart.plans.dimensions import FACILITIES, GUESTS, HOTELS, ROOMS, Dimension
from staymart.plans.facts import (
    get_booking_lines_in_range,
    get_daily_usage_in_range,
    build_room_facts,
    build_facility_facts,
)
from staymart.plans.schema import (
    DIM_DATE,
    FACT_BOOKING_ROOM,
    FACT_FACILITY_BOOKING,
    STAR_TABLES,
    require_loaded,
)
from staymart.sources.extract import Extract
from staymart.storage.store import Snapshot, TableStore
from staymart.storage.table import Table

ROOM, FACILITY = "room", "facility"


class Star(ABC):
    """A star schema whose facts and dimensions join on their natural keys.

    Both fact tables have ``guest_id``, ``hotel_id``, ``day``, ``date_key``, ``year`` and ``amount``.
    """

    span: DateRange

    @property
    @abstractmethod
    def room_facts(self) -> DataFrame:
        """One row per booking and room, with its nights, price and payment."""

    @property
    @abstractmethod
    def facility_facts(self) -> DataFrame:
        """One row per guest, service and day, with its quantity and unit price."""

    @property
    @abstractmethod
    def described_room_facts(self) -> DataFrame:
        """Room facts enriched with each room's current ``room_type``."""

    @property
    @abstractmethod
    def described_facility_facts(self) -> DataFrame:
        """Facility facts enriched with ``facility_name`` and ``facility_type``."""

    @property
    @abstractmethod
    def calendar(self) -> DataFrame:
        """The date dimension, with one row per day in ``span``."""

    @abstractmethod
    def members(self, dimension: Dimension) -> DataFrame:
        """Return one row per dimension member, with its current attributes."""

    @abstractmethod
    def within(self, period: DateRange) -> Star:
        """Return a star with facts filtered to ``period``. The filter is applied before any shuffle."""

    def in_year(self, year: int) -> Star:
        """Return a star with facts filtered to ``year``."""
        return self.within(DateRange.of_years(year, year))

    def up_to(self, last_day: date) -> Star:
        """Return a star with facts up to and including ``last_day``."""
        return self.within(DateRange(min(self.span.first, last_day), last_day))

    def up_to_year(self, year: int) -> Star:
        """Return a star with facts up to and including ``year``."""
        return self.up_to(date(year, 12, 31))

    @property
    def guests(self) -> DataFrame:
        return self.members(GUESTS)

    @property
    def hotels(self) -> DataFrame:
        return self.members(HOTELS)

    @property
    def rooms(self) -> DataFrame:
        return self.members(ROOMS)

    @property
    def facilities(self) -> DataFrame:
        return self.members(FACILITIES)

    @cached_property
    def facts(self) -> DataFrame:
        """The union of both fact tables on their common columns, tagged with ``revenue_kind``."""
        common_cols = (
            "guest_id",
            "hotel_id",
            "day",
            "year",
            cast_money("amount").alias("amount"),
        )
        room_revenue = self.room_facts.select(
            lit(ROOM).alias("revenue_kind"), *common_cols
        )
        return room_revenue.union(
            self.facility_facts.select(lit(FACILITY), *common_cols)
        )

    def revenue_by(self, *group_cols: Column | str) -> DataFrame:
        """Aggregate room and facility fact counts and revenue, plus ``total_revenue``, for each group with facts."""
        is_room = col("revenue_kind") == ROOM
        return (
            self.facts.groupBy(*group_cols)
            .agg(
                count_if(is_room).alias("room_facts"),
                count_if(~is_room).alias("facility_facts"),
                money_sum("amount", is_room).alias("room_revenue"),
                money_sum("amount", ~is_room).alias("facility_revenue"),
            )
            .withColumn(
                "total_revenue",
                cast_money(col("room_revenue") + col("facility_revenue")),
            )
        )


class SourceStar(Star):
    """A star equivalent to an initial load of ``extract``, without writing tables or assigning surrogate keys.

    Each report runs as a single Spark plan that reads only the source columns it needs.
    """

    def __init__(self, extract: Extract, span: DateRange = CALENDAR) -> None:
        self.extract = extract
        self.span = span

    @cached_property
    def room_facts(self) -> DataFrame:
        booking_lines = get_booking_lines_in_range(
            self.extract["booking_detail"], self.span
        )
        guests = self.extract["guest"].select("guest_id")
        return build_room_facts(
            booking_lines,
            self.extract["booking"],
            guests,
            self._of_known_hotels("room"),
        )

    @cached_property
    def facility_facts(self) -> DataFrame:
        services = self._of_known_hotels("service").withColumnsRenamed(
            {"service_name": "facility_name", "service_type": "facility_type"}
        )
        daily_usage = get_daily_usage_in_range(self.extract["guest_service"], self.span)
        return build_facility_facts(
            daily_usage, self.extract["guest"].select("guest_id"), services
        )

    @property
    def described_room_facts(self) -> DataFrame:
        return self.room_facts

    @property
    def described_facility_facts(self) -> DataFrame:
        return self.facility_facts

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar_days(self.extract.spark, self.span)

    def members(self, dimension: Dimension) -> DataFrame:
        return dimension.members(self.extract)

    def within(self, period: DateRange) -> SourceStar:
        return SourceStar(
            self.extract.where_dated(lambda ts_col: timestamp_in_range(ts_col, period)),
            self.span,
        )

    def _of_known_hotels(self, table_name: str) -> DataFrame:
        return self.extract[table_name].join(
            self.extract["hotel"], "hotel_id", "left_semi"
        )


class StoredStar(Star):
    """A star backed by one committed warehouse version. Reading a table that was never loaded raises an error."""

    def __init__(
        self,
        warehouse: Snapshot,
        bookings: DataFrame | None = None,
        periods: Sequence[DateRange] = (),
    ) -> None:
        """Create a star that reads only facts in the intersection of ``periods``.

        If the live ``bookings`` table is given, its payment columns replace those stored in the room facts,
        and room facts whose booking no longer exists are excluded.
        """
        self.warehouse = warehouse
        self.span = get_calendar_range(warehouse)
        self._bookings = bookings
        self._periods = periods

    @cached_property
    def room_facts(self) -> DataFrame:
        facts = self._read(FACT_BOOKING_ROOM)
        payment_cols = ("payment_date", "payment_method")
        if self._bookings is None:
            return facts
        return facts.drop(*payment_cols).join(
            self._bookings.select("booking_id", *payment_cols), "booking_id"
        )

    @cached_property
    def facility_facts(self) -> DataFrame:
        return self._read(FACT_FACILITY_BOOKING)

    @property
    def described_room_facts(self) -> DataFrame:
        return self.room_facts.join(
            self.rooms.select("room_id", "room_type"), "room_id", "left"
        )

    @property
    def described_facility_facts(self) -> DataFrame:
        return self.facility_facts.join(self.facilities, "facility_key", "left")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.warehouse.read(DIM_DATE)

    def members(self, dimension: Dimension) -> DataFrame:
        return dimension.current_members(
            require_loaded(self.warehouse, dimension.table)
        )

    def within(self, period: DateRange) -> StoredStar:
        return StoredStar(self.warehouse, self._bookings, [*self._periods, period])

    def _read(self, fact_table: Table) -> DataFrame:
        facts = (
            require_loaded(self.warehouse, fact_table)
            .read(fact_table)
            .withColumn("day", date_from_key("date_key"))
        )
        for period in self._periods:
            partition_filter = col("year").between(period.first.year, period.last.year)
            facts = facts.filter(partition_filter & date_in_range("day", period))
        return facts


def open_star(
    spark: SparkSession, data_dir: str, source_dir: str | None = None
) -> Star:
    """Open the latest warehouse version in ``data_dir``, or derive a star from its extracts if it is not a warehouse.

    If ``source_dir`` is given, the warehouse's room facts take their payment columns from that source's booking table.
    """
    warehouse = TableStore(spark, data_dir).latest()
    if not any(map(warehouse.was_written, STAR_TABLES)) and not source_dir:
        return SourceStar(Extract.current(spark, data_dir))
    return StoredStar(
        warehouse, Extract.current(spark, source_dir)["booking"] if source_dir else None
    )


def register_views(
    spark: SparkSession, warehouse_dir: str, version: int | None = None
) -> None:
    """Register the seven star tables as temp views of the same names, all as of ``version`` (default: latest)."""
    store = TableStore(spark, warehouse_dir)
    warehouse = require_loaded(
        store.latest() if version is None else store.at(version), *STAR_TABLES
    )
    for table in STAR_TABLES:
        warehouse.read(table).createOrReplaceTempView(table.name)
