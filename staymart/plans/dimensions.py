"""Source mappings, initial loads and SCD merges for the guest, hotel, room and facility dimensions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from staymart.catalog import job
from staymart.functions.text import (
    NOT_AVAILABLE,
    full_name,
    coalesce_label,
    unicode_upper,
)
from staymart.operators.keys import DuplicateKeyError, count_unique, with_dense_keys
from staymart.operators.merge import (
    EXPIRE,
    INSERT,
    KEEP,
    UPDATE,
    MergeRule,
    is_current,
    merge_scd_type1,
    merge_scd_type2,
    open_versions,
    join_with_source,
)
from staymart.periods import BASELINE_DATE, RUN_DATE
from staymart.plans.schema import (
    DIM_FACILITY,
    DIM_GUEST,
    DIM_HOTEL,
    DIM_ROOM,
    FACT_TABLES,
)
from staymart.plans.steps import LogEntry, load_stage
from staymart.sources.extract import Extract
from staymart.storage.scratch import checkpoint_with_metrics
from staymart.storage.store import Transaction, Snapshot, TableStore, WriteResult
from staymart.storage.table import Table

HISTORY_START = date(2000, 1, 1)
"""The effective date assigned to versions that already existed at the initial load."""

ROOM_VERSION_COLUMNS = (
    "room_id",
    "effective_date",
    "room_type",
    "bed_count",
    "expiry_date",
    "current_flag",
)


class KeysInUseError(ValueError):
    """Raised when overwriting a dimension would orphan existing fact rows."""


def cleanse_guests(guests: DataFrame) -> DataFrame:
    """Uppercase state and country and default a missing region to 'N/A'. Whitespace is not trimmed."""
    return guests.withColumns(
        {
            "state": unicode_upper("state"),
            "country": unicode_upper("country"),
            "region": coalesce_label("region", NOT_AVAILABLE),
        }
    )


def _derive_guest_attributes(guests: DataFrame) -> DataFrame:
    return guests.withColumn("guest_full_name", full_name("first_name", "last_name"))


def _derive_facility_attributes(services: DataFrame) -> DataFrame:
    return services.withColumnsRenamed(
        {
            "service_id": "facility_id",
            "service_name": "facility_name",
            "service_type": "facility_type",
        }
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Dimension:
    """A dimension loaded from a single source table.

    ``describe`` derives the dimension's attributes from source rows. ``cleanse`` is applied only
    during merges; an initial load uses the uncleansed source.
    """

    name: str
    table: Table
    source: str
    rule: MergeRule
    describe: Callable[[DataFrame], DataFrame] = _identity
    cleanse: Callable[[DataFrame], DataFrame] = _identity
    keeps_history: bool = False

    def members(self, extract: Extract) -> DataFrame:
        """Return the natural key and uncleansed attributes of each source row."""
        source_df = self.describe(extract[self.source])
        source_columns = set(source_df.columns)
        return source_df.select(
            *(name for name in self.table.columns if name in source_columns)
        )

    def current_members(self, warehouse: Snapshot) -> DataFrame:
        """Return one stored row per member, using the current version for SCD Type 2 dimensions."""
        df = warehouse.read(self.table)
        return df.filter(is_current()) if self.keeps_history else df


GUESTS = Dimension(
    "guest",
    DIM_GUEST,
    source="guest",
    rule=MergeRule(
        "guest_id",
        "guest_key",
        {"guest_full_name": None, "state": " ", "country": " ", "region": " "},
    ),
    describe=_derive_guest_attributes,
    cleanse=cleanse_guests,
)

# Merges never update the address of an existing hotel.
HOTELS = Dimension(
    "hotel",
    DIM_HOTEL,
    source="hotel",
    rule=MergeRule(
        "hotel_id", "hotel_key", {"rating": -1, "email": None, "phone": None}
    ),
)

# Room prices are stored in the fact table, so a price change does not create a new version.
ROOMS = Dimension(
    "room",
    DIM_ROOM,
    source="room",
    rule=MergeRule("room_id", "room_key", {"room_type": None, "bed_count": None}),
    keeps_history=True,
)

FACILITIES = Dimension(
    "facility",
    DIM_FACILITY,
    source="service",
    rule=MergeRule(
        "facility_id", "facility_key", {"facility_name": None, "facility_type": None}
    ),
    describe=_derive_facility_attributes,
)

DIMENSIONS = (GUESTS, HOTELS, ROOMS, FACILITIES)


def next_key(warehouse: Snapshot, table: Table) -> int:
    """Return the next unused surrogate key for ``table``. The counter persists across full reloads."""
    return warehouse.state.get("next_key", {}).get(table.name, 1)


def advance_key_counter(draft: Transaction, table: Table, count: int) -> None:
    """Advance the surrogate key counter by ``count``. It is committed with the rows that use those keys."""
    draft.state.setdefault("next_key", {})[table.name] = next_key(draft, table) + count


def replace_dimension(
    draft: Transaction, dimension: Dimension, rows: DataFrame, most_rows: int
) -> WriteResult:
    """Overwrite a dimension with ``rows``, assigning new surrogate keys.

    ``most_rows`` is an upper bound on the row count. Raises :class:`KeysInUseError` if a fact table
    in the transaction still references the old keys.
    """
    table, rule = dimension.table, dimension.rule
    for fact_table in FACT_TABLES:
        if rule.surrogate_key in fact_table.columns and draft.has_rows(fact_table):
            raise KeysInUseError(
                f"the facts in {fact_table.name} point at {table.name}; run an initial load instead"
            )
    write_result = draft.replace(
        table, _assign_surrogate_keys(draft, dimension, rows, most_rows)
    )
    advance_key_counter(draft, table, write_result.row_count)
    return write_result


def load_dimension(
    draft: Transaction, dimension: Dimension, extract: Extract
) -> WriteResult:
    """Overwrite a dimension from its source table. Fails if the source has duplicate natural keys."""
    members_df = dimension.members(extract)
    member_count = count_unique(
        members_df, dimension.rule.natural_key, dimension.source
    )
    if dimension.keeps_history:
        members_df = open_versions(members_df, HISTORY_START)
    return replace_dimension(draft, dimension, members_df, member_count)


@dataclass(frozen=True)
class MergeOutcome:
    """The result of a dimension merge: ``rows`` tagged with their merge ``action``, and row counts per action."""

    dimension: Dimension
    rows: DataFrame
    inserted: int
    updated: int
    expired: int

    @property
    def log_entries(self) -> list[LogEntry]:
        counts = {"expire": self.expired, "insert": self.inserted}
        if not self.dimension.keeps_history:
            counts = {"merge": self.inserted + self.updated}
        return [
            LogEntry(
                f"{self.dimension.name}_{step}", self.dimension.table.name, counts[step]
            )
            for step in counts
        ]


def merge_dimension(
    draft: Transaction, dimension: Dimension, extract: Extract, run_date: date
) -> MergeOutcome:
    """Merge the cleansed source into a dimension, rewriting the table only if an existing row changes.

    Fails if the source has duplicate natural keys or ``run_date`` precedes a current version's effective date.
    """
    table, rule = dimension.table, dimension.rule
    joined_df, counts = _compare_with_source(draft, dimension, extract, run_date)
    if dimension.keeps_history:
        existing_df, new_df = merge_scd_type2(joined_df, rule, run_date)
        existing_df = existing_df.unionByName(
            draft.read(table).filter(~is_current()).withColumn("action", lit(KEEP))
        )
    else:
        existing_df, new_df = merge_scd_type1(joined_df, rule)
    insert_count = counts[INSERT] + counts[EXPIRE]
    new_df = _assign_surrogate_keys(draft, dimension, new_df, insert_count).withColumn(
        "action", lit(INSERT)
    )
    merged_df = existing_df.unionByName(new_df).select(*table.columns, "action")
    if counts[UPDATE] or counts[EXPIRE]:
        draft.replace(table, merged_df)
    elif insert_count:
        draft.append(table, new_df)
    advance_key_counter(draft, table, insert_count)
    return MergeOutcome(
        dimension, merged_df, insert_count, counts[UPDATE], counts[EXPIRE]
    )


@job
def cleansed_guest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return guests with state, country and region cleansed as in the guest merge."""
    guests_df = cleanse_guests(Extract.current(spark, source_dir)["guest"])
    return guests_df.select(
        "guest_id", "first_name", "last_name", "state", "country", "region"
    )


@job
def dim_guest_initial(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the initial guest dimension load, adding full names and surrogate keys without cleansing."""
    return _load_single_dimension(
        GUESTS, Extract.current(spark, source_dir), TableStore(spark, warehouse_dir)
    )


@job
def dim_hotel_initial(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the initial hotel dimension load with addresses, ratings, contact details and surrogate keys."""
    return _load_single_dimension(
        HOTELS, Extract.current(spark, source_dir), TableStore(spark, warehouse_dir)
    )


@job
def dim_room_initial(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the initial room dimension load, creating one current version per room."""
    return _load_single_dimension(
        ROOMS, Extract.current(spark, source_dir), TableStore(spark, warehouse_dir)
    )


@job
def dim_facility_initial(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the initial facility dimension load from the service table."""
    return _load_single_dimension(
        FACILITIES, Extract.current(spark, source_dir), TableStore(spark, warehouse_dir)
    )


@job
def dim_guest_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert cleansed guests, updating only changed records, and return each row with its merge action."""
    return _merge_single_dimension(GUESTS, source_dir, TableStore(spark, warehouse_dir))


@job
def dim_hotel_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert hotels, updating only ratings and contact details, and return each row with its merge action."""
    return _merge_single_dimension(HOTELS, source_dir, TableStore(spark, warehouse_dir))


@job
def dim_facility_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert facilities, updating changed names and types, and return each row with its merge action."""
    return _merge_single_dimension(
        FACILITIES, source_dir, TableStore(spark, warehouse_dir)
    )


@job
def dim_room_scd2(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Expire outdated room versions, insert versions for changed and new rooms, and return the full history."""
    versions_df = _merge_single_dimension(
        ROOMS, source_dir, TableStore(spark, warehouse_dir), run_date
    )
    return versions_df.select("room_key", *ROOM_VERSION_COLUMNS)


def _assign_surrogate_keys(
    warehouse: Snapshot, dimension: Dimension, rows: DataFrame, most_rows: int
) -> DataFrame:
    """Assign previously unused surrogate keys to ``rows``, in version order within each member."""
    return with_dense_keys(
        rows,
        dimension.rule.surrogate_key,
        dimension.rule.natural_key,
        most_rows=most_rows,
        first_key=next_key(warehouse, dimension.table),
        then_by=["expiry_date"] if dimension.keeps_history else [],
    )


def _compare_with_source(
    warehouse: Snapshot, dimension: Dimension, extract: Extract, run_date: date
) -> tuple[DataFrame, dict[str, int]]:
    """Join current members to the source, collecting action counts and validation metrics in a single pass."""
    rule = dimension.rule
    source_df = dimension.cleanse(dimension.members(extract))
    on_change = EXPIRE if dimension.keeps_history else UPDATE
    is_duplicate = col("copies") > 1
    joined_df, metrics = checkpoint_with_metrics(
        join_with_source(
            dimension.current_members(warehouse), source_df, rule, on_change
        ),
        repeated=count_if(is_duplicate),
        example=F.min(when(is_duplicate, col(rule.natural_key))),
        newest=F.max("effective_date" if dimension.keeps_history else lit(run_date)),
        **{
            action: count_if(col("action") == action)
            for action in (INSERT, UPDATE, EXPIRE)
        },
    )
    if metrics["repeated"]:
        raise DuplicateKeyError(
            dimension.source, rule.natural_key, metrics["repeated"], metrics["example"]
        )
    if metrics["newest"] and run_date < metrics["newest"]:
        raise ValueError(
            f"run date {run_date} lies before a {dimension.name} version that began on {metrics['newest']}"
        )
    return joined_df, metrics


def _load_single_dimension(
    dimension: Dimension, extract: Extract, store: TableStore
) -> DataFrame:
    step = f"{dimension.name}_load"
    with load_stage(store, step) as (txn, log):
        write_result = load_dimension(txn, dimension, extract)
        log.append(LogEntry.of(step, write_result))
    return write_result.read()


def _merge_single_dimension(
    dimension: Dimension, source_dir: str, store: TableStore, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge the current source into one dimension, initializing it from the baseline if it was never loaded."""
    if not store.latest().was_written(dimension.table):
        _load_single_dimension(
            dimension, Extract.as_of(store.spark, source_dir, BASELINE_DATE), store
        )
    with load_stage(store, f"{dimension.name}_merge", run_date) as (txn, log):
        outcome = merge_dimension(
            txn, dimension, Extract.current(store.spark, source_dir), run_date
        )
        log += outcome.log_entries
    return outcome.rows
