"""Full and incremental load jobs for individual fact tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staymart.catalog import job
from staymart.periods import RUN_DATE
from staymart.plans.facts import FACILITY_FACT, ROOM_FACT, Fact
from staymart.plans.loads import (
    load_missing_from_baseline,
    run_fact_load,
    run_incremental_load,
)
from staymart.plans.schema import DIM_ROOM
from staymart.sources.extract import Extract
from staymart.storage.store import Snapshot, TableStore


@job
def fact_booking_room(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a full load of the room fact table: one row per booking line, with dimension keys and amount."""
    facts_df = _reload_fact(ROOM_FACT, source_dir, TableStore(spark, warehouse_dir))
    return facts_df.drop("payment_date", "payment_method", "loaded_on", "year")


@job
def fact_facility_booking(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a full load of the facility fact table: one row per guest, service and day, with dimension keys."""
    return _reload_fact(
        FACILITY_FACT, source_dir, TableStore(spark, warehouse_dir)
    ).drop("loaded_on", "year")


@job
def fact_booking_room_append(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Append new booking lines and return all room facts with their load date and room version."""
    warehouse = _refresh_fact(
        ROOM_FACT, source_dir, TableStore(spark, warehouse_dir), run_date
    )
    versions_df = warehouse.read(DIM_ROOM).select(
        "room_key", col("effective_date").alias("room_effective_date")
    )
    facts_df = warehouse.read(ROOM_FACT.table).join(versions_df, "room_key")
    return facts_df.select(
        "booking_id",
        "room_id",
        "guest_id",
        "hotel_id",
        "date_key",
        "room_effective_date",
        "duration_days",
        "room_price_per_night",
        "amount",
        "loaded_on",
    )


@job
def fact_facility_booking_append(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Append new (guest, service, day) combinations and return all facility facts with their load date."""
    warehouse = _refresh_fact(
        FACILITY_FACT, source_dir, TableStore(spark, warehouse_dir), run_date
    )
    return warehouse.read(FACILITY_FACT.table).drop(
        "guest_key", "facility_key", "hotel_key", "year"
    )


def _reload_fact(fact: Fact, source_dir: str, store: TableStore) -> DataFrame:
    run_fact_load(Extract.current(store.spark, source_dir), store, fact)
    return store.latest().read(fact.table)


def _refresh_fact(
    fact: Fact, source_dir: str, store: TableStore, run_date: date
) -> Snapshot:
    """Incrementally load one fact table and its dimensions, initializing missing tables from the baseline."""
    load_missing_from_baseline(source_dir, store, [*fact.dimension_tables, fact.table])
    run_incremental_load(
        Extract.current(store.spark, source_dir), store, run_date, facts=[fact]
    )
    return store.latest()
