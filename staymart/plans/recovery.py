"""Resync a warehouse with its source after a failure, a backlog, a full reload or activity outside the calendar."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, year

from staymart.catalog import job
from staymart.functions.dates import timestamp_in_range
from staymart.functions.measures import money_sum
from staymart.operators.sets import union_all
from staymart.periods import BASELINE_DATE, CALENDAR, RUN_DATE, DateRange
from staymart.plans.calendar import get_calendar_range, widen_calendar
from staymart.plans.dimensions import DIMENSIONS, next_key
from staymart.plans.facts import FACTS
from staymart.plans.loads import (
    append_validated_facts,
    prepare_baseline_warehouse,
    completed_runs,
    load_dimensions,
    get_loaded_warehouse,
    run_initial_load,
    run_incremental_load,
    compute_table_totals,
)
from staymart.plans.schema import DIM_DATE, REFRESHED_TABLES
from staymart.plans.steps import LoadError, LogEntry, StepHook, load_stage
from staymart.sources.extract import Extract, list_snapshot_dates
from staymart.sources.schema import BOOKING_DETAIL, GUEST_SERVICE
from staymart.storage.store import TableStore


class SimulatedFailure(Exception):
    """Injected failure used to test restart recovery."""


@job
def subsequent_load_restart(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Simulate recovery of an incremental load that fails between its dimension and fact commits.

    On a scratch copy of the baseline, attempt 1 commits the dimensions, writes the new room facts and
    fails before the facility facts. Attempt 2 completes the load and attempt 3 repeats it, each using
    only persisted state. The result shows what readers see for each attempt and table:
    ``row_count``, and ``rows_changed`` by that attempt.
    """

    def fail_before_facility_facts(step: str) -> None:
        if step == "facility_fact_append":
            raise SimulatedFailure("stopped on purpose by the restart drill")

    store = prepare_baseline_warehouse(spark, source_dir)
    snapshots = [store.latest()]
    for hook in (fail_before_facility_facts, None, None):
        try:
            reopened_store = TableStore(spark, store.folder.location)
            run_incremental_load(
                Extract.current(spark, source_dir), reopened_store, run_date, hook=hook
            )
        except LoadError as error:
            if not isinstance(error.__cause__, SimulatedFailure):
                raise
        snapshots.append(store.latest())

    counts_df = union_all(
        df.selectExpr(
            f"{attempt} AS attempt",
            f"'{table.name}' AS table_name",
            f"count(*) AS {metric}",
        )
        for attempt, (before, after) in enumerate(pairwise(snapshots), 1)
        for table in REFRESHED_TABLES
        for metric, df in (
            ("row_count", after.read(table)),
            ("rows_changed", after.changes_since(before, table)),
        )
    )
    return counts_df.groupBy("attempt", "table_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("rows_changed").alias("rows_changed"),
    )


def replay_history(
    source_dir: str,
    store: TableStore,
    span: DateRange = CALENDAR,
    hook: StepHook | None = None,
) -> None:
    """Load every source snapshot that is later than the warehouse's last completed run, oldest first."""
    for snapshot_date in list_snapshot_dates(Extract.current(store.spark, source_dir)):
        extract = Extract.as_of(store.spark, source_dir, snapshot_date)
        completed = completed_runs(store.latest())
        if not completed:
            run_initial_load(extract, store, span, snapshot_date, hook)
        elif snapshot_date > max(completed):
            run_incremental_load(extract, store, snapshot_date, hook=hook)


@job
def load_history_replay(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay all pending source snapshots and return the table totals after each completed run."""
    store = TableStore(spark, warehouse_dir)
    replay_history(source_dir, store)
    # Include the empty version 0 so the result has a schema even when there are no snapshots to load.
    runs = {None: 0, **completed_runs(store.latest())}
    totals_df = union_all(
        compute_table_totals(store.at(version), REFRESHED_TABLES).withColumn(
            "run_date", lit(run_date).cast("date")
        )
        for run_date, version in runs.items()
    ).filter(col("run_date").isNotNull())
    rows_before = lag("row_count", 1, 0).over(
        Window.partitionBy("table_name").orderBy("run_date")
    )
    rows_added = (col("row_count") - rows_before).alias("rows_added")
    return totals_df.select("run_date", "table_name", rows_added, "row_count", "amount")


def get_activity_range(extract: Extract) -> DateRange | None:
    """Return the range of full years covering all source check-ins and service usage, or None if there are none."""
    years_df = union_all(
        extract[table.name].select(year(table.dated_by).alias("year"))
        for table in (BOOKING_DETAIL, GUEST_SERVICE)
    )
    min_year, max_year = years_df.agg(F.min("year"), F.max("year")).first()
    return None if min_year is None else DateRange.of_years(min_year, max_year)


def extend_calendar(
    extract: Extract, store: TableStore, run_date: date = RUN_DATE
) -> None:
    """Extend the calendar to cover all source activity and backfill facts previously skipped as out of range."""
    covered = get_calendar_range(store.latest())
    required = get_activity_range(extract)
    if required is None or (
        covered.first <= required.first and required.last <= covered.last
    ):
        return
    backfill_extract = extract.where_dated(
        lambda timestamp: ~timestamp_in_range(timestamp, covered)
    )
    with load_stage(store, "calendar_extension", run_date) as (txn, log):
        log.append(LogEntry.of("calendar_extension", widen_calendar(txn, required)))
        log += append_validated_facts(txn, backfill_extract, FACTS, run_date)


@job
def calendar_extension_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Extend the calendar to cover all source activity and report the days and facts added for each new year."""
    store = get_loaded_warehouse(spark, source_dir, warehouse_dir)
    before = store.latest()
    extend_calendar(Extract.current(spark, source_dir), store, run_date)
    after = store.latest()
    added_dfs = [after.changes_since(before, DIM_DATE).select("year", "full_date")]
    agg_exprs = [count("full_date").cast("int").alias("days_added")]
    for fact in FACTS:
        added_dfs.append(
            after.changes_since(before, fact.table).select(
                "year", col("amount").alias(fact.name)
            )
        )
        agg_exprs += [
            count(fact.name).alias(f"{fact.name}_facts"),
            money_sum(fact.name).alias(f"{fact.name}_amount"),
        ]
    return union_all(added_dfs).groupBy("year").agg(*agg_exprs)


@job
def reload_key_continuity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show that a full reload does not reuse surrogate keys.

    The dimensions of a scratch warehouse are loaded from the baseline, then overwritten from the current
    source. Returns one row per member and load, with its surrogate key and the key range that load allocated.
    """
    store = TableStore(spark)
    key_dfs = []
    extracts = (
        Extract.as_of(spark, source_dir, BASELINE_DATE),
        Extract.current(spark, source_dir),
    )
    for load_no, extract in enumerate(extracts, 1):
        before = store.latest()
        with load_stage(store, "dimension_load") as (txn, log):
            log += load_dimensions(txn, extract, DIMENSIONS)
        after = store.latest()
        key_dfs += [
            after.read(dimension.table).select(
                lit(load_no).alias("load_no"),
                lit(dimension.name).alias("dimension"),
                col(dimension.rule.natural_key).alias("natural_id"),
                col(dimension.rule.surrogate_key).alias("surrogate_key"),
                lit(next_key(before, dimension.table))
                .cast("bigint")
                .alias("first_key"),
                lit(next_key(after, dimension.table) - 1)
                .cast("bigint")
                .alias("last_key"),
            )
            for dimension in DIMENSIONS
        ]
    return union_all(key_dfs)
