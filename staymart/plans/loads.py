"""Warehouse loads: the initial load builds the warehouse and the incremental load refreshes it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit

from staymart.catalog import job
from staymart.functions.measures import cast_money, money_sum
from staymart.operators.sets import union_all
from staymart.periods import BASELINE_DATE, CALENDAR, RUN_DATE, DateRange
from staymart.plans.calendar import load_calendar
from staymart.plans.dimensions import (
    DIMENSIONS,
    Dimension,
    MergeOutcome,
    load_dimension,
    merge_dimension,
)
from staymart.plans.facts import FACTS, Fact, append_facts, require_foreign_keys
from staymart.plans.schema import (
    DIM_DATE,
    FACT_TABLES,
    REFRESHED_TABLES,
    STAR_TABLES,
    require_loaded,
)
from staymart.plans.steps import LogEntry, StepHook, load_stage, read_log, run_steps
from staymart.session import create_literal_df
from staymart.sources.extract import Extract
from staymart.sources.schema import TABLES
from staymart.storage.store import Transaction, Snapshot, TableStore
from staymart.storage.table import Table

_LOG_COLUMNS = {
    "step_no": "int",
    "step_name": "string",
    "table_name": "string",
    "rows_affected": "bigint",
}


class StaleDimensionError(ValueError):
    """Raised when a stored dimension is missing source members, so a full load would drop their facts."""


def run_initial_load(
    extract: Extract,
    store: TableStore,
    span: DateRange = CALENDAR,
    run_date: date = RUN_DATE,
    hook: StepHook | None = None,
    tables: Sequence[Table] = STAR_TABLES,
) -> list[LogEntry]:
    """Atomically overwrite ``tables`` from ``extract``. Defaults to all seven star schema tables."""
    facts = [fact for fact in FACTS if fact.table in tables]
    dimensions = [dimension for dimension in DIMENSIONS if dimension.table in tables]
    with load_stage(store, "initial_load", run_date) as (txn, log):
        for fact in facts:
            txn.clear(fact.table)
        log += load_dimensions(
            txn, extract, dimensions, span if DIM_DATE in tables else None, hook
        )
        log += append_validated_facts(txn, extract, facts, run_date, hook)
        if len(facts) == len(FACTS):
            txn.state["completed_runs"] = {run_date.isoformat(): txn.version}
    return log


def run_fact_load(
    extract: Extract, store: TableStore, fact: Fact, run_date: date = RUN_DATE
) -> list[LogEntry]:
    """Overwrite one fact table with the rows a fresh warehouse would have, loading missing dimensions first.

    Existing dimensions are not modified. Raises ``StaleDimensionError`` if one is missing source members.
    """
    warehouse = store.latest()
    existing_dims = [
        dimension
        for dimension in fact.dimensions
        if warehouse.was_written(dimension.table)
    ]
    for dim in existing_dims:
        if (
            count := dim.members(extract)
            .join(dim.current_members(warehouse), dim.rule.natural_key, "anti")
            .count()
        ):
            raise StaleDimensionError(
                f"{dim.table.name} lacks {count} source row(s); refresh the dimensions first"
            )

    def read_without_orphans(name: str) -> DataFrame:
        """Drop rows referencing members deleted from the source: dimensions retain them, but they get no new facts."""
        df = extract[name]
        for field in TABLES[name].foreign_keys:
            if field.parent in (dimension.source for dimension in existing_dims):
                df = df.join(extract[field.parent], field.name, "left_semi")
        return df

    tables = [
        fact.table,
        *(table for table in fact.dimension_tables if not warehouse.was_written(table)),
    ]
    return run_initial_load(
        Extract(extract.spark, read_without_orphans),
        store,
        run_date=run_date,
        tables=tables,
    )


def run_incremental_load(
    extract: Extract,
    store: TableStore,
    run_date: date = RUN_DATE,
    facts: Sequence[Fact] = FACTS,
    hook: StepHook | None = None,
) -> list[LogEntry]:
    """Refresh a loaded warehouse in two stages: the dimensions of ``facts``, then the facts.

    Each stage commits atomically and detects changes by comparing the source with the stored tables.
    The load is therefore idempotent, and a run that fails at any point can be recovered by rerunning it.
    """
    require_loaded(store.latest(), *(fact.table for fact in facts))
    dimensions = [
        dimension
        for dimension in DIMENSIONS
        if any(dimension in fact.dimensions for fact in facts)
    ]
    merges = run_dimension_stage(extract, store, run_date, dimensions, hook)
    entries = [entry for merge in merges for entry in merge.log_entries]
    return entries + run_fact_stage(extract, store, run_date, facts, hook)


def run_dimension_stage(
    extract: Extract,
    store: TableStore,
    run_date: date = RUN_DATE,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    hook: StepHook | None = None,
) -> list[MergeOutcome]:
    """Merge ``extract`` into the stored ``dimensions`` in a single transaction."""
    _validate_refresh_preconditions(
        store.latest(), [dimension.table for dimension in dimensions], run_date
    )
    with load_stage(store, "dimension_refresh", run_date) as (txn, log):
        steps = {
            f"{dim.name}_merge": partial(merge_dimension, txn, dim, extract, run_date)
            for dim in dimensions
        }
        merges = list(run_steps(store.spark, steps, hook).values())
        log += [entry for merge in merges for entry in merge.log_entries]
    return merges


def run_fact_stage(
    extract: Extract,
    store: TableStore,
    run_date: date = RUN_DATE,
    facts: Sequence[Fact] = FACTS,
    hook: StepHook | None = None,
) -> list[LogEntry]:
    """Append new rows that match the current dimensions to the stored ``facts`` in a single transaction."""
    _validate_refresh_preconditions(
        store.latest(), [fact.table for fact in facts], run_date
    )
    with load_stage(store, "fact_refresh", run_date) as (txn, log):
        log += append_validated_facts(txn, extract, facts, run_date, hook)
        txn.state.setdefault("completed_runs", {})[run_date.isoformat()] = txn.version
    return log


def load_dimensions(
    txn: Transaction,
    extract: Extract,
    dimensions: Sequence[Dimension],
    span: DateRange | None = None,
    hook: StepHook | None = None,
) -> list[LogEntry]:
    """Overwrite ``dimensions`` concurrently within a transaction, along with the calendar if ``span`` is given."""
    steps = {"calendar_load": partial(load_calendar, txn, span)} if span else {}
    steps |= {
        f"{dim.name}_load": partial(load_dimension, txn, dim, extract)
        for dim in dimensions
    }
    return [
        LogEntry.of(*step) for step in run_steps(extract.spark, steps, hook).items()
    ]


def append_validated_facts(
    txn: Transaction,
    extract: Extract,
    facts: Sequence[Fact],
    run_date: date,
    hook: StepHook | None = None,
) -> list[LogEntry]:
    """Append the missing rows of ``facts`` within a transaction and validate the new rows' foreign keys."""
    steps = {
        f"{fact.name}_fact_append": partial(append_facts, txn, fact, extract, run_date)
        for fact in facts
    }
    write_results = run_steps(extract.spark, steps, hook)
    appended = [
        (fact, result)
        for fact, result in zip(facts, write_results.values())
        if result.row_count
    ]
    run_steps(
        extract.spark,
        {"fact_validation": partial(require_foreign_keys, txn, extract, appended)},
        hook,
    )
    return [LogEntry.of(*step) for step in write_results.items()]


def completed_runs(warehouse: Snapshot) -> dict[date, int]:
    """Map each run date completed since the last initial load to the version it committed."""
    runs = warehouse.state.get("completed_runs", {})
    return {
        date.fromisoformat(run_date): version
        for run_date, version in sorted(runs.items())
    }


def load_missing_from_baseline(
    source_dir: str, store: TableStore, tables: Sequence[Table]
) -> TableStore:
    """Load any ``tables`` not yet written from the baseline source snapshot, leaving existing tables unchanged."""
    warehouse = store.latest()
    if missing := [table for table in tables if not warehouse.was_written(table)]:
        baseline = Extract.as_of(store.spark, source_dir, BASELINE_DATE)
        run_initial_load(baseline, store, run_date=BASELINE_DATE, tables=missing)
    return store


def prepare_baseline_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> TableStore:
    """Open the warehouse in ``warehouse_dir`` for a refresh, loading any missing tables from the baseline."""
    return load_missing_from_baseline(
        source_dir, TableStore(spark, warehouse_dir), STAR_TABLES
    )


def get_loaded_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> TableStore:
    """Open ``warehouse_dir``, which must be fully loaded. If omitted, load the current source into a scratch store."""
    store = TableStore(spark, warehouse_dir)
    if store.is_scratch:
        run_initial_load(Extract.current(spark, source_dir), store)
    require_loaded(store.latest(), *STAR_TABLES)
    return store


def get_refreshed_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> TableStore:
    """Open ``warehouse_dir``, which must be fully loaded. If omitted, load a scratch baseline and refresh it once."""
    store = TableStore(spark, warehouse_dir)
    if store.is_scratch:
        run_incremental_load(
            Extract.current(spark, source_dir),
            load_missing_from_baseline(source_dir, store, STAR_TABLES),
        )
    require_loaded(store.latest(), *STAR_TABLES)
    return store


def compute_table_totals(warehouse: Snapshot, tables: Sequence[Table]) -> DataFrame:
    """Return each table's ``row_count`` and, for fact tables, the total ``amount``."""
    return union_all(
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            (
                money_sum("amount") if table in FACT_TABLES else cast_money(lit(None))
            ).alias("amount"),
        )
        for table in tables
    )


@job
def initial_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    span: DateRange = CALENDAR,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build the whole warehouse from the current source and return the totals for each table."""
    store = TableStore(spark, warehouse_dir)
    run_initial_load(Extract.current(spark, source_dir), store, span, run_date)
    return compute_table_totals(store.latest(), STAR_TABLES)


@job
def subsequent_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Refresh the warehouse from the current source and report each step with table row counts before and after."""
    store = prepare_baseline_warehouse(spark, source_dir, warehouse_dir)
    before = store.latest()
    entries = run_incremental_load(Extract.current(spark, source_dir), store, run_date)
    steps_df = create_literal_df(
        spark,
        _LOG_COLUMNS,
        ((step_no, *astuple(entry)) for step_no, entry in enumerate(entries, 1)),
    )
    snapshots = {"rows_before": before, "rows_after": store.latest()}
    tagged_df = union_all(
        snapshot.read(table).selectExpr(
            f"'{table.name}' AS table_name", f"'{name}' AS counted_in"
        )
        for name, snapshot in snapshots.items()
        for table in REFRESHED_TABLES
    )
    counts_df = tagged_df.groupBy("table_name").agg(
        *(count_if(col("counted_in") == name).alias(name) for name in snapshots)
    )
    # Safe to broadcast: there is at most one row per table.
    return (
        steps_df.join(broadcast(counts_df), "table_name", "left")
        .fillna(0)
        .drop("table_name")
    )


@job
def load_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the audit log of a warehouse or any other store: each step's run date, rows affected and status.

    If ``warehouse_dir`` is omitted, use a scratch warehouse loaded from the baseline and then refreshed.
    """
    return read_log(
        TableStore(spark, warehouse_dir)
        if warehouse_dir
        else get_refreshed_warehouse(spark, source_dir)
    )


def _validate_refresh_preconditions(
    warehouse: Snapshot, tables: Sequence[Table], run_date: date
) -> None:
    last_run = max(completed_runs(require_loaded(warehouse, *tables)), default=run_date)
    if run_date < last_run:
        raise ValueError(
            f"run date {run_date} lies before the last completed run, {last_run}"
        )
