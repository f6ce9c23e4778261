"""Tests for the warehouse state that loads publish on success, failure, rerun and resume."""

import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from staymart.periods import BASELINE_DATE, CALENDAR, RUN_DATE, DateRange
from staymart.plans.calendar import get_calendar_range
from staymart.plans.dimensions import DIMENSIONS, next_key
from staymart.plans.facts import FACTS, ROOM_FACT, BrokenForeignKeyError
from staymart.plans.loads import (
    prepare_baseline_warehouse,
    completed_runs,
    initial_load,
    load_audit,
    run_initial_load,
    run_incremental_load,
    subsequent_load,
)
from staymart.plans.recovery import (
    calendar_extension_backfill,
    load_history_replay,
    replay_history,
)
from staymart.plans.restatement import refresh_quarterly_revenue
from staymart.plans.schema import (
    DIM_DATE,
    DIM_GUEST,
    FACT_TABLES,
    REFRESHED_TABLES,
    STAR_TABLES,
    NotLoadedError,
)
from staymart.plans.steps import LoadError
from staymart.quality.drift import incremental_revenue_drift, stale_dimension_attributes
from staymart.quality.star_rules import count_constraint_violations
from staymart.sources.extract import Extract
from staymart.storage.store import TableStore
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    query_definition_rows,
    collect_rows,
)
from tests.support.odd_source import SNAPSHOT_DATES
from tests.support.source import write_source
from tests.support.stops import fail_at_step

pytestmark = pytest.mark.usefixtures("uncompiled")


@pytest.fixture(scope="module")
def baseline_dir(spark, odd_dir, tmp_path_factory):
    return prepare_baseline_warehouse(
        spark, odd_dir, str(tmp_path_factory.mktemp("baseline"))
    ).folder.location


@pytest.fixture
def baseline(spark, baseline_dir, store_dir):
    return TableStore(spark, shutil.copytree(baseline_dir, store_dir))


@pytest.fixture
def loaded(spark, odd_warehouse, store_dir):
    return TableStore(spark, shutil.copytree(odd_warehouse, store_dir))


@pytest.fixture
def current(spark, odd_dir):
    return Extract.current(spark, odd_dir)


@pytest.mark.parametrize("table", STAR_TABLES, ids=lambda table: table.name)
def test_initial_load_tables_match_sql_definitions(
    spark, odd_dir, odd_warehouse, table
):
    name = (
        "calendar_days"
        if table is DIM_DATE
        else table.name if table in FACT_TABLES else f"{table.name}_initial"
    )
    stored_df = TableStore(spark, odd_warehouse).latest().read(table)
    extra_columns = (
        ("payment_date", "payment_method", "loaded_on", "year")
        if table in FACT_TABLES
        else ()
    )
    assert_matches_definition(stored_df.drop(*extra_columns), name, odd_dir)


def test_fact_foreign_keys_reference_matching_dimension_rows(current, baseline):
    run_incremental_load(current, baseline)
    warehouse = baseline.latest()
    for fact in FACTS:
        for dimension in fact.dimensions:
            join_keys = [dimension.rule.surrogate_key, dimension.rule.natural_key]
            facts_df = warehouse.read(fact.table).withColumnRenamed(
                "service_id", "facility_id"
            )
            assert facts_df.join(
                warehouse.read(dimension.table), join_keys, "left_anti"
            ).isEmpty()


def test_full_reload_produces_same_rows_with_new_surrogate_keys(
    spark, odd_dir, baseline, store_dir
):
    guest_count_before = baseline.latest().read(DIM_GUEST).count()
    assert_matches_definition(
        initial_load(spark, odd_dir, store_dir), "initial_load", odd_dir
    )
    assert (
        baseline.latest().read(DIM_GUEST).agg(F.min("guest_key")).first()[0]
        == guest_count_before + 1
    )


def test_initial_load_respects_calendar_range(spark, odd_dir):
    date_range = DateRange(date(2024, 2, 29), date(2024, 12, 31))
    row_counts = {
        row.table_name: row.row_count
        for row in initial_load(spark, odd_dir, span=date_range).collect()
    }
    assert row_counts["dim_date"] == 307
    for fact in FACTS:
        fact_dates = [
            row["day"] for row in query_definition_rows(f"{fact.name}_facts", odd_dir)
        ]
        assert row_counts[fact.table.name] == sum(
            date_range.first <= day <= date_range.last for day in fact_dates
        )


@pytest.mark.parametrize(
    "step", ["hotel_load", "facility_fact_append", "fact_validation"]
)
def test_failed_initial_load_publishes_nothing(current, baseline, step, caplog):
    before = baseline.latest()
    with pytest.raises(LoadError, match=f"{step} failed: stopped by the test"):
        run_initial_load(current, baseline, hook=fail_at_step(step))
    assert baseline.latest() == before
    assert f"{step} failed" in caplog.text


def test_task_retries_do_not_affect_row_counts_or_keys(
    spark, odd_dir, current, baseline
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("stopped by the test")

    flaky_extract = Extract(
        spark,
        lambda name: current[name].mapInArrow(
            fail_on_first_attempt, current[name].schema
        ),
    )
    rows_affected = {
        entry.step_name: entry.rows_affected
        for entry in run_incremental_load(flaky_extract, baseline)
    }
    assert rows_affected == {
        step["step_name"]: step["rows_affected"]
        for step in query_definition_rows("subsequent_load", odd_dir)
    }
    warehouse = baseline.latest()
    assert_matches_definition(
        count_constraint_violations(current, warehouse),
        "check_star_constraints",
        odd_dir,
    )
    for table in (dimension.table for dimension in DIMENSIONS):
        keys = [key for (key,) in warehouse.read(table).select(*table.key).collect()]
        assert sorted(keys) == list(range(1, next_key(warehouse, table)))


def test_failed_dimension_stage_leaves_all_tables_unchanged(spark, current, baseline):
    before = baseline.latest()
    extract_with_duplicates = Extract(
        spark,
        lambda name: (
            current[name].union(current[name]) if name == "room" else current[name]
        ),
    )
    with pytest.raises(LoadError, match="room repeats"):
        run_incremental_load(extract_with_duplicates, baseline)
    assert baseline.latest() == before


def test_facts_with_foreign_key_violations_are_not_published(current, baseline):
    def inject_invalid_hotel_keys(warehouse, extract):
        return ROOM_FACT.find_new(warehouse, extract).withColumn("hotel_key", lit(-1))

    before = baseline.latest()
    with pytest.raises(
        LoadError, match="fact_booking_room match no dim_hotel"
    ) as exc_info:
        run_incremental_load(
            current,
            baseline,
            facts=[replace(ROOM_FACT, find_new=inject_invalid_hotel_keys), FACTS[1]],
        )
    assert isinstance(exc_info.value.__cause__, BrokenForeignKeyError)
    after = baseline.latest()
    assert all(
        after.folders[table.name] == before.folders[table.name] for table in FACT_TABLES
    )
    assert not after.changes_since(before, DIM_GUEST).isEmpty()
    assert list(completed_runs(after)) == [BASELINE_DATE]


def test_incremental_load_is_idempotent_and_audits_both_runs(
    spark, odd_dir, baseline, store_dir
):
    first_run = subsequent_load(spark, odd_dir, store_dir).collect()
    before = baseline.latest()
    dimension_files = set(Path(store_dir).glob("dim_*/**/*.parquet"))
    assert {
        row.rows_affected
        for row in subsequent_load(spark, odd_dir, store_dir).collect()
    } == {0}
    assert set(Path(store_dir).glob("dim_*/**/*.parquet")) == dimension_files
    for table in REFRESHED_TABLES:
        assert_same_rows(
            collect_rows(baseline.latest().read(table)),
            collect_rows(before.read(table)),
        )

    audit_rows = load_audit(spark, odd_dir, store_dir).collect()
    assert len(audit_rows) == 21
    logged_counts = {
        row.step_name: row.rows_affected for row in audit_rows if row.version in (2, 3)
    }
    assert logged_counts == {row.step_name: row.rows_affected for row in first_run}


@pytest.mark.parametrize("job", [incremental_revenue_drift, stale_dimension_attributes])
def test_stored_warehouse_drift_matches_sql_definition(
    spark, odd_dir, current, baseline, store_dir, job
):
    run_incremental_load(current, baseline)
    assert_matches_definition(job(spark, odd_dir, store_dir), job.__name__, odd_dir)


def test_incremental_load_requires_earlier_load(spark, current, loaded):
    with pytest.raises(NotLoadedError):
        run_incremental_load(current, TableStore(spark))
    with pytest.raises(ValueError, match=f"before the last completed run, {RUN_DATE}"):
        run_incremental_load(current, loaded, BASELINE_DATE)


def test_interrupted_replay_resumes_at_first_incomplete_run(spark, odd_dir, store_dir):
    store = TableStore(spark, store_dir)
    with pytest.raises(LoadError):
        replay_history(odd_dir, store, hook=fail_at_step("room_fact_append", after=1))
    assert completed_runs(store.latest()) == {SNAPSHOT_DATES[0]: 1}
    assert_matches_definition(
        load_history_replay(spark, odd_dir, store_dir), "load_history_replay", odd_dir
    )
    after_replay = store.latest()
    assert completed_runs(after_replay)[SNAPSHOT_DATES[0]] == 1
    replay_history(odd_dir, store)
    assert store.latest() == after_replay


def test_calendar_extension_is_append_only_and_idempotent(
    spark, odd_dir, loaded, store_dir
):
    before = loaded.latest()
    added_years = {
        row.year
        for row in calendar_extension_backfill(spark, odd_dir, store_dir).collect()
    }
    after = loaded.latest()
    assert added_years == {2006, 2007, 2008, 2009, 2026, 2027, 2028}
    assert get_calendar_range(before) == CALENDAR
    assert all(after.extends(before, table) for table in STAR_TABLES)
    dates_df = after.read(DIM_DATE).drop("festival_event").dropna()
    assert (
        dates_df.count()
        == dates_df.select("date_key").distinct().count()
        == get_calendar_range(after).days
    )
    assert calendar_extension_backfill(spark, odd_dir, store_dir).isEmpty()
    assert loaded.latest() == after


def test_calendar_extension_covers_outlier_year(spark, tmp_path):
    usage = {"usage_date": datetime(999, 12, 31)}
    source_dir = write_source(
        tmp_path, hotel=[{}], guest=[{}], service=[{}], guest_service=[usage]
    )
    yearly_rows = (
        calendar_extension_backfill(spark, source_dir).orderBy("year").collect()
    )
    assert [row.year for row in yearly_rows] == list(range(999, CALENDAR.first.year))
    assert (
        sum(row.days_added for row in yearly_rows)
        == (CALENDAR.first - date(999, 1, 1)).days
    )
    assert yearly_rows[0].facility_facts == 1


def test_quarterly_totals_count_each_fact_once_across_refreshes_and_reloads(
    odd_dir, current, baseline
):
    def refresh_and_sum_revenue():
        return sum(
            row.amount_after for row in refresh_quarterly_revenue(baseline).collect()
        )

    assert refresh_and_sum_revenue() == refresh_and_sum_revenue()
    run_initial_load(current, baseline)
    assert refresh_and_sum_revenue() == sum(
        row["amount"] for row in query_definition_rows("all_facts", odd_dir)
    )
