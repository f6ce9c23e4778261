"""Tests that jobs run against an existing warehouse do not overwrite or misread its data."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from staymart.catalog import all_jobs
from staymart.periods import BASELINE_DATE, RUN_DATE
from staymart.plans.fact_loads import fact_booking_room
from staymart.plans.life_cycle import refresh_to_reports
from staymart.plans.loads import (
    StaleDimensionError,
    prepare_baseline_warehouse,
    initial_load,
    load_audit,
    run_fact_stage,
)
from staymart.plans.room_history import dim_room_history
from staymart.plans.schema import DIM_ROOM, FACT_TABLES, STAR_TABLES, NotLoadedError
from staymart.plans.stages import subsequent_load_dimensions, subsequent_load_facts
from staymart.plans.steps import LoadError
from staymart.quality.verification import verify_stored_keys
from staymart.reports.annual import report_annual
from staymart.reports.quarterly import report_quarterly
from staymart.sources.extract import Extract
from staymart.sources.schema import EXTRACTED_TABLES
from staymart.storage.store import TableStore
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
)
from tests.support.source import write_source
from tests.support.stops import fail_at_step

pytestmark = pytest.mark.usefixtures("uncompiled")

JOBS = all_jobs()
CHECKS = [
    "verify_warehouse",
    "verify_warehouse_display",
    "verify_stored_keys",
    "check_star_constraints",
    "check_star_columns",
]


@pytest.fixture(scope="module")
def history_dir(spark, odd_dir, tmp_path_factory):
    """Warehouse directory containing only the backfilled room history."""
    warehouse_dir = str(tmp_path_factory.mktemp("history"))
    dim_room_history(spark, odd_dir, warehouse_dir)
    return warehouse_dir


@pytest.fixture
def history(spark, history_dir, store_dir):
    return TableStore(spark, shutil.copytree(history_dir, store_dir))


def changed_tables(before, after):
    return [
        table
        for table in STAR_TABLES
        if after.folders[table.name] != before.folders[table.name]
    ]


@pytest.mark.parametrize("name", [*CHECKS, "calendar_extension_backfill"])
def test_rejects_incomplete_or_missing_warehouse_without_side_effects(
    spark, odd_dir, history, store_dir, name
):
    before = history.latest()
    for warehouse_dir in (store_dir, f"{store_dir}-mistyped"):
        with pytest.raises(NotLoadedError, match="lacks dim_date"):
            JOBS[name](spark, odd_dir, warehouse_dir)
    assert history.latest() == before and not Path(f"{store_dir}-mistyped").exists()


@pytest.mark.parametrize("name", ["subsequent_load", "late_fact_restatement"])
def test_refresh_preserves_backfilled_history(spark, odd_dir, history, store_dir, name):
    expired_rows = set(
        history.latest().read(DIM_ROOM).where("current_flag = 'N'").collect()
    )
    JOBS[name](spark, odd_dir, store_dir)
    assert expired_rows and expired_rows < set(
        history.latest().read(DIM_ROOM).collect()
    )
    assert all(history.latest().has_rows(table) for table in STAR_TABLES)


def test_checks_are_read_only_and_surrogate_keys_are_contiguous(
    spark, odd_dir, odd_warehouse
):
    for name in CHECKS:
        JOBS[name](spark, odd_dir, odd_warehouse)
    keys_by_table = (
        verify_stored_keys(spark, odd_dir, odd_warehouse)
        .toPandas()
        .groupby("table_name")
        .surrogate_key
    )
    assert len(keys_by_table) == 4 and all(
        sorted(keys) == list(range(1, len(keys) + 1)) for _, keys in keys_by_table
    )
    assert TableStore(spark, odd_warehouse).latest().version == 1


def test_stale_dimensions_defer_facts_and_block_full_fact_reload(
    spark, odd_dir, store_dir
):
    store = prepare_baseline_warehouse(spark, odd_dir, store_dir)
    baseline = store.latest()
    for table in FACT_TABLES:
        with pytest.raises(StaleDimensionError, match=r"dim_guest lacks \d+"):
            JOBS[table.name](spark, odd_dir, store_dir)

    first_run = (
        subsequent_load_facts(spark, odd_dir, store_dir)
        .orderBy("table_name", "year")
        .collect()
    )
    after_fact_load = store.latest()
    assert changed_tables(baseline, after_fact_load) == list(FACT_TABLES)
    subsequent_load_dimensions(spark, odd_dir, store_dir)
    assert changed_tables(after_fact_load, store.latest()) == list(STAR_TABLES[1:5])
    second_run = (
        subsequent_load_facts(spark, odd_dir, store_dir)
        .orderBy("table_name", "year")
        .collect()
    )
    assert [row.rows_waiting for row in first_run] == [
        row.rows_appended + row.rows_waiting for row in second_run
    ]
    assert any(row.rows_appended for row in second_run)

    for table in FACT_TABLES:
        assert_matches_definition(
            JOBS[table.name](spark, odd_dir, store_dir), table.name, odd_dir
        )


def test_load_audit_lists_single_table_loads_and_failures(
    spark, odd_dir, history, store_dir
):
    prepare_baseline_warehouse(spark, odd_dir, store_dir)
    with pytest.raises(LoadError):
        run_fact_stage(
            Extract.current(spark, odd_dir),
            history,
            hook=fail_at_step("room_fact_append"),
        )
    backfill, *load_steps, failure = (
        load_audit(spark, odd_dir, store_dir).orderBy("ended_at").collect()
    )
    assert (backfill.version, backfill.step_name, backfill.status) == (
        1,
        "room_backfill",
        "OK",
    )
    assert backfill.rows_affected == history.at(1).read(DIM_ROOM).count()
    assert [(row.version, row.run_date, row.status) for row in load_steps] == [
        (2, BASELINE_DATE, "OK")
    ] * 6
    assert (failure.version, failure.run_date, failure.step_name) == (
        None,
        RUN_DATE,
        "room_fact_append",
    )
    assert failure.status == "FAIL" and "stopped by the test" in failure.error
    with pytest.raises(NotLoadedError):
        load_audit(spark, odd_dir, f"{store_dir}-mistyped")


def test_warehouse_reports_reflect_payment_date_corrected_after_load(
    spark, tmp_path, store_dir
):
    def write_booking_source(paid_on):
        tables = {table.name: [{}] for table in EXTRACTED_TABLES}
        tables |= {
            "booking": [{"payment_date": paid_on}],
            "booking_detail": [{"checkin_date": datetime(2020, 4, 2)}],
        }
        return write_source(tmp_path / str(paid_on), **tables)

    initial_load(spark, write_booking_source(date(2020, 3, 2)), store_dir)
    corrected_dir = write_booking_source(date(2020, 4, 1))
    assert report_quarterly(spark, store_dir).first().avg_lead_days == 31
    for name in (
        "report_quarterly",
        "booking_pace",
        "prepayment_revenue_bridge",
        "approx_lead_time_quantiles",
    ):
        report_df = JOBS[name](spark, store_dir, source_dir=corrected_dir)
        assert_same_rows(
            collect_rows(report_df), collect_rows(JOBS[name](spark, corrected_dir))
        )
    first_run, second_run = (
        collect_rows(refresh_to_reports(spark, corrected_dir, store_dir))
        for _ in range(2)
    )
    assert [
        row["avg_lead_days"] for row in first_run if row["report"] == "quarterly"
    ] == [1]
    assert_same_rows(first_run, second_run)
