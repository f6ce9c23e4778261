"""Test that data quality checks detect invalid data as well as passing on valid data."""

import json
import shutil
from collections import Counter
from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import lit

from staymart.periods import DateRange
from staymart.plans.loads import initial_load
from staymart.plans.schema import (
    DIM_DATE,
    DIM_HOTEL,
    DIM_ROOM,
    FACT_BOOKING_ROOM,
    STAR_TABLES,
)
from staymart.quality.rejects import FACT_REJECTS, fact_load_rejects
from staymart.quality.source_rules import check_required_and_size
from staymart.quality.star_rules import check_star_columns, check_star_constraints
from staymart.quality.verification import (
    verify_samples,
    verify_warehouse,
    verify_warehouse_display,
)
from staymart.sources.schema import EXTRACTED_TABLES
from staymart.storage.store import TableStore
from tests.support.compare import query_definition_rows, collect_rows
from tests.support.source import read_table, write_source


def reference_column_checks(table, rows):
    for field in table.fields:
        values = [row[field.name] for row in rows if row[field.name] not in (None, "")]
        sizes = [
            len(str(abs(value) if isinstance(value, int) else value))
            for value in values
            if field.size
        ]
        missing = len(rows) - len(values)
        oversize = sum(size > field.size for size in sizes)
        status = "FAIL" if oversize or (missing and field.required) else "OK"
        yield table.name, field.name, field.required, len(
            rows
        ), missing, oversize, status


def test_required_and_size_counts_match_reference(spark, source_dir):
    tables = [(table, read_table(source_dir, table.name)) for table in EXTRACTED_TABLES]
    expected = [check for table in tables for check in reference_column_checks(*table)]
    assert sorted(
        map(tuple, check_required_and_size(spark, source_dir).collect())
    ) == sorted(expected)


def test_star_column_counts_match_reference(spark, odd_dir, odd_warehouse):
    warehouse = TableStore(spark, odd_warehouse).latest()
    tables = [(table, collect_rows(warehouse.read(table))) for table in STAR_TABLES]
    checks = (
        check_star_columns(spark, odd_dir, odd_warehouse)
        .drop("repeated_rows")
        .collect()
    )
    assert sorted(map(tuple, checks)) == sorted(
        check for table in tables for check in reference_column_checks(*table)
    )
    failed = {row[:2] for row in checks if row.status == "FAIL"}
    assert {
        ("dim_facility", "facility_name"),
        ("dim_hotel", "city"),
        ("dim_room", "bed_count"),
    } < failed
    assert not any(
        table == "dim_date" or column.endswith("_key") for table, column in failed
    )


def test_verification_display_lists_failures_first(spark, odd_dir, odd_warehouse):
    def format_check(check):
        name, *metrics, status = check.values()
        return (
            name,
            *(
                f"{metric:,.{2 if name.endswith('_revenue') else 0}f}"
                for metric in metrics
            ),
            status,
        )

    checks = sorted(
        map(format_check, query_definition_rows("verify_warehouse", odd_dir)),
        key=lambda row: (row[-1] == "OK", row),
    )
    assert (
        list(
            map(
                tuple, verify_warehouse_display(spark, odd_dir, odd_warehouse).collect()
            )
        )
        == checks
    )


def test_clean_source_passes_verification(spark, tmp_path):
    source_dir = write_source(
        tmp_path, **{table.name: [{}] for table in EXTRACTED_TABLES}
    )
    assert [row.status for row in verify_warehouse(spark, source_dir).collect()] == [
        "OK"
    ] * 10


def test_detects_constraint_violations_in_stored_tables(
    spark, odd_dir, odd_warehouse, store_dir
):
    store = TableStore(spark, shutil.copytree(odd_warehouse, store_dir))
    with store.publishing() as txn:
        txn.append(DIM_HOTEL, txn.read(DIM_HOTEL).limit(1))
        txn.append(
            DIM_ROOM,
            txn.read(DIM_ROOM)
            .limit(1)
            .withColumns(_literals(room_key=None, current_flag="y")),
        )
        txn.append(
            DIM_DATE,
            txn.read(DIM_DATE)
            .limit(1)
            .withColumns(_literals(date_key=1, is_holiday=None)),
        )
        orphan_keys = _literals(booking_id=-77, guest_key=None, hotel_key=-1)
        txn.append(
            FACT_BOOKING_ROOM,
            txn.read(FACT_BOOKING_ROOM).limit(1).withColumns(orphan_keys),
        )

    def count_violations(rows):
        return Counter(
            {(row["table_name"], row["rule_name"]): row["violations"] for row in rows}
        )

    violations = count_violations(
        collect_rows(check_star_constraints(spark, odd_dir, store_dir))
    )
    assert +violations == {
        ("dim_hotel", "primary_key"): 2,
        ("dim_room", "primary_key"): 1,
        ("dim_room", "flags"): 1,
        ("dim_date", "flags"): 1,
        ("fact_booking_room", "dimensions"): 1,
        ("fact_booking_room", "source"): 1,
    }
    checks = {
        row.check_name: row
        for row in verify_warehouse(spark, odd_dir, store_dir).collect()
    }
    assert (checks["hotel_rows"].difference, checks["hotel_rows"].status) == (
        -1,
        "FAIL",
    )
    assert (
        checks["room_fact_null_keys"].warehouse_value,
        checks["room_fact_null_keys"].status,
    ) == (1, "FAIL")
    assert checks["guest_rows"].status == "OK"
    date_check = (
        check_star_columns(spark, odd_dir, store_dir)
        .filter("column_name = 'full_date'")
        .first()
    )
    assert (date_check.repeated_rows, date_check.status) == (2, "FAIL")


def test_reject_and_fact_counts_reconcile_with_distinct_source_rows(spark, odd_dir):
    reject_counts = Counter(
        row.source_table for row in fact_load_rejects(spark, odd_dir).collect()
    )
    for table, definition in (
        ("booking_detail", "room_facts"),
        ("guest_service", "facility_facts"),
    ):
        distinct_rows = {tuple(row.values()) for row in read_table(odd_dir, table)}
        assert reject_counts[table] + len(
            query_definition_rows(definition, odd_dir)
        ) == len(distinct_rows)


def test_quarantine_preserves_full_rows_and_uses_stored_calendar(
    spark, tmp_path, store_dir
):
    usage = {
        "usage_date": datetime(2020, 6, 1, 23, 59, 59, 999999),
        "total_amount": Decimal("-12.50"),
    }
    tables = {table.name: [{}] for table in EXTRACTED_TABLES}
    source_dir = write_source(
        tmp_path / "source",
        **{**tables, "booking_detail": [], "guest_service": [usage, usage]},
    )
    initial_load(spark, source_dir, store_dir, span=DateRange.of_years(2021, 2021))
    assert [
        row.reason for row in fact_load_rejects(spark, source_dir, store_dir).collect()
    ] == ["outside_calendar"]
    row_json = (
        TableStore(spark, store_dir).latest().read(FACT_REJECTS).first().source_row
    )
    assert json.loads(row_json) == {
        name: str(value)
        for name, value in read_table(source_dir, "guest_service")[0].items()
    }


def test_samples_contain_five_existing_rows_per_table(spark, odd_dir, odd_warehouse):
    sample_specs = {
        "dim_guest": (
            "dim_guest_initial",
            {"guest_id": "guest_id", "label": "guest_full_name"},
        ),
        "dim_room": ("dim_room_initial", {"room_id": "room_id", "label": "room_type"}),
        "fact_booking_room": (
            "room_facts",
            _identity_mapping(
                "guest_id", "room_id", "booking_id", "date_key", "amount"
            ),
        ),
        "fact_facility_booking": (
            "facility_facts",
            _identity_mapping("guest_id", "service_id", "date_key", "amount"),
        ),
    }
    samples = (
        verify_samples(spark, odd_dir).orderBy("table_name", "sample_no").collect()
    )
    assert (
        samples
        == verify_samples(spark, odd_warehouse)
        .orderBy("table_name", "sample_no")
        .collect()
    )
    for table, (definition, columns) in sample_specs.items():
        rows = [row for row in samples if row.table_name == table]
        fields = rows[0].__fields__[2:]
        reference = {
            tuple(row.get(columns.get(field)) for field in fields)
            for row in query_definition_rows(definition, odd_dir)
        }
        assert [row.sample_no for row in rows] == [1, 2, 3, 4, 5]
        assert len({row[2:] for row in rows} & reference) == 5


def _literals(**values):
    return {name: lit(value) for name, value in values.items()}


def _identity_mapping(*names):
    return {name: name for name in names}
