from datetime import datetime, time
from decimal import Decimal
from pathlib import Path

import pytest

from staymart.plans.life_cycle import script_to_annual_report
from staymart.plans.schema import STAR_TABLES
from staymart.plans.script_load import (
    REJECTED_LINES,
    read_loaded_extract,
    run_script_load,
    source_script_load,
)
from staymart.plans.steps import LoadError
from staymart.quality.verification import VERIFICATION
from staymart.reports.annual import report_annual
from staymart.sources.extract import Extract
from staymart.sources.schema import EXTRACTED_TABLES, HOTEL, TABLES
from staymart.sources.script import (
    insert_script_export,
    read_script,
    script_parse_values,
    write_script,
)
from staymart.sources.synthetic import Volumes, generate_synthetic_extract
from staymart.storage.scratch import get_checkpoint_dir
from staymart.storage.store import TableStore
from tests.support import script_by_hand
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_script import EXPECTED_OUTCOMES, EDGE_CASE_SCRIPT
from tests.support.source import read_table, write_source
from tests.support.stops import fail_at_step


def test_parsed_values_match_reference_parser(spark, source_dir):
    columns = ("line_id", "value_no", "table_name", "column_name", "kind", "value_text")
    expected = [
        dict(zip(columns, (line["line_id"], value_no, statement[0], *value)))
        for line in read_table(source_dir, "insert_script")
        if (statement := script_by_hand.parse(line["line_text"]))
        for value_no, value in enumerate(statement[1], 1)
    ]
    assert_same_rows(collect_rows(script_parse_values(spark, source_dir)), expected)


def test_load_matches_reference_loader(spark, source_dir, store_dir):
    lines = read_table(source_dir, "insert_script")
    outcomes, expected_tables = script_by_hand.load(lines)
    actual = source_script_load(spark, source_dir, store_dir).collect()
    assert sorted(
        (row.line_id, (row.table_name, row.outcome)) for row in actual
    ) == sorted(outcomes.items())

    snapshot = TableStore(spark, store_dir).latest()
    for name, table in TABLES.items():
        assert dict(read_loaded_extract(snapshot)[name].dtypes) == table.columns
        assert_same_rows(
            collect_rows(read_loaded_extract(snapshot)[name]), expected_tables[name]
        )
    text_by_id = {line["line_id"]: line["line_text"] for line in lines}
    rejected = {
        (line_id, *result, text_by_id[line_id])
        for line_id, result in outcomes.items()
        if result[1] != "loaded"
    }
    assert set(map(tuple, snapshot.read(REJECTED_LINES).collect())) == rejected


def test_edge_case_lines_in_text_file_have_expected_outcomes(spark, tmp_path):
    script_path = tmp_path / "script.sql"
    script_path.write_text("\r\n".join(EDGE_CASE_SCRIPT), encoding="utf-8", newline="")
    outcomes = {
        row.line_id: row.outcome
        for row in source_script_load(spark, str(script_path)).collect()
    }
    for line_id, (text, expected) in enumerate(EXPECTED_OUTCOMES, 1):
        assert outcomes.get(line_id) == expected, text[:200]


def test_line_numbers_are_preserved_across_splits_and_files(spark, settings, tmp_path):
    lines = [f"line {number}" * (number % 7) for number in range(900)]
    for name, file_lines in (("a.sql", lines[:200]), ("b.sql", lines[200:])):
        (tmp_path / name).write_text("".join(f"{line}\n" for line in file_lines))
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        }
    ):
        numbered_lines = read_script(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, numbered_lines)) == list(enumerate(lines, 1))


def test_rerun_overwrites_tables_and_failed_run_leaves_them_unchanged(
    spark, odd_dir, sample_dir, store_dir
):
    first_run_rows = collect_rows(source_script_load(spark, odd_dir, store_dir))
    assert_same_rows(
        collect_rows(source_script_load(spark, odd_dir, store_dir)), first_run_rows
    )
    store = TableStore(spark, store_dir)
    snapshot_before = store.latest()
    with pytest.raises(LoadError, match="room_insert"):
        run_script_load(
            read_script(spark, sample_dir), store, fail_at_step("room_insert")
        )
    assert store.latest() == snapshot_before


def test_end_to_end_pipeline_persists_every_stage_and_reports_loaded_rows(
    spark, sample_dir, store_dir, tmp_path
):
    _, loaded = script_by_hand.load(read_table(sample_dir, "insert_script"))
    report_df = script_to_annual_report(spark, sample_dir, store_dir)
    expected_df = report_annual(spark, write_source(tmp_path / "loaded", **loaded))
    assert_same_rows(
        collect_rows(report_df.select(expected_df.columns)), collect_rows(expected_df)
    )
    for row in report_df.collect():
        assert row.room_facts == sum(
            detail["checkin_date"].year == row.year
            for detail in loaded["booking_detail"]
        )
        assert row.facility_facts == sum(
            usage["usage_date"].year == row.year for usage in loaded["guest_service"]
        )
    snapshot = TableStore(spark, store_dir).latest()
    assert all(snapshot.has_rows(table) for table in (*STAR_TABLES, REJECTED_LINES))
    assert snapshot.read(VERIFICATION).count() == 10


def test_exported_statements_round_trip_to_source_values(spark, odd_dir):
    def serialize_value(value):
        return (
            None
            if value in (None, "")
            else str(value.date() if isinstance(value, datetime) else value)
        )

    expected = [
        {
            "table": table.script_name,
            **{name: serialize_value(row[name]) for name in table.columns},
        }
        for table in EXTRACTED_TABLES
        for row in read_table(odd_dir, table.name)
    ]
    statements = [
        script_by_hand.parse(row.line_text)
        for row in insert_script_export(spark, odd_dir).collect()
    ]
    actual = [
        {"table": table, **{name: text for name, _, text in values}}
        for table, values in statements
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("step", [1, -1])
def test_reloading_exported_script_keeps_earliest_usage_per_day(spark, tmp_path, step):
    amounts = {8: Decimal(10), 20: Decimal(999)}
    usages = [
        {"usage_date": datetime(2020, 6, 1, hour), "total_amount": amount}
        for hour, amount in amounts.items()
    ]
    parent_tables = {
        "hotel": [{}],
        "guest": [{}],
        "service": [{"service_type": "Dining"}],
    }
    source_dir = write_source(
        tmp_path / "source", **parent_tables, guest_service=usages[::step]
    )
    exported_df = insert_script_export(spark, source_dir)
    store = TableStore(spark)
    exported_rows = exported_df.orderBy("line_id").collect()
    assert {row.line_id: row.loss for row in exported_rows if row.loss} == {
        4: "time_of_day",
        5: "same_day_row",
    }
    write_script(
        Extract.current(spark, source_dir), EXTRACTED_TABLES, str(tmp_path / "script")
    )
    script_df = read_script(spark, str(tmp_path / "script"))
    assert sorted(map(tuple, script_df.collect())) == [
        (row.line_id, row.line_text) for row in exported_rows
    ]
    run_script_load(script_df, store)
    assert [
        usage.total_amount
        for usage in read_loaded_extract(store.latest())["guest_service"].collect()
    ] == [10]
    assert not list(Path(get_checkpoint_dir(spark)).glob("stage-*"))


def test_script_export_raises_on_values_with_line_breaks(spark, tmp_path):
    source = Extract.current(
        spark, write_source(tmp_path / "source", hotel=[{"city": "two\nlines"}])
    )
    with pytest.raises(Exception, match="cannot hold a line break"):
        write_script(source, [HOTEL], str(tmp_path / "script"))
    with pytest.raises(Exception, match="cannot hold a line break"):
        insert_script_export(spark, str(tmp_path / "source")).collect()


def test_synthetic_source_satisfies_constraints_and_round_trips(
    spark, tmp_path, store_dir
):
    volumes = Volumes(hotels=2, guests=3, bookings=4, lines=400, uses=500)
    source = generate_synthetic_extract(spark, volumes)
    write_script(source, list(TABLES.values()), str(tmp_path / "script"))
    lines = source_script_load(spark, str(tmp_path / "script"), store_dir).collect()
    assert {row.outcome for row in lines} == {"loaded"}
    loaded = read_loaded_extract(TableStore(spark, store_dir).latest())
    for name, table in TABLES.items():
        assert_same_rows(
            collect_rows(loaded[name]),
            collect_rows(source[name].select(*table.columns)),
        )
    usages = loaded["guest_service"].join(loaded["service"], "service_id").collect()
    assert (
        len(usages) == volumes.uses
        and loaded["booking_detail"].count() == volumes.lines
    )
    assert all(
        usage.total_amount == Decimal(usage.quantity) * usage.service_price
        for usage in usages
    )
    assert all(
        datetime.combine(usage.booking_date, time()) <= usage.usage_date
        for usage in usages
    )


def test_synthetic_volumes_reject_insufficient_key_cardinality():
    with pytest.raises(ValueError, match="distinct keys"):
        Volumes(hotels=1, bookings=2, lines=101)
