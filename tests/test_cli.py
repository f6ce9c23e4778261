import re
import shutil
from pathlib import Path

import pytest

from staymart.catalog import all_jobs
from staymart.cli import CHECKS_FAILED, main
from staymart.plans.schema import FACT_BOOKING_ROOM
from staymart.storage.store import TableStore
from tests.support.compare import query_definition_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert set(all_jobs()) <= set(re.findall(r"`(\w+)`", readme))


def test_generate_load_verify_and_report(spark, tmp_path, capsys):
    source_dir, warehouse_dir, report_dir = (
        str(tmp_path / name) for name in ("source", "warehouse", "report")
    )
    assert main(["generate", source_dir, "--scale", "0.1"]) == 0
    assert (
        main(
            [
                "initial_load",
                source_dir,
                "--warehouse-dir",
                warehouse_dir,
                "--span",
                "2010-01-01/2026-12-31",
            ]
        )
        == 0
    )
    assert "fact_booking_room" in capsys.readouterr().out
    assert (
        main(
            [
                "verify_warehouse",
                source_dir,
                "--warehouse-dir",
                warehouse_dir,
                "--strict",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "report_ancillary",
                warehouse_dir,
                "--year",
                "2015",
                "--output",
                report_dir,
            ]
        )
        == 0
    )
    assert [row.year for row in spark.read.parquet(report_dir).collect()] == [
        2015,
        2015,
    ]


def test_strict_mode_reports_failed_checks(spark, odd_dir):
    assert main(["check_foreign_keys", odd_dir]) == 0
    assert main(["check_foreign_keys", odd_dir, "--strict"]) == CHECKS_FAILED


def test_sql_command_supports_time_travel_by_version(
    spark, odd_dir, odd_warehouse, store_dir, tmp_path
):
    with TableStore(
        spark, shutil.copytree(odd_warehouse, store_dir)
    ).publishing() as draft:
        draft.clear(FACT_BOOKING_ROOM)
    query = "SELECT sum(amount) AS revenue FROM fact_booking_room JOIN dim_hotel USING (hotel_key)"
    v1_dir = str(tmp_path / "first")
    latest_dir = str(tmp_path / "latest")
    assert main(["sql", store_dir, query, "--version", "1", "--output", v1_dir]) == 0
    assert main(["sql", store_dir, query, "--output", latest_dir]) == 0
    revenue = sum(
        fact["amount"] for fact in query_definition_rows("room_facts", odd_dir)
    )
    assert [
        spark.read.parquet(path).first().revenue for path in (v1_dir, latest_dir)
    ] == [revenue, None]
