"""Run a warehouse job: ``python -m staymart JOB FOLDER [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from staymart.catalog import Job, all_jobs
from staymart.periods import DateRange
from staymart.plans.star import register_views
from staymart.session import build_session
from staymart.sources.schema import TABLES
from staymart.sources.script import write_script
from staymart.sources.synthetic import Volumes, generate_synthetic_extract
from staymart.storage.scratch import checkpoint
from staymart.storage.store import TableStore

CHECKS_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("staymart").setLevel(logging.INFO)
    return options.pop("command")(build_session(), **options)


def _run_job(
    spark: SparkSession,
    job: Job,
    output: str | None,
    rows: int,
    strict: bool,
    **parameters,
) -> int:
    result = job(spark, **parameters)
    if strict:
        result = checkpoint(result)
    _write_or_show(result, output, rows)
    return CHECKS_FAILED if strict and _has_failed_checks(result) else 0


def _run_sql(
    spark: SparkSession,
    warehouse_dir: str,
    statement: str,
    version: int | None,
    output: str | None,
    rows: int,
) -> int:
    register_views(spark, warehouse_dir, version)
    _write_or_show(spark.sql(statement), output, rows)
    return 0


def _write_or_show(result: DataFrame, output: str | None, rows: int) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(rows, truncate=False)


def _has_failed_checks(result: DataFrame) -> bool:
    return (
        "status" in result.columns
        and not result.filter("status LIKE 'FAIL%'").isEmpty()
    )


def _list_unused(spark: SparkSession, folder: str, keep_versions: int) -> int:
    for path in TableStore(spark, folder).unused_folders(keep_versions):
        print(path)
    return 0


def _generate(spark: SparkSession, folder: str, scale: float, script: bool) -> int:
    extract = generate_synthetic_extract(spark, Volumes().times(scale))
    if script:
        write_script(extract, list(TABLES.values()), folder)
    else:
        for name in TABLES:
            extract[name].write.parquet(f"{folder}/{name}.parquet")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staymart", description="Load, check and query a hotel booking warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    generate_parser = subparsers.add_parser(
        "generate", help="Write a made-up booking database to a new folder."
    )
    generate_parser.add_argument("folder")
    generate_parser.add_argument(
        "--scale", type=float, default=1.0, help="1 gives 20 hotels and 70,000 bookings"
    )
    generate_parser.add_argument(
        "--script",
        action="store_true",
        help="write an INSERT script instead of Parquet tables",
    )
    generate_parser.set_defaults(command=_generate)
    sql_parser = subparsers.add_parser(
        "sql", help="Run a Spark SQL statement on the star tables of a warehouse."
    )
    sql_parser.add_argument("warehouse_dir")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--version",
        type=int,
        help="an earlier version of the warehouse; load_audit lists them",
    )
    _add_output_arguments(sql_parser)
    sql_parser.set_defaults(command=_run_sql)
    unused_parser = subparsers.add_parser(
        "unused", help="List the data folders that a warehouse no longer needs."
    )
    unused_parser.add_argument("folder")
    unused_parser.add_argument(
        "--keep-versions", type=int, default=10, help="default: %(default)s"
    )
    unused_parser.set_defaults(command=_list_unused)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add the job's input directory as a positional argument and its remaining parameters as options."""
    _, folder_param, *optional_params = inspect.signature(job).parameters.values()
    parser.add_argument(folder_param.name)
    for param in optional_params:
        converter = _PARSERS[get_type_hints(job)[param.name]]
        flag = "--" + param.name.replace("_", "-")
        parser.add_argument(
            flag, type=converter, default=param.default, help="default: %(default)s"
        )
    _add_output_arguments(parser)
    parser.add_argument(
        "--strict",
        action="store_true",
        help=f"exit with {CHECKS_FAILED} if any status is FAIL",
    )
    parser.set_defaults(command=_run_job, job=job)


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="rows to print without --output"
    )


def _parse_int_list(text: str) -> list[int]:
    return [int(number) for number in text.split(",")]


_PARSERS = {
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    DateRange: DateRange.parse,
    Sequence[int]: _parse_int_list,
}
