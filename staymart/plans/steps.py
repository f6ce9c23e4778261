"""Run load steps, report failures by step name, and log affected row counts."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from functools import partial
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from staymart.plans.schema import NotLoadedError
from staymart.session import run_concurrently
from staymart.storage.store import Transaction, TableStore, WriteResult

T = TypeVar("T")

StepHook = Callable[[str], None]
"""Callback invoked with the step name before each step starts. Raising an exception aborts the load."""

logger = logging.getLogger("staymart.load")

_LOG_FILE_SCHEMA = """state struct<log: struct<
    version: bigint, stage: string, run_date: date, ended_at: timestamp, status: string, error: string,
    steps: array<struct<step_name: string, table_name: string, rows_affected: bigint>>>>"""


class LoadError(RuntimeError):
    """Raised when a load step fails. Nothing from the step's stage is committed."""

    def __init__(self, step: str, cause: Exception) -> None:
        super().__init__(f"step {step} failed: {cause}")
        self.step = step


@dataclass(frozen=True)
class LogEntry:
    """The number of rows a step inserted or updated in a table."""

    step_name: str
    table_name: str
    rows_affected: int

    @classmethod
    def of(cls, step_name: str, write_result: WriteResult) -> LogEntry:
        return cls(step_name, write_result.table.name, write_result.row_count)


def run_steps(
    spark: SparkSession,
    steps: Mapping[str, Callable[[], T]],
    hook: StepHook | None = None,
) -> dict[str, T]:
    """Run independent steps concurrently and return their results keyed by step name."""

    def run_step(name: str) -> T:
        try:
            if hook:
                hook(name)
            return steps[name]()
        except Exception as error:
            logger.error("%s failed: %s", name, error)
            raise LoadError(name, error) from error

    return dict(
        zip(steps, run_concurrently(spark, [partial(run_step, name) for name in steps]))
    )


@contextmanager
def load_stage(
    store: TableStore, name: str, run_date: date | None = None
) -> Iterator[tuple[Transaction, list[LogEntry]]]:
    """Yield a transaction and a list for step log entries, then commit both atomically.

    On failure, nothing is committed and the error is recorded under the step that raised it, or ``name`` if none did.
    """

    def build_log_record(
        status: str, steps: list[dict], **extra_fields: object
    ) -> dict:
        dates = {
            "run_date": run_date and run_date.isoformat(),
            "ended_at": datetime.now(UTC).isoformat(),
        }
        return {
            "stage": name,
            "status": status,
            "steps": steps,
            **dates,
            **extra_fields,
        }

    entries: list[LogEntry] = []
    try:
        with store.publishing() as txn:
            yield txn, entries
            txn.state["log"] = build_log_record(
                "OK", [asdict(entry) for entry in entries], version=txn.version
            )
    except Exception as error:
        failure = build_log_record(
            "FAIL", [{"step_name": getattr(error, "step", name)}], error=str(error)
        )
        store.folder.create(
            f"_failures/{uuid4().hex}.json",
            json.dumps({"state": {"log": failure}}).encode(),
        )
        raise
    for entry in entries:
        logger.info(
            "%s: %d row(s) of %s",
            entry.step_name,
            entry.rows_affected,
            entry.table_name,
        )


def read_log(store: TableStore) -> DataFrame:
    """Return the load log, with one row per step of each committed stage and one row per failed stage."""
    if not (store.latest().version or store.folder.exists("_failures")):
        raise NotLoadedError(f"no load has run in {store.folder.location}")
    log_glob = f"{store.folder.location}/{{_versions,_failures}}/*.json"
    stages = (
        store.spark.read.schema(_LOG_FILE_SCHEMA)
        .json(log_glob, multiLine=True)
        .select("state.log.*")
        .distinct()
    )
    return stages.select("*", posexplode("steps").alias("place", "step")).selectExpr(
        "version",
        "stage",
        "run_date",
        "ended_at",
        "place + 1 AS step_no",
        "step.*",
        "status",
        "error",
    )
