"""End-to-end pipelines that load the warehouse from a source, verify it and build the reports."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staymart.catalog import job
from staymart.functions.measures import MONEY
from staymart.operators.sets import union_all
from staymart.periods import RUN_DATE
from staymart.plans.loads import (
    prepare_baseline_warehouse,
    run_initial_load,
    run_incremental_load,
)
from staymart.plans.script_load import read_loaded_extract, run_script_load
from staymart.plans.star import StoredStar
from staymart.plans.steps import LogEntry, load_stage, run_steps
from staymart.quality.verification import VERIFICATION, run_verification_checks
from staymart.reports.ancillary import CATEGORY_COLUMNS, build_ancillary_ranking
from staymart.reports.annual import compute_annual_revenue
from staymart.reports.quarterly import quarterly_revenue
from staymart.sources.extract import Extract
from staymart.sources.script import read_script
from staymart.storage.store import TableStore
from staymart.storage.table import Table

_REPORT_KEYS = {
    "annual": ("year",),
    "quarterly": ("year", "quarter"),
    "ancillary": ("hotel_id",),
}

# SQL expressions that map each report's columns to the shared summary schema.
_HEADLINE_METRICS = {
    "annual": ("total_revenue AS revenue", "growth_pct"),
    "quarterly": (
        "quarter",
        "room_revenue AS revenue",
        "revenue_yoy_pct AS growth_pct",
        "avg_lead_days",
        "quarter_rank AS place",
    ),
    "ancillary": (
        "hotel_id",
        "rating",
        f"CAST({' + '.join(CATEGORY_COLUMNS)} AS {MONEY}) AS revenue",
        "spend_per_night",
        "peer_rank AS place",
    ),
}


def run_life_cycle(script_lines_df: DataFrame, store: TableStore) -> DataFrame:
    """Publish the source tables, star schema and verification results in order, then return annual revenue."""
    run_script_load(script_lines_df, store)
    extract = read_loaded_extract(store.latest())
    run_initial_load(extract, store)
    publish_verification(extract, store, RUN_DATE)
    return compute_annual_revenue(StoredStar(store.latest()))


def publish_verification(extract: Extract, store: TableStore, run_date: date) -> None:
    """Write verification results to the warehouse. Failed checks are recorded without raising an error."""
    with load_stage(store, "verification", run_date) as (txn, log):
        checks_df = run_verification_checks(extract, txn).repartition(1)
        log.append(LogEntry.of("verification", txn.replace(VERIFICATION, checks_df)))


def publish_reports(
    extract: Extract, store: TableStore, run_date: date, year: int | None
) -> dict[str, DataFrame]:
    """Overwrite the three management report tables (``report_NAME``) and return the reports keyed by name."""
    with load_stage(store, "reports", run_date) as (txn, log):
        star = StoredStar(txn)
        star_with_live_payments = StoredStar(txn, extract["booking"])
        reports = {
            "annual": compute_annual_revenue(star),
            "quarterly": quarterly_revenue(star_with_live_payments),
            "ancillary": build_ancillary_ranking(star, year),
        }
        tables = {
            name: Table(f"report_{name}", dict(reports[name].dtypes), key)
            for name, key in _REPORT_KEYS.items()
        }
        steps = {
            f"{name}_report": partial(txn.replace, tables[name], df)
            for name, df in reports.items()
        }
        write_results = run_steps(store.spark, steps)
        log += [LogEntry.of(*step) for step in write_results.items()]
    return {
        name: write_result.read()
        for name, write_result in zip(reports, write_results.values())
    }


@job
def script_to_annual_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the warehouse from the source INSERT script and return fact counts, revenue and growth per year."""
    return run_life_cycle(
        read_script(spark, source_dir), TableStore(spark, warehouse_dir)
    )


@job
def refresh_to_reports(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    year: int | None = None,
) -> DataFrame:
    """Incrementally load and verify the warehouse, publish the three reports and return their headline metrics.

    ``year`` applies to the ancillary report and defaults to the latest year with a facility fact.
    """
    store = prepare_baseline_warehouse(spark, source_dir, warehouse_dir)
    extract = Extract.current(spark, source_dir)
    run_incremental_load(extract, store, run_date)
    publish_verification(extract, store, run_date)
    reports = publish_reports(extract, store, run_date, year)
    summary_df = union_all(
        reports[name].selectExpr(
            f"'{name}' AS report", "year", *_HEADLINE_METRICS[name]
        )
        for name in reports
    )
    metric_columns = (
        "revenue",
        "growth_pct",
        "avg_lead_days",
        "spend_per_night",
        "place",
    )
    return summary_df.select(
        "report", "year", "quarter", "hotel_id", "rating", *metric_columns
    )
