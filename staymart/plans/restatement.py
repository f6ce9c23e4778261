"""Incrementally maintain a quarterly revenue summary without rescanning the fact tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, quarter

from staymart.catalog import job
from staymart.functions.dates import date_from_key, quarter_end
from staymart.functions.measures import money_sum
from staymart.operators.sets import union_all
from staymart.periods import RUN_DATE
from staymart.plans.facts import FACTS
from staymart.plans.loads import (
    prepare_baseline_warehouse,
    completed_runs,
    run_incremental_load,
)
from staymart.plans.steps import LogEntry, load_stage
from staymart.sources.extract import Extract
from staymart.storage.store import TableStore
from staymart.storage.table import Table

QUARTERLY_REVENUE = Table(
    "quarterly_revenue",
    {
        "revenue_kind": "string",
        "year": "int",
        "quarter": "int",
        "amount_before": "decimal(18,2)",
        "facts_added": "bigint",
        "amount_added": "decimal(18,2)",
        "amount_after": "decimal(18,2)",
        "is_restated": "boolean",
    },
    key=("revenue_kind", "year", "quarter"),
)


def refresh_quarterly_revenue(store: TableStore) -> DataFrame:
    """Add the facts appended since the last refresh to the stored totals, and return the new totals.

    A quarter is marked as restated if it receives new facts but had already ended as of the last load
    included in the previous totals. After a full reload of the facts, the totals are recomputed from scratch.
    """
    with load_stage(store, "quarterly_totals") as (txn, log):
        prev_snapshot = store.at(txn.state.get("quarterly_revenue_version", 0))
        if not all(txn.extends(prev_snapshot, fact.table) for fact in FACTS):
            prev_snapshot = store.at(0)
        dfs = [
            prev_snapshot.read(QUARTERLY_REVENUE).select(
                *QUARTERLY_REVENUE.key, "amount_after"
            )
        ]
        dfs += [
            txn.changes_since(prev_snapshot, fact.table).select(
                lit(fact.name).alias("revenue_kind"),
                "year",
                quarter(date_from_key("date_key")).alias("quarter"),
                "amount",
            )
            for fact in FACTS
        ]
        last_load_date = max(completed_runs(prev_snapshot), default=None)
        was_closed = (
            quarter_end("year", "quarter") <= last_load_date
            if last_load_date
            else lit(False)
        )
        totals_df = (
            union_all(dfs)
            .groupBy(*QUARTERLY_REVENUE.key)
            .agg(
                money_sum("amount_after").alias("amount_before"),
                count("amount").alias("facts_added"),
                money_sum("amount").alias("amount_added"),
            )
            .withColumn("amount_after", col("amount_before") + col("amount_added"))
            .withColumn("is_restated", was_closed & (col("facts_added") > 0))
        )
        txn.state["quarterly_revenue_version"] = txn.version
        log.append(
            LogEntry.of("quarterly_totals", txn.replace(QUARTERLY_REVENUE, totals_df))
        )
    return txn.read(QUARTERLY_REVENUE)


@job
def late_fact_restatement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run an incremental load and report how its facts change the quarterly totals, including closed quarters."""
    store = prepare_baseline_warehouse(spark, source_dir, warehouse_dir)
    refresh_quarterly_revenue(store)
    run_incremental_load(Extract.current(spark, source_dir), store, run_date)
    return refresh_quarterly_revenue(store)
