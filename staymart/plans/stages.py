"""Standalone jobs for the two stages of an incremental load, so they can run on different schedules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from staymart.catalog import job
from staymart.functions.measures import money_sum, coalesce_zero
from staymart.operators.sets import union_all
from staymart.periods import RUN_DATE
from staymart.plans.dimensions import DIMENSIONS, MergeOutcome
from staymart.plans.facts import FACTS
from staymart.plans.loads import (
    prepare_baseline_warehouse,
    load_missing_from_baseline,
    run_dimension_stage,
    run_fact_stage,
)
from staymart.plans.schema import DIM_DATE
from staymart.sources.extract import Extract
from staymart.storage.store import Snapshot, TableStore


@job
def subsequent_load_dimensions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Atomically refresh the four dimensions and report their row counts. The calendar and facts are unchanged.

    ``rows_absent`` counts retained rows whose natural key no longer exists in the source.
    """
    store = load_missing_from_baseline(
        source_dir, TableStore(spark, warehouse_dir), [dim.table for dim in DIMENSIONS]
    )
    extract = Extract.current(spark, source_dir)
    merges = run_dimension_stage(extract, store, run_date)
    return union_all(
        _summarize_merge(merge, store.latest(), extract) for merge in merges
    )


@job
def subsequent_load_facts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Append new facts that match the current dimensions, and count by year those awaiting a dimension refresh."""
    store = prepare_baseline_warehouse(spark, source_dir, warehouse_dir)
    extract = Extract.current(spark, source_dir)
    before = store.latest()
    run_fact_stage(extract, store, run_date)
    after = store.latest()
    dfs = []
    groups = ("before", "appended", "waiting")
    for fact in FACTS:
        table_name = lit(fact.table.name).alias("table_name")
        group_dfs = (
            before.read(fact.table),
            after.changes_since(before, fact.table),
            fact.find_candidates(after, extract),
        )
        dfs += [
            df.select(table_name, "year", col("amount").alias(group))
            for group, df in zip(groups, group_dfs)
        ]
        dfs.append(after.read(DIM_DATE).select(table_name, "year"))
    counts = (count(group).alias(f"rows_{group}") for group in groups)
    amounts = (money_sum(group).alias(f"amount_{group}") for group in groups)
    return union_all(dfs).groupBy("table_name", "year").agg(*counts, *amounts)


def _summarize_merge(
    merge: MergeOutcome, warehouse: Snapshot, extract: Extract
) -> DataFrame:
    dimension = merge.dimension
    rule = merge.dimension.rule
    source_keys_df = dimension.members(extract).select(
        rule.natural_key, lit(True).alias("is_present")
    )
    dimension_df = warehouse.read(dimension.table).join(
        source_keys_df, rule.natural_key, "left"
    )
    metrics = {
        "rows_before": count("*") - merge.inserted,
        "rows_inserted": lit(merge.inserted),
        "rows_updated": lit(merge.updated),
        "rows_expired": lit(merge.expired),
        "rows_kept": count("*") - (merge.inserted + merge.updated + merge.expired),
        "rows_absent": count("*") - count("is_present"),
        "rows_after": count("*"),
        "highest_key": coalesce_zero(F.max(rule.surrogate_key)),
    }
    table_name = lit(dimension.table.name).alias("table_name")
    return dimension_df.agg(
        table_name, *(expr.cast("bigint").alias(name) for name, expr in metrics.items())
    )
