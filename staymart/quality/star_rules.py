"""Validate the stored star schema against its constraints, which Parquet does not enforce."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from staymart.catalog import job
from staymart.functions.measures import status
from staymart.operators.integrity import (
    ForeignKey,
    count_valid_rows,
    profile_key,
    count_orphans,
)
from staymart.operators.sets import union_all
from staymart.plans.dimensions import DIMENSIONS
from staymart.plans.facts import FACTS
from staymart.plans.loads import get_loaded_warehouse, get_refreshed_warehouse
from staymart.plans.schema import DIM_DATE, DIM_ROOM, STAR_TABLES
from staymart.quality.source_rules import run_column_checks
from staymart.sources.extract import Extract
from staymart.storage.store import Snapshot
from staymart.storage.table import Table


def count_constraint_violations(extract: Extract, warehouse: Snapshot) -> DataFrame:
    """Count the rows that violate each constraint on each star table.

    'primary_key', 'flags' and 'dimensions' pass after any correct load. 'source' counts rows whose
    source record is no longer in ``extract``, because loads never propagate deletes.
    """
    counts = [
        _count_rule_violations(
            profile_key(warehouse.read(table), table.key),
            table,
            "primary_key",
            col("offending_rows"),
        )
        for table in STAR_TABLES
    ]
    for table in (DIM_DATE, DIM_ROOM):
        flags = [field for field in table.fields if field.allowed]
        all_valid = reduce(
            operator.and_, (col(flag.name).isin(*flag.allowed) for flag in flags)
        )
        counts.append(
            _count_rule_violations(
                warehouse.read(table),
                table,
                "flags",
                F.count("*") - count_if(all_valid),
            )
        )
    for fact in FACTS:
        fact_df = warehouse.read(fact.table)
        valid_count = count_valid_rows(fact.keys_to_dimensions(fact_df, warehouse))
        total_minus_valid = (
            fact_df.groupBy().count().union(valid_count.selectExpr("-count"))
        )
        counts.append(
            _count_rule_violations(
                total_minus_valid, fact.table, "dimensions", F.sum("count")
            )
        )

    source_mappings = [
        (dim.table, dim.members(extract), [dim.rule.natural_key]) for dim in DIMENSIONS
    ]
    source_mappings += [
        (fact.table, extract[fact.origin.name], fact.origin.key) for fact in FACTS
    ]
    orphan_counts = count_orphans(
        [
            ForeignKey(
                warehouse.read(table),
                source_df,
                key,
                {"table_name": table.name, "rule_name": "source"},
            )
            for table, source_df, key in source_mappings
        ]
    )
    counts.append(
        orphan_counts.selectExpr("table_name", "rule_name", "orphan_rows AS violations")
    )
    return union_all(counts).withColumn("status", status(col("violations") == 0))


@job
def check_star_constraints(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate a warehouse's primary keys, flags and foreign keys, by default after one incremental load."""
    warehouse = get_refreshed_warehouse(spark, source_dir, warehouse_dir).latest()
    return count_constraint_violations(Extract.current(spark, source_dir), warehouse)


@job
def check_star_columns(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check not-null, size and unique constraints on every star column, by default in a freshly loaded warehouse.

    Loads keep invalid values rather than drop their rows, so this shows what a stricter database would reject.
    """
    warehouse = get_loaded_warehouse(spark, source_dir, warehouse_dir).latest()
    checks = union_all(
        run_column_checks(warehouse.read(table), table.name, table.fields)
        for table in STAR_TABLES
    )
    duplicate_counts = union_all(
        profile_key(
            warehouse.read(table).dropna(subset=field.name), [field.name]
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{field.name}' AS column_name",
            "offending_rows AS repeated_rows",
        )
        for table in STAR_TABLES
        for field in table.fields
        if field.unique
    )
    status_col = (
        when(col("repeated_rows") > 0, "FAIL").otherwise(col("status")).alias("status")
    )
    joined = checks.join(duplicate_counts, ["table_name", "column_name"], "left")
    return joined.select(*checks.drop("status").columns, "repeated_rows", status_col)


def _count_rule_violations(
    df: DataFrame, table: Table, rule: str, count: Column
) -> DataFrame:
    return df.select(
        lit(table.name).alias("table_name"),
        lit(rule).alias("rule_name"),
        count.alias("violations"),
    )
