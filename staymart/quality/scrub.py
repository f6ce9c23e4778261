"""Scrub extracts before a load: repair invalid values where possible and quarantine rows that remain invalid.

Repairs run in this order: trim strings; normalize the case of enum values; set optional values to null if they
violate a size or domain constraint; and set duplicates in unique columns to null, except on the row with the lowest id.
Rows that still violate a constraint are rejected as ``bad_value``, and rows without a valid parent as ``orphan``.
"""

from __future__ import annotations

import operator
import string
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    to_json,
    translate,
    trim,
    when,
)

from staymart.catalog import job
from staymart.fields import Field
from staymart.operators.joins import join_lookup
from staymart.operators.sets import union_all
from staymart.plans.steps import LogEntry, load_stage, run_steps
from staymart.sources.extract import Extract, get_published_table
from staymart.sources.schema import EXTRACTED_TABLES, LOAD_ORDER, SourceTable
from staymart.storage.scratch import checkpoint
from staymart.storage.store import Transaction, TableStore, WriteResult
from staymart.storage.table import Table

KEPT = "kept"

_ROW_ID_COLUMNS = {"row_id": "bigint", "item_id": "bigint", "used_at": "timestamp_ntz"}

SCRUB_REJECTS = Table(
    "scrub_rejects",
    {
        "table_name": "string",
        **_ROW_ID_COLUMNS,
        "outcome": "string",
        "source_row": "string",
    },
    key=("table_name", *_ROW_ID_COLUMNS),
)


def run_scrub(extract: Extract, store: TableStore) -> DataFrame:
    """Write valid rows as source tables and quarantine rejects with their original values as JSON, in one commit."""
    outcomes = []
    with load_stage(store, "scrub") as (txn, log):
        for tier in LOAD_ORDER:
            tables = [table for table in tier if table in EXTRACTED_TABLES]
            steps = {
                f"{table.name}_scrub": partial(_scrub_table, txn, table, extract)
                for table in tables
            }
            for step_name, (write_result, table_outcomes) in run_steps(
                store.spark, steps
            ).items():
                log.append(LogEntry.of(step_name, write_result))
                outcomes.append(table_outcomes)
        rejects = union_all(outcomes).filter(col("outcome") != KEPT)
        log.append(LogEntry.of("quarantine", txn.replace(SCRUB_REJECTS, rejects)))
    return union_all(outcomes).select(
        "table_name", *_ROW_ID_COLUMNS, "repaired_columns", "outcome"
    )


@job
def source_scrub(
    spark: SparkSession, source_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Scrub the source into ``tables_dir`` for use as a load source, and return the outcome of each distinct row."""
    return run_scrub(Extract.current(spark, source_dir), TableStore(spark, tables_dir))


def _scrub_table(
    draft: Transaction, table: SourceTable, extract: Extract
) -> tuple[WriteResult, DataFrame]:
    source_df = extract[table.name]
    df = source_df.distinct().withColumn("original", struct(*source_df.columns))
    for repair in (_trim_to_null, _normalize_enum_case, _null_if_invalid):
        df = df.withColumns({field.name: repair(field) for field in table.fields})
    for field in table.fields:
        if field.unique:
            df = _null_if_duplicate(df, field.name, *table.key)

    df = df.withColumn(
        "outcome",
        when(
            reduce(operator.or_, map(_violates_constraints, table.fields)), "bad_value"
        ),
    )
    for field in table.foreign_keys:
        parent_keys = draft.read(get_published_table(field.parent)).select(
            field.name, lit(True).alias("has_parent")
        )
        outcome = coalesce("outcome", when(isnull("has_parent"), "orphan"))
        df = (
            df.join(parent_keys, field.name, "left")
            .withColumn("outcome", outcome)
            .drop("has_parent")
        )

    original = col("original")
    original_as_strings = struct(
        *(original[name].cast("string").alias(name) for name in source_df.columns)
    )
    audit_cols = {
        "table_name": lit(table.name),
        **{name: col(key_col) for name, key_col in zip(_ROW_ID_COLUMNS, table.key)},
        "repaired_columns": sum(
            (~original[name].eqNullSafe(col(name))).cast("int")
            for name in table.columns
        ),
        "source_row": when(isnotnull("outcome"), to_json(original_as_strings)),
        "outcome": coalesce("outcome", lit(KEPT)),
    }
    df = checkpoint(df.withColumns(audit_cols).drop("original"))
    return draft.replace(
        get_published_table(table.name), df.filter(col("outcome") == KEPT)
    ), df.select(*audit_cols)


def _trim_to_null(field: Field) -> Column:
    return (
        nullif(trim(field.name), lit("")) if field.type == "string" else col(field.name)
    )


def _normalize_enum_case(field: Field) -> Column:
    lowercased = translate(field.name, string.ascii_uppercase, string.ascii_lowercase)
    return coalesce(
        *(when(lowercased == value.lower(), value) for value in field.allowed),
        field.name,
    )


def _null_if_invalid(field: Field) -> Column:
    return (
        col(field.name)
        if field.required
        else when(~_violates_constraints(field), col(field.name))
    )


def _violates_constraints(field: Field) -> Column:
    return (
        (isnull(field.name) & field.required)
        | field.is_oversize()
        | field.is_outside_domain()
    )


def _null_if_duplicate(df: DataFrame, column: str, key: str) -> DataFrame:
    counts = (
        df.filter(isnotnull(column))
        .groupBy(column)
        .agg(F.min(key).alias("holder"), count("*").alias("rows"))
    )
    joined = join_lookup(df, counts.filter("rows > 1"), [column], "left")
    is_first_occurrence = isnull("holder") | (col("holder") == col(key))
    return joined.withColumn(column, when(is_first_occurrence, col(column))).drop(
        "holder", "rows"
    )
