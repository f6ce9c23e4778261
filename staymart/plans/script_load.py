"""Load the ten source tables from an INSERT script, enforcing all declared constraints.

Each INSERT line gets the first outcome that applies:

``malformed``         the syntax is invalid, or the column and value counts differ
``unknown_name``      a table or column is undeclared, or a column is listed twice
``bad_value``         a value has the wrong type or violates a not-null, size or domain constraint
``orphan``            a foreign key matches no loaded line anywhere in the script
``duplicate_key``     an earlier line that passed the checks above has the same primary key
``duplicate_unique``  an earlier line that passed the checks above has the same value in a unique column
``loaded``            otherwise

Parent tables are validated first, so rejections cascade to dependent rows.
"""

from __future__ import annotations

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    struct,
    try_element_at,
    when,
)

from staymart.catalog import job
from staymart.fields import Field
from staymart.operators.joins import join_lookup
from staymart.operators.sets import union_all
from staymart.plans.steps import LogEntry, StepHook, load_stage, run_steps
from staymart.sources.extract import Extract
from staymart.sources.schema import LOAD_ORDER, TABLES, SourceTable
from staymart.sources.script import (
    DATE,
    NULL,
    NUMBER,
    get_expected_literal_kind,
    parse_literal_content,
    infer_literal_kind,
    read_script,
    split_statements,
    parse_target_table,
)
from staymart.storage.scratch import staged
from staymart.storage.store import Transaction, Snapshot, TableStore, WriteResult
from staymart.storage.table import Table

LOADED = "loaded"

VALIDATED_TABLES = {
    name: Table(
        name, {**table.columns, "line_id": "bigint", "outcome": "string"}, table.key
    )
    for name, table in TABLES.items()
}
"""Stored source tables, each written once with its loaded rows and most rejected rows, distinguished by ``outcome``."""

REJECTED_LINES = Table(
    "rejected_lines",
    {
        "line_id": "bigint",
        "table_name": "string",
        "outcome": "string",
        "line_text": "string",
    },
    key=("line_id",),
)


def run_script_load(
    lines: DataFrame, store: TableStore, hook: StepHook | None = None
) -> None:
    """Atomically overwrite the ten source tables and the quarantine table from a script."""
    with load_stage(store, "script_load") as (txn, log), staged(
        _route_statements(lines), "target"
    ) as statements:
        for tier in LOAD_ORDER:
            steps = {
                f"{table.name}_insert": partial(_load_table, txn, table, statements)
                for table in tier
            }
            for step, result in run_steps(store.spark, steps, hook).items():
                log.append(LogEntry(step, result.table.name, result.measured[LOADED]))
        log.append(
            LogEntry.of(
                "quarantine",
                txn.replace(
                    REJECTED_LINES, _find_rejected_lines(txn, statements, lines)
                ),
            )
        )


def read_loaded_rows(snapshot: Snapshot, name: str) -> DataFrame:
    """Return the successfully loaded rows of a source table. ``line_id`` links each row to its statement."""
    return (
        snapshot.read(VALIDATED_TABLES[name])
        .filter(col("outcome") == LOADED)
        .drop("outcome")
    )


def read_loaded_extract(snapshot: Snapshot) -> Extract:
    """Return the tables committed by a script load as an extract for a warehouse load."""
    return Extract(
        snapshot.store.spark,
        lambda name: read_loaded_rows(snapshot, name).drop("line_id"),
    )


def read_line_outcomes(snapshot: Snapshot) -> DataFrame:
    """Read the outcome of each INSERT line from the stored source tables and the quarantine table."""
    loaded_dfs = (
        read_loaded_rows(snapshot, name).selectExpr(
            "line_id", f"'{table.script_name}' AS table_name", f"'{LOADED}' AS outcome"
        )
        for name, table in TABLES.items()
    )
    return union_all([*loaded_dfs, snapshot.read(REJECTED_LINES).drop("line_text")])


@job
def source_script_load(
    spark: SparkSession, source_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Load the source's INSERT script into ``tables_dir`` and return the outcome of every statement."""
    store = TableStore(spark, tables_dir)
    run_script_load(read_script(spark, source_dir), store)
    return read_line_outcomes(store.latest())


def _route_statements(lines: DataFrame) -> DataFrame:
    """Parse statements and tag each with either its ``target`` table or a rejection outcome."""
    declared_columns = create_map(
        *(
            lit(part)
            for table in TABLES.values()
            for part in (table.script_name, list(table.columns))
        )
    )
    # The intersection drops both undeclared and duplicate columns, and is null for an undeclared table.
    known_columns = array_intersect(
        "names", try_element_at(declared_columns, col("table_name"))
    )
    has_valid_columns = array_size(known_columns).eqNullSafe(array_size("names"))
    outcome = when(~col("is_well_formed"), "malformed").when(
        ~has_valid_columns, "unknown_name"
    )
    target = when(col("outcome").isNull(), col("table_name")).alias("target")
    statements = split_statements(lines).withColumn("outcome", outcome)
    return statements.select("line_id", "names", "literals", "outcome", target)


def _find_rejected_lines(
    snapshot: Snapshot, statements: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the rejected lines, joined back to the script to avoid carrying raw text through validation.

    A statement with no recorded outcome was dropped as a duplicate of an earlier one with the same primary key.
    """
    outcome_dfs = [
        statements,
        *(snapshot.read(table) for table in VALIDATED_TABLES.values()),
    ]
    outcome = coalesce(F.max("outcome"), lit("duplicate_key")).alias("outcome")
    line_outcomes = (
        union_all(df.select("line_id", "outcome") for df in outcome_dfs)
        .groupBy("line_id")
        .agg(outcome)
    )
    table_name = when(col("outcome") != "malformed", parse_target_table("line_text"))
    return lines.join(
        line_outcomes.filter(col("outcome") != LOADED), "line_id"
    ).withColumn("table_name", table_name)


def _load_table(
    draft: Transaction, table: SourceTable, statements: DataFrame
) -> WriteResult:
    """Validate one table's statements, deduplicate them by primary key and write the result."""
    df = _parse_rows(statements.filter(col("target") == table.script_name), table)
    for field in table.foreign_keys:
        parent_keys = read_loaded_rows(draft, field.parent).select(
            field.name, lit(True).alias("has_parent")
        )
        df = _reject(
            df.join(parent_keys, field.name, "left"), "has_parent IS NULL", "orphan"
        ).drop("has_parent")
    # Partial aggregation shuffles one row per key per task, even for skewed keys. Rejected lines are not deduplicated.
    grouped = df.groupBy(*table.key, when(isnotnull("outcome"), col("line_id")))
    df = grouped.agg(min_by(struct(*df.columns), "line_id").alias("first")).select(
        "first.*"
    )
    for field in table.fields:
        if field.unique:
            df = _reject_duplicates(df, field.name)
    validated_df = df.fillna({"outcome": LOADED})
    return draft.replace(
        VALIDATED_TABLES[table.name],
        validated_df,
        **{LOADED: count_if(col("outcome") == LOADED)},
    )


def _parse_rows(statements: DataFrame, table: SourceTable) -> DataFrame:
    """Parse statements into rows of ``table``, marking constraint violations with the outcome 'bad_value'."""
    literal_map = map_from_arrays("names", "literals").alias("given")
    literal_exprs = [
        f"nullif(given['{name}'], \"''\") AS {name}_literal" for name in table.columns
    ]
    has_invalid_value = reduce(operator.or_, map(_is_invalid_value, table.fields))
    return (
        statements.select("line_id", literal_map)
        .selectExpr("line_id", *literal_exprs)
        .withColumns({field.name: _cast_literal(field) for field in table.fields})
        .select(
            "line_id",
            *table.columns,
            when(has_invalid_value, "bad_value").alias("outcome"),
        )
    )


def _cast_literal(field: Field) -> Column:
    """Cast a column's literal to its declared type, returning null if it is the wrong kind or the cast fails."""
    literal = col(f"{field.name}_literal")
    kind = get_expected_literal_kind(field)
    value = when(
        infer_literal_kind(literal) == kind, parse_literal_content(literal, kind)
    )
    if kind == DATE:
        value = when(~value.startswith("0000"), value).try_cast("date")
    elif kind == NUMBER and field.size:
        # Casting to a decimal rounds half away from zero; casting straight to an integer would not.
        value = value.try_cast(f"decimal({field.size},0)")
    return value.try_cast(field.type)


def _is_invalid_value(field: Field) -> Column:
    literal = col(f"{field.name}_literal")
    must_have_value = (
        lit(True)
        if field.required
        else literal.isNotNull() & (infer_literal_kind(literal) != NULL)
    )
    return (
        (must_have_value & col(field.name).isNull())
        | field.is_oversize()
        | field.is_outside_domain()
    )


def _reject_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Reject otherwise valid rows that duplicate an earlier valid row's value in a unique ``column``."""
    duplicates_df = (
        df.filter("outcome IS NULL")
        .groupBy(column)
        .agg(F.min("line_id").alias("first_line"), count("*").alias("lines"))
        .filter("lines > 1")
    )
    flagged_df = _reject(
        join_lookup(df, duplicates_df, [column], "left"),
        "line_id > first_line",
        "duplicate_unique",
    )
    return flagged_df.drop("first_line", "lines")


def _reject(df: DataFrame, condition: str, outcome: str) -> DataFrame:
    return df.withColumn("outcome", coalesce("outcome", when(expr(condition), outcome)))
