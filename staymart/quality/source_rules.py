"""Validate an extract against the booking database's declared constraints before loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    to_date,
)

from staymart.catalog import job
from staymart.fields import Field
from staymart.functions.measures import status
from staymart.operators.integrity import ForeignKey, profile_key, count_orphans
from staymart.operators.sets import union_all
from staymart.sources.extract import Extract
from staymart.sources.schema import EXTRACTED_TABLES, GUEST_SERVICE, SourceTable


def run_column_checks(
    df: DataFrame, table_name: str, fields: Sequence[Field]
) -> DataFrame:
    """Return one row per field with its null count, oversize count and status, in a single pass over ``df``."""
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(field.required).alias("is_required"),
            count("*").alias("row_count"),
            count_if(col(field.name).isNull()).alias("missing_rows"),
            count_if(field.is_oversize()).alias("oversize_rows"),
        )
        for field in fields
    ]
    is_complete = ~col("is_required") | (col("missing_rows") == 0)
    return (
        df.agg(array(*column_stats).alias("counts"))
        .select(inline("counts"))
        .withColumn("status", status(is_complete & (col("oversize_rows") == 0)))
    )


@job
def check_required_and_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and oversize values in every declared column. Each table is read once."""
    extract = Extract.current(spark, source_dir)
    return union_all(
        run_column_checks(extract[table.name], table.name, table.fields)
        for table in EXTRACTED_TABLES
    )


@job
def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicates on each primary key and on the coarser facility fact grain (guest, service and day)."""
    extract = Extract.current(spark, source_dir)
    key_checks = {
        table.name: (extract[table.name], table.key) for table in EXTRACTED_TABLES
    }
    usage_by_day = extract["guest_service"].withColumn(
        "usage_date", to_date("usage_date")
    )
    key_checks["guest_service_day"] = (usage_by_day, GUEST_SERVICE.key)
    profiles = union_all(
        profile_key(*key_checks[name]).withColumn("key_name", lit(name))
        for name in key_checks
    )
    status_col = status(col("repeated_keys") == 0).alias("status")
    return profiles.select(
        "key_name",
        "row_count",
        "distinct_keys",
        "repeated_keys",
        "max_copies",
        status_col,
    )


@job
def check_unique_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate email addresses among guests or among hotels. Matching is case- and whitespace-sensitive."""
    extract = Extract.current(spark, source_dir)
    emails = union_all(
        _select_column_as_text(extract, table, field)
        for table in EXTRACTED_TABLES
        for field in table.fields
        if field.unique
    )
    return (
        emails.filter("value IS NOT NULL")
        .groupBy("table_name", col("value").alias("email"))
        .agg(
            count("*").alias("holders"),
            F.min("id").alias("lowest_id"),
            F.max("id").alias("highest_id"),
        )
        .filter("holders > 1")
    )


@job
def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key. A parent row that is itself an orphan still counts as present."""
    extract = Extract.current(spark, source_dir)
    foreign_keys = [
        ForeignKey(
            extract[table.name],
            extract[field.parent],
            [field.name],
            {
                "child_table": table.name,
                "child_column": field.name,
                "parent_table": field.parent,
            },
        )
        for table in EXTRACTED_TABLES
        for field in table.foreign_keys
    ]
    return count_orphans(foreign_keys).withColumn(
        "status", status(col("orphan_rows") == 0)
    )


@job
def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find values outside their column's domain, with the row count and lowest row id for each."""
    extract = Extract.current(spark, source_dir)
    values = union_all(
        _select_column_as_text(extract, table, field)
        for table in EXTRACTED_TABLES
        for field in table.fields
        if field.has_domain
    )
    return (
        values.filter("is_outside_domain")
        .groupBy("table_name", "column_name", col("value").alias("bad_value"))
        .agg(count("*").alias("row_count"), F.min("id").alias("lowest_id"))
    )


def _select_column_as_text(
    extract: Extract, table: SourceTable, field: Field
) -> DataFrame:
    """Select one column cast to string, with each row's id and an out-of-domain flag."""
    return extract[table.name].select(
        lit(table.name).alias("table_name"),
        lit(field.name).alias("column_name"),
        col(table.key[0]).alias("id"),
        col(field.name).cast("string").alias("value"),
        field.is_outside_domain().alias("is_outside_domain"),
    )
