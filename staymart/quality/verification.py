"""Reconcile a loaded warehouse against its source and sample it for manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    row_number,
    when,
    xxhash64,
)

from staymart.catalog import job
from staymart.functions.formats import format_decimal
from staymart.functions.measures import cast_money, money_sum, coalesce_zero, status
from staymart.operators.integrity import any_null
from staymart.operators.sets import union_all
from staymart.plans.dimensions import DIMENSIONS, Dimension
from staymart.plans.facts import FACTS, deduplicate_booking_lines
from staymart.plans.loads import get_loaded_warehouse, get_refreshed_warehouse
from staymart.plans.schema import (
    DIM_GUEST,
    DIM_ROOM,
    FACT_BOOKING_ROOM,
    FACT_FACILITY_BOOKING,
)
from staymart.plans.star import StoredStar, open_star
from staymart.sources.extract import Extract
from staymart.sources.schema import GUEST_SERVICE
from staymart.storage.store import Snapshot
from staymart.storage.table import Table

VERIFICATION = Table(
    "verification",
    {
        "check_name": "string",
        "source_value": "decimal(18,2)",
        "warehouse_value": "decimal(18,2)",
        "difference": "decimal(18,2)",
        "status": "string",
    },
    key=("check_name",),
)


def run_verification_checks(extract: Extract, warehouse: Snapshot) -> DataFrame:
    """Compare warehouse row counts, null key counts and revenue with the values expected from the source.

    Duplicate source rows are counted once. Rows rejected by the load cause their checks to fail; see
    :func:`~staymart.quality.rejects.fact_load_rejects` for the reasons.
    """
    booking_lines = deduplicate_booking_lines(extract["booking_detail"]).join(
        extract["room"], "room_id", "left"
    )
    service_usage = extract["guest_service"].dropDuplicates(list(GUEST_SERVICE.key))
    transactions = {
        "room": booking_lines.select(
            (col("duration_days") * col("price")).alias("amount")
        ),
        "facility": service_usage.select(col("total_amount").alias("amount")),
    }
    check_dfs = []
    for dimension in DIMENSIONS:
        count_check = {f"{dimension.name}_rows": count("*")}
        check_dfs.append(
            _aggregate_checks(extract[dimension.source], "source_value", count_check)
        )
        check_dfs.append(
            _aggregate_checks(
                dimension.current_members(warehouse), "warehouse_value", count_check
            )
        )
    for fact in FACTS:
        totals = {
            f"{fact.name}_fact_rows": count("*"),
            f"{fact.name}_revenue": money_sum("amount"),
        }
        null_key_count = count_if(
            any_null([table.key[0] for table in fact.dimension_tables])
        )
        check_dfs.append(
            _aggregate_checks(transactions[fact.name], "source_value", totals)
        )
        check_dfs.append(
            _aggregate_checks(
                warehouse.read(fact.table),
                "warehouse_value",
                {**totals, f"{fact.name}_fact_null_keys": null_key_count},
            )
        )
    failure_status = when(
        col("check_name").endswith("_revenue"), "FAIL - REVENUE MISMATCH!"
    ).otherwise("FAIL")
    return (
        union_all(check_dfs)
        .groupBy("check_name")
        .agg(
            *(
                money_sum(value_col).alias(value_col)
                for value_col in ("source_value", "warehouse_value")
            )
        )
        .withColumn(
            "difference", cast_money(col("source_value") - col("warehouse_value"))
        )
        .withColumn("status", status(col("difference") == 0, failure_status))
    )


@job
def verify_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Verify the given warehouse (read-only) against the current source. Defaults to a scratch warehouse."""
    warehouse = get_loaded_warehouse(spark, source_dir, warehouse_dir).latest()
    return run_verification_checks(Extract.current(spark, source_dir), warehouse)


@job
def verify_warehouse_display(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Format the checks for display, failures first, with counts as integers and revenue to two decimals."""
    is_revenue = col("check_name").endswith("_revenue")
    formatted_cols = {
        name: when(is_revenue, format_decimal(name, 2)).otherwise(format_decimal(name))
        for name in ("source_value", "warehouse_value", "difference")
    }
    checks = verify_warehouse(spark, source_dir, warehouse_dir)
    return checks.withColumns(formatted_cols).orderBy(
        col("status") == "OK", "check_name"
    )


@job
def verify_samples(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Sample the guest and room dimensions and both fact tables for a manual spot check.

    Taking the rows with the lowest key hashes makes the sample deterministic and spreads it across the table.
    """
    star = open_star(spark, folder)
    amount_expr = "CAST(amount AS decimal(12,2)) AS amount"
    sample_specs = (
        (DIM_GUEST, star.guests, ("guest_id",), ("guest_full_name AS label",)),
        (DIM_ROOM, star.rooms, ("room_id",), ("room_type AS label",)),
        (
            FACT_BOOKING_ROOM,
            star.room_facts,
            FACT_BOOKING_ROOM.key,
            ("guest_id", "date_key", amount_expr),
        ),
        (
            FACT_FACILITY_BOOKING,
            star.facility_facts,
            FACT_FACILITY_BOOKING.key,
            (amount_expr,),
        ),
    )
    samples = union_all(
        df.selectExpr(*key_cols, *display_exprs)
        .orderBy(xxhash64(*key_cols), *key_cols)
        .limit(size)
        .withColumns(
            {
                "table_name": lit(table.name),
                "sample_no": row_number().over(Window.orderBy(*key_cols)),
            }
        )
        for table, df, key_cols, display_exprs in sample_specs
    )
    return samples.select(
        "table_name",
        "sample_no",
        "guest_id",
        "room_id",
        "booking_id",
        "service_id",
        "date_key",
        "label",
        "amount",
    )


@job
def verify_stored_keys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each stored dimension row with its surrogate key, validity window and totals of referencing facts.

    ``facts_outside_window`` counts stays, such as late-arriving ones, that reference a room version not valid on
    their check-in date. Defaults to a scratch warehouse after one incremental load.
    """
    star = StoredStar(
        get_refreshed_warehouse(spark, source_dir, warehouse_dir).latest()
    )
    validity_cols = ("effective_date", "expiry_date", "current_flag")
    measures = ("room_facts", "facility_facts", "amount", "facts_outside_window")
    key_usage = union_all(
        _compute_key_usage(star, dimension) for dimension in DIMENSIONS
    )
    return key_usage.select(
        "table_name",
        "natural_id",
        "version_no",
        "surrogate_key",
        *validity_cols,
        *measures,
    )


def _compute_key_usage(star: StoredStar, dimension: Dimension) -> DataFrame:
    key_col = dimension.rule.surrogate_key
    dim_df = star.warehouse.read(dimension.table)
    facts = union_all(
        fact_df.select(
            key_col, "day", "amount", lit(fact_df is star.room_facts).alias("is_room")
        )
        for fact_df in (star.room_facts, star.facility_facts)
        if key_col in fact_df.columns
    )
    measures = {
        "room_facts": count_if("is_room"),
        "facility_facts": count_if(~col("is_room")),
        "amount": money_sum("amount"),
    }
    version_no = lit(1)
    if dimension.keeps_history:
        facts = facts.join(dim_df, key_col)
        measures["facts_outside_window"] = count_if(
            expr("day NOT BETWEEN effective_date AND expiry_date")
        )
        version_no = row_number().over(
            Window.partitionBy("natural_id").orderBy("effective_date", key_col)
        )
    key_usage = facts.groupBy(key_col).agg(
        *(agg_expr.alias(name) for name, agg_expr in measures.items())
    )
    id_cols = {
        "table_name": lit(dimension.table.name),
        "version_no": version_no,
        "surrogate_key": col(key_col),
    }
    dim_df = dim_df.withColumnRenamed(
        dimension.rule.natural_key, "natural_id"
    ).withColumns(id_cols)
    return dim_df.join(key_usage, key_col, "left").withColumns(
        {name: coalesce_zero(name) for name in measures}
    )


def _aggregate_checks(
    df: DataFrame, value_col: str, checks: dict[str, Column]
) -> DataFrame:
    """Return one row per check, with its aggregate over ``df`` in ``value_col``."""
    check_map = create_map(
        *(
            arg
            for name, agg_expr in checks.items()
            for arg in (lit(name), cast_money(agg_expr))
        )
    )
    return df.agg(check_map.alias("values")).select(
        explode("values").alias("check_name", value_col)
    )
