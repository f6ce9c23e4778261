"""Checks for booking business rules that no declared constraint enforces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, unix_date, when

from staymart.catalog import job
from staymart.functions.measures import cast_money, money_sum, coalesce_zero
from staymart.operators.intervals import find_overlapping_intervals
from staymart.plans.facts import deduplicate_booking_lines
from staymart.sources.extract import Extract


@job
def booking_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each booking's billed total with the sum of its lines at room prices, and assign a status."""
    extract = Extract.current(spark, source_dir)
    computed_totals = (
        deduplicate_booking_lines(extract["booking_detail"])
        .join(extract["room"], "room_id", "left")
        .groupBy("booking_id")
        .agg(
            count("*").alias("line_count"),
            count_if(col("price").isNull()).alias("unpriced_lines"),
            money_sum(col("duration_days") * col("price")).alias("computed_amount"),
        )
    )
    status_col = (
        when(col("total_price").isNull(), "no_header")
        .when(col("line_count") == 0, "no_lines")
        .when(col("unpriced_lines") > 0, "unpriced")
        .when(col("difference") != 0, "mismatch")
        .otherwise("match")
    )
    return (
        extract["booking"]
        .select("booking_id", "total_price")
        .join(computed_totals, "booking_id", "full")
        .withColumns(
            {
                name: coalesce_zero(name)
                for name in ("line_count", "unpriced_lines", "computed_amount")
            }
        )
        .withColumn(
            "difference", cast_money(col("total_price") - col("computed_amount"))
        )
        .withColumn("status", status_col)
    )


@job
def room_double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find booking lines that overlap in the same room, with counts of conflicting lines and overlapping nights."""
    lines = deduplicate_booking_lines(
        Extract.current(spark, source_dir)["booking_detail"].filter("duration_days > 0")
    )
    first_night = unix_date("day").cast("bigint")
    stays = lines.withColumns(
        {"start": first_night, "stop": first_night + col("duration_days")}
    )
    return (
        find_overlapping_intervals(stays, "room_id")
        .withColumnsRenamed(
            {
                "day": "checkin_day",
                "overlaps": "clashing_lines",
                "shared": "shared_nights",
            }
        )
        .select(
            "booking_id", "room_id", "checkin_day", "clashing_lines", "shared_nights"
        )
    )
