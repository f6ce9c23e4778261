"""Approximate dashboard metrics from fixed-size, mergeable sketches that avoid shuffling one row per guest."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    year,
)

from staymart.catalog import job
from staymart.plans.star import open_star
from staymart.reports.quarterly import is_prepaid, get_stays_with_lead_time
from staymart.sources.extract import Extract

SKETCH_BITS = 13
"""A HyperLogLog sketch with 2**13 registers has a standard error of about 1.2%."""

QUANTILE_ACCURACY = 2000
"""Limits the rank error of an approximate quantile to 1/2,000 of the group size."""

LEAD_TIME_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


@job
def approx_distinct_guests(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct guests by hotel and year (``total_level`` 0), hotel (1), year (2) and overall (3).

    Sketches are built from the facts once, then merged to produce the three higher aggregation levels.
    """
    sketches = (
        open_star(spark, folder)
        .facts.groupBy("hotel_id", "year")
        .agg(
            count("*").alias("facts"),
            hll_sketch_agg("guest_id", SKETCH_BITS).alias("guests"),
        )
    )
    estimates = sketches.cube("hotel_id", "year").agg(
        grouping_id().cast("int").alias("total_level"),
        F.sum("facts").alias("facts"),
        hll_sketch_estimate(hll_union_agg("guests")).alias("guests_estimate"),
    )
    return estimates.select(
        "total_level", "hotel_id", "year", "facts", "guests_estimate"
    )


@job
def approx_lead_time_quantiles(
    spark: SparkSession, folder: str, source_dir: str | None = None
) -> DataFrame:
    """Estimate the p50, p90 and p99 lead time (days from payment to check-in) of prepaid stays per quarter."""
    quantiles = percentile_approx(
        "lead_days", list(LEAD_TIME_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_stays_with_lead_time(open_star(spark, folder, source_dir))
        .filter(is_prepaid())
        .groupBy("year", "quarter")
        .agg(
            count("*").alias("stays"),
            *(quantiles[i].alias(name) for i, name in enumerate(LEAD_TIME_QUANTILES)),
        )
    )


@job
def approx_heavy_guests(
    spark: SparkSession, source_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the heavy hitters in each year's raw facility feed, such as walk-in or house accounts.

    Every account with at least ``share`` of a year's rows is reported, and none with less than half of that.
    """
    # A frequent-items sketch with m counters has an error below 3.5 / m of all rows: here, share / 4.
    num_counters = math.ceil(14 / share)
    top_k = math.ceil(2 / share)
    return (
        Extract.current(spark, source_dir)["guest_service"]
        .groupBy(year("usage_date").alias("year"))
        .agg(
            expr(f"approx_top_k(guest_id, {top_k}, {num_counters})").alias("leaders"),
            count("*").alias("year_rows"),
        )
        .select(
            "year", inline("leaders").alias("guest_id", "rows_estimate"), "year_rows"
        )
        .filter(col("rows_estimate") >= col("year_rows") * share * 0.75)
    )
