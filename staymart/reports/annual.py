"""Annual revenue and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lag

from staymart.catalog import job
from staymart.functions.formats import format_dollars, format_growth
from staymart.functions.measures import growth_percent, coalesce_zero
from staymart.plans.star import Star, open_star


def compute_annual_revenue(star: Star) -> DataFrame:
    """Compute annual room and facility fact counts and revenue, with growth over the latest prior year with data."""
    # An unpartitioned window is safe here: the input has one row per calendar year.
    previous_revenue = coalesce_zero(lag("total_revenue").over(Window.orderBy("year")))
    return (
        star.revenue_by("year")
        .withColumn("previous_revenue", previous_revenue)
        .withColumn("growth_pct", growth_percent("total_revenue", "previous_revenue"))
    )


@job
def report_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Report room, facility and total revenue per year with year-over-year growth."""
    return compute_annual_revenue(open_star(spark, folder)).drop(
        "room_facts", "facility_facts"
    )


@job
def report_annual_display(spark: SparkSession, folder: str) -> DataFrame:
    """Format the annual report for display: whole dollars and growth to two decimals, sorted by ascending year."""
    revenue_cols = (
        "room_revenue",
        "facility_revenue",
        "total_revenue",
        "previous_revenue",
    )
    return (
        compute_annual_revenue(open_star(spark, folder))
        .select(
            "year",
            *(format_dollars(name).alias(name) for name in revenue_cols),
            format_growth("total_revenue", "previous_revenue", 2).alias("yoy_growth"),
        )
        .orderBy("year")
    )
