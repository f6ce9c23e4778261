"""Payment timing: prepayments and booking pace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    percentile,
    struct,
    when,
)

from staymart.catalog import job
from staymart.functions.dates import quarter_start
from staymart.functions.measures import money_sum, percent, prior_year_value
from staymart.functions.text import UNKNOWN, coalesce_label
from staymart.plans.star import open_star
from staymart.reports.quarterly import is_prepaid, get_stays_with_lead_time


@job
def prepayment_revenue_bridge(
    spark: SparkSession, folder: str, source_dir: str | None = None
) -> DataFrame:
    """Compute prepaid and other room revenue, with the median lead time, by year and payment method.

    Total revenue reconciles with the annual report, and prepaid revenue with the quarterly report.
    """
    group_cols = ("year", "payment_method")
    # In one pass, grouping sets yield a row per booking for counting and a lead time histogram for an exact median.
    subtotals = (
        get_stays_with_lead_time(open_star(spark, folder, source_dir))
        .withColumn("payment_method", coalesce_label("payment_method", UNKNOWN))
        .groupingSets(
            [(*group_cols, "booking_id"), (*group_cols, "lead_days")],
            *group_cols,
            "booking_id",
            "lead_days",
        )
        .agg(count("*").alias("stays"), money_sum("amount").alias("amount"))
    )
    median_lead_days = percentile(
        when(is_prepaid(), col("lead_days")), 0.5, col("stays")
    )
    return subtotals.groupBy(*group_cols).agg(
        count("booking_id").alias("bookings"),
        money_sum("amount", col("lead_days").isNotNull()).alias("room_revenue"),
        money_sum("amount", is_prepaid()).alias("prepaid_revenue"),
        money_sum("amount", ~is_prepaid()).alias("other_revenue"),
        median_lead_days.alias("median_lead_days"),
    )


@job
def booking_pace(
    spark: SparkSession,
    folder: str,
    days_before: Sequence[int] = (0, 7, 30, 90, 180),
    source_dir: str | None = None,
) -> DataFrame:
    """Compare each quarter's room revenue already paid at fixed cutoffs before its start with the prior year."""
    days_ahead = col("days_ahead")
    cutoff_metrics = [
        struct(
            lit(cutoff_days).alias("days_before"),
            count_if(days_ahead > cutoff_days).alias("paid_stays"),
            money_sum("amount", days_ahead > cutoff_days).alias("paid_revenue"),
        )
        for cutoff_days in days_before
    ]
    by_year = Window.partitionBy("quarter", "days_before").orderBy("year")
    return (
        get_stays_with_lead_time(open_star(spark, folder, source_dir))
        .withColumn(
            "days_ahead", datediff(quarter_start("year", "quarter"), "payment_date")
        )
        .groupBy("year", "quarter")
        .agg(
            array(*cutoff_metrics).alias("readings"),
            money_sum("amount").alias("final_revenue"),
        )
        .select("year", "quarter", inline("readings"), "final_revenue")
        .withColumn("paid_pct", percent("paid_revenue", "final_revenue"))
        .withColumn("last_year_paid_revenue", prior_year_value("paid_revenue", by_year))
    )
