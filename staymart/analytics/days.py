"""Revenue by day type: festivals, holidays and weekends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when

from staymart.catalog import job
from staymart.functions.measures import growth_percent, money_sum, coalesce_zero, ratio
from staymart.plans.star import Star, open_star


def daily_revenue(star: Star) -> DataFrame:
    """Return every calendar day with its attributes, fact counts and revenue, zero-filling days without facts."""
    daily_totals = star.revenue_by(col("day").alias("full_date"))
    # The totals are small enough to broadcast: at most one row per calendar day.
    days = star.calendar.join(broadcast(daily_totals), "full_date", "left")
    return days.withColumns(
        {name: coalesce_zero(name) for name in daily_totals.columns[1:]}
    )


@job
def calendar_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calendar dimension with daily fact counts and revenue, for slicing by any calendar attribute."""
    return daily_revenue(open_star(spark, folder))


@job
def festival_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each festival day's revenue with the mean of the non-festival days in the same month."""
    month_window = Window.partitionBy("year", "month")
    baseline = when(col("festival_event").isNull(), col("total_revenue"))
    days = daily_revenue(open_star(spark, folder)).withColumns(
        {
            "ordinary_total": F.sum(baseline).over(month_window),
            "ordinary_days": count(baseline).over(month_window),
        }
    )
    return days.filter("festival_event IS NOT NULL").select(
        "full_date",
        "festival_event",
        "is_holiday",
        col("room_facts").alias("checkins"),
        col("total_revenue").alias("revenue"),
        ratio("ordinary_total", "ordinary_days").alias("ordinary_revenue"),
        growth_percent(
            col("total_revenue") * col("ordinary_days"), "ordinary_total"
        ).alias("uplift_pct"),
    )


@job
def weekly_day_type_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by calendar week and day type (holiday, weekend or weekday)."""
    day_type = (
        when(col("is_holiday") == "Y", "holiday")
        .when(col("is_weekend") == "Y", "weekend")
        .otherwise("weekday")
    )
    return (
        daily_revenue(open_star(spark, folder))
        .groupBy("year", "week_of_year", day_type.alias("day_type"))
        .agg(
            count("*").cast("int").alias("day_count"),
            money_sum("room_revenue").alias("room_revenue"),
            money_sum("facility_revenue").alias("facility_revenue"),
            ratio(money_sum("total_revenue"), count("*")).alias("revenue_per_day"),
        )
    )
