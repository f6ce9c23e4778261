"""Hotel performance metrics over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    dayofmonth,
    explode,
    expr,
    greatest,
    lag,
    last_day,
    least,
    sequence,
)

from staymart.catalog import job
from staymart.functions.dates import month_index, month_start
from staymart.functions.measures import (
    growth_percent,
    cast_money,
    money_sum,
    coalesce_zero,
    percent,
    ratio,
    prior_year_value,
)
from staymart.functions.text import UNKNOWN, coalesce_label
from staymart.operators.joins import prepare_for_skew_join
from staymart.operators.series import fill_gaps
from staymart.plans.room_history import build_backdated_room_versions
from staymart.plans.star import open_star
from staymart.sources.extract import Extract


@job
def hotel_growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each hotel's year-over-year room revenue change into volume (nights sold) and average rate effects."""
    by_year = Window.partitionBy("hotel_id").orderBy("year")
    nights = col("room_nights")
    revenue = col("room_revenue")
    prior_nights = col("last_nights")
    prior_revenue = col("last_revenue")
    return (
        open_star(spark, folder)
        .room_facts.groupBy("hotel_id", "year")
        .agg(
            F.sum("duration_days").alias("room_nights"),
            money_sum("amount").alias("room_revenue"),
        )
        .filter(nights > 0)
        .withColumns(
            {
                "last_nights": prior_year_value("room_nights", by_year),
                "last_revenue": prior_year_value("room_revenue", by_year),
            }
        )
        .select(
            "hotel_id",
            "year",
            nights,
            revenue,
            ratio(revenue, nights).alias("avg_rate"),
            cast_money(revenue - prior_revenue).alias("revenue_change"),
            ratio((nights - prior_nights) * prior_revenue, prior_nights).alias(
                "volume_effect"
            ),
            ratio(revenue * prior_nights - prior_revenue * nights, prior_nights).alias(
                "rate_effect"
            ),
        )
    )


@job
def hotel_rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gap-filled monthly revenue per hotel, with trailing twelve-month totals and their growth."""
    monthly_revenue = (
        open_star(spark, folder)
        .facts.groupBy("hotel_id", month_index("day").alias("month"))
        .agg(money_sum("amount").alias("revenue"))
    )
    by_month = Window.partitionBy("hotel_id").orderBy("month")
    running_total = col("to_date")
    total_12m_ago, total_24m_ago = (
        coalesce_zero(lag(running_total, months).over(by_month)) for months in (12, 24)
    )
    return (
        fill_gaps(monthly_revenue, ["hotel_id"], "month", ["revenue"])
        .withColumn("to_date", F.sum("revenue").over(by_month))
        .select(
            "hotel_id",
            month_start("month").alias("month_start"),
            "revenue",
            cast_money(running_total - total_12m_ago).alias("trailing_revenue"),
            cast_money(total_12m_ago - total_24m_ago).alias(
                "previous_trailing_revenue"
            ),
        )
        .withColumn(
            "growth_pct",
            growth_percent("trailing_revenue", "previous_trailing_revenue"),
        )
    )


def monthly_occupancy(room_facts: DataFrame, rooms: DataFrame) -> DataFrame:
    """Compute sold, occupied and available nights per hotel and month. A double-booked night counts as occupied once.

    Each stay is exploded into one row per overlapping month rather than per night. Its nights in that month
    are encoded as a bitmask, and the masks of all stays in a room are combined with bitwise OR.
    """
    last_night = date_add("day", col("duration_days") - 1)
    overlap_start = greatest("day", "month_start")
    nights = datediff(least(last_night, last_day("month_start")), overlap_start) + 1
    room_months = (
        room_facts.filter("duration_days > 0")
        .withColumn(
            "month", explode(sequence(month_index("day"), month_index(last_night)))
        )
        .withColumn("month_start", month_start("month"))
        .withColumns(
            {"nights": nights, "skipped": datediff(overlap_start, "month_start")}
        )
        .groupBy("hotel_id", "month_start", "room_id")
        .agg(
            F.sum("nights").alias("sold_nights"),
            expr(
                "bit_count(bit_or(shiftleft(shiftleft(1L, nights) - 1, skipped)))"
            ).alias("occupied_nights"),
            money_sum(col("nights") * col("room_price_per_night")).alias("revenue"),
        )
    )
    hotel_months = room_months.groupBy("hotel_id", "month_start").agg(
        F.sum("sold_nights").alias("sold_nights"),
        F.sum("occupied_nights").alias("occupied_nights"),
        money_sum("revenue").alias("revenue"),
    )
    available_nights = col("count") * dayofmonth(last_day("month_start"))
    return hotel_months.join(
        rooms.groupBy("hotel_id").count(), "hotel_id", "left"
    ).select(
        "hotel_id",
        "month_start",
        "sold_nights",
        "occupied_nights",
        available_nights.alias("available_nights"),
        "revenue",
        percent("occupied_nights", available_nights).alias("occupancy_pct"),
        ratio("revenue", "sold_nights").alias("avg_rate"),
        ratio("revenue", available_nights).alias("revenue_per_available_night"),
    )


@job
def hotel_monthly_occupancy(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute occupancy, average rate and revenue per available room (RevPAR) by hotel and month.

    The room dimension has no hotel reference, so capacity is always read from the source.
    """
    star = open_star(spark, warehouse_dir or source_dir)
    return monthly_occupancy(
        star.room_facts, Extract.current(spark, source_dir)["room"]
    )


@job
def room_type_revenue_as_was(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate yearly revenue by room type as of check-in (from the snapshots) and current room type."""
    versions = build_backdated_room_versions(
        Extract.current(spark, source_dir)["room_snapshot"]
    ).selectExpr(
        "room_id AS version_of",
        "effective_date",
        "expiry_date",
        "room_type AS type_then",
    )
    valid_at_checkin = expr(
        "room_id = version_of AND day BETWEEN effective_date AND expiry_date"
    )
    return (
        open_star(spark, warehouse_dir or source_dir)
        .described_room_facts.join(
            prepare_for_skew_join(versions, ["version_of"]), valid_at_checkin, "left"
        )
        .withColumns(
            {
                "type_then": coalesce_label("type_then", UNKNOWN),
                "type_now": coalesce_label("room_type", UNKNOWN),
            }
        )
        .groupBy("year", "type_then", "type_now")
        .agg(
            count("*").alias("stays"),
            F.sum("duration_days").alias("room_nights"),
            money_sum("amount").alias("room_revenue"),
        )
    )
