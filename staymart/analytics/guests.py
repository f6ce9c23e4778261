"""Guest geography, lifetime value and retention.

Facts can be heavily skewed towards one account, such as the walk-in guest. Every analysis here
therefore aggregates a guest's facts before it sorts or joins them by guest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    desc,
    first,
    grouping_id,
    lit,
    when,
)

from staymart.catalog import job
from staymart.functions.measures import money_sum, coalesce_zero, percent
from staymart.functions.text import NOT_AVAILABLE, coalesce_label
from staymart.operators.ranking import with_ranks
from staymart.operators.series import fill_gaps
from staymart.operators.sets import union_all
from staymart.plans.dimensions import cleanse_guests
from staymart.plans.star import open_star


@job
def guest_origin_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up guests and revenue by cleansed geography: region (depth 3), state, country and grand total (depth 0)."""
    star = open_star(spark, folder)
    geo_cols = ("country", "state", "region")
    guests = cleanse_guests(star.guests).withColumns(
        {name: coalesce_label(name, NOT_AVAILABLE) for name in geo_cols}
    )
    rolled_up = (
        star.revenue_by("guest_id")
        .join(guests, "guest_id")
        .rollup(*geo_cols)
        .agg(
            (len(geo_cols) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("guests"),
            money_sum("room_revenue").alias("room_revenue"),
            money_sum("facility_revenue").alias("facility_revenue"),
        )
    )
    return rolled_up.select(
        "depth", *geo_cols, "guests", "room_revenue", "facility_revenue"
    )


@job
def top_guests_per_hotel(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """Return the highest-spending guests per hotel and year, including ties, with their share of revenue."""
    group_cols = ["hotel_id", "year"]
    spend = (
        open_star(spark, folder)
        .facts.groupBy(*group_cols, "guest_id")
        .agg(money_sum("amount").alias("spend"))
    )
    # Filtering directly on the rank lets each task apply the top-N limit before the window shuffle.
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(desc("spend")))
    top_guests = spend.withColumn("spend_rank", rank).filter(col("spend_rank") <= top)
    totals = spend.groupBy(*group_cols).agg(money_sum("spend").alias("total"))
    return (
        top_guests.join(totals, group_cols)
        .withColumn("share_pct", percent("spend", "total"))
        .drop("total")
    )


@job
def guest_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each guest's lifetime metrics, revenue rank and cumulative revenue share.

    The cumulative share includes all guests with equal or higher revenue.
    """
    star = open_star(spark, folder)
    common_cols = ("guest_id", "hotel_id", "day", "amount")
    # The joins spread a guest's facts across partitions, so partial aggregation would hold more than one entry per
    # fact on top of the join memory. Rebalancing co-locates them in bounded-size partitions and splits skewed guests.
    activity = union_all(
        [
            star.room_facts.select(*common_cols, "booking_id", "duration_days"),
            star.facility_facts.select(*common_cols),
            star.guests.select("guest_id"),
        ]
    ).hint("rebalance", "guest_id")
    # Grouping sets yield one row per (guest, hotel) and per (guest, booking) in one pass, avoiding distinct counts.
    subtotals = activity.groupingSets(
        [("guest_id", "hotel_id"), ("guest_id", "booking_id")],
        "guest_id",
        "hotel_id",
        "booking_id",
    ).agg(
        F.sum("duration_days").alias("nights"),
        money_sum("amount").alias("amount"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    is_hotel_subtotal = col("hotel_id").isNotNull()
    profiles = subtotals.groupBy("guest_id").agg(
        count("booking_id").alias("bookings"),
        coalesce_zero(F.sum(when(is_hotel_subtotal, col("nights")))).alias(
            "room_nights"
        ),
        count("hotel_id").alias("hotels"),
        money_sum("amount", is_hotel_subtotal).alias("revenue"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    return with_ranks(profiles, "revenue").select(
        *profiles.columns,
        col("rank").alias("revenue_rank"),
        percent("running_total", "group_total").alias("cumulative_pct"),
    )


@job
def guest_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly retention and room revenue for guest cohorts, defined by year of first stay."""
    star = open_star(spark, folder)
    activity = (
        star.room_facts.groupBy("guest_id", "year")
        .agg(money_sum("amount").alias("amount"))
        .withColumn("cohort_year", F.min("year").over(Window.partitionBy("guest_id")))
        .groupBy("cohort_year", "year")
        .agg(
            count("*").alias("active_guests"), money_sum("amount").alias("room_revenue")
        )
    )
    filled = fill_gaps(
        activity,
        ["cohort_year"],
        "year",
        ["active_guests", "room_revenue"],
        lit(star.span.last.year),
    )
    cohort_size = first("active_guests").over(
        Window.partitionBy("cohort_year").orderBy("year")
    )
    return filled.select(
        "cohort_year",
        (col("year") - col("cohort_year")).alias("years_since"),
        cohort_size.alias("cohort_size"),
        "active_guests",
        "room_revenue",
    ).withColumn("retention_pct", percent("active_guests", "cohort_size"))
