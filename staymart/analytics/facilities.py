"""Facility price variance, affinity and spend attribution to stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    sequence,
    struct,
    unix_date,
)

from staymart.catalog import job
from staymart.functions.measures import cast_money, money_sum, coalesce_zero
from staymart.functions.text import UNKNOWN, coalesce_label
from staymart.operators.cooccurrence import count_item_pairs
from staymart.plans.star import Star, open_star
from staymart.storage.scratch import checkpoint

BLOCK_DAYS = 16


@job
def facility_price_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare charged amounts with quantity times list price, by hotel, year and facility type."""
    charged_amount = col("amount")
    list_amount = col("listed")
    return (
        open_star(spark, folder)
        .described_facility_facts.withColumn(
            "listed", cast_money(col("quantity") * col("unit_price"))
        )
        .groupBy(
            "hotel_id",
            "year",
            coalesce_label("facility_type", UNKNOWN).alias("facility_type"),
        )
        .agg(
            count("*").alias("uses"),
            money_sum(list_amount).alias("list_amount"),
            money_sum(charged_amount).alias("charged_amount"),
            cast_money(money_sum(charged_amount) - money_sum(list_amount)).alias(
                "variance_amount"
            ),
            count_if(charged_amount < list_amount).alias("below_list"),
            count_if(charged_amount > list_amount).alias("above_list"),
        )
    )


def stays_with_facility_spend(star: Star) -> DataFrame:
    """Return room facts with the guest's ``facility_uses`` and ``facility_amount`` at that hotel during the stay.

    A stay spans its check-in through departure dates, inclusive. Usage that matches multiple stays
    is attributed to the latest check-in, with ties broken by the lowest booking id, then room id.

    Usage is pre-aggregated by day and matched to stays with a range join bucketed by date. Each stay is therefore
    compared with only a few rows per bucket, even if its guest has millions of stays at that hotel.
    """

    def date_bucket(day: Column) -> Column:
        return floor(unix_date(day) / BLOCK_DAYS)

    join_keys = ["guest_id", "hotel_id"]
    stays = star.room_facts.select(
        "booking_id", "room_id", *join_keys, "day", "year", "duration_days", "amount"
    )
    stays = checkpoint(stays)
    daily_usage = (
        star.facility_facts.groupBy(*join_keys, col("day").alias("use_day"))
        .agg(count("*").alias("uses"), money_sum("amount").alias("spend"))
        .withColumn("block", date_bucket(col("use_day")))
    )
    departure_date = date_add("day", "duration_days")
    stay_priority = struct(datediff("use_day", "day"), "booking_id", "room_id")
    attributed_usage = (
        stays.filter("duration_days >= 0")
        .withColumn(
            "block",
            explode(sequence(date_bucket(col("day")), date_bucket(departure_date))),
        )
        .join(daily_usage, [*join_keys, "block"])
        .filter(col("use_day").between(col("day"), departure_date))
        .groupBy(*join_keys, "block", "use_day", "uses", "spend")
        .agg(F.min(stay_priority).alias("stay"))
        .groupBy("stay.booking_id", "stay.room_id")
        .agg(
            F.sum("uses").alias("facility_uses"),
            money_sum("spend").alias("facility_amount"),
        )
    )
    stays = stays.join(attributed_usage, ["booking_id", "room_id"], "left")
    return stays.withColumns(
        {name: coalesce_zero(name) for name in ("facility_uses", "facility_amount")}
    )


@job
def stay_facility_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stay's room revenue and attributed facility spend, without double-counting usage."""
    return stays_with_facility_spend(open_star(spark, folder)).select(
        "booking_id",
        "room_id",
        "guest_id",
        "hotel_id",
        col("amount").cast("decimal(12,2)").alias("room_amount"),
        "facility_uses",
        "facility_amount",
    )


@job
def facility_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Count shared guests for pairs of facility names. A ``lift`` above 1 marks a candidate for bundling."""
    facility_usage = open_star(spark, folder).described_facility_facts.filter(
        "facility_name IS NOT NULL"
    )
    return count_item_pairs(facility_usage, "guest_id", "facility_name").selectExpr(
        "item_a AS name_a",
        "item_b AS name_b",
        "owners_a AS guests_a",
        "owners_b AS guests_b",
        "owners_both AS guests_both",
        "lift",
    )
