"""Revenue breakdowns and drivers of year-over-year change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, grouping_id, lit, rank, when

from staymart.catalog import job
from staymart.functions.measures import cast_money, money_sum
from staymart.functions.text import UNKNOWN, coalesce_label, unicode_upper
from staymart.operators.sets import union_all
from staymart.plans.star import FACILITY, ROOM, open_star


@job
def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of fact counts, revenue and exact distinct guests over year, hotel country and revenue kind.

    ``total_level`` is a bitmask of the rolled-up dimensions (4 for year, 2 for country, 1 for revenue kind), which
    distinguishes a subtotal from a null country.
    """
    star = open_star(spark, folder)
    measures = (
        "room_facts",
        "room_revenue",
        "facility_facts",
        "facility_revenue",
        "total_revenue",
    )
    grouping_sets = [
        ("guest_id", "year", "country"),
        ("guest_id", "year"),
        ("guest_id", "country"),
        ("guest_id",),
    ]
    # One row per guest and cube cell avoids a distinct count. Revenue kinds are unpivoted only after the shuffle,
    # so each input row is expanded four times instead of eight.
    guest_totals = (
        star.revenue_by("guest_id", "hotel_id", "year")
        .join(star.hotels, "hotel_id")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            (grouping_id() * 2).cast("int").alias("level"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    unpivot_expr = f"""stack(3,
        level, '{ROOM}', room_facts, room_revenue,
        level, '{FACILITY}', facility_facts, facility_revenue,
        level + 1, NULL, room_facts + facility_facts, total_revenue
    ) AS (total_level, revenue_kind, facts, revenue)"""
    return (
        guest_totals.selectExpr("year", "country", unpivot_expr)
        .filter("facts > 0")
        .groupBy("total_level", "year", "country", "revenue_kind")
        .agg(
            F.sum("facts").alias("facts"),
            money_sum("revenue").alias("revenue"),
            count("*").alias("guests"),
        )
    )


@job
def revenue_change_contributors(
    spark: SparkSession, folder: str, top: int = 5
) -> DataFrame:
    """Find the top hotels, guest countries, room types and facility types by absolute year-over-year revenue change."""
    star = open_star(spark, folder)
    common_cols = ("year", "guest_id", "hotel_id", "amount")
    facts = union_all(
        df.select(*common_cols, coalesce_label(name, UNKNOWN).alias(name))
        for df, name in (
            (star.described_room_facts, "room_type"),
            (star.described_facility_facts, "facility_type"),
        )
    )
    countries = star.guests.select(
        "guest_id", coalesce_label("country", "").alias("country")
    )
    dimensions = ("hotel_id", "country", "room_type", "facility_type")
    totals = (
        facts.join(countries, "guest_id")
        .groupingSets(
            [("year", dimension) for dimension in dimensions], "year", *dimensions
        )
        .agg(money_sum("amount").alias("amount"))
        .select(
            "year",
            "amount",
            col("hotel_id").cast("string").alias("hotel"),
            when(col("country") == "", UNKNOWN)
            .otherwise(unicode_upper("country"))
            .alias("guest_country"),
            "room_type",
            "facility_type",
        )
        .unpivot(["year", "amount"], None, "dimension", "member")
        .filter("member IS NOT NULL")
    )
    # Each total also counts as the next year's previous revenue, so members with no facts that year are still ranked.
    year_offset = col("years_later")
    changes = (
        totals.withColumn("years_later", explode(lit([0, 1])))
        .groupBy((col("year") + year_offset).alias("year"), "dimension", "member")
        .agg(
            money_sum("amount", year_offset == 0).alias("revenue"),
            money_sum("amount", year_offset == 1).alias("previous_revenue"),
        )
        .withColumn(
            "revenue_change", cast_money(col("revenue") - col("previous_revenue"))
        )
        .filter(
            col("year").between(star.span.first.year + 1, star.span.last.year)
            & (col("revenue_change") != 0)
        )
    )
    rank_window = Window.partitionBy("year", "dimension").orderBy(
        F.abs("revenue_change").desc()
    )
    return changes.withColumn("change_rank", rank().over(rank_window)).filter(
        col("change_rank") <= top
    )
