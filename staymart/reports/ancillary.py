"""Facility spend per room night, ranked among hotels of the same rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_first,
    expr,
    format_string,
)

from staymart.catalog import job
from staymart.functions.formats import format_dollars, rounded_ratio
from staymart.functions.measures import cast_money, money_sum, ratio, prior_year_value
from staymart.functions.text import coalesce_label
from staymart.operators.ranking import rank_distinct_values, join_value_ranks
from staymart.operators.sets import union_all
from staymart.plans.star import Star, open_star
from staymart.storage.scratch import checkpoint_with_metrics

# Facility types that count as ancillary spend. Transport and convenience services are excluded.
CATEGORIES = ("Dining", "Business", "Recreation", "Wellness")
CATEGORY_COLUMNS = tuple(category.lower() for category in CATEGORIES)


def build_category_aggregates() -> list[Column]:
    """Build expressions that sum facility fact amounts per category, aliased to the category's column name."""
    return [
        money_sum("amount", col("facility_type") == category).alias(name)
        for category, name in zip(CATEGORIES, CATEGORY_COLUMNS)
    ]


def aggregate_hotel_years(star: Star) -> DataFrame:
    """Aggregate ``room_nights``, ``facility_facts`` and category revenue for each hotel and year with facts."""
    nights = star.room_facts.select("hotel_id", "year", "duration_days")
    spend = star.described_facility_facts.select(
        "hotel_id", "year", "facility_type", "amount"
    )
    return (
        union_all([nights, spend])
        .groupBy("hotel_id", "year")
        .agg(
            F.sum("duration_days").alias("room_nights"),
            count("amount").alias("facility_facts"),
            *build_category_aggregates(),
        )
    )


def compute_hotel_year_metrics(star: Star) -> tuple[DataFrame, dict[str, int]]:
    """Add hotel attributes and ``spend_per_night`` to :func:`aggregate_hotel_years` and checkpoint the result.

    Return the DataFrame and a dict with its row count (``count``) and facility fact count (``uses``).
    """
    hotel_years = (
        aggregate_hotel_years(star)
        .withColumn("spend", cast_money(expr(" + ".join(CATEGORY_COLUMNS))))
        .withColumn("spend_per_night", ratio("spend", "room_nights"))
        .join(star.hotels.select("hotel_id", "city", "country", "rating"), "hotel_id")
    )
    return checkpoint_with_metrics(
        hotel_years, count=count("*"), uses=F.sum("facility_facts")
    )


def rank_among_peers(
    hotel_years: DataFrame, max_rows: int, overall: bool = False
) -> DataFrame:
    """Rank hotels with room nights sold by descending ``spend_per_night`` within each year and rating.

    ``hotel_years`` comes from :func:`compute_hotel_year_metrics`. ``overall`` adds ``sort_rank``, the global rank
    by ascending spend per night.
    """
    eligible_df = hotel_years.filter("room_nights > 0")
    value_col = "spend_per_night"
    peer_cols = ("year", "rating")
    ranked_df = join_value_ranks(
        eligible_df,
        rank_distinct_values(eligible_df, max_rows, value_col, peer_cols),
        value_col,
        peer_cols,
    )
    ranked_df = ranked_df.selectExpr(
        *eligible_df.columns, "int(rank) AS peer_rank", "group_size AS peer_count"
    )
    if overall:
        global_ranks = rank_distinct_values(
            eligible_df, max_rows, value_col, descending=False
        )
        ranked_df = join_value_ranks(
            ranked_df, global_ranks, value_col
        ).withColumnRenamed("rank", "sort_rank")
    return ranked_df


def peer_ranking(
    star: Star, year: int | None = None, overall: bool = False
) -> DataFrame:
    """Return :func:`rank_among_peers` for one year, with a ``peer_rank_text`` label such as '4.0 Star: 2 of 13'.

    Defaults to the latest year with a facility fact. That is nearly always the calendar's last year, so other
    years are scanned only if it has none.
    """
    hotel_years, stats = compute_hotel_year_metrics(
        star.in_year(year or star.span.last.year)
    )
    if year is None and not stats["uses"]:
        (year,) = star.facility_facts.agg(F.max("year")).first()
        hotel_years, stats = (
            (hotel_years.limit(0), stats)
            if year is None
            else compute_hotel_year_metrics(star.in_year(year))
        )
    rating = coalesce_label(col("rating").cast("string"), "")
    rank_label = format_string("%s Star: %s of %s", rating, "peer_rank", "peer_count")
    return rank_among_peers(hotel_years, stats["count"], overall).withColumn(
        "peer_rank_text", rank_label
    )


def build_ancillary_ranking(star: Star, year: int | None = None) -> DataFrame:
    """Select the report columns from :func:`peer_ranking` for one year."""
    return peer_ranking(star, year).select(
        "hotel_id",
        "year",
        "city",
        "country",
        "rating",
        "room_nights",
        *CATEGORY_COLUMNS,
        "spend_per_night",
        "peer_rank",
        "peer_count",
    )


@job
def report_ancillary(
    spark: SparkSession, folder: str, year: int | None = None
) -> DataFrame:
    """Rank hotels by facility spend per room night within each rating. Defaults to the latest year."""
    return build_ancillary_ranking(open_star(spark, folder), year)


@job
def report_ancillary_display(
    spark: SparkSession, folder: str, year: int | None = None
) -> DataFrame:
    """Format the peer ranking for display: unrated hotels first, then by descending rating and spend per night."""
    ranking = peer_ranking(open_star(spark, folder), year)
    # A rating has two digits, so the offset table has at most 200 rows.
    rank_offset = F.sum("count").over(Window.orderBy(desc_nulls_first("rating"))) - col(
        "count"
    )
    offsets = (
        ranking.groupBy("rating")
        .count()
        .select(col("rating").alias("group"), rank_offset.alias("above"))
    )
    return (
        ranking.join(broadcast(offsets), col("rating").eqNullSafe(col("group")))
        .select(
            "hotel_id",
            (col("above") + col("peer_rank")).alias("sort_rank"),
            "peer_rank_text",
            "city",
            "country",
            format_dollars(rounded_ratio("spend", "room_nights", 2), 2).alias(
                "spend_per_night"
            ),
            *(format_dollars(name).alias(name) for name in CATEGORY_COLUMNS),
        )
        .orderBy("sort_rank", "hotel_id")
    )


@job
def ancillary_rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hotel's peer rank per year and its rank improvement over the previous calendar year."""
    hotel_years, stats = compute_hotel_year_metrics(open_star(spark, folder))
    previous_rank = prior_year_value(
        "peer_rank", Window.partitionBy("hotel_id").orderBy("year")
    )
    return rank_among_peers(hotel_years, stats["count"]).select(
        "hotel_id",
        "year",
        "rating",
        "room_nights",
        "spend",
        "spend_per_night",
        "peer_rank",
        "peer_count",
        (previous_rank - col("peer_rank")).alias("places_gained"),
    )
