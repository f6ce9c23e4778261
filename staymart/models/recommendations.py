"""Recommend services that a guest has not used yet.

A service belongs to one hotel, and guests return to hotels that they know. A service's score is therefore the
number of months in which the guest was active at its hotel, times its share of that hotel's service usage.
Services at other hotels get negative scores and are ranked by chain-wide popularity.

To avoid a cross join of guests and services, candidates come from one popularity list per hotel and one for the
chain. If a guest has used n services in a list, the top k unused ones lie within its first n + k ranks, so scoring
only those candidates gives exactly the same result as scoring every service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from staymart.catalog import job
from staymart.functions.dates import month_index
from staymart.operators.joins import counted, join_lookup
from staymart.operators.ranking import with_ranks
from staymart.periods import LAST_FULL_YEAR
from staymart.plans.star import open_star
from staymart.storage.scratch import checkpoint

RANKS_PER_CHUNK = 1024

_POPULARITY_LIST_KEYS = ["is_chain", "hotel_id"]


def recommend_services(facility_facts: DataFrame, picks: int) -> DataFrame:
    """Return each guest's top ``picks`` unused services, drawing guests and services from ``facility_facts``."""
    usage = checkpoint(
        facility_facts.select(
            "guest_id", "hotel_id", "service_id", month_index("day").alias("month")
        )
    )
    used_services = usage.select("guest_id", "hotel_id", "service_id").distinct()
    score = when(col("is_chain"), col("share") - 1).otherwise(
        col("share") * col("months")
    )
    score_window = Window.partitionBy("guest_id").orderBy(desc("score"), "service_id")
    return (
        join_lookup(
            _generate_candidate_ranks(usage, picks),
            counted(_rank_services_by_popularity(used_services)),
            [*_POPULARITY_LIST_KEYS, "rank"],
        )
        .groupBy("guest_id", "service_id")
        .agg(F.max(score).alias("score"))
        .join(used_services, ["guest_id", "service_id"], "left_anti")
        .select(
            "guest_id",
            row_number().over(score_window).alias("pick_no"),
            "service_id",
            "score",
        )
        .filter(col("pick_no") <= picks)
    )


@job
def facility_recommendations(
    spark: SparkSession, folder: str, year: int = LAST_FULL_YEAR, picks: int = 5
) -> DataFrame:
    """Recommend new services to each guest, based on facility usage before ``year``."""
    return recommend_services(
        open_star(spark, folder).up_to_year(year - 1).facility_facts, picks
    )


def _rank_services_by_popularity(used_services: DataFrame) -> DataFrame:
    """Compute each service's ``rank`` and ``share`` by distinct guests, both within its hotel and chain-wide."""
    # Break ties with a hash of the service id, scaled below 1 so it cannot outweigh a difference in guest count.
    tie_break = pmod(xxhash64("service_id"), lit(1 << 40)) / (1 << 41)
    popularity = (
        used_services.groupBy("hotel_id", "service_id")
        .count()
        .selectExpr(
            "stack(2, false, hotel_id, true, 0L) AS (is_chain, hotel_id)",
            "service_id",
            "count AS guests",
        )
        .withColumn("popularity", col("guests") + tie_break)
    )
    ranked = with_ranks(
        popularity, "popularity", within=_POPULARITY_LIST_KEYS, summed="guests"
    )
    return ranked.selectExpr(
        *_POPULARITY_LIST_KEYS, "rank", "service_id", "guests / group_total AS share"
    )


def _generate_candidate_ranks(usage: DataFrame, picks: int) -> DataFrame:
    """Generate one row per guest, popularity list and ``rank`` that could yield a recommendation."""
    usage_aggs = (
        count_distinct("service_id").alias("used"),
        count_distinct("month").alias("months"),
    )
    hotel_usage = checkpoint(usage.groupBy("guest_id", "hotel_id").agg(*usage_aggs))
    chain_usage = hotel_usage.groupBy("guest_id").agg(
        lit(0), F.sum("used"), F.sum("months"), lit(True)
    )
    max_rank = col("used") + picks
    chunk_start = col("first")
    return (
        hotel_usage.withColumn("is_chain", lit(False))
        .union(chain_usage)
        # A guest who has used nearly every service needs many ranks; distribute them in chunks to avoid skew.
        .withColumn("first", explode(sequence(lit(1), max_rank, lit(RANKS_PER_CHUNK))))
        .hint("rebalance", "guest_id", "hotel_id", "first")
        .withColumn(
            "rank",
            explode(
                sequence(
                    chunk_start, least(chunk_start + RANKS_PER_CHUNK - 1, max_rank)
                )
            ),
        )
    )
