"""Guest transitions between the chain's hotels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, shiftright

from staymart.catalog import job
from staymart.operators.pagerank import page_rank
from staymart.operators.sets import union_all
from staymart.plans.star import open_star
from staymart.storage.scratch import checkpoint

BAND_BITS = 16
"""Number of low-order bits dropped from a hotel id to compute its band."""


def hotel_moves(room_facts: DataFrame) -> DataFrame:
    """Count guest transitions (``weight``) from hotel ``source`` to a different hotel ``target``.

    A guest's stays are ordered by check-in day, then hotel. To avoid sorting all of a skewed account's stays in one
    task, even for a single day, transitions are computed at three levels: within a band of hotel ids, between bands
    within a day, and between days. Each level passes only the first and last hotel of each group to the next.
    """
    level_cols = ["guest_id", "day", "band", "first"]
    band = shiftright("hotel_id", BAND_BITS).alias("band")
    visits = room_facts.select(
        "guest_id", "day", band, col("hotel_id").alias("first")
    ).distinct()
    segments = visits.withColumn("last", col("first"))
    level_transitions = []
    for depth in reversed(range(1, len(level_cols))):
        group_cols = level_cols[:depth]
        segments = segments.repartition(*group_cols)
        previous_hotel = lag("last").over(
            Window.partitionBy(group_cols).orderBy(level_cols[depth])
        )
        level_transitions.append(
            segments.select(
                previous_hotel.alias("source"), col("first").alias("target")
            )
        )
        segments = segments.groupBy(group_cols).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    transitions = union_all(level_transitions).filter("source != target")
    return transitions.groupBy("source", "target").agg(count("*").alias("weight"))


@job
def hotel_flow_rank(
    spark: SparkSession, folder: str, iterations: int = 20
) -> DataFrame:
    """Score how strongly each hotel attracts guests from other hotels, using PageRank on guest transitions."""
    star = open_star(spark, folder)
    edges = checkpoint(hotel_moves(star.room_facts))
    weighted_degrees = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (id, moves_in, moves_out)"
        )
        .groupBy("id")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    return (
        page_rank(star.hotels.selectExpr("hotel_id AS id"), edges, iterations)
        .join(weighted_degrees, "id", "left")
        .fillna(0, ["moves_in", "moves_out"])
        .select(col("id").alias("hotel_id"), "moves_in", "moves_out", "score")
    )
