"""Interval overlap detection and merging, using a sweep line instead of a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, when


def find_overlapping_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Return the integer intervals ``[start, stop)`` that overlap another with the same ``key``.

    Adds ``overlaps``, the number of other intervals that overlap this one, and ``shared``, the number of
    its points covered by any other. An interval overlaps all that start before it stops, except those
    that stop by the time it starts, so running counts at its endpoints are enough. Identical intervals
    are aggregated first, so the sweep size per key is bounded by the range of the points, not the row count.
    """
    interval_cols = [key, "start", "stop"]
    endpoints = (
        intervals.groupBy(*interval_cols)
        .count()
        .repartition(key)
        .selectExpr(
            *interval_cols,
            "stack(2, start, count, 0L, stop, 0L, count) AS (point, starts, stops)",
        )
    )
    # Stops sort before starts at the same point, so adjacent intervals do not count as overlapping.
    is_start = col("starts") > 0
    window = Window.partitionBy(key).orderBy("point", "starts")
    started, stopped = (F.sum(name).over(window) for name in ("starts", "stops"))
    open_before = F.sum(col("starts") - col("stops")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_length = when(
        open_before > 1, col("point") - lag("point").over(window)
    ).otherwise(0)
    overlaps = (
        endpoints.withColumns(
            {
                "passed": when(is_start, -stopped).otherwise(started),
                "shared": overlap_length,
            }
        )
        .withColumn(
            "shared", F.sum("shared").over(window) * when(is_start, -1).otherwise(1)
        )
        .groupBy(*interval_cols)
        .agg((F.sum("passed") - 1).alias("overlaps"), F.sum("shared").alias("shared"))
        .filter("overlaps > 0")
    )
    return intervals.join(overlaps, interval_cols)


def merge_nearby(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: Column,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals ``[start, end]`` that overlap or lie at most ``max_gap`` apart.

    ``sum_cols`` are summed per merged interval. Each key is processed in a single task, so pre-aggregate its
    intervals to a bounded number, such as one per day.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    merge_cutoff = (
        F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1)) + max_gap
    )
    return (
        intervals.withColumn("_opens", coalesce(col(start) > merge_cutoff, lit(True)))
        .withColumn("_chain", count_if("_opens").over(window))
        .groupBy(*keys, "_chain")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_chain")
    )
