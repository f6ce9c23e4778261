"""Joins that stay parallel when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, greatest

from staymart.storage.scratch import checkpoint_with_metrics

MAX_BROADCAST_ROWS = 500_000
"""Row limit for broadcast hints. A narrow table of this size takes tens of megabytes on each executor."""


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``df`` if ``most_rows``, an upper bound on its row count, is within the limit.

    Spark overestimates derived tables, and learns their size only once the other side is already being shuffled.
    Above the limit, or if the session has disabled broadcasts, Spark chooses the join strategy.
    """
    broadcast_disabled = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return df if broadcast_disabled or most_rows > MAX_BROADCAST_ROWS else broadcast(df)


def counted(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow, typically small DataFrame and add a broadcast hint if its row count allows."""
    df, metrics = checkpoint_with_metrics(df, row_count=count("*"))
    return broadcast_if_small(df, metrics["row_count"])


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a derived ``lookup_df`` that has few rows per key."""
    return df.join(prepare_for_skew_join(lookup_df, on), list(on), how)


def prepare_for_skew_join(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the same rows with their partitioning hidden, so that Spark can apply its skew join optimisation.

    Adaptive query execution splits a skewed partition only if both sides of the join come straight from a shuffle.
    A DataFrame just aggregated, windowed or joined by ``join_keys`` would skip its shuffle, and the hot key
    would land in one task. Wrapping the keys in a no-op expression hides that partitioning from the planner. It
    costs one shuffle of ``df``, and nothing if ``df`` is small enough to be broadcast.
    """
    return df.withColumns({key: greatest(key, key) for key in join_keys})
