"""Ranks and running totals over groups that are too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    floor,
    lit,
    log2,
    signum,
    struct,
)

from staymart.storage.scratch import checkpoint_with_metrics

USUAL_DOUBLINGS = 8
"""Most values of a business measure lie within this many doublings of each other."""


def with_ranks(
    df: DataFrame,
    value: str,
    *,
    within: Sequence[str] = (),
    descending: bool = True,
    summed: str | None = None,
) -> DataFrame:
    """Rank ``df`` by the non-null numeric column ``value``, globally or ``within`` groups (nulls form a group).

    Adds ``rank`` (ties share a rank and leave a gap), ``group_size``, ``running_total`` (the sum of
    ``summed``, by default ``value`` itself, over all rows with an equal or better rank) and ``group_total``.
    """
    df, metrics = checkpoint_with_metrics(df, count=count("*"))
    return join_value_ranks(
        df,
        rank_distinct_values(df, metrics["count"], value, within, descending, summed),
        value,
        within,
    )


def join_value_ranks(
    df: DataFrame, value_ranks: DataFrame, value: str, within: Sequence[str] = ()
) -> DataFrame:
    """Join ``value_ranks``, the output of :func:`rank_distinct_values`, to ``df`` by group and value."""
    return (
        _with_group_key(df, within).join(value_ranks, ["_group", value]).drop("_group")
    )


def rank_distinct_values(
    df: DataFrame,
    most_rows: int,
    value: str,
    within: Sequence[str] = (),
    descending: bool = True,
    summed: str | None = None,
) -> DataFrame:
    """Compute the :func:`with_ranks` columns for each distinct value in ``df``, which should be cheap to scan.

    A window would sort a whole group in one task. Instead, tied rows are aggregated and the distinct values
    are bucketed into log-scale bands. Each band is ranked independently and offset by the totals of the preceding
    bands. The number of bands grows with the square root of ``most_rows``, an upper bound on the row count.
    """
    sort_order = desc if descending else asc
    value_totals = (
        _with_group_key(df, within)
        .groupBy("_group", value)
        .agg(count("*").alias("_rows"), F.sum(summed or value).alias("_sum"))
        .withColumn(
            "_band", _band(col(value), math.isqrt(most_rows) // USUAL_DOUBLINGS + 1)
        )
    )

    group_window = Window.partitionBy("_group")
    band_window = group_window.orderBy(sort_order("_band"))
    bands = value_totals.groupBy("_group", "_band").agg(
        F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum")
    )
    band_offsets = bands.select(
        "_group",
        "_band",
        (F.sum("_rows").over(band_window) - col("_rows")).alias("_rows_before"),
        (F.sum("_sum").over(band_window) - col("_sum")).alias("_sum_before"),
        F.sum("_rows").over(group_window).alias("group_size"),
        F.sum("_sum").over(group_window).alias("group_total"),
    )

    value_window = Window.partitionBy("_group", "_band").orderBy(sort_order(value))
    preceding_rows = F.sum("_rows").over(value_window) - col("_rows")
    return (
        value_totals.withColumns(
            {"_rows": preceding_rows, "_sum": F.sum("_sum").over(value_window)}
        )
        .join(band_offsets, ["_group", "_band"])
        .select(
            "_group",
            value,
            (col("_rows_before") + col("_rows") + 1).alias("rank"),
            "group_size",
            (col("_sum_before") + col("_sum")).alias("running_total"),
            "group_total",
        )
    )


def _with_group_key(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add ``_group`` as a null-safe join key: the struct itself is never null, so null group values still match."""
    return df.withColumn("_group", struct(lit(0).alias("_all"), *within))


def _band(value: Column, bands_per_doubling: int) -> Column:
    """Return an integer log-scale band that is monotonically non-decreasing in ``value``."""
    return floor(
        signum(value) * log2(F.abs(value).cast("double") + 1) * bands_per_doubling
    )
