"""Time series over integer periods, such as months or years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lead, sequence, when


def fill_gaps(
    df: DataFrame,
    series_keys: Sequence[str],
    period: str,
    measures: Sequence[str],
    last_period: Column | None = None,
) -> DataFrame:
    """Zero-fill missing periods in each series, from its first period to ``last_period`` (by default its own last).

    ``df`` has one row per series and integer ``period``. Each row is exploded over the gap before the next,
    with ``measures`` set to 0 in the added rows, which avoids joining a grid of all series and periods.
    """
    gap_end = lead(period).over(Window.partitionBy(*series_keys).orderBy(period)) - 1
    fill_until = coalesce(gap_end, col(period) if last_period is None else last_period)
    is_original = col("_filled") == col(period)
    return (
        df.withColumn("_until", fill_until)
        .withColumn("_filled", explode(sequence(period, "_until")))
        .select(
            *series_keys,
            col("_filled").alias(period),
            *(
                when(is_original, col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
