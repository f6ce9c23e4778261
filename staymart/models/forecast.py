"""Top-down forecast of monthly room revenue.

Monthly revenue per hotel is noisy, while the chain's annual revenue and seasonality are stable. A forecast is
therefore the chain's expected annual revenue, times the month's seasonal share, times the hotel's recent
share of the chain. Only the chain's monthly totals, twelve per calendar year, are collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from staymart.catalog import job
from staymart.functions.measures import money_sum, coalesce_zero
from staymart.periods import LAST_FULL_YEAR
from staymart.plans.star import open_star
from staymart.storage.scratch import checkpoint

MONTHS = range(1, 13)

LEVEL_YEARS = 3
"""The chain's forecast level is the median of this many recent years, each projected at the median growth rate."""

YEARLY_WEIGHT = 0.7
"""Annual decay factor for a hotel's share of chain revenue: each year's weight relative to the following year."""


def forecast_chain_revenue(yearly_totals: Mapping[int, float], year: int) -> float:
    """Forecast chain revenue for ``year`` from earlier, positive ``yearly_totals``. Medians are robust to outliers."""
    if not yearly_totals:
        return 0.0
    growth = median(
        [
            yearly_totals[y] / yearly_totals[y - 1]
            for y in yearly_totals
            if y - 1 in yearly_totals
        ]
        or [1.0]
    )
    return median(
        yearly_totals[y] * growth ** (year - y)
        for y in sorted(yearly_totals)[-LEVEL_YEARS:]
    )


def forecast_months(room_facts: DataFrame, year: int) -> DataFrame:
    """Return monthly forecast, actual and prior-year revenue for each hotel with a stay before ``year``."""
    monthly = checkpoint(
        room_facts.filter(col("year") <= year)
        .groupBy("hotel_id", "year", F.month("day").alias("month"))
        .agg(money_sum("amount").alias("revenue"))
    )
    is_past = col("year") < year
    past_revenue = when(is_past, greatest(col("revenue").cast("double"), lit(0.0)))
    by_year, by_month = Counter(), Counter()
    for y, month, total in (
        monthly.filter(past_revenue > 0)
        .groupBy("year", "month")
        .agg(money_sum("revenue"))
        .collect()
    ):
        by_year[y] += total
        by_month[month] += total
    yearly_totals = {y: float(total) for y, total in by_year.items()}
    seasonality = [float(by_month[month] / (by_month.total() or 1)) for month in MONTHS]

    def monthly_revenue_map(target_year: int) -> Column:
        entry = when(col("year") == target_year, struct("month", "revenue"))
        return map_from_entries(collect_list(entry))

    hotels = (
        monthly.groupBy("hotel_id")
        .agg(
            F.min("year").alias("opened"),
            F.sum(past_revenue * F.pow(YEARLY_WEIGHT, year - col("year"))).alias(
                "weighted"
            ),
            monthly_revenue_map(year).alias("actual"),
            monthly_revenue_map(year - 1).alias("last_year"),
        )
        .filter(col("opened") < year)
        .withColumn(
            "share",
            coalesce_zero(
                try_divide(
                    "weighted", _weighted_chain_since_opening(yearly_totals, year)
                )
            ),
        )
    )
    share = coalesce_zero(try_divide("share", hotels.select(F.sum("share")).scalar()))
    month = col("month")
    return hotels.withColumn("month", explode(lit(list(MONTHS)))).select(
        "hotel_id",
        month,
        coalesce_zero(col("actual")[month]).alias("actual_revenue"),
        coalesce_zero(col("last_year")[month]).alias("last_year_revenue"),
        (
            forecast_chain_revenue(yearly_totals, year)
            * lit(seasonality)[month - 1]
            * share
        ).alias("forecast_revenue"),
    )


@job
def hotel_revenue_forecast(
    spark: SparkSession, folder: str, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Forecast each hotel's monthly room revenue for ``year`` from earlier years only; defaults to a backtest."""
    return forecast_months(open_star(spark, folder).up_to_year(year).room_facts, year)


def _weighted_chain_since_opening(
    yearly_totals: Mapping[int, float], year: int
) -> Column:
    """Sum decay-weighted chain revenue since a hotel opened, so earlier years do not dilute a new hotel's share."""
    weighted_totals = (
        when(col("opened") <= y, total * YEARLY_WEIGHT ** (year - y)).otherwise(0.0)
        for y, total in sorted(yearly_totals.items())
    )
    return sum(weighted_totals, lit(0.0))
