"""Predict a stay's facility spend from what is known at check-in.

The prediction is the baseline spend for a stay of that length, times a hotel factor and a guest factor.
Each factor is the ratio of actual to baseline spend over past stays, shrunk towards 1 for small
samples (a credibility estimate). Training is thus three aggregations, however many guests and hotels exist,
and new guests, unrated hotels and unusual room types need no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    try_divide,
    when,
)

from staymart.analytics.facilities import stays_with_facility_spend
from staymart.catalog import job
from staymart.operators.joins import join_lookup
from staymart.periods import LAST_FULL_YEAR
from staymart.plans.star import open_star
from staymart.storage.scratch import checkpoint_with_metrics

BANDS_PER_DOUBLING = 3
"""Daily baseline spend is estimated per log-scale length band; bands widen for rarer long stays and have no cap."""

PRIOR_STAYS = {"hotel_id": 20, "guest_id": 10}
"""Number of average stays at which a hotel's or guest's history has the same weight as the prior factor of 1."""


def predict_spend(stays: DataFrame, year: int) -> DataFrame:
    """Return the ``stays`` in ``year`` with a ``predicted_amount``, trained on earlier stays' ``facility_amount``."""
    is_training = col("year") < year
    spend = greatest(col("facility_amount").cast("double"), lit(0.0))
    days = (greatest("duration_days", lit(0)) + 1.0).alias("days")
    band = floor(log2(days) * BANDS_PER_DOUBLING).alias("band")
    stays = stays.select(
        "booking_id", "room_id", *PRIOR_STAYS, "year", "facility_amount", days, band
    )
    stays, metrics = checkpoint_with_metrics(
        stays.filter(col("year") <= year),
        spend=avg(when(is_training, spend)),
        days=avg(when(is_training, col("days"))),
    )
    mean_spend = metrics["spend"] or 0.0
    # Safe to broadcast: even the maximum integer duration yields fewer than a hundred bands.
    band_rates = (
        stays.filter(is_training)
        .groupBy("band")
        .agg((F.sum(spend) / F.sum("days")).alias("per_day"))
    )
    baseline = col("days") * coalesce(
        "per_day", lit(mean_spend / (metrics["days"] or 1))
    )
    stays = stays.join(broadcast(band_rates), "band", "left").withColumn(
        "usual", baseline
    )

    predicted = stays.filter(~is_training).withColumn("predicted_amount", col("usual"))
    for key, prior_stays in PRIOR_STAYS.items():
        prior = prior_stays * mean_spend
        factor = try_divide(F.sum(spend) + prior, F.sum("usual") + prior)
        factors = stays.filter(is_training).groupBy(key).agg(factor.alias("factor"))
        adjusted = col("predicted_amount") * coalesce("factor", lit(1.0))
        predicted = (
            join_lookup(predicted, factors, [key], "left")
            .withColumn("predicted_amount", adjusted)
            .drop("factor")
        )
    return predicted.select(
        "booking_id", "room_id", "facility_amount", "predicted_amount"
    )


@job
def stay_spend_model(
    spark: SparkSession, folder: str, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Predict the facility spend of each stay in ``year``, alongside the actual spend."""
    return predict_spend(stays_with_facility_spend(open_star(spark, folder)), year)
