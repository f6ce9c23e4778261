"""Predict which past guests stay again within a year."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    make_date,
    when,
)

from staymart.catalog import job
from staymart.periods import LAST_FULL_YEAR
from staymart.plans.star import open_star
from staymart.storage.scratch import checkpoint_with_metrics

# Half-life in days for each exponentially decayed count of a guest's check-in dates.
HALF_LIVES = {"recent_visits": 365, "regular_visits": 3 * 365}


def guest_histories(room_facts: DataFrame, years: list[int]) -> DataFrame:
    """Build features as of 1 January and the ``returned`` label for each past guest in each of ``years``."""
    is_past = col("year") < col("coming_year")
    days_ago = when(is_past, datediff(make_date("coming_year", lit(1), lit(1)), "day"))
    return (
        room_facts.filter(col("year") <= max(years))
        .groupBy("guest_id", "year", "day")
        .count()
        .withColumn("coming_year", explode(lit(years)))
        .groupBy("guest_id", "coming_year")
        .agg(
            F.sum(when(is_past, col("count"))).alias("past_stays"),
            F.max(when(is_past, col("day"))).alias("last_checkin"),
            count(days_ago).alias("visits"),
            F.min(days_ago).alias("days_since_last"),
            F.max(days_ago).alias("days_since_first"),
            *(
                F.sum(F.pow(0.5, days_ago / half_life)).alias(name)
                for name, half_life in HALF_LIVES.items()
            ),
            bool_or(col("year") == col("coming_year")).alias("returned"),
        )
        .filter("visits > 0")
    )


def return_probabilities(room_facts: DataFrame, year: int) -> DataFrame:
    """Predict each past guest's probability of a stay in ``year``.

    A logistic regression is trained on the previous year's outcomes, using features as of the start of that year,
    so no stay from ``year`` or later leaks into the training data or the features.
    """
    is_training = col("coming_year") < year
    histories, metrics = checkpoint_with_metrics(
        guest_histories(room_facts, [year - 1, year]),
        guests=count_if(is_training),
        returns=count_if(is_training & col("returned")),
    )
    log_features = map(
        log1p, ("visits", "days_since_last", "days_since_first", *HALF_LIVES)
    )
    examples = histories.withColumns(
        {
            "features": array_to_vector(array(*log_features)),
            "label": col("returned").cast("double"),
        }
    )
    if 0 < metrics["returns"] < metrics["guests"]:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-3
        )
        examples = regression.fit(examples.filter(is_training)).transform(examples)
    else:
        # An empty or single-class training set cannot be fitted; fall back to the Laplace-smoothed base rate.
        examples = examples.withColumn(
            "prediction", lit((metrics["returns"] + 1) / (metrics["guests"] + 2))
        )
    return examples.filter(~is_training).select(
        "guest_id",
        "past_stays",
        "last_checkin",
        "returned",
        col("prediction").alias("return_probability"),
    )


@job
def guest_return_model(
    spark: SparkSession, folder: str, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Predict which past guests stay again in ``year``, alongside the actual outcome; defaults to a backtest."""
    return return_probabilities(
        open_star(spark, folder).up_to_year(year).room_facts, year
    )
