"""Hotel and guest segmentation using k-means."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
)

from staymart.catalog import job
from staymart.functions.measures import money_sum, ratio
from staymart.plans.star import open_star
from staymart.reports.ancillary import CATEGORY_COLUMNS, build_category_aggregates
from staymart.storage.scratch import checkpoint_with_metrics

SEED = 1


def with_clusters(
    df: DataFrame,
    features: Sequence[Column],
    clusters: int,
    output_col: str,
    *,
    standardise: bool = False,
) -> DataFrame:
    """Run k-means on ``features`` and add each row's zero-based cluster id as ``output_col``.

    With ``standardise``, features are first scaled to unit variance so that none dominates because of its scale.
    """
    stddevs = {
        f"spread_{index}": stddev_pop(feature) for index, feature in enumerate(features)
    }
    df, metrics = checkpoint_with_metrics(df, row_count=count("*"), **stddevs)
    if not metrics["row_count"]:
        return df.withColumn(output_col, lit(0))
    if standardise:
        features = [
            feature / (metrics[metric_name] or 1.0)
            for feature, metric_name in zip(features, stddevs)
        ]
    features_df = df.withColumn("features", array_to_vector(array(*features)))
    model = KMeans(k=clusters, seed=SEED, tol=0.005, predictionCol=output_col).fit(
        features_df
    )
    return model.transform(features_df).drop("features")


@job
def hotel_spend_mix_clusters(
    spark: SparkSession, folder: str, clusters: int = 4
) -> DataFrame:
    """Cluster hotels by their shares of dining, business, recreation and wellness revenue over all years.

    Hotels without such revenue, or with more refunds than sales in a category, have no valid mix and are excluded.
    """
    total = reduce(operator.add, map(col, CATEGORY_COLUMNS))
    spend_mix = (
        open_star(spark, folder)
        .described_facility_facts.groupBy("hotel_id")
        .agg(*build_category_aggregates())
        .filter((least(*CATEGORY_COLUMNS) >= 0) & (total > 0))
        .select(
            "hotel_id",
            *(ratio(name, total).alias(f"{name}_share") for name in CATEGORY_COLUMNS),
        )
    )
    return with_clusters(
        spend_mix,
        [col(f"{name}_share") for name in CATEGORY_COLUMNS],
        clusters,
        "cluster_id",
    )


@job
def guest_value_segments(
    spark: SparkSession, folder: str, segments: int = 5
) -> DataFrame:
    """Segment guests by recency as of the last calendar date, active days and revenue (RFM).

    All three features are long-tailed, so they are log-transformed before clustering.
    """
    star = open_star(spark, folder)
    profiles = star.facts.groupBy("guest_id").agg(
        datediff(lit(star.span.last), F.max("day")).alias("recency_days"),
        count_distinct("day").alias("active_days"),
        money_sum("amount").alias("revenue"),
    )
    log_features = [
        log1p(greatest(name, lit(0)))
        for name in ("recency_days", "active_days", "revenue")
    ]
    return with_clusters(profiles, log_features, segments, "segment", standardise=True)
