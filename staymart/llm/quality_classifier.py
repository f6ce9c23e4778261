"""Train a document quality classifier using kernel ridge regression with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over the text statistics,
which makes the fit linear. Each partition computes a partial sum of the normal equations, so training uses
every labelled row while collecting only one fixed-size matrix to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
    width_bucket,
)

from staymart.llm.text_statistics import STATISTICS, compute_text_statistics
from staymart.llm.workers import ship_library
from staymart.operators.joins import join_lookup
from staymart.storage.scratch import checkpoint_with_metrics

CALIBRATION_BINS = 1000
"""Number of bins for ridge scores from -0.5 to 1.5. Out-of-range scores go to underflow and overflow bins."""

_MIN_SPREAD = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random feature map whose dot products approximate a Gaussian kernel. The last feature is the intercept."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, length_scales: np.ndarray, num_features: int, seed: int
    ) -> FourierFeatures:
        """Sample ``num_features`` features for a kernel with per-statistic standard deviations ``length_scales``."""
        return cls(
            centre,
            np.random.default_rng(seed).standard_normal(
                (len(length_scales), num_features // 2)
            )
            / length_scales[:, None],
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            self.frequencies.shape[1]
        )
        return np.column_stack([features, np.ones(len(statistics))])


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier, a few kilobytes in size, that can be pickled and applied to other corpora."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray
    """Calibrated probabilities at ``ridge_scores``. Scoring interpolates between these increasing points."""

    def score(self, statistics: Column | str = "statistics") -> Column:
        """Return the probability of label 1 from the column added by :func:`with_statistics`."""

        def predict_probability(batch: pa.Array) -> pa.Array:
            ridge_scores = self.features(_to_statistics_matrix(batch)) @ self.weights
            return pa.array(
                np.interp(ridge_scores, self.ridge_scores, self.probabilities)
            )

        return arrow_udf(predict_probability, "double")(statistics)


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace ``statistics``, the model's only input, using the full text. Null text is treated as empty."""
    ship_library(docs.sparkSession)

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return _lists(compute_text_statistics(texts))

    return docs.withColumn(
        "statistics", arrow_udf(compute_statistics, "array<double>")(text_column)
    )


def fit_quality_model(
    docs_with_stats: DataFrame,
    labels: DataFrame,
    num_features: int = 256,
    bandwidth: float = 3.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on ``docs_with_stats`` (``doc_id``, ``statistics``) and ``labels`` (``doc_id``, 0/1 ``quality``).

    ``bandwidth`` is the kernel width in standard deviations of each statistic. Calibration uses leave-one-out
    scores, which have a closed form for ridge regression, so no holdout set is needed.

    Labels with a null id, a null value or no matching document are ignored, and multiple labels for one id are
    averaged. With no usable labels there is no basis for rejecting a document, so every score is 1.
    """
    mean_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    examples = join_lookup(
        docs_with_stats.select("doc_id", "statistics"), mean_labels, ["doc_id"]
    ).select("statistics", "label")
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    examples, metrics = checkpoint_with_metrics(
        examples,
        count=count("*"),
        centre=array(*map(avg, columns)),
        spread=array(*map(stddev_pop, columns)),
    )
    if not metrics["count"]:
        feature_map = FourierFeatures.draw(
            np.zeros(len(columns)), np.ones(len(columns)), 2, seed
        )
        return QualityModel(feature_map, np.zeros(3), np.zeros(1), np.ones(1))

    length_scales = bandwidth * np.maximum(metrics["spread"], _MIN_SPREAD)
    feature_map = FourierFeatures.draw(
        np.array(metrics["centre"]), length_scales, num_features, seed
    )
    equations = _normal_equations(examples, feature_map)
    # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock after a fork, and PySpark forks.
    inverse = np.linalg.pinv(
        equations[:, :-1] + penalty * np.eye(len(equations)), hermitian=True
    )
    weights = inverse @ equations[:, -1]
    return QualityModel(
        feature_map,
        weights,
        *fit_isotonic(
            _bin_leave_one_out_scores(examples, feature_map, weights, inverse)
        ),
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows of ``docs`` whose ``text`` scores at least ``threshold``, without adding columns.

    Rows are scored independently, including duplicates, and null text is treated as empty. No shuffle is needed.
    """
    docs_with_stats = with_statistics(docs.select(struct("*").alias("doc")), "doc.text")
    return docs_with_stats.filter(model.score() >= threshold).select("doc.*")


def fit_isotonic(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on ascending bins of (row count, score sum, label sum).

    Returns the mean score and the mean label of each pool.
    """
    pools: list[np.ndarray] = []
    for pool in np.array(bins, float):
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.transpose(pools)
    return score_sums / counts, np.clip(label_sums / counts, 0, 1)


def _normal_equations(examples: DataFrame, feature_map: FourierFeatures) -> np.ndarray:
    """Return the augmented Gram matrix ``[X.T @ X | X.T @ y]`` for features X and labels y."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            features = feature_map(_to_statistics_matrix(batch["statistics"]))
            products = features.T @ np.column_stack(
                [features, batch["label"].to_numpy()]
            )
            total = products if total is None else total + products
        if total is not None:
            yield pa.record_batch(
                {"row": np.arange(len(total)), "terms": _lists(total)}
            )

    partial_sums = examples.mapInArrow(sum_partition, "row bigint, terms array<double>")
    rows = (
        partial_sums.groupBy("row")
        .agg(Summarizer.sum(array_to_vector("terms")))
        .collect()
    )
    return np.array([terms.toArray() for _, terms in sorted(rows)])


def _bin_leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, float, float]]:
    """Bin the leave-one-out scores and return (row count, score sum, label sum) for each bin."""

    def compute_leave_one_out_scores(
        statistics: pa.Array, labels: pa.Array
    ) -> pa.Array:
        features = feature_map(_to_statistics_matrix(statistics))
        leverage = ((features @ inverse) * features).sum(axis=1)
        return pa.array(
            (features @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        )

    scored = examples.select(
        arrow_udf(compute_leave_one_out_scores, "double")("statistics", "label").alias(
            "score"
        ),
        "label",
    )
    binned = scored.groupBy(
        width_bucket("score", lit(-0.5), lit(1.5), CALIBRATION_BINS)
    )
    return [
        tuple(row[1:])
        for row in sorted(
            binned.agg(count("*"), F.sum("score"), F.sum("label")).collect()
        )
    ]


def _to_statistics_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
