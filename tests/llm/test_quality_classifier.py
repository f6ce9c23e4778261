import numpy as np
import pytest

from staymart.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic,
    filter_by_quality_score,
    with_statistics,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose, table


def generate_labelled_texts(rng, count):
    """Generate (text, label) pairs: 1 for clean prose, 0 for deliberately corrupted prose."""
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: "spam " * (len(text) // 8),
    ]
    texts = [prose(rng, rng.randrange(30, 200)) for _ in range(count)]
    return [
        (text, 1) if i % 3 else (rng.choice(corruptions)(text), 0)
        for i, text in enumerate(texts)
    ]


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(np.ones(3), bandwidths, 20_000, seed=0)(points)[
        :, :-1
    ]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_calibration_pools_non_monotonic_bins():
    scores, probabilities = fit_isotonic(
        [(2, 0.0, 0), (1, 0.2, 1), (3, 1.8, 1), (1, 0.9, 1)]
    )
    assert (scores.tolist(), probabilities.tolist()) == ([0, 0.5, 0.9], [0, 0.5, 1])


def test_model_solves_ridge_normal_equations_and_classifies_unseen_texts(spark, rng):
    train_examples = generate_labelled_texts(rng, 150)
    rows = [
        *enumerate(text for text, _ in train_examples),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    labels = [
        *enumerate(label for _, label in train_examples),
        (None, 0),
        (1, None),
        (1, 1),
        (999, 0),
    ]
    stats_df = with_statistics(documents(spark, rows))
    model = fit_quality_model(
        stats_df, table(spark, "doc_id quality", labels), penalty=0.1
    )

    train_rows = stats_df.filter("doc_id IS NOT NULL").orderBy("doc_id").collect()
    features = model.features(np.array([row.statistics for row in train_rows]))
    targets = [label for _, label in train_examples]
    assert np.allclose(
        features.T @ (targets - features @ model.weights),
        0.1 * model.weights,
        atol=1e-8,
    )
    assert all(0 <= score <= 1 for (score,) in stats_df.select(model.score()).collect())

    test_examples = list(enumerate(generate_labelled_texts(rng, 60)))
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in test_examples * 2]
    )
    filtered_df = filter_by_quality_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        doc_id for doc_id, (_, label) in test_examples * 2 if label
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([(0, 1)], 1), ([(0, 0), (1, 0)], 0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    stats_df = with_statistics(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    model = fit_quality_model(stats_df, table(spark, "doc_id quality", labels))
    assert [actual for (actual,) in stats_df.select(model.score()).collect()] == [
        score
    ] * len(EDGE_CASE_TEXTS)
    assert filter_by_quality_score(documents(spark, []), model).collect() == []
