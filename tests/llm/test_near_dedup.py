import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from staymart.llm.census import BlockLayout
from staymart.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from staymart.llm.weighted_minhash import compute_minhash_signature
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_rows,
    prose,
)


def reference_duplicate_clusters(texts):
    tokenized = [re.findall(r"[^\W_]+", (text or "").lower()) for text in texts]
    shingle_counts = [
        Counter(zip(*(tokens[offset:] for offset in range(5)))) for tokens in tokenized
    ]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    smoothing = 0.05 * len(texts)
    idf = {
        key: 1 + math.log((len(texts) + smoothing) / (count + smoothing))
        for key, count in doc_freq.items()
    }
    vectors = [
        {
            shingle: (1 + math.log(count)) * idf[shingle]
            for shingle, count in counts.items()
        }
        for counts in shingle_counts
    ]
    totals, roots = [sum(vector.values()) for vector in vectors], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        intersection = sum(
            min(vectors[i][key], vectors[j][key])
            for key in vectors[i].keys() & vectors[j].keys()
        )
        is_similar = (
            intersection
            and intersection / (totals[i] + totals[j] - intersection) >= 0.8
        )
        if is_similar or (texts[i] or "") == (texts[j] or ""):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return [(doc_id, root, roots.count(root)) for doc_id, root in enumerate(roots)]


@pytest.mark.parametrize("size", [3, 700])
def test_minhash_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    keys, (weights_a, weights_b) = np.arange(size, dtype=np.uint64), rng.uniform(
        0.1, 9, (2, size)
    )
    match_rate = (
        compute_minhash_signature(keys, weights_a, 5000)
        == compute_minhash_signature(keys[::-1], weights_b[::-1], 5000)
    ).mean()
    assert match_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.025,
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"tile_bytes": 20_000, "layout": BlockLayout(30_000, 8)}],
    ids=["whole", "split"],
)
def test_clusters_match_brute_force(spark, no_broadcasts, rng, sizes):
    base_text = prose(rng, 150)
    omitted_base_text = prose(rng, 150)
    long_text = prose(rng, 20_000)
    chain = [prose(rng, 200)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 3))
    texts = [
        *(
            replace_random_words(rng, text, rng.randrange(7))
            for text in [base_text] * 120
        ),
        *[base_text] * 30,
        *chain,
    ]
    texts += [replace_random_words(rng, omitted_base_text, 2) for _ in range(40)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        base_text.upper().replace(" ", ", "),
        long_text,
        replace_random_words(rng, long_text, 100),
    ]
    texts += [f"{chain[0][:300]} {prose(rng, 60)}" for _ in range(30)]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(**sizes)
    )
    assert sort_rows(clusters_df.collect()) == sort_rows(
        reference_duplicate_clusters(texts)
    )


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark, rng):
    first, second, third = (prose(rng, 200) for _ in range(3))
    rows = [
        (7, first),
        (7, first),
        (7, second),
        (9, replace_random_words(rng, first, 1)),
        (None, second),
        *[(None, third)] * 2,
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_rows = [(7, first), (7, second), (None, third)]
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected_rows
    )
    expected_clusters = [
        (7, 7, 3),
        (7, 7, 3),
        (7, 7, 2),
        (9, 7, 3),
        (None, 7, 2),
        (None, None, 2),
        (None, None, 2),
    ]
    assert sort_rows(cluster_near_duplicates(docs_df).collect()) == sort_rows(
        expected_clusters
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
