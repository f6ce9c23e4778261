import math
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from staymart.llm.hypergeometric import sample_hypergeometric, split_among_shards
from staymart.llm.mixing import (
    MixConfig,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from staymart.session import create_literal_df
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    sort_rows,
    prose,
    table,
    words,
)

RECIPE = MixConfig(
    round_robin_weights([5, 2, 1]),
    scale=1.5,
    max_epochs=2,
    block_words=100,
    shard_blocks=40,
)


def reference_mixing_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name in weights
            if words_per_weight * weights[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: words_per_weight * weight for name, weight in weights.items()
            }
        targets |= {
            name: 2 * sizes[name] for name in capped_sources if weights.pop(name)
        }


def make_docs_with_source(spark, rows):
    return table(spark, "doc_id text source", rows, CONFLICTING_COLUMNS)


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(*params):
        sample_col = sample_hypergeometric(
            *(lit(param).cast("bigint") for param in params), col("id")
        )
        return np.array(spark.range(4000).select(sample_col).collect()).ravel()

    expected_pmf = [
        math.comb(7, count) * math.comb(5, 8 - count) / math.comb(12, 8)
        for count in range(8)
    ]
    assert np.bincount(draw_samples(12, 7, 8)) / 4000 == pytest.approx(
        expected_pmf, abs=0.025
    )
    samples = draw_samples(40_000, 10_000, 20_000)
    assert (samples.mean(), samples.var()) == (
        pytest.approx(5000, abs=3),
        pytest.approx(1875, rel=0.1),
    )


@pytest.mark.parametrize(
    ("quotas", "shards"), [([7], 1), ([3000, 0, 1, 500, 1499], 75)]
)
def test_splits_every_quota_exactly_across_shards(spark, quotas, shards):
    cumulative_quotas = create_literal_df(
        spark, {"quota_so_far": "bigint"}, [[total] for total in accumulate(quotas)]
    )
    draws, shard_sizes = defaultdict(list), Counter()
    allocations = sorted(
        split_among_shards(cumulative_quotas, len(quotas), shards, seed=3).collect()
    )
    for shard, source_no, start, count in allocations:
        draws[source_no] += range(start, start + count)
        shard_sizes[shard] += count
    assert [draws[i] for i in range(len(quotas))] == [
        list(range(quota)) for quota in quotas
    ]
    assert (
        sorted(shard_sizes) == list(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    proportion = quotas[0] / sum(quotas)
    mean_shard_size = sum(quotas) / shards
    variance = np.var(
        [count for _, source_no, _, count in allocations if source_no == 0]
    )
    assert variance == pytest.approx(
        mean_shard_size * proportion * (1 - proportion), rel=0.5
    )


def test_mix_meets_source_targets_and_is_deterministic(spark, settings, rng):
    names = ["big"] * 10 + ["B", "a", "é", "\uffff", "😀", "", None]
    rows = [
        (doc_id, prose(rng, rng.randrange(1, 60)), rng.choice(names))
        for doc_id in range(900)
    ]
    rows += [
        *((None, text, "a") for text in EDGE_CASE_TEXTS),
        *[(5, "same row", "twins")] * 40,
        (6, None, "wordless"),
    ]
    docs = make_docs_with_source(spark, rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = reference_mixing_targets(sizes)
    source_by_size = {size: source for source, size in sizes.items()}

    mix = plan_mix(docs, RECIPE)
    usage = mix.usage().collect()
    sampled_words = Counter()
    epoch_counts = defaultdict(set)
    expected_sizes = [
        (doc_id, len(words(text)), sizes[source]) for doc_id, text, source in rows
    ]
    assert sort_rows(row[:3] for row in usage) == sort_rows(expected_sizes)
    for row in usage:
        source = source_by_size[row.source_size]
        assert row.target == pytest.approx(targets[source]) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sampled_words[source] += row.taken
        epoch_counts[source].update([row.taken // row.size] if row.size else [])
    assert all(
        abs(sampled_words[source] - target) <= 30 for source, target in targets.items()
    )
    assert all(
        len(counts) <= 2 and counts != {0, 2} for counts in epoch_counts.values()
    )

    mixed_rows = mix.rows(docs).collect()
    shard_positions = defaultdict(list)
    output_words = Counter()
    for shard, position, doc in mixed_rows:
        shard_positions[shard].append(position)
        output_words[doc.source] += len(words(doc.text))
    assert output_words == +sampled_words and all(
        row.doc.shard == "extra" for row in mixed_rows
    )
    assert len(shard_positions) > 8 and all(
        positions == list(range(len(positions)))
        for positions in shard_positions.values()
    )

    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        }
    ):
        assert sort_rows(
            plan_mix(make_docs_with_source(spark, rows[::-1]), RECIPE).usage().collect()
        ) == sort_rows(usage)


def test_named_weights_exclude_unlisted_sources_and_long_texts_are_not_truncated(spark):
    docs = make_docs_with_source(
        spark, [(1, "w " * 100_000, "kept"), (2, "w w", "other"), (3, "w", None)]
    )
    usage = plan_mix(docs, MixConfig(weights_by_name({"kept": 1}))).usage()
    assert dict(usage.select("doc_id", "taken").collect()) == {1: 100_000, 2: 0, 3: 0}


def test_empty_input_returns_empty_mix(spark):
    docs = make_docs_with_source(spark, [])
    mix = plan_mix(docs, RECIPE)
    assert mix.usage().collect() == mix.rows(docs).collect() == []
