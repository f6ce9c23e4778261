from collections import Counter

import pytest

from staymart.llm.census import DocumentBlocks, BlockLayout
from staymart.llm.near_dedup import SimilarityConfig, cluster_near_duplicates
from staymart.llm.substring_dedup import remove_repeated_passages
from tests.llm.made_up import documents, prose

SMALL_BLOCKS = BlockLayout(block_bytes=40_000)


@pytest.fixture
def mostly_repeats(rng):
    """Return distinct documents plus 700 copies of the first, 600 null-ID copies of the second, and all-null rows."""
    rows = [(doc_id, prose(rng, 60)) for doc_id in range(300)]
    return [
        *rows,
        *[rows[0]] * 700,
        *[(None, rows[1][1])] * 600,
        *[(None, None)] * 2000,
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_duplicate_rows_do_not_skew_block_sizes(
    spark, settings, mostly_repeats, broadcast_limit
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        blocks = DocumentBlocks.of(
            documents(spark, mostly_repeats, clashing=()), SMALL_BLOCKS
        )
        assigned_rows = blocks.rows.collect()
    assert Counter((row.doc_id, row.text) for row in assigned_rows) == Counter(
        mostly_repeats
    )
    assert blocks.documents == len(mostly_repeats)
    block_sizes = Counter()
    for row in assigned_rows:
        block_sizes[row.block] += len((row.text or "").encode()) + 64
    assert (
        block_sizes.keys() <= set(range(blocks.count))
        and max(block_sizes.values()) < 2 * SMALL_BLOCKS.block_bytes
    )


def test_passage_dedup_is_consistent_across_blocks_and_shuffles_once(
    spark, mostly_repeats
):
    deduped_df = remove_repeated_passages(
        documents(spark, mostly_repeats), layout=SMALL_BLOCKS
    )
    expected = Counter(
        (doc_id, 60 if doc_id is None and text else 0)
        for doc_id, text in mostly_repeats
    )
    assert (
        Counter((row.doc_id, row.n_removed) for row in deduped_df.collect()) == expected
    )
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    shuffles = [
        line for line in final_plan.splitlines() if "REPARTITION_BY_COL" in line
    ]
    assert sum("ReusedExchange" not in line for line in shuffles) == 1


def test_duplicates_across_blocks_share_one_cluster(spark, mostly_repeats):
    clusters = cluster_near_duplicates(
        documents(spark, mostly_repeats), SimilarityConfig(layout=SMALL_BLOCKS)
    )
    singletons = {(doc_id, doc_id, 1): 1 for doc_id in range(2, 300)}
    duplicates = {
        (0, 0, 701): 701,
        (1, 1, 601): 1,
        (None, 1, 601): 600,
        (None, None, 2000): 2000,
    }
    assert Counter(map(tuple, clusters.collect())) == singletons | duplicates
