import math
from collections import Counter

import pytest

from staymart.llm.census import BlockLayout
from staymart.llm.substring_dedup import remove_repeated_passages, shared_window_profile
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_rows,
    prose,
    words,
)


def word_ngrams(text, length):
    tokens = words(text)
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def reference_substring_dedup(rows, length):
    ranks = [math.inf if doc_id is None else doc_id for doc_id, _ in rows]
    min_rank = {}
    for rank, (_, text) in zip(ranks, rows):
        for ngram in word_ngrams(text, length):
            min_rank[ngram] = min(rank, min_rank.get(ngram, rank))
    for rank, (doc_id, text) in zip(ranks, rows):
        starts = [
            start
            for start, ngram in enumerate(word_ngrams(text, length))
            if min_rank[ngram] < rank
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(length)
        }
        remaining_words = [
            word
            for position, word in enumerate(words(text))
            if position not in removed_positions
        ]
        yield doc_id, remaining_words, len(words(text)), len(removed_positions), sorted(
            removed_positions
        )


@pytest.fixture
def rows(rng):
    passage = prose(rng, 60)
    long_text = prose(rng, 30_000)
    texts = [
        passage,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(rng, long_text, 900),
        passage.replace(" ", " \n\t"),
    ]
    texts += [
        f"{prose(rng, 9)} {replace_random_words(rng, passage, n_edits)} {prose(rng, 9)}"
        for n_edits in range(12)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    texts += [" ".join(words(passage)[:length]) for length in (12, 13)] + [
        passage
    ] * 100
    duplicate_text = prose(rng, 20)
    null_id_text = prose(rng, 20)
    id_edge_cases = [
        (900, duplicate_text),
        (900, duplicate_text),
        (900, passage),
        (None, passage),
        (None, null_id_text),
        (None, null_id_text),
    ]
    return [
        *enumerate(texts, -5),
        *id_edge_cases,
        (901, " ".join([prose(rng, 20)] * 3)),
    ]


@pytest.mark.parametrize(("window", "fan_out"), [(3, 2), (13, 4), (13, 64), (50, 64)])
def test_removal_matches_brute_force(spark, rows, window, fan_out):
    deduped_rows = remove_repeated_passages(
        documents(spark, rows), window, BlockLayout(50_000, fan_out)
    ).collect()
    actual = [
        (
            doc_id,
            words(text),
            n_words,
            n_removed,
            [position for span in removed_spans for position in range(*span)],
        )
        for doc_id, text, n_words, n_removed, removed_spans in deduped_rows
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(rows, window))


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(
        spark, [(1, "a b c"), (2, " x\n\ny a  b\tc z\n"), (3, "w a b c ")]
    )
    texts = dict(
        remove_repeated_passages(docs_df, window=3).select("doc_id", "text").collect()
    )
    assert texts == {1: "a b c", 2: " x\n\ny z\n", 3: "w "}


def test_profile_doubles_window_length_until_no_windows_are_shared(spark, rng):
    passage = prose(rng, 20)
    rows = [
        (1, passage),
        (2, f"{prose(rng, 5)} {passage}"),
        (3, " ".join(words(passage)[:9])),
        (4, prose(rng, 90)),
    ]
    expected = []
    for length in (4, 8, 16, 32):
        doc_freq = Counter(
            ngram for _, text in rows for ngram in set(word_ngrams(text, length))
        )
        counts = {
            doc_id: sum(doc_freq[ngram] > 1 for ngram in word_ngrams(text, length))
            for doc_id, text in rows
        }
        expected += [
            (doc_id, length, count) for doc_id, count in counts.items() if count
        ]
    assert sort_rows(
        shared_window_profile(documents(spark, rows)).collect()
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
