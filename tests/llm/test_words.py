import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as some

from staymart.llm.words import WordBatch
from staymart.llm.workers import balanced_slices
from tests.llm.made_up import words

TEXT_FRAGMENTS = [
    "a",
    "b",
    "\x00",
    "é",
    "😀",
    " ",
    "\n",
    "\t\r",
    "\u00a0",
    "abcdefgh",
    "z" * 60,
]
TEXTS_STRATEGY = some.lists(
    some.none() | some.lists(some.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5
)


def decode_words(batch):
    return [
        batch.data[start:end].tobytes().decode()
        for start, end in zip(batch.starts, batch.ends)
    ]


@given(TEXTS_STRATEGY, some.integers(1, 7))
@example_settings(deadline=None, database=None)
def test_window_hashes_match_iff_words_match(texts, length):
    batch = WordBatch.verbatim(pa.array(texts, pa.string()))
    tokenized = [words(text) for text in texts]
    assert decode_words(batch) == [word for tokens in tokenized for word in tokens]
    assert batch.counts.tolist() == [len(tokens) for tokens in tokenized]
    windows = [
        tuple(tokens[start : start + length])
        for tokens in tokenized
        for start in range(len(tokens) - length + 1)
    ]
    hashes = batch.window_hashes(length)[batch.window_fits(length)].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_normalized_words_ignore_case_and_punctuation():
    batch = WordBatch.normalized(pa.array(["“Él—DIJO”: it's 4.5\u00a0km…", None, "?!"]))
    assert decode_words(batch) == ["él", "dijo", "it", "s", "4", "5", "km"]
    assert batch.counts.tolist() == [7, 0, 0]


def test_slices_are_balanced_by_bytes_and_cover_all_rows():
    sizes = np.array([4, 4, 4, 100, 0, 1, 1])
    assert [sizes[row_slice].tolist() for row_slice in balanced_slices(sizes, 8)] == [
        [4, 4],
        [4, 100],
        [0, 1, 1],
    ]
    assert not list(balanced_slices(sizes[:0], 8))
