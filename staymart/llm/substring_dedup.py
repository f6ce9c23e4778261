"""Remove passages duplicated from earlier documents using prefix doubling over word windows.

A window can only be a duplicate if both of its halves are. The first pass matches short windows across the
corpus using short fingerprints. Only windows found in multiple documents are doubled in length and matched
again, until every candidate has been pruned or has reached the target length.
A hash collision at an intermediate level adds one extra candidate but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from staymart.llm.census import DocumentBlocks, FingerprintExchange, BlockLayout
from staymart.llm.corpus import MAX_DOC_ID
from staymart.llm.words import WordBatch, shift_left
from staymart.operators.sets import union_all
from staymart.storage.scratch import checkpoint

SEED_WORDS = 4
"""Initial window length. Nearly all shorter windows are repeated, so they would not prune any candidates."""

_TRIMMED_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<first_word: bigint, end_word: bigint>>"
)


@dataclass(frozen=True)
class _WindowLevel:
    """A window length and the fingerprint exchange used to find shared windows of that length."""

    length: int
    census: FingerprintExchange

    def find(
        self, words: WordBatch, answers: pa.Table
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each shared window's starting word index and, at the final level, the smallest doc id containing it."""
        shared = self.census.shared(answers)
        match_indices = shared.places_of(
            self.census.keys(words.window_hashes(self.length))
        )
        starts = np.flatnonzero((match_indices >= 0) & words.window_fits(self.length))
        return starts, shared.take(match_indices[starts]).first_ids


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, layout: BlockLayout = BlockLayout()
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace without normalization, and all windows are matched against the original input.
    Returns one row per input row: ``doc_id``, the remaining ``text`` with its original spacing, ``n_words``,
    ``n_removed``, and ``removed`` (half-open ranges of removed word indices). Other columns are ignored.

    Null text is treated as empty. Texts shorter than the window are unchanged, and long texts are not truncated.
    Repeats within a document, or across rows with the same id, are kept. Null ids sort last.
    Empty input returns no rows. Windows are compared by 64-bit hash.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    blocks = _partition_into_blocks(docs, layout)
    level, answers = None, None
    for length in _doubling_lengths(window):
        is_final_level = length == window
        next_level = _WindowLevel(
            length,
            blocks.census(
                key_bytes=8 if is_final_level else 4, with_first_ids=is_final_level
            ),
        )
        level, answers = next_level, next_level.census.take(
            blocks, partial(_extend_shared_windows, level, next_level), answers
        )
    return blocks.apply(partial(_trim_repeated_spans, level), _TRIMMED_SCHEMA, answers)


def shared_window_profile(
    docs: DataFrame, layout: BlockLayout = BlockLayout()
) -> DataFrame:
    """Profile the lengths of passages shared between documents to help choose a window size.

    Doubles the length until no shared windows remain. Returns ``doc_id``, ``length`` and ``n_shared``, the
    number of the row's windows of that length that also appear in another row. Zero counts are omitted.
    """
    blocks = _partition_into_blocks(docs, layout)
    level, answers, profiles = None, None, []
    for length in _doubling_lengths():
        next_level = _WindowLevel(length, blocks.census(key_bytes=8))
        level, answers = next_level, checkpoint(
            next_level.census.take(
                blocks, partial(_extend_shared_windows, level, next_level), answers
            )
        )
        counts = blocks.apply(
            partial(_count_shared_windows, level),
            "doc_id bigint, n_shared bigint",
            answers,
        )
        profiles.append(
            counts.filter("n_shared > 0").select(
                "doc_id", lit(length).alias("length"), "n_shared"
            )
        )
        if answers.isEmpty():
            break
    return union_all(profiles)


def _partition_into_blocks(docs: DataFrame, layout: BlockLayout) -> DocumentBlocks:
    return DocumentBlocks.of(docs.select(col("doc_id").cast("bigint"), "text"), layout)


def _doubling_lengths(max_length: int | None = None) -> Iterator[int]:
    """Yield 4, 8, 16, ... up to ``max_length``. If the last step is less than double, the window's halves overlap."""
    length = SEED_WORDS
    while max_length is None or length < max_length:
        yield length
        length *= 2
    yield max_length


def _extend_shared_windows(
    shorter: _WindowLevel | None,
    level: _WindowLevel,
    docs: pa.Table,
    answers: pa.Table | None,
) -> pa.Table:
    """Emit fingerprints for the windows at ``level`` whose halves both matched at the ``shorter`` level."""
    words = WordBatch.verbatim(docs["text"])
    is_candidate = words.window_fits(level.length)
    if shorter:
        is_shared = np.zeros(len(words), bool)
        is_shared[shorter.find(words, answers)[0]] = True
        is_candidate &= is_shared & shift_left(is_shared, level.length - shorter.length)
    keys = level.census.keys(words.window_hashes(level.length)[is_candidate])
    return level.census.report(
        docs, keys, words.owners[is_candidate], _get_doc_ids(docs)
    )


def _count_shared_windows(
    level: _WindowLevel, docs: pa.Table, answers: pa.Table
) -> pa.Table:
    words = WordBatch.verbatim(docs["text"])
    doc_indices = words.owners[level.find(words, answers)[0]]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_shared": np.bincount(doc_indices, minlength=len(docs)),
        }
    )


def _trim_repeated_spans(
    level: _WindowLevel, docs: pa.Table, answers: pa.Table
) -> pa.Table:
    words = WordBatch.verbatim(docs["text"])
    starts, first_ids = level.find(words, answers)
    starts = starts[first_ids < _get_doc_ids(docs)[words.owners[starts]]]

    # Merge overlapping or adjacent windows within a document into one span.
    doc_indices = words.owners[starts]
    is_span_start = (np.diff(starts, prepend=0) > level.length) | (
        np.diff(doc_indices, prepend=-1) > 0
    )
    span_starts = starts[is_span_start]
    span_ends = starts[shift_left(is_span_start, 1, True)] + level.length
    doc_indices = doc_indices[is_span_start]
    doc_offsets = words.offsets[doc_indices]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_offsets, span_ends - doc_offsets], ["first_word", "end_word"]
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(docs) + 1))
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text": _remove_spans(words, span_starts, span_ends, span_offsets),
            "n_words": words.counts,
            "n_removed": np.bincount(
                doc_indices, span_ends - span_starts, len(docs)
            ).astype(np.int64),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        }
    )


def _remove_spans(
    words: WordBatch,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
    span_offsets: np.ndarray,
) -> pa.Array:
    """Return the texts with the given word spans and their trailing whitespace removed."""
    data, texts = memoryview(words.data), []
    byte_starts = words.starts[span_starts].tolist()
    byte_ends = np.append(words.starts, len(data))[span_ends].tolist()
    for text_start, text_end, low, high in zip(
        words.text_offsets, words.text_offsets[1:] - 1, span_offsets, span_offsets[1:]
    ):
        retained_ranges = zip(
            [text_start, *byte_ends[low:high]], [*byte_starts[low:high], text_end]
        )
        texts.append(b"".join(data[start:end] for start, end in retained_ranges))
    return pa.array(texts, pa.binary()).view(pa.string())


def _get_doc_ids(docs: pa.Table) -> np.ndarray:
    return docs["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
