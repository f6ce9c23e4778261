"""Text statistics for distinguishing prose from low-quality text in any whitespace-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from staymart.llm.words import WordBatch, find_run_starts, shift_left
from staymart.llm.workers import balanced_slices, byte_lengths

# Byte values counted in each character class ratio.
_CHARACTER_CLASSES = {
    "small_letters": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "pauses": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>{}[]=_~^\\/@+",
}
_IS_IN_CLASS = np.array(
    [
        [byte in class_bytes for class_bytes in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ]
)
_IS_UTF8_START_BYTE = np.array([not 0x80 <= byte < 0xC0 for byte in range(256)])

_SHORT_WORD = 3

STATISTICS = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_length",
    "short_words",
    "stutters",
    "repeated_words",
    "repeated_phrases",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` per text, without truncation. Values are finite even for null or empty text."""
    statistics = np.zeros((len(texts), len(STATISTICS)))
    for batch_slice in balanced_slices(byte_lengths(texts)):
        statistics[batch_slice] = _compute_batch_statistics(
            WordBatch.verbatim(texts[batch_slice])
        )
    return statistics


def _compute_batch_statistics(words: WordBatch) -> np.ndarray:
    texts = np.split(words.data, words.text_offsets[1:-1])
    byte_counts = np.stack([np.bincount(text, minlength=256) for text in texts])
    char_counts = byte_counts @ _IS_UTF8_START_BYTE
    line_counts = byte_counts[:, ord("\n")] + 1
    word_lengths = words.ends - words.starts
    word_counts = np.maximum(words.counts, 1)
    is_consecutive_duplicate = (
        words.hashes == shift_left(words.hashes, 1)
    ) & words.window_fits(2)
    return np.column_stack(
        [
            byte_counts @ _IS_IN_CLASS / char_counts[:, None],
            np.log1p(words.counts),
            np.log1p(words.sum_by_text(word_lengths) / word_counts),
            np.log1p(words.counts / line_counts),
            words.sum_by_text(word_lengths <= _SHORT_WORD) / word_counts,
            words.sum_by_text(is_consecutive_duplicate) / word_counts,
            _count_repeated_windows(words, 1) / word_counts,
            _count_repeated_windows(words, 3) / word_counts,
        ]
    )


def _count_repeated_windows(words: WordBatch, length: int) -> np.ndarray:
    """Count, per text, the windows of ``length`` words that duplicate an earlier window in that text."""
    in_bounds = words.window_fits(length)
    hash_bits = np.uint64(40)
    doc_indices = words.owners[in_bounds].astype(np.uint64)
    window_keys = np.sort(
        doc_indices << hash_bits
        | words.window_hashes(length)[in_bounds] >> (np.uint64(64) - hash_bits)
    )
    distinct_counts = np.bincount(
        (window_keys[find_run_starts(window_keys)] >> hash_bits).astype(np.int64),
        minlength=len(words.counts),
    )
    return words.sum_by_text(in_bounds) - distinct_counts
