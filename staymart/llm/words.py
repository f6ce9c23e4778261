"""Vectorized word splitting, word hashing and n-gram hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from staymart.llm.corpus import WHITE_SPACE

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_NOT_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
_ALPHANUMERIC = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))
_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)
_LONG_WORD = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit ``values`` in place. The mapping is bijective."""
    values ^= values >> np.uint64(30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts, indexed across the whole batch. Null texts are treated as empty."""

    data: np.ndarray
    """The UTF-8 bytes of all texts, each followed by one space."""
    text_offsets: np.ndarray
    """The start offset of each text in ``data``, followed by the length of ``data``."""
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array | pa.ChunkedArray) -> WordBatch:
        """Split on whitespace, without normalization."""
        return cls._split(texts, _NOT_SPACE)

    @classmethod
    def normalized(cls, texts: pa.Array | pa.ChunkedArray) -> WordBatch:
        """Split into lowercase alphanumeric words, so that case and punctuation are ignored."""
        return cls._split(
            pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "),
            _ALPHANUMERIC,
        )

    @classmethod
    def _split(
        cls, texts: pa.Array | pa.ChunkedArray, is_word_byte: bytes
    ) -> WordBatch:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([*encoded, b""])
        offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(is_word_byte), bool), prepend=False)
        )
        return cls(
            np.frombuffer(data, np.uint8),
            offsets,
            boundaries[::2].copy(),
            boundaries[1::2].copy(),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed eight bytes at a time and vectorized across words."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(hashes) + lengths.astype(np.uint64) * GOLDEN_GAMMA
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def window_fits(self, length: int) -> np.ndarray:
        """Return a mask of the words that start a window of ``length`` words contained in a single text."""
        return shift_left(self.owners, length - 1, fill=-1) == self.owners

    def window_hashes(self, length: int) -> np.ndarray:
        """Hash the window of ``length`` words starting at each word. Only valid where :meth:`window_fits` is true."""
        hashes, window_size = self.hashes, 1
        while window_size < length:
            step = min(window_size, length - window_size)
            hashes = mix64(hashes * GOLDEN_GAMMA + shift_left(hashes, step))
            window_size += step
        return hashes

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts))


def shift_left(values: np.ndarray, steps: int, fill: int = 0) -> np.ndarray:
    """Shift ``values`` left by ``steps`` positions, padding the end with ``fill``."""
    return np.concatenate(
        [values[steps:], np.full(min(steps, len(values)), fill, values.dtype)]
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(np.concatenate([[len(columns[0]) > 0], changes]))
