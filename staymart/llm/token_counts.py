"""Count tokens with a pretrained tokenizer, without returning the tokens themselves to Spark.

Long texts are split into segments at boundaries no token can span, and segments are encoded in batches of
similar byte size. Worker memory therefore depends on neither the longest text nor Spark's batch size.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from staymart.llm.corpus import coalesce_empty
from staymart.llm.workers import balanced_slices, byte_lengths, ship_library

SEGMENT_BYTES = 8 << 10
BATCH_BYTES = 256 << 10

# Matches a single space between two letters or digits. The excluded bytes start or end non-ASCII spaces and
# the SentencePiece whitespace marker, all of which can merge with an adjacent space.
_SAFE_SPACE = re.compile(
    rb"(?<=[0-9A-Za-z\x80-\xBF])(?<!\xC2.)(?<![\xE1\xE2]..)(?<!\xE3\x80.) (?=[0-9A-Za-z\xC3-\xE0\xE4-\xED])",
    re.DOTALL,
)
_PROBE_TEXT = "It's 12 345 of the  same words,\n \tcut in A very naïve Way: да и нет 中文 字 x".encode()


@dataclass(frozen=True)
class _TokenCounter:
    """A tokenizer wrapper that returns only token counts."""

    lengths: Callable[[list[bytes]], list[int]]
    dropped_at_cut: int | None = None
    """Bytes to skip at a split: 1 if the tokenizer adds a prefix space, else 0. None if splitting is unsafe."""

    def count(
        self, texts: list[bytes], segment_bytes: int, batch_bytes: int
    ) -> np.ndarray:
        segments_by_text = [list(self._segments(text, segment_bytes)) for text in texts]
        segments = [
            segment for text_segments in segments_by_text for segment in text_segments
        ]
        batches = balanced_slices(
            np.array([len(segment) for segment in segments]), batch_bytes
        )
        lengths = [
            length for batch in batches for length in self.lengths(segments[batch])
        ]
        return np.add.reduceat(
            lengths, np.cumsum([0, *map(len, segments_by_text[:-1])])
        )

    def _segments(self, text: bytes, segment_bytes: int) -> Iterator[bytes]:
        start = 0
        while self.dropped_at_cut is not None and (
            boundary := _SAFE_SPACE.search(text, start + segment_bytes)
        ):
            yield text[start : boundary.start()]
            start = boundary.start() + self.dropped_at_cut
        yield text[start:]


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    segment_bytes: int = SEGMENT_BYTES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace the ``n_bytes`` (UTF-8) and ``n_tokens`` columns, computed over the full ``text``.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file on the driver; a relative
    path is resolved against ``$TOKENIZER_DIR``. Special tokens, truncation and padding are disabled. A span with
    no safe split boundary is encoded as a single segment, regardless of its length.

    Null and empty texts count as 0. Rows are processed independently, with no deduplication or shuffle.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    if path.suffix not in _LOADERS:
        raise ValueError(f"{path.name} is neither a .model nor a .json tokenizer")
    ship_library(docs.sparkSession)
    kind = path.suffix
    vocabulary = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def count_tokens(texts: pa.Array) -> pa.Array:
        counter = _load_token_counter(kind, vocabulary.value)
        counts = np.zeros(len(texts), np.int64)
        for rows in balanced_slices(byte_lengths(texts), batch_bytes):
            counts[rows] = counter.count(
                texts[rows].cast(pa.large_binary()).to_pylist(),
                segment_bytes,
                batch_bytes,
            )
        return pa.array(counts)

    text = coalesce_empty("text")
    n_tokens = arrow_udf(count_tokens, "bigint")(text)
    return docs.withColumns(
        {"n_bytes": octet_length(text).cast("bigint"), "n_tokens": n_tokens}
    )


@lru_cache(maxsize=2)
def _load_token_counter(kind: str, vocabulary: bytes) -> _TokenCounter:
    """Load a tokenizer and detect which way of splitting on spaces, if any, preserves its token counts."""
    base_counter = _TokenCounter(_LOADERS[kind](vocabulary))
    for skip_bytes in (0, 1):
        candidate = replace(base_counter, dropped_at_cut=skip_bytes)
        if candidate.count(
            [_PROBE_TEXT], 1, BATCH_BYTES
        ).tolist() == base_counter.lengths([_PROBE_TEXT]):
            return candidate
    return base_counter


def _load_sentencepiece(vocabulary: bytes) -> Callable[[list[bytes]], list[int]]:
    model = SentencePieceProcessor(model_proto=vocabulary)
    return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]


def _load_json(vocabulary: bytes) -> Callable[[list[bytes]], list[int]]:
    # Spark allocates one core per task, but tokenizers would start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = Tokenizer.from_buffer(vocabulary)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [
        len(encoding)
        for encoding in model.encode_batch(
            [text.decode() for text in texts], add_special_tokens=False
        )
    ]


_LOADERS = {".model": _load_sentencepiece, ".json": _load_json}
