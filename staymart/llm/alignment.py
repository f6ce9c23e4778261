"""Smith-Waterman local alignment of word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """An alignment's score and the half-open range it covers in the passage."""

    points: int
    start: int
    end: int


def best_alignment(
    item: np.ndarray, passage: np.ndarray, min_score: float = 1
) -> Alignment | None:
    """Return the best local alignment of ``item`` and ``passage``, or None if it scores below ``min_score``."""
    if _score_upper_bound(item, passage) < min_score:
        return None
    score, item_end, end = _find_best_cell(item, passage)
    if score < min_score:
        return None
    # Align the reversed prefixes to recover the start position.
    length = _find_best_cell(item[:item_end][::-1], passage[:end][::-1])[2]
    return Alignment(score, end - length, end)


def _score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Bound the alignment score by scoring the best span of ``item``, ignoring word order in ``passage``."""
    prefix_sums = np.cumsum(
        np.append(0, np.where(np.isin(item, passage), MATCH, max(MISMATCH, GAP)))
    )
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the first maximum in the score matrix, keeping one row in memory."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_index, word in enumerate(item, 1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        # The gap penalty is linear, so one running maximum resolves horizontal gaps for the whole row.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        column_index = int(row.argmax())
        if row[column_index] > best[0]:
            best = int(row[column_index]), row_index, column_index
    return best
