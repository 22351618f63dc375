"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1
_MAX_CELLS_PER_BATCH = 1 << 17
# Each scoring matrix cell is packed as score * _SCORE_SCALE + the alignment's start position in the passage.
_SCORE_SCALE = 1 << 32


class WordSpans(NamedTuple):
    """Non-empty spans of a shared array of word hashes."""

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def padded(self, indices: np.ndarray, pad_value: int) -> np.ndarray:
        """Return the selected spans as matrix rows, right-padded with ``pad_value``."""
        columns = np.arange(self.sizes[indices].max())
        words = self.words.take(self.starts[indices, None] + columns, mode="clip")
        return np.where(
            columns < self.sizes[indices, None], words, np.uint64(pad_value)
        )


def find_best_alignments(items: WordSpans, passages: WordSpans) -> np.ndarray:
    """Return a ``(3, n_pairs)`` array of each pair's best alignment score and its start and end in the passage.

    Pairs of similar size are batched together, with only one row of the scoring matrix in memory at a time.
    """
    results = np.zeros((3, len(items.sizes)), np.int64)
    size_buckets = np.frexp(items.sizes)[1] * 64 + np.frexp(passages.sizes)[1]
    for bucket in np.unique(size_buckets):
        bucket_indices = np.flatnonzero(size_buckets == bucket)
        batch_size = max(
            _MAX_CELLS_PER_BATCH // passages.sizes[bucket_indices].max(), 1
        )
        for start in range(0, len(bucket_indices), batch_size):
            batch_indices = bucket_indices[start : start + batch_size]
            results[:, batch_indices] = _align(
                items.padded(batch_indices, 0), passages.padded(batch_indices, 1)
            )
    return results


def _align(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n_pairs, width = passages.shape
    initial_row = np.arange(width + 1)
    gap_penalties = initial_row * GAP * _SCORE_SCALE
    row = np.tile(initial_row, (n_pairs, 1))
    best = np.zeros(n_pairs, np.int64)
    ends = np.zeros(n_pairs, np.int64)
    for words in items.T:
        diagonal = row[:, :-1] + np.where(
            passages == words[:, None], MATCH * _SCORE_SCALE, MISMATCH * _SCORE_SCALE
        )
        row = np.maximum(row + GAP * _SCORE_SCALE, initial_row)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        # The gap penalty is linear, so skipping passage words reduces to a cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        row_max = row.max(axis=1)
        improved = row_max // _SCORE_SCALE > best // _SCORE_SCALE
        best[improved], ends[improved] = row_max[improved], row[improved].argmax(axis=1)
    return best // _SCORE_SCALE, best % _SCORE_SCALE, ends
