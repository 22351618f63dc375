"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

MergeSkip and DivideSkip are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches" (ICDE 2008). Here posting lists are weighted, because identical lists are deduplicated, and the
heap advances by windows of set IDs, within which counting is vectorised with NumPy.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np

from linehouse.llm.arrays import (
    sizes_to_offsets,
    mix64,
    offsets_to_segment_ids,
    find_run_offsets,
)
from linehouse.llm.texts import RaggedHashes

_WINDOW = 256
# Cost of a binary search probe relative to a merge step. Determines how many lists are treated as long.
_PROBE_COST = 0.05
# Store a posting list as its complement when that saves more than this many entries.
_COMPLEMENT_SAVING = 16

WeightedList = tuple[np.ndarray, int]


def merge_skip(
    posting_lists: Sequence[WeightedList], threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs whose total posting list weight is at least ``threshold``, along with those totals.

    Each list must be non-empty and sorted ascending, and ``threshold`` must be at least 1.
    """
    heap = [
        (int(ids[0]) // _WINDOW, list_index, 0)
        for list_index, (ids, _) in enumerate(posting_lists)
    ]
    heapq.heapify(heap)
    matches = [np.empty(0, np.int64)]
    weights = [np.empty(0)]
    while heap:
        popped, weight = [], 0
        while heap and (weight < threshold or heap[0][0] == popped[-1][0]):
            popped.append(heapq.heappop(heap))
            weight += posting_lists[popped[-1][1]][1]
        if weight < threshold:
            break
        # No earlier window can reach the threshold. Count this one if all popped lists are at it; otherwise skip to it.
        window = popped[-1][0]
        aligned = popped[0][0] == window
        consumed = []
        for _, list_index, position in popped:
            ids = posting_lists[list_index][0]
            next_position = ids.searchsorted((window + aligned) * _WINDOW)
            consumed.append(ids[position:next_position])
            if next_position < len(ids):
                heapq.heappush(
                    heap,
                    (int(ids[next_position]) // _WINDOW, list_index, next_position),
                )
        if aligned:
            entry_weights = np.repeat(
                [posting_lists[list_index][1] for _, list_index, _ in popped],
                [len(ids) for ids in consumed],
            )
            counts = np.bincount(
                np.concatenate(consumed) - window * _WINDOW, entry_weights
            )
            match_offsets = np.flatnonzero(counts >= threshold)
            matches.append(match_offsets + window * _WINDOW)
            weights.append(counts[match_offsets])
    return np.concatenate(matches), np.concatenate(weights)


def divide_skip(
    posting_lists: Sequence[WeightedList], thresholds: np.ndarray
) -> np.ndarray:
    """Return the IDs ``i < len(thresholds)`` whose total posting list weight is at least ``thresholds[i]``."""
    trivial_matches = np.flatnonzero(thresholds <= 0)
    attainable = thresholds[
        (thresholds > 0) & (thresholds <= sum(weight for _, weight in posting_lists))
    ]
    if not len(attainable):
        return trivial_matches
    min_threshold = int(attainable.min())
    truncated = (
        (ids[: ids.searchsorted(len(thresholds))], weight)
        for ids, weight in posting_lists
    )
    short_lists = sorted(
        (entry for entry in truncated if len(entry[0])), key=lambda entry: len(entry[0])
    )
    long_lists, long_weight = [], 0
    long_weight_limit = min_threshold / (_PROBE_COST * math.log2(len(thresholds)) + 1)
    while short_lists and long_weight + short_lists[-1][1] < long_weight_limit:
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1][1]

    candidates, weights = merge_skip(short_lists, min_threshold - long_weight)
    for ids, weight in reversed(long_lists):
        is_viable = weights + long_weight >= thresholds[candidates]
        candidates = candidates[is_viable]
        weights = weights[is_viable]
        if not len(candidates):
            break
        weights += weight * (
            ids.take(ids.searchsorted(candidates), mode="clip") == candidates
        )
        long_weight -= weight
    return np.concatenate(
        [
            trivial_matches,
            candidates[
                (weights >= thresholds[candidates]) & (thresholds[candidates] > 0)
            ],
        ]
    )


class JaccardIndex:
    """Inverted index over a block of sets, for matching each set against the earlier ones.

    Near duplicates share most tokens, whose posting lists would cover almost the whole block. These lists are
    stored as complements: the sets missing the token. The overlap of two sets on these tokens is the number of such
    tokens, minus those missing from each set, plus those missing from both (inclusion-exclusion). The search
    therefore still counts shared lists, and the lists stay short.
    """

    def __init__(self, sets: RaggedHashes):
        self._sizes, n_sets = sets.sizes, len(sets.sizes)
        order = np.argsort(sets.values, kind="stable")
        postings = offsets_to_segment_ids(sets.bounds)[order]
        run_offsets = find_run_offsets(sets.values[order])
        fingerprints = np.add.reduceat(
            mix64(postings.astype(np.uint64) + np.uint64(1)), run_offsets[:-1]
        )
        shared_tokens = np.flatnonzero(np.diff(run_offsets) > 1)
        _, first_indices, weights = np.unique(
            fingerprints[shared_tokens], return_index=True, return_counts=True
        )

        self._lists: list[WeightedList] = []
        self._n_usual = 0
        self._lacking = np.zeros(n_sets, np.int64)
        for token, weight in zip(
            shared_tokens[first_indices].tolist(), weights.tolist()
        ):
            ids = postings[run_offsets[token] : run_offsets[token + 1]]
            if 2 * len(ids) - n_sets > _COMPLEMENT_SAVING:
                ids = np.delete(np.arange(n_sets), ids)
                self._n_usual += weight
                self._lacking[ids] += weight
            self._lists.append((ids, weight))

        member_ids = np.concatenate([postings[:0], *(ids for ids, _ in self._lists)])
        self._lists_by_set = offsets_to_segment_ids(
            sizes_to_offsets([len(ids) for ids, _ in self._lists])
        )[np.argsort(member_ids)]
        self._bounds = sizes_to_offsets(np.bincount(member_ids, minlength=n_sets))

    def similar(
        self, query_id: int, eligible: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return the IDs of eligible sets with at least ``min_percent`` Jaccard similarity to set ``query_id``.

        ``eligible`` is a boolean mask over the first ``len(eligible)`` sets.
        """
        sizes = self._sizes[: len(eligible)]
        query_size = self._sizes[query_id]
        min_overlap = -(-min_percent * (sizes + query_size) // (100 + min_percent))
        thresholds = (
            min_overlap
            - self._n_usual
            + self._lacking[query_id]
            + self._lacking[: len(eligible)]
        )
        thresholds[~eligible | (min_overlap > np.minimum(sizes, query_size))] = (
            np.iinfo(np.int64).max
        )
        list_indices = self._lists_by_set[
            self._bounds[query_id] : self._bounds[query_id + 1]
        ]
        return divide_skip(
            [self._lists[list_index] for list_index in list_indices.tolist()],
            thresholds,
        )
