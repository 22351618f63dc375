"""Tests that vectorised word and n-gram hashes are equal exactly when the values are equal in Python."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linehouse.llm.arrays import HashLookup, mix64
from linehouse.llm.texts import (
    NOT_WHITESPACE,
    hash_ngrams,
    iter_batch_slices,
    hash_words,
)

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "\x00", "é", "\u00a0", "abcdefgh", "hgfedcba", " ", " ", "\n", "\x0b"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5), st.sampled_from([pa.string(), pa.large_string()]))
def test_ngram_hashes_are_consistent_and_collision_free(texts, n, arrow_type):
    hashes = hash_ngrams(
        hash_words(pa.array(["skipped", *texts], arrow_type)[1:], NOT_WHITESPACE), n
    )
    pairs = set()
    for text, (start, end) in zip(texts, pairwise(hashes.bounds), strict=True):
        words = (text or "").encode().split()
        ngrams = [
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        ]
        pairs.update(zip(ngrams, hashes.values[start:end].tolist(), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_batch_slices_cover_all_rows_within_size_limits():
    texts = pa.array(["aaa", "bb", None, "c" * 9, "", "", "", "", "d"])
    bounds = [
        (batch_slice.start, batch_slice.stop)
        for batch_slice in iter_batch_slices(texts, max_bytes=5, max_rows=4)
    ]
    assert bounds == [(0, 3), (3, 4), (4, 8), (8, 9)]


def test_hash_lookup_finds_only_known_hashes():
    hashes = mix64(np.arange(50_000, dtype=np.uint64))
    known_hashes = np.sort(hashes[::100])
    match_indices, lookup_indices = HashLookup(known_hashes).find(hashes)
    assert (
        match_indices.tolist() == list(range(0, 50_000, 100))
        and (known_hashes[lookup_indices] == hashes[match_indices]).all()
    )
    assert len(HashLookup(known_hashes[:0]).find(hashes)[0]) == 0
