"""Detect exact and edited copies of benchmark items in a corpus using seed-and-extend alignment.

A seed is a skip-gram: two words of an item with at most one word between them. An alignment's score only increases
when consecutive matched words form such a pair, so the seeds in a passage give an upper bound on its score. A single
pass runs Smith-Waterman on every passage whose bound reaches the leak threshold, so there are no false negatives.
Identical passages within a batch are aligned only once.
The corpus is neither shuffled nor persisted: the benchmark is sent to the tasks, split into blocks by size if large.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    flatten,
    ifnull,
    length,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    unhex,
    xxhash64,
    zeroifnull,
)

from linehouse.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    WordSpans,
    find_best_alignments,
)
from linehouse.llm.arrays import (
    GOLDEN_RATIO_64,
    HashLookup,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    value_counts,
)
from linehouse.llm.frames import unique_column_name
from linehouse.llm.texts import ALPHANUMERIC, RaggedHashes, make_text_udf, hash_words
from linehouse.operators.joins import measured
from linehouse.session import checkpoint, checkpoint_with_metrics

_LEAKS_SCHEMA = "array<struct<item_id long, score long, similarity double, first_word long, end_word long>>"
_MAX_PAIRS_PER_BATCH = 1 << 19
# Matches one character, plus its combining marks, from a script written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*"
)


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection thresholds. A match depends only on the text and the item, not on the passage's frequency.

    A matched word scores 2, and a substitution, insertion or deletion scores -1. A passage is a leak if it scores at
    least ``min_similarity`` times the score of an exact copy. This threshold is clamped between the scores of
    ``min_words`` and ``enough_words`` matched words, and never exceeds the score of the whole item.
    """

    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def required_scores(self, item_sizes: np.ndarray) -> np.ndarray:
        required_words = np.clip(
            self.min_similarity * item_sizes, self.min_words, self.enough_words
        )
        return MATCH * np.minimum(required_words, item_sizes)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a ``leaks`` column with one entry per ``benchmark`` item (``item_id``, ``text``) found in the text.

    Each entry has the ``item_id``, the ``score`` of the best passage, its ``similarity`` (1 for an exact copy),
    and its ``first_word`` and exclusive ``end_word``. Entries are sorted by item; clean or empty texts have none.
    Words are lowercased runs of letters and digits, or single characters in scripts written without spaces.
    Items are deduplicated and may have a null id. A single-word item matches wherever that word occurs.

    Each task holds about ``block_bytes`` of items. Each additional block costs another pass over the corpus, and only
    its leaks are checkpointed. They are joined back to the texts at the end, with a broadcast join if small enough.
    """
    return _with_leaks(docs, "leaks", benchmark, config, block_bytes)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak, leaving the remaining rows unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        _with_leaks(docs, leaks_col, benchmark, config, block_bytes)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    config: MatchConfig,
    block_bytes: int,
) -> DataFrame:
    digest = unhex(sha2("text", 256))
    empty_leaks = array().cast(_LEAKS_SCHEMA)
    leaks, checkpoints = empty_leaks, []
    for block_id, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_id:
            contaminated = docs.select("text", leaks.alias("leaks")).filter(
                size("leaks") > 0
            )
            checkpoints.append(
                checkpoint(
                    contaminated.select(digest.alias("digest"), "leaks").dropDuplicates(
                        ["digest"]
                    )
                )
            )
        leaks = make_text_udf(_BenchmarkIndex(block, config).leaks, _LEAKS_SCHEMA)(
            "text"
        )
    if not checkpoints:
        return docs.withColumn(output_col, sort_array(leaks))

    key_col = unique_column_name(docs, "digest")
    previous_col = unique_column_name(docs, "earlier")
    leaks_by_digest = (
        reduce(DataFrame.union, checkpoints)
        .groupBy("digest")
        .agg(flatten(collect_list("leaks")))
    )
    joined = docs.join(
        measured(leaks_by_digest.toDF(key_col, previous_col)),
        digest == col(key_col),
        "left",
    )
    return joined.withColumn(
        output_col, sort_array(concat(ifnull(previous_col, empty_leaks), leaks))
    ).drop(key_col, previous_col)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .filter(length("text") > 0)
        .distinct()
    )
    items, (n_bytes,) = checkpoint_with_metrics(
        items, zeroifnull(F.sum(octet_length("text")))
    )
    n_blocks = math.ceil(n_bytes / block_bytes)
    for block_id in range(n_blocks):
        block = (
            items.filter(pmod(xxhash64("item_id", "text"), n_blocks) == block_id)
            .coalesce(1)
            .toArrow()
        )
        if block.num_rows:
            yield block


def _tokenize_and_hash(texts: pa.Array) -> RaggedHashes:
    normalised = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " ")
    normalised = pc.replace_substring_regex(
        normalised, _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    return hash_words(pc.utf8_lower(normalised), ALPHANUMERIC)


def _hash_skipgrams(words: np.ndarray, distance: int) -> np.ndarray:
    """Hash each word with the word ``distance`` positions later. Distance 0 returns the word hashes unchanged."""
    return words[:-distance] * GOLDEN_RATIO_64 + words[distance:] if distance else words


def _max_step_gain(distance: int) -> int:
    """Return the maximum score gain from a match ``distance`` positions after the previous match."""
    return MATCH + max(MISMATCH, GAP) * max(distance - 1, 0)


class _SeedHits(NamedTuple):
    """Seed matches in a batch of texts: position in the flattened word array, seed id (``kinds``) and score gain."""

    positions: np.ndarray
    kinds: np.ndarray
    gains: np.ndarray


class _BenchmarkIndex:
    """Inverted index over one benchmark block. Each seed hash has one posting, with its gain, per item containing it."""

    def __init__(self, block: pa.Table, config: MatchConfig):
        self.ids = block["item_id"].combine_chunks()
        self.words = _tokenize_and_hash(block["text"].combine_chunks())
        self.required = np.ceil(config.required_scores(self.words.sizes)).astype(
            np.int64
        )
        word_to_item = offsets_to_segment_ids(self.words.bounds)
        seeds = []
        # Use unigram seeds for items where a single matched word reaches the threshold.
        is_unigram_seed = self.required[word_to_item] <= MATCH
        self.distances = (0, 1, 2) if is_unigram_seed.any() else (1, 2)
        for distance in self.distances:
            positions = np.flatnonzero(
                word_to_item[:-distance] == word_to_item[distance:]
                if distance
                else is_unigram_seed
            )
            hashes = _hash_skipgrams(self.words.values, distance)[positions]
            seeds.append(
                (
                    hashes,
                    word_to_item[positions],
                    np.full(len(positions), _max_step_gain(distance)),
                )
            )
        hashes, items, gains = map(np.concatenate, zip(*seeds))
        unique_hashes, seed_ids = np.unique(hashes, return_inverse=True)
        posting_keys, self.gains = _max_gain_by_key(
            seed_ids * len(self.ids) + items, gains
        )
        self.kinds, self.items = np.divmod(posting_keys, len(self.ids))
        self.lookup, self.kind_bounds = HashLookup(unique_hashes), find_run_offsets(
            self.kinds
        )

    def hits(self, words: RaggedHashes) -> _SeedHits:
        matches = []
        for distance in self.distances:
            positions, seed_ids = self.lookup.find(
                _hash_skipgrams(words.values, distance)
            )
            matches.append(
                (positions, seed_ids, np.full(len(seed_ids), _max_step_gain(distance)))
            )
        return _SeedHits(*map(np.concatenate, zip(*matches)))

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        words = _tokenize_and_hash(texts)
        hits = self.hits(words)
        matches = np.hstack(
            [
                self._best_passages(postings, hits, words)
                for postings in self._portions(hits)
            ]
        )
        text_ids, items, scores, starts, ends = matches[:, np.argsort(matches[0])]
        fields = {
            "item_id": self.ids.take(items),
            "score": scores,
            "similarity": scores / (MATCH * self.words.sizes[items]),
            "first_word": starts,
            "end_word": ends,
        }
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )

    def _portions(self, hits: _SeedHits) -> list[np.ndarray]:
        """Split the matched postings into batches at item boundaries to limit the (posting, hit) pairs per batch.

        Pair counts can explode: on a page of templated questions, every question hits every item with that template.
        """
        seed_ids, n_hits = value_counts(hits.kinds)
        n_postings = self.kind_bounds[seed_ids + 1] - self.kind_bounds[seed_ids]
        postings = concat_ranges(self.kind_bounds[seed_ids], n_postings)
        n_pairs = np.bincount(self.items[postings], np.repeat(n_hits, n_postings))
        batch_ids = (n_pairs.cumsum() // _MAX_PAIRS_PER_BATCH)[self.items[postings]]
        return [
            postings[batch_ids == batch_id] for batch_id in np.unique(batch_ids)
        ] or [postings]

    def _best_passages(
        self, postings: np.ndarray, hits: _SeedHits, words: RaggedHashes
    ) -> np.ndarray:
        """Return an array with one column per leak and five rows: text, item, score, start and end."""
        text_ids, items, starts, ends = self._passages(postings, hits, words)
        passages = WordSpans(
            words.values, words.bounds[text_ids] + starts, ends - starts
        )
        scores, match_starts, match_ends = self._alignments(items, passages)
        pair_keys = text_ids * len(self.ids) + items
        order = np.lexsort((-scores, pair_keys))
        best = order[find_run_offsets(pair_keys[order])[:-1]]
        best = best[scores[best] >= self.required[items[best]]]
        return np.stack(
            [text_ids, items, scores, starts + match_starts, starts + match_ends]
        )[:, best]

    def _alignments(self, items: np.ndarray, passages: WordSpans) -> np.ndarray:
        """Run ``find_best_alignments`` on each (item, passage) pair. Duplicate pairs reuse a single alignment."""
        words, starts, sizes = passages
        digests = (
            hashlib.sha256(words[start:end]).digest()
            for start, end in zip(starts, starts + sizes)
        )
        seen = {}
        first_idx = [
            seen.setdefault(pair, i)
            for i, pair in enumerate(zip(items.tolist(), digests))
        ]
        unique_idx, inverse = np.unique(
            np.array(first_idx, np.intp), return_inverse=True
        )
        item_spans = WordSpans(
            self.words.values,
            self.words.bounds[items[unique_idx]],
            self.words.sizes[items[unique_idx]],
        )
        return find_best_alignments(
            item_spans, WordSpans(words, starts[unique_idx], sizes[unique_idx])
        )[:, inverse]

    def _passages(
        self, postings: np.ndarray, hits: _SeedHits, words: RaggedHashes
    ) -> tuple[np.ndarray, ...]:
        """Return the text, item, start and end of each candidate passage whose hits could reach the item's threshold.

        An optimal alignment starts and ends on a hit, and scores at most its first match plus one gain per position.
        """
        n_postings = np.bincount(
            self.kinds[postings], minlength=len(self.lookup.ordered)
        )
        repeats = n_postings[hits.kinds]
        stride = len(words.values) + 1
        hit_postings = postings[
            concat_ranges(sizes_to_offsets(n_postings)[hits.kinds], repeats)
        ]
        keys = self.items[hit_postings] * stride + np.repeat(hits.positions, repeats)
        keys, gains = _max_gain_by_key(
            keys, np.minimum(self.gains[hit_postings], np.repeat(hits.gains, repeats))
        )
        items, starts = np.divmod(keys, stride)
        text_ids = offsets_to_segment_ids(words.bounds)[starts]

        # Beyond this length, gap penalties push the score below the threshold even if the whole item matches.
        max_lengths = (
            self.words.sizes + (MATCH * self.words.sizes - self.required) // -GAP
        )
        ends = np.minimum(starts + max_lengths[items], words.bounds[text_ids + 1])
        end_idx = np.searchsorted(keys, items * stride + ends)
        cumulative_gains = sizes_to_offsets(gains)
        candidates = np.flatnonzero(
            MATCH + cumulative_gains[end_idx] - cumulative_gains[:-1]
            >= self.required[items]
        )
        ends = np.minimum(
            ends[candidates], starts[end_idx[candidates] - 1] + self.distances[-1] + 1
        )
        text_ids = text_ids[candidates]
        items = items[candidates]
        starts = starts[candidates] - words.bounds[text_ids]
        ends = ends - words.bounds[text_ids]

        is_boundary = np.ones(len(candidates) + 1, bool)
        is_boundary[1:-1] = (
            (text_ids[1:] != text_ids[:-1])
            | (items[1:] != items[:-1])
            | (starts[1:] > ends[:-1])
        )
        return (
            text_ids[is_boundary[:-1]],
            items[is_boundary[:-1]],
            starts[is_boundary[:-1]],
            ends[is_boundary[1:]],
        )


def _max_gain_by_key(
    keys: np.ndarray, gains: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the maximum gain for each."""
    keys, gains = np.divmod(np.sort(keys * (MATCH + 1) + gains), MATCH + 1)
    last_idx = find_run_offsets(keys)[1:] - 1
    return keys[last_idx], gains[last_idx]
