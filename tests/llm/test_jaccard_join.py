"""Tests that the shingle-based Jaccard join matches a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit

from linehouse.llm import jaccard_join, queries, sql
from linehouse.llm.jaccard_join import drop_near_duplicates, link_documents
from linehouse.llm.occurrence import divide_skip, merge_skip
from linehouse.operators.joins import BROADCAST_LIMIT_CONF_KEY
from tests.building import collect_multiset
from tests.comparing import assert_matches_sql
from tests.llm.corpus import make_documents, make_numbered_documents, words

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard_join(
    texts: list[str | None], n: int = 5, percent: int = 75
) -> Counter:
    token_lists = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[i : i + n])
            for i in range(max(len(tokens) - n + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]
    components, n_links = list(range(len(texts))), Counter()
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= percent * len(shingles[left] | shingles[right]):
            n_links.update([left, right])
            low, high = sorted([components[left], components[right]])
            if low != high:
                components = [
                    low if component == high else component for component in components
                ]
    return Counter(
        (doc_id, len(shingles[doc_id]), components[doc_id], n_links[doc_id])
        for doc_id in range(len(texts))
    )


def apply_random_edits(rng: Random, original: list[str], n_edits: int) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def generate_overlapping_texts(seed: int) -> list[str | None]:
    """Generate loose and tight clusters near the threshold, a sliding-window chain, shared passages and short texts."""
    rng, texts = Random(seed), []
    for cluster_size, length, max_edits in [
        (90, 100, 4),
        (70, 150, 1),
        (12, 40, 2),
        (3, 400, 12),
        (2, 9, 1),
    ]:
        original = words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(cluster_size)
        ]
    chain_words = words(rng, 400)
    shared_passage = words(rng, 60)
    texts += [chain_words[start : start + 80] for start in range(0, 320, 8)]
    texts += [
        shared_passage + words(rng, rng.choice([3, 8, 12, 90])) for _ in range(40)
    ]
    texts += [rng.choices("ab", k=rng.randint(1, 12)) for _ in range(60)]
    joined_texts = [rng.choice([" ", "\t\n"]).join(text) for text in texts]
    joined_texts += ["A b", "a  B", "É", "é", "", " ", None, None]
    return rng.sample(joined_texts, len(joined_texts))


@pytest.mark.parametrize("seed", range(20))
def test_merge_skip_and_divide_skip_match_brute_force_counts(seed):
    rng = np.random.default_rng(seed)
    posting_lists = [
        (
            np.sort(rng.choice(3000, rng.choice([1, 3, 40, 2000]), replace=False)),
            int(rng.integers(1, 4)),
        )
        for _ in range(rng.integers(1, 25))
    ]
    weights = sum(
        np.bincount(ids, minlength=3000) * weight for ids, weight in posting_lists
    )
    for threshold in range(1, weights.max() + 2, 2):
        matched_ids, matched_weights = merge_skip(posting_lists, threshold)
        assert matched_ids.tolist() == np.flatnonzero(weights >= threshold).tolist()
        assert (matched_weights == weights[matched_ids]).all()
        min_weights = threshold + rng.integers(-1, 3, size=2500)
        assert (
            sorted(divide_skip(posting_lists, min_weights))
            == np.flatnonzero(weights[:2500] >= min_weights).tolist()
        )


@pytest.mark.parametrize(
    ("n", "percent", "block_sets"),
    [(5, 75, 1024), (5, 75, 16), (2, 40, 30), (5, 100, 1024)],
)
def test_components_and_link_counts_match_brute_force(spark, n, percent, block_sets):
    texts = generate_overlapping_texts(block_sets + percent)
    linked_df = link_documents(
        make_numbered_documents(spark, texts).repartition(3), n, percent, block_sets
    )
    assert collect_multiset(linked_df, *RESULT_COLUMNS) == brute_force_jaccard_join(
        texts, n, percent
    )


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_on_search(cell, *args):
        raise AssertionError(f"{len(cell)} sets were searched")

    monkeypatch.setattr(jaccard_join, "_search_cell", fail_on_search)
    text = concat_ws(" ", lit(" ".join(words(Random(2), 60))), "id")
    docs = spark.range(0, 20_000, 1, 4).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    assert collect_multiset(link_documents(docs), *RESULT_COLUMNS[1:]) == {
        (57, 0, 19_999): 20_000
    }


def test_duplicate_rows_are_not_linked_by_shared_footer_alone(spark):
    rng = Random(3)
    footer = words(rng, 60)
    texts = [" ".join(words(rng, count) + footer) for count in [100] * 8 + [2] * 3]
    docs = make_numbered_documents(spark, texts)
    expected = Counter(
        (doc_id % len(texts), *rest)
        for doc_id, *rest in brute_force_jaccard_join(texts * 2)
    )
    assert (
        collect_multiset(link_documents(docs.union(docs).coalesce(1)), *RESULT_COLUMNS)
        == expected
    )


def test_default_similarity_threshold_is_75_percent_inclusive(spark):
    tokens = words(Random(1), 12)
    linked_df = link_documents(
        make_numbered_documents(
            spark, [" ".join(tokens[:size]) for size in (12, 10, 8)]
        )
    )
    assert collect_multiset(linked_df, *RESULT_COLUMNS) == Counter(
        [(0, 8, 0, 1), (1, 6, 0, 1), (2, 4, 2, 0)]
    )


def test_handles_null_and_duplicate_ids_with_broadcast_disabled(spark, settings):
    settings(
        {BROADCAST_LIMIT_CONF_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    rows = [
        (None, "a"),
        (5, "A"),
        (5, "b"),
        (3, "c"),
        (3, "c"),
        (None, "d"),
        (8, ""),
        (8, ""),
        (9, None),
    ]
    docs = make_documents(
        spark, ({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    )
    expected = [
        (5, 1),
        (5, 1),
        (5, 0),
        (3, 1),
        (3, 1),
        (None, 0),
        (8, 0),
        (8, 0),
        (9, 0),
    ]
    actual = collect_multiset(link_documents(docs), "doc_id", "component_id", "n_links")
    assert actual == Counter(row[:1] + result for row, result in zip(rows, expected))
    assert collect_multiset(drop_near_duplicates(docs), "doc_id", "text") == Counter(
        set(rows[1:])
    )


def test_deduplication_keeps_smallest_id_per_component(spark):
    texts = generate_overlapping_texts(5)
    expected_ids = {component for _, _, component, _ in brute_force_jaccard_join(texts)}
    assert collect_multiset(
        drop_near_duplicates(make_numbered_documents(spark, texts)), "doc_id"
    ) == Counter(expected_ids)


def test_query_matches_reference_sql(spark, sample_tables):
    result = queries.near_duplicate_components(spark, sample_tables)
    assert_matches_sql(result, sql.NEAR_DUPLICATE_COMPONENTS, sample_tables)
