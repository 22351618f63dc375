"""Tests comparing spot signatures and matches with a brute-force Python reference implementation."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql.functions import col

from linehouse.llm.spot_signatures import (
    SpotSignatureExtractor,
    _candidates,
    _deduplicate_sets,
    find_matches,
    jaccard_similarity,
    with_fingerprints,
)
from tests.building import collect_multiset
from tests.llm.corpus import (
    collect_by_doc_id,
    make_numbered_documents,
    generate_prose,
    words,
)


def plain_signatures(
    text: str | None, spotter: SpotSignatureExtractor = SpotSignatureExtractor()
) -> set:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    stopwords = set(spotter.common_words)
    signatures = set()
    for i, word in enumerate(tokens):
        window = tokens[i : i + spotter.max_gap + 1]
        is_gap = len(window) > spotter.max_gap and not stopwords & set(window)
        if word not in stopwords and (i == 0 or tokens[i - 1] in stopwords or is_gap):
            content_words = [token for token in tokens[i:] if token not in stopwords]
            signatures.add(
                (
                    *tokens[max(i - 1, 0) : i],
                    *content_words[:: spotter.distance][: spotter.chain_length],
                )
            )
    return signatures or set(tokens)


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def generate_similar_texts(seed: int) -> list[str | None]:
    rng, texts = Random(seed), []
    for _ in range(6):
        original = generate_prose(rng, rng.choice([15, 60, 200])).split()
        for _ in range(8):
            prefix = original[
                : round(len(original) * rng.choice([1, 1, 0.9, 0.8, 0.5, 0.1]))
            ]
            texts.append(
                " ".join(prefix) + rng.choice(["", ". ", " " + generate_prose(rng, 6)])
            )
    return [*texts, " | ".join(words(rng, 40)), "Of the, A.", "one", "", None]


@pytest.mark.parametrize(
    "spotter",
    [
        SpotSignatureExtractor(),
        SpotSignatureExtractor(("of",), chain_length=3, distance=2, max_gap=4),
    ],
)
def test_jaccard_similarity_matches_reference_implementation(spark, spotter):
    texts = generate_similar_texts(0)
    pairs_df = spark.createDataFrame(
        list(zip(range(len(texts)), texts, texts[1:])), ["doc_id", "one", "other"]
    )
    signatures_df = pairs_df.select(
        "doc_id",
        *(spotter.signatures(col(name)).alias(name) for name in ("one", "other")),
    )
    similarities = collect_by_doc_id(
        signatures_df.withColumn(
            "near", jaccard_similarity(col("one"), col("other"), 0.3)
        ),
        "near",
    )
    signature_sets = [plain_signatures(text, spotter) for text in texts]
    for similarity, left, right in zip(
        similarities, signature_sets, signature_sets[1:]
    ):
        is_pruned = min(len(left), len(right)) < 0.3 * max(len(left), len(right))
        assert similarity == (0 if is_pruned else pytest.approx(jaccard(left, right)))


@pytest.mark.parametrize("threshold", [0.4, 0.75, 1.0])
def test_pruning_preserves_all_matches(spark, threshold, capsys):
    texts = generate_similar_texts(1)
    docs_df = with_fingerprints(make_numbered_documents(spark, texts))
    signature_sets = list(map(plain_signatures, texts))
    matches_df = find_matches(
        docs_df.filter("doc_id % 4 = 0"), docs_df.union(docs_df), threshold
    )
    scores = {
        (p, d): jaccard(signature_sets[p], signature_sets[d])
        for p in range(0, len(texts), 4)
        for d in range(len(texts))
        if signature_sets[p]
    }
    assert collect_multiset(matches_df) == {
        (*pair, score): 1 for pair, score in scores.items() if score >= threshold
    }
    matches_df.explain()
    assert not re.search("Python|Cartesian|NestedLoop", capsys.readouterr().out)


def test_shared_footer_adds_no_candidate_pairs(spark):
    rng = Random(2)
    footer = generate_prose(rng, 60, "south")
    pages_df = with_fingerprints(
        make_numbered_documents(
            spark, [f"{generate_prose(rng, 100)} {footer}" for _ in range(200)]
        )
    )
    probe_sets_df, doc_sets_df = (
        _deduplicate_sets(pages_df, side)[1] for side in ("probe", "doc")
    )
    pairs = collect_multiset(_candidates(probe_sets_df, doc_sets_df, 0.75))
    assert len(pairs) == 200 and all(probe == doc for probe, doc in pairs)


def test_fingerprint_ignores_case_punctuation_and_navigation_menu(spark):
    article = "The cat sat on a warm mat while the dog slept soundly"
    texts = [
        article,
        article.upper().replace(" ", ",\n"),
        f"{article} Home | News | Login",
        f"{article} in a box",
    ]
    baseline, *variants = collect_by_doc_id(
        with_fingerprints(make_numbered_documents(spark, texts)), "fingerprint"
    )
    assert re.fullmatch("[0-9A-F]{24}", baseline) and [
        variant == baseline for variant in variants
    ] == [True, True, False]
