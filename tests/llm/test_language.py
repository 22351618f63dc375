"""Tests for hyperdimensional n-gram profiles (binding and bundling) and language identification."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from linehouse.llm import queries
from linehouse.llm.language import (
    NgramEncoder,
    identify_languages,
    filter_by_language,
    fit_language_model,
)
from tests.building import collect_multiset
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    make_documents,
    make_numbered_documents,
    words,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = (
        {"text": " ".join(words(rng, 50, lang)), "lang": lang}
        for lang in list(SYLLABLES) * 20
    )
    return fit_language_model(make_documents(spark, rows))


@pytest.mark.parametrize("n", [1, 3, 4])
def test_profile_equals_sum_of_bound_letter_vectors(n):
    encoder = NgramEncoder(dimensions=128, n=n)
    rng = Random(n)
    texts = [
        "Ab, ÇA!",
        "",
        "7",
        "".join(chr(0x4E00 + rng.randrange(9000)) for _ in range(9000)),
    ]

    def encode_letter(letter: str, shift: int) -> np.ndarray:
        signs = 1 - 2 * np.unpackbits(
            encoder.letter_bits(np.array([ord(letter)]))
        ).astype(int)
        return np.roll(signs, 8 * shift)

    for text, profile in zip(
        texts, encoder.profiles(pa.array(texts), np.arange(len(texts)))
    ):
        padded = (
            " " * n + "".join(c.lower() if c.isalpha() else " " for c in text) + " " * n
        )
        ngrams = [
            padded[i : i + n]
            for i in range(len(padded) - n)
            if padded[i + n // 2] != " "
        ]
        ngram_vectors = (
            np.prod([encode_letter(c, n - 1 - i) for i, c in enumerate(ngram)], axis=0)
            for ngram in ngrams
        )
        assert (profile == sum(ngram_vectors)).all()


def test_identifies_language_of_short_unseen_texts(spark, model):
    rng, languages = Random(1), list(SYLLABLES) * 30
    texts = [" ".join(words(rng, 4, lang)).upper() + "!!" for lang in languages]
    assert (
        collect_by_doc_id(
            identify_languages(make_numbered_documents(spark, texts), model),
            "lang_pred",
        )
        == languages
    )


def test_filters_out_unknown_scripts_and_unselected_languages(spark, model):
    rng = Random(2)
    ideographs = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(300))
    docs = make_numbered_documents(
        spark,
        [
            *(" ".join(words(rng, 9, lang)) for lang in SYLLABLES),
            ideographs,
            "12 34",
            None,
        ],
    )
    assert set(collect_multiset(filter_by_language(docs, model), "doc_id")) == {0, 1, 2}
    assert set(
        collect_multiset(filter_by_language(docs, model, ["south", "und"]), "doc_id")
    ) == {1}


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    tied_docs = make_documents(
        spark, [{"text": "same words", "lang": lang} for lang in ("b", "a", None)]
    )
    assert collect_multiset(
        identify_languages(tied_docs, fit_language_model(tied_docs)),
        "lang_pred",
        "score",
    ) == {("a", 1.0): 3}
    empty_model = fit_language_model(
        make_documents(spark, [{"text": "123", "lang": "a"}])
    )
    assert collect_multiset(
        identify_languages(tied_docs, empty_model), "lang_pred", "score"
    ) == {("und", 0.0): 3}
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(tied_docs, max_languages=1)


def test_held_out_accuracy(spark, sample_tables):
    docs = queries.read_table(spark, sample_tables, "documents")
    held_out_df = (
        queries.language_predictions(spark, sample_tables)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    outcome_counts = collect_multiset(
        held_out_df.select((col("lang") == col("lang_pred")).alias("right")), "right"
    )
    assert (
        0.2 < outcome_counts.total() / docs.count() < 0.3
        and outcome_counts[True] >= 0.98 * outcome_counts.total()
    )
