"""Language identification with hyperdimensional profiles.

Each letter maps to a fixed random bipolar vector. An n-gram is encoded by binding its letter vectors: each is
rotated by its distance from the end of the n-gram, then all are multiplied element-wise. A profile bundles (sums)
the vectors of all n-grams in a text, or in all texts of a language. The method is from Joshi, Halseth
and Kanerva, "Language Geometry using Random Indexing" (2016).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from linehouse.llm.arrays import GOLDEN_RATIO_64, mix64
from linehouse.llm.frames import unique_column_name, with_struct_fields
from linehouse.llm.memory import map_batches
from linehouse.llm.texts import iter_batch_slices, make_text_udf

UNDETERMINED = "und"
_PREDICTION_SCHEMA = "lang_pred string, score double"
_SPACE_CODE = ord(" ")
_NGRAMS_PER_BATCH = 8192


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes texts as profile vectors of size ``dimensions`` (a multiple of 64) using character ``n``-grams."""

    dimensions: int = 1024
    n: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 64 or self.dimensions % 64 or self.n < 1:
            raise ValueError(
                "dimensions must be a positive multiple of 64, and n at least 1"
            )

    def letter_bits(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's vector as packed bits, where a set bit represents -1."""
        keys = mix64(code_points.astype(np.uint64) + np.uint64(self.seed << 32))
        return mix64(
            keys[:, None]
            + np.arange(self.dimensions // 64, dtype=np.uint64) * GOLDEN_RATIO_64
        ).view(np.uint8)

    def profiles(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Return one profile per group, where ``group_ids`` gives the zero-based group of each text."""
        letters, starts, text_ids = self._ngrams(texts)
        windows = np.lib.stride_tricks.sliding_window_view(letters, self.n)
        hashes = np.zeros(len(windows), np.uint64)
        for position in range(self.n):
            hashes *= GOLDEN_RATIO_64
            hashes += windows[:, position]
        encoded = pa.array(hashes[starts]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        ngram_starts = np.empty(len(encoded.dictionary), np.int64)
        ngram_starts[ngram_ids] = starts

        # Bundling is linear, so each distinct n-gram is encoded once and weighted by its counts.
        n_groups = group_ids.max() + 1
        flat_idx = ngram_ids * np.int64(n_groups) + group_ids[text_ids]
        profiles = np.zeros((n_groups, self.dimensions))
        for offset in range(0, len(ngram_starts), _NGRAMS_PER_BATCH):
            vectors = self._bound(
                windows[ngram_starts[offset : offset + _NGRAMS_PER_BATCH]]
            )
            batch_flat_idx = (
                flat_idx[(ngram_ids >= offset) & (ngram_ids < offset + len(vectors))]
                - offset * n_groups
            )
            counts = np.bincount(
                batch_flat_idx, minlength=len(vectors) * n_groups
            ).reshape(-1, n_groups)
            profiles += counts.astype(np.float32).T @ vectors
        return profiles

    def _ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return lowercased code points (non-letters become spaces), and each n-gram's start and text index."""
        padding = " " * self.n
        padded = [padding + text + padding for text in texts.to_pylist()]
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        lowercase_table = np.full(code_points.max() + 1, _SPACE_CODE, np.uint32)
        for character in map(chr, np.flatnonzero(np.bincount(code_points))):
            if character.isalpha():
                lowercase_table[ord(character)] = ord(character.lower()[0])
        letters = lowercase_table[code_points]
        # Keep only n-grams centred on a letter, so a run of punctuation has no more weight than a single space.
        starts = np.flatnonzero(letters != _SPACE_CODE) - self.n // 2
        return (
            letters,
            starts,
            np.repeat(np.arange(len(padded)), [len(text) for text in padded])[starts],
        )

    def _bound(self, ngrams: np.ndarray) -> np.ndarray:
        alphabet, letter_ids = np.unique(ngrams, return_inverse=True)
        letter_bits = self.letter_bits(alphabet)
        letter_ids = letter_ids.reshape(ngrams.shape)
        bits = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for position in range(self.n):
            bits ^= np.roll(letter_bits, self.n - 1 - position, axis=1)[
                letter_ids[:, position]
            ]
        return (1 - 2 * np.unpackbits(bits, axis=1).view(np.int8)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier: languages in alphabetical order, each with a unit-norm row in ``prototypes``."""

    encoder: NgramEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        profiles = _normalise_rows(self.encoder.profiles(texts, np.arange(len(texts))))
        similarities = np.column_stack(
            [
                profiles @ self.prototypes.T,
                np.where(profiles.any(axis=1), -np.inf, np.inf),
            ]
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            similarities.argmax(axis=1)
        )
        scores = similarities[:, :-1].max(axis=1, initial=0).clip(max=1).round(9)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame, encoder: NgramEncoder = NgramEncoder(), max_languages: int = 1000
) -> LanguageModel:
    """Fit one prototype per ``lang`` by summing the profiles of its texts.

    Rows with a null ``lang`` or no letters are ignored. Each task pre-aggregates to one profile per language,
    so a dominant language causes no skew. Raises ``ValueError`` for more than ``max_languages`` distinct labels.
    """

    def aggregate_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(encoder.dimensions, np.int64)
        )
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            labels = chunk["lang"].dictionary_encode()
            profiles = encoder.profiles(chunk["text"], labels.indices.to_numpy())
            for language, profile in zip(labels.dictionary.to_pylist(), profiles):
                totals[language] += profile.astype(np.int64)
        for language, profile in totals.items():
            if profile.any():
                yield pa.record_batch({"lang": [language], "profile": [profile]})

    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    partial_sums = map_batches(
        labelled, aggregate_profiles, "lang string, profile array<long>"
    ).select("lang", posexplode("profile"))
    sums = partial_sums.groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    prototypes = sums.groupBy("lang").agg(
        sort_array(collect_list(struct("pos", "total")))["total"]
    )
    prototype_rows = sorted(prototypes.limit(max_languages + 1).collect())
    if len(prototype_rows) > max_languages:
        raise ValueError(f"The column lang holds more than {max_languages} languages")
    profiles = np.array([profile for _, profile in prototype_rows], float).reshape(
        -1, encoder.dimensions
    )
    return LanguageModel(
        encoder,
        tuple(language for language, _ in prototype_rows),
        _normalise_rows(profiles),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language of the nearest prototype, and ``score``, its cosine similarity floored at 0.

    Ties are broken alphabetically. Texts with no letters get ``und`` with a score of 0, as do all texts
    if the model has no languages.
    """
    return with_struct_fields(
        docs, make_text_udf(model.predict, _PREDICTION_SCHEMA)("text")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``languages`` (default: all the model's languages).

    Drops texts with no letters or with a cosine similarity below ``min_score``, such as those in an unknown script.
    The default threshold is three standard deviations of the similarity between unrelated 1,024-dimensional profiles.
    """
    prediction_col = unique_column_name(docs, "prediction")
    language = col(prediction_col)["lang_pred"]
    score = col(prediction_col)["score"]
    is_allowed = language.isin(
        list(model.languages) if languages is None else languages
    ) & (language != UNDETERMINED)
    predictions = docs.withColumn(
        prediction_col, make_text_udf(model.predict, _PREDICTION_SCHEMA)("text")
    )
    return predictions.filter(is_allowed & (score >= min_score)).drop(prediction_col)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
