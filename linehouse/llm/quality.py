"""Score document quality with a factorisation machine.

Each document is a sparse feature vector of text statistics, hashed words and hashed metadata. The model
captures all pairwise feature interactions, so it can learn, for example, that a small vocabulary indicates low
quality in a short text but not in a long one.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, expr, lit, pmod

from linehouse.llm.arrays import offsets_to_segment_ids, value_counts
from linehouse.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorisation_machine,
)
from linehouse.llm.frames import sample_labelled_docs
from linehouse.llm.texts import (
    NOT_WHITESPACE,
    RaggedHashes,
    make_text_udf,
    to_utf8_buffer,
    hash_words,
)

# Character classes whose frequencies are used as features. Two extra classes cover other ASCII and non-ASCII bytes.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"",
    "!?",
)
_N_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 2
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES)
            if chr(byte) in chars
        ),
        _N_CHARACTER_CLASSES - 1 - (byte < 128),
    )
    for byte in range(256)
)
_N_STATISTICS = _N_CHARACTER_CLASSES + 5
_METADATA_BUCKETS = 1024
_MAX_Z_SCORE = 4


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with its feature extraction and scaling parameters."""

    machine: FactorisationMachine
    word_buckets: int
    metadata: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray

    def score(self, texts: pa.Array, metadata: pa.ListArray) -> pa.Array:
        features = _standardise(
            _extract_features(texts, metadata, self.word_buckets),
            self.means,
            self.deviations,
        )
        return pa.array(self.machine.probabilities(features))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    max_examples: int = 8000,
    word_buckets: int = 8192,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit the model to ``labels``, which maps ``doc_id`` to a ``label`` of 1 (good) or 0.

    ``metadata`` lists SQL expressions over ``docs``; each distinct value, including null, is a category. Training
    uses at most ``max_examples`` labelled documents, sampled by ID hash. Executors reduce each document
    to at most ``word_buckets`` word counts, which bounds the data collected to the driver.
    """
    with_metadata = docs.select(
        "doc_id", "text", _hash_metadata(metadata).alias("metadata")
    )
    features_udf = make_text_udf(
        partial(_extract_feature_lists, word_buckets),
        "columns array<int>, values array<float>",
    )
    sample = sample_labelled_docs(with_metadata, labels, max_examples)
    examples = sample.select(
        "doc_id",
        col("label").cast("double"),
        features_udf("text", "metadata").alias("row"),
    ).toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])

    columns, values = examples["row"].combine_chunks().flatten()
    features = SparseRows(
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        columns.offsets.to_numpy(),
    )
    statistics = (
        features.values[_statistic_indices(features)]
        if examples.num_rows
        else np.zeros((1, _N_STATISTICS))
    )
    means = statistics.mean(axis=0)
    deviations = statistics.std(axis=0) + 0.01
    n_features = _N_STATISTICS + _METADATA_BUCKETS + word_buckets
    machine = fit_factorisation_machine(
        _standardise(features, means, deviations),
        examples["label"].to_numpy(),
        n_features,
        training,
    )
    return QualityModel(machine, word_buckets, tuple(metadata), means, deviations)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if the score is at least 0.5.

    Empty texts are scored on their all-zero statistics. A model trained on no examples always scores 0.5.
    """
    scored = docs.withColumn(
        "score",
        make_text_udf(model.score, "double")("text", _hash_metadata(model.metadata)),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _hash_metadata(expressions: Sequence[str]) -> Column:
    hashes = (
        F.hash(lit(expression), expr(expression).cast("string"))
        for expression in expressions
    )
    return array_distinct(
        array(*(pmod(value, _METADATA_BUCKETS) for value in hashes)).cast("array<int>")
    )


def _extract_features(
    texts: pa.Array, metadata: pa.ListArray, word_buckets: int
) -> SparseRows:
    """Build sparse rows of text statistics, one-hot categories and L2-normalised word features, in that order."""
    words = hash_words(pc.utf8_lower(texts), NOT_WHITESPACE)
    flat_indices, counts = value_counts(
        offsets_to_segment_ids(words.bounds) * word_buckets
        + (words.values % word_buckets).astype(np.int64)
    )
    text_ids, buckets = np.divmod(flat_indices, word_buckets)
    term_frequencies = counts / words.sizes[text_ids]
    statistics = _compute_text_statistics(texts, words, text_ids, term_frequencies)
    categories = metadata.flatten().to_numpy()
    feature_blocks = (
        (*np.indices(statistics.shape).reshape(2, -1), statistics.ravel()),
        (
            metadata.value_parent_indices().to_numpy(),
            _N_STATISTICS + categories,
            np.ones(len(categories)),
        ),
        (
            text_ids,
            _N_STATISTICS + _METADATA_BUCKETS + buckets,
            np.sqrt(term_frequencies),
        ),
    )
    rows, columns, values = (np.concatenate(arrays) for arrays in zip(*feature_blocks))
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(len(texts) + 1))
    return SparseRows(
        columns[order].astype(np.int32), values[order].astype(np.float32), offsets
    )


def _compute_text_statistics(
    texts: pa.Array,
    words: RaggedHashes,
    text_ids: np.ndarray,
    term_frequencies: np.ndarray,
) -> np.ndarray:
    """Compute each text's character class frequencies, word count, mean word length and three repetition metrics."""
    data, offsets = to_utf8_buffer(texts)
    n_texts = len(texts)
    n_bytes = np.diff(offsets) - 1
    n_words = np.maximum(words.sizes, 1)
    flat_indices = offsets_to_segment_ids(
        offsets
    ) * _N_CHARACTER_CLASSES + np.frombuffer(
        data.translate(_BYTE_CLASS_TABLE), np.uint8
    )
    class_counts = np.bincount(
        flat_indices, minlength=n_texts * _N_CHARACTER_CLASSES
    ).reshape(n_texts, _N_CHARACTER_CLASSES)
    class_counts[:, _BYTE_CLASS_TABLE[ord(" ")]] -= 1
    word_text_ids = offsets_to_segment_ids(words.bounds)
    repeats_previous = (words.values[1:] == words.values[:-1]) & (
        word_text_ids[1:] == word_text_ids[:-1]
    )
    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(n_bytes, 1)[:, None]),
            np.log1p(words.sizes),
            np.log1p(n_bytes / n_words),
            np.bincount(text_ids, minlength=n_texts) / n_words,
            np.sqrt(np.bincount(text_ids, term_frequencies**2, n_texts)),
            np.bincount(word_text_ids[1:][repeats_previous], minlength=n_texts)
            / n_words,
        ]
    )


def _extract_feature_lists(
    word_buckets: int, texts: pa.Array, metadata: pa.ListArray
) -> pa.StructArray:
    features = _extract_features(texts, metadata, word_buckets)
    lists = [
        pa.ListArray.from_arrays(features.bounds, entries)
        for entries in (features.columns, features.values)
    ]
    return pa.StructArray.from_arrays(lists, ["columns", "values"])


def _statistic_indices(features: SparseRows) -> np.ndarray:
    return features.bounds[:-1, None] + np.arange(_N_STATISTICS)


def _standardise(
    features: SparseRows, means: np.ndarray, deviations: np.ndarray
) -> SparseRows:
    values = features.values.copy()
    indices = _statistic_indices(features)
    values[indices] = ((values[indices] - means) / deviations).clip(
        -_MAX_Z_SCORE, _MAX_Z_SCORE
    )
    return features._replace(values=values)
