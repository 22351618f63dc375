"""A naive Bayes classifier of documents into domains, made of built-in functions only.

Each domain has its markers: tokens that are far likelier inside it than outside. Markers come in flocks, and counted
as independent evidence they would make every verdict certain. A text is therefore described by only a few levels:
roughly how many markers of each domain it has, and how varied its tokens are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_remove,
    ceil,
    col,
    count_if,
    exp,
    explode,
    greatest,
    ifnull,
    least,
    lit,
    log2,
    lower,
    posexplode,
    replace,
    transform,
    zip_with,
)

from linehouse.llm.frames import typed_literal, sample_labelled_docs, bind_once
from linehouse.operators.ranking import top_n_per_key
from linehouse.session import checkpoint_with_metrics

# A marker is at least so many times as frequent among its domain's examples as among the others.
_MIN_LIFT = 10
_MAX_FEATURE_LEVEL = 5


def tokenize(text: Column) -> Column:
    """The lower-case pieces between spaces, tabs and line ends. Punctuation stays on, as it tells of the domain."""
    spaced = lower(ifnull(text, lit("")))
    for separator in "\t\r\n":
        spaced = replace(spaced, lit(separator), lit(" "))
    return array_remove(F.split(spaced, " "), "")


@dataclass(frozen=True)
class DomainModel:
    """Per domain: its markers, the logarithm of its prior, and that of the chance of each feature's levels."""

    domains: tuple[str, ...]
    markers: list[list[str]]
    log_priors: list[float]
    log_chances: list[list[list[float]]]

    def posteriors(self, words: Column) -> Column:
        """The probability of each domain, in the order of ``domains``, for an array of ``tokens``."""

        def odds(levels: Column) -> Column:
            def of_domain(prior: Column, chances: Column) -> Column:
                return exp(
                    prior
                    + _array_sum(
                        zip_with(chances, levels, lambda chance, level: chance[level])
                    )
                )

            chances = typed_literal(self.log_chances, "array<array<array<double>>>")
            return zip_with(
                typed_literal(self.log_priors, "array<double>"), chances, of_domain
            )

        levels = bind_once(
            array_distinct(words),
            lambda terms: _levels(terms, F.size(words), self.markers),
        )
        return bind_once(
            bind_once(levels, odds),
            lambda all_odds: transform(
                all_odds, lambda own: own / _array_sum(all_odds)
            ),
        )


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = 8000,
    max_markers: int = 128,
) -> DomainModel:
    """Fit the model to ``labels``, which gives a ``doc_id`` one of the ``domains`` as its ``label``.

    It sees at most ``max_examples`` documents, chosen by a hash of their id, and keeps each domain's commonest
    markers. Other and null labels are ignored. A domain without examples is never predicted, unless none has any;
    then all are equally likely. An empty text has every feature at its lowest level.
    """
    sample = sample_labelled_docs(
        docs.select("doc_id", "text"),
        labels.filter(col("label").isin(*domains)),
        max_examples,
    )
    split = sample.select("label", tokenize(col("text")).alias("words"))
    by_domain = array(*(count_if(col("label") == domain) for domain in domains))
    examples, (sizes,) = checkpoint_with_metrics(
        split.select(
            "label",
            F.size("words").alias("length"),
            array_distinct("words").alias("terms"),
        ),
        by_domain,
    )

    counted = (
        examples.select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("overall"), by_domain.alias("counts"))
    )
    inside = col("inside")
    size = typed_literal(sizes, "array<long>")[col("domain")]
    is_marker = (inside > 1) & (
        inside * (sum(sizes) - size) >= _MIN_LIFT * (col("overall") - inside + 1) * size
    )
    candidates = counted.select(
        "*", posexplode("counts").alias("domain", "inside")
    ).filter(is_marker)
    chosen = (
        top_n_per_key(
            candidates, ["domain"], [inside.desc(), "term"], max_markers, "rank"
        )
        .coalesce(1)
        .collect()
    )
    markers = [
        sorted(row.term for row in chosen if row.domain == number)
        for number in range(len(domains))
    ]

    levels = examples.select(
        "label", posexplode(_levels(col("terms"), col("length"), markers))
    )
    seen = Counter(
        {
            tuple(row[:3]): row[3]
            for row in levels.groupBy(*levels.columns).count().coalesce(1).collect()
        }
    )
    features = range(len(markers) + 1)
    log_chances = [
        [
            _smoothed_log_probs(
                [
                    seen[domain, feature, level]
                    for level in range(_MAX_FEATURE_LEVEL + 1)
                ]
            )
            for feature in features
        ]
        for domain in domains
    ]
    log_priors = [
        math.log(size) if size else -math.inf if any(sizes) else 0.0 for size in sizes
    ]
    return DomainModel(tuple(domains), markers, log_priors, log_chances)


def _levels(terms: Column, length: Column, markers: list[list[str]]) -> Column:
    """The bit length of the number of each domain's markers among the distinct ``terms``, and then their variety."""
    counts = [
        log2(F.size(array_intersect(terms, typed_literal(own, "array<string>"))) + 1)
        for own in markers
    ]
    variety = _MAX_FEATURE_LEVEL * F.size(terms) / greatest(length, lit(1))
    return array(
        *(
            least(ceil(value), lit(_MAX_FEATURE_LEVEL)).cast("int")
            for value in [*counts, variety]
        )
    )


def _smoothed_log_probs(counts: list[int]) -> list[float]:
    return [math.log((count + 1 / len(counts)) / (sum(counts) + 1)) for count in counts]


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda total, number: total + number)
