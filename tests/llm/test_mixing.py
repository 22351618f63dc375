"""Tests that fitted sampling rates meet domain and source targets as closely as the rate bounds allow."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import array, lit

from linehouse.llm import queries
from linehouse.llm.domains import DomainModel, fit_domain_model
from linehouse.llm.mixing import (
    MixtureConfig,
    fit_sampling_rates,
    sample_mixture,
    compute_tempered_shares,
)
from linehouse.operators.joins import BROADCAST_LIMIT_CONF_KEY
from tests.building import collect_multiset, collect_dicts
from tests.llm.corpus import make_documents, make_numbered_documents, words

DOMAIN_KEYWORDS = {
    "law": ["whereas", "hereby", "court"],
    "code": ["def", "return", "import"],
}


@pytest.fixture(scope="module")
def docs(spark):
    """Build a skewed corpus: about 3/4 law and 2/3 from one source. ``lang`` holds the ground-truth domain."""
    rng, rows = Random(0), []
    for doc_id in range(600):
        domain = rng.choice(["law", "law", "law", "code"])
        text = " ".join(
            words(rng, rng.randint(10, 60))
            + rng.choices(DOMAIN_KEYWORDS[domain], k=rng.randint(2, 5))
        )
        source = rng.choice(["hot"] * 4 + ["cold", None])
        rows.append({"doc_id": doc_id, "text": text, "lang": domain, "source": source})
    return make_documents(spark, rows)


@pytest.fixture(scope="module")
def model(docs):
    return fit_domain_model(
        docs,
        docs.filter("doc_id < 200").selectExpr("doc_id", "lang AS label"),
        list(DOMAIN_KEYWORDS),
    )


def expected_shares(rows: list[dict]) -> Counter:
    """Return the expected sampled tokens per domain and source, as a fraction of all corpus tokens."""
    shares = Counter()
    n_tokens = sum(row["n_tokens"] for row in rows)
    for row in rows:
        for group, membership in [*row["posteriors"], (row["source"], 1)]:
            shares[group] += row["rate"] * row["n_tokens"] * membership / n_tokens
    return shares


def test_rates_meet_both_domain_and_source_targets(docs, model, capsys):
    rates_df = fit_sampling_rates(
        docs,
        model,
        MixtureConfig({"law": 1, "code": 3}, {"hot": 0.3, "cold": 0.5}, size=2),
    )
    rows = collect_dicts(rates_df.join(docs.drop("source"), "doc_id"))
    targets = {"law": 0.5, "code": 1.5, "hot": 0.6, "cold": 1.0, None: 0.4}
    assert expected_shares(rows) == pytest.approx(targets, abs=0.01)
    assert all(
        row["rate"] >= 0 and abs(row["n_copies"] - row["rate"]) < 1 for row in rows
    )
    assert all(row["n_tokens"] == len(row["text"].split()) for row in rows)
    assert all(
        dict(row["posteriors"])[row["lang"]] > 0.5
        for row in rows
        if row["doc_id"] >= 200
    )
    rates_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_soft_membership_rates_match_linear_system_solution(spark):
    neutral = [0.0] * 6
    informative = [0.0] + [math.log(3)] * 5
    log_likelihoods = [[informative, neutral, neutral], [neutral, informative, neutral]]
    soft_model = DomainModel(("x", "y"), [["a"], ["b"]], [0.0, 0.0], log_likelihoods)
    rows = collect_dicts(
        fit_sampling_rates(
            make_numbered_documents(spark, ["a", "b"]),
            soft_model,
            MixtureConfig({"x": 0.6, "y": 0.4}),
        ).orderBy("doc_id")
    )
    assert dict(rows[0]["posteriors"]) == pytest.approx({"x": 0.75, "y": 0.25})
    assert [row["rate"] for row in rows] == pytest.approx([1.4, 0.6], abs=0.001)


def test_unreachable_target_saturates_at_max_rate(docs, model):
    rates_df = fit_sampling_rates(
        docs, model, MixtureConfig({"law": 1, "code": 4}, size=1, max_rate=1)
    )
    rows = collect_dicts(rates_df.join(docs.drop("source"), "doc_id"))
    code_rates = [row["rate"] for row in rows if row["lang"] == "code"]
    assert min(code_rates) == max(code_rates) == 1 and expected_shares(rows)[
        "law"
    ] == pytest.approx(0.2, abs=0.01)


def test_upsampling_and_downsampling_are_deterministic(docs, model):
    mixture = MixtureConfig({"law": 1, "code": 1})
    sampled_rows = collect_multiset(sample_mixture(docs, model, mixture))
    assert (
        collect_multiset(sample_mixture(docs.repartition(7), model, mixture))
        == sampled_rows
    )
    assert (
        set(sampled_rows) < set(collect_multiset(docs))
        and max(sampled_rows.values()) > 1
    )
    token_counts = Counter()
    for (_, text, domain, _, _), n_copies in sampled_rows.items():
        token_counts[domain] += n_copies * len(text.split())
    assert token_counts["code"] / token_counts.total() == pytest.approx(0.5, abs=0.04)


def test_tempering_flattens_shares_and_reserves_share_for_null_source(spark):
    sizes = {"a": 900, "b": 100, "c": 16, None: 84, "empty": 0}
    docs = make_documents(
        spark,
        ({"source": source, "text": "x" * size} for source, size in sizes.items()),
    )
    total = 30 + 10 + 4 + math.sqrt(84)
    expected = {"a": 30 / total, "b": 10 / total, "c": 4 / total}
    assert dict(compute_tempered_shares(docs, power=0.5).collect()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("broadcast_limit", [-1, 1 << 26])
def test_rates_match_tempered_shares_for_high_cardinality_sources(
    spark, settings, broadcast_limit
):
    settings({BROADCAST_LIMIT_CONF_KEY: str(broadcast_limit)})
    sizes = {f"site{i}": 1 + i % 7 for i in range(5000)}
    docs = make_documents(
        spark,
        ({"source": source, "text": "a " * size} for source, size in sizes.items()),
    )
    single_domain_model = DomainModel(("x",), [["a"]], [0.0], [[[0.0] * 6] * 2])
    rates_df = fit_sampling_rates(
        docs,
        single_domain_model,
        MixtureConfig(
            {"x": 1}, compute_tempered_shares(docs, power=0.8), size=0.6, max_rate=1
        ),
    )
    scale = 0.6 * sum(sizes.values()) / sum(size**0.8 for size in sizes.values())
    rates = dict(rates_df.select("source", "rate").collect())
    assert (
        max(abs(rates[source] - scale * size**-0.2) for source, size in sizes.items())
        < 1e-6
    )


def test_conflicting_source_and_domain_targets_are_averaged(spark):
    neutral = [0.0] * 6
    informative = [0.0] + [40.0] * 5
    log_likelihoods = [[informative, neutral, neutral], [neutral, informative, neutral]]
    confident_model = DomainModel(
        ("x", "y"), [["a"], ["b"]], [0.0, 0.0], log_likelihoods
    )
    docs = make_documents(spark, ({"source": text, "text": text} for text in "ab"))
    rates_df = fit_sampling_rates(
        docs, confident_model, MixtureConfig({"x": 0.8, "y": 0.2}, {"a": 0.4, "b": 0.6})
    )
    assert dict(rates_df.select("source", "rate").collect()) == pytest.approx(
        {"a": 1.2, "b": 0.8}
    )


def test_domain_without_training_examples_is_never_predicted(docs):
    model = fit_domain_model(
        docs, docs.selectExpr("doc_id", "lang AS label"), ["law", "poetry"]
    )
    assert collect_multiset(
        docs.limit(1).select(model.posteriors(array(lit("court")))[1])
    ) == {(0.0,): 1}


def test_rejects_invalid_mixture_configs(docs, model):
    for invalid_kwargs in (
        {"domains": {"law": -1}},
        {"domains": {"law": 0}},
        {"domains": {"law": 1}, "sources": {"a": 2}},
    ):
        with pytest.raises(ValueError, match="A mixture needs"):
            MixtureConfig(**invalid_kwargs)
    with pytest.raises(ValueError, match="poetry"):
        fit_sampling_rates(docs, model, MixtureConfig({"poetry": 1}))


def test_query_matches_production_domain_weights(spark, sample_tables):
    rows = collect_dicts(queries.mixing_rates(spark, sample_tables))
    token_budget = 0.6 * sum(row["n_tokens"] for row in rows)
    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        domain_tokens = sum(
            row["rate"] * row["n_tokens"] * row[f"p_{domain}"] for row in rows
        )
        assert domain_tokens / token_budget == pytest.approx(weight, abs=0.005)
