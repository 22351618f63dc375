"""Tests for the factorisation machine: agreement with its pairwise definition and held-out accuracy."""

from __future__ import annotations

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from linehouse.llm import queries
from linehouse.llm.factorisation import FactorisationMachine, SparseRows
from linehouse.llm.frames import sample_labelled_docs
from linehouse.llm.quality import fit_quality_model, score_quality
from tests.building import collect_multiset
from tests.llm.corpus import collect_by_doc_id, make_documents, make_numbered_documents

RNG = np.random.default_rng(0)
ROWS = SparseRows(
    np.array([0, 2, 5, 1, 3, 2, 4, 0]), RNG.normal(size=8), np.array([0, 3, 4, 8])
)
FM_MODEL = FactorisationMachine(
    RNG.normal(size=1), RNG.normal(size=6), RNG.normal(size=(3, 6))
)


def test_linear_time_logits_match_pairwise_definition():
    for logit, (start, end) in zip(FM_MODEL.logits(ROWS), pairwise(ROWS.bounds)):
        entries = list(zip(ROWS.columns[start:end], ROWS.values[start:end]))
        linear_term = sum(FM_MODEL.weights[i] * x for i, x in entries)
        pair_weights = FM_MODEL.factors.T @ FM_MODEL.factors
        interaction_term = sum(
            pair_weights[i, j] * x * y for (i, x), (j, y) in combinations(entries, 2)
        )
        assert logit == pytest.approx(FM_MODEL.bias[0] + linear_term + interaction_term)


def test_gradients_match_finite_differences():
    labels = np.array([1.0, 0.0, 1.0])

    def compute_perturbed_loss(
        parameter: np.ndarray, index: tuple, delta: float
    ) -> float:
        parameter[index] += delta
        logits = FM_MODEL.logits(ROWS)
        parameter[index] -= delta
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for parameter, gradient in zip(
        (FM_MODEL.bias, FM_MODEL.weights, FM_MODEL.factors),
        FM_MODEL.gradients(ROWS, labels),
    ):
        for index in np.ndindex(parameter.shape):
            numerical_gradient = (
                compute_perturbed_loss(parameter, index, 1e-6)
                - compute_perturbed_loss(parameter, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-6)


def test_learns_word_metadata_interaction(spark):
    rng = Random(1)
    rows = [
        {"doc_id": n, "text": rng.choice(["cheap", "rare"]), "source": rng.choice("ab")}
        for n in range(300)
    ]
    docs = make_documents(spark, rows).withColumn(
        "truth", expr("int((text = 'cheap') = (source = 'a'))")
    )
    labels = docs.filter("doc_id < 200").select("doc_id", col("truth").alias("label"))
    scored_df = score_quality(
        docs.filter("doc_id >= 200"),
        fit_quality_model(docs, labels, metadata=["source"]),
    )
    assert collect_by_doc_id(scored_df, "predicted") == collect_by_doc_id(
        scored_df, "truth"
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_numbered_documents(spark, ["some words", None])
    model = fit_quality_model(
        docs, docs.select("doc_id", lit(None).cast("int").alias("label"))
    )
    assert collect_multiset(score_quality(docs, model), "score", "predicted") == {
        (0.5, 1): 2
    }


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_numbered_documents(spark, ["a"] * 50)
    labels = spark.range(100).selectExpr("id AS doc_id", "1 AS label")
    sample = collect_multiset(sample_labelled_docs(docs, labels, 10), "doc_id")
    assert sample.total() == 10
    assert (
        collect_multiset(
            sample_labelled_docs(
                docs.union(docs).repartition(5), labels.union(labels), 10
            ),
            "doc_id",
        )
        == sample
    )


def test_held_out_accuracy_without_label_leakage(spark, sample_tables, tmp_path):
    docs, labels = (
        queries.read_table(spark, sample_tables, name)
        for name in ("documents", "labels")
    )
    scored_df = queries.quality_scores(spark, sample_tables)
    confusion_matrix = collect_multiset(
        scored_df.filter("held_out").join(labels, "doc_id"), "quality", "predicted"
    )
    assert all(
        confusion_matrix[label, label] >= 9 * confusion_matrix[label, 1 - label] + 1
        for label in (0, 1)
    )

    flipped_label = when(col("held_out"), 1 - col("quality")).otherwise(col("quality"))
    labels.join(scored_df, "doc_id").withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.drop("lang", "source").write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_doc_id(
        queries.quality_scores(spark, str(tmp_path)), "score"
    ) == collect_by_doc_id(scored_df, "score")
