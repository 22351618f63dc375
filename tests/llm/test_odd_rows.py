"""Tests that every column-adding operator preserves edge-case rows and returns its documented values for them."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from linehouse.llm.decontamination import find_leaks
from linehouse.llm.domains import fit_domain_model
from linehouse.llm.jaccard_join import link_documents
from linehouse.llm.language import identify_languages, fit_language_model
from linehouse.llm.mixing import (
    MixtureConfig,
    fit_sampling_rates,
    compute_tempered_shares,
)
from linehouse.llm.quality import fit_quality_model, score_quality
from linehouse.llm.secret_scan import find_common_identifiers, scan_secrets
from linehouse.llm.sharding import assign_shards
from linehouse.llm.spot_signatures import with_fingerprints
from linehouse.llm.url_rules import apply_url_rules
from tests.llm.corpus import (
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def make_labels(docs, positive, negative):
    rows = [
        (30, positive),
        (30, positive),
        (31, negative),
        (31, positive),
        (0, negative),
        (22, None),
        (None, positive),
        (999, positive),
    ]
    return docs.sparkSession.createDataFrame(rows, ["doc_id", "label"])


def quality(docs):
    return score_quality(
        docs,
        fit_quality_model(
            docs, make_labels(docs, 1, 0), metadata=["n_chars", "source"]
        ),
    )


def mixing(docs):
    model = fit_domain_model(docs, make_labels(docs, "good", "bad"), ["good", "bad"])
    return fit_sampling_rates(
        docs, model, MixtureConfig({"good": 1, "bad": 1}, compute_tempered_shares(docs))
    )


def leaks(docs):
    items = make_numbered_documents(
        docs.sparkSession, [generate_prose(Random(9), 30), None, ""]
    )
    return find_leaks(docs, items.withColumnRenamed("doc_id", "item_id"))


def urls(docs):
    rules = docs.sparkSession.createDataFrame(
        [("org", "/", "block")], "host string, path string, verdict string"
    )
    return apply_url_rules(docs.withColumn("url", col("text")), rules).drop("url")


# Each operator with its added columns and their expected values for null, empty or blank text (... if not fixed).
OPERATORS = {
    "quality": (quality, {"score": ..., "predicted": ...}),
    "secrets": (
        lambda docs: scan_secrets(docs, find_common_identifiers(docs)),
        {"secrets": []},
    ),
    "mixing": (mixing, {"n_tokens": 0, "posteriors": ..., "rate": 0, "n_copies": 0}),
    "leaks": (leaks, {"leaks": []}),
    "language": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        {"lang_pred": "und", "score": 0},
    ),
    "shards": (
        lambda docs: assign_shards(docs, 3),
        {"row_number": ..., "shard": ..., "slot": ...},
    ),
    "fingerprints": (with_fingerprints, {"signatures": [], "fingerprint": ""}),
    "links": (link_documents, {"n_shingles": 0, "component_id": ..., "n_links": 0}),
    "urls": (urls, {"host": "", "path": "", "rule": None, "verdict": "allow"}),
}
NULLABLE_COLUMNS = {"component_id", "rule"}
NARROW_COLUMNS = {"mixing": ["doc_id", "source"], "links": ["doc_id"]}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_column_name_collisions(spark, name):
    operator, added_columns = OPERATORS[name]
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    stale_df = docs.withColumns(
        {column.upper(): lit("stale") for column in added_columns}
    )
    result = operator(stale_df).toArrow()

    passthrough_columns = NARROW_COLUMNS.get(name, docs.columns)
    assert sorted(result.column_names) == sorted([*passthrough_columns, *added_columns])
    output_rows, input_rows = (
        Counter(map(str, table.select(passthrough_columns).to_pylist()))
        for table in (result, docs.toArrow())
    )
    assert output_rows == input_rows
    for row in result.select(["doc_id", *added_columns]).to_pylist():
        assert all(
            row[column] != "stale"
            and (row[column] is not None or column in NULLABLE_COLUMNS)
            for column in added_columns
        )
        if row["doc_id"] in (0, 1, 2):
            assert all(
                value is ... or row[column] == value
                for column, value in added_columns.items()
            )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    operator, added_columns = OPERATORS[name]
    docs = make_documents(spark, [])
    result = operator(docs)
    assert (
        result.columns == [*NARROW_COLUMNS.get(name, docs.columns), *added_columns]
        and result.collect() == []
    )
