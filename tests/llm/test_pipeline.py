"""Tests that each corpus pipeline stage transforms its input and handles edge cases from upstream stages."""

from __future__ import annotations

import json
from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.building import collect_multiset, collect_dicts
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
BENCHMARK_ITEM = generate_prose(Random(1), 30, "south")
POSITION_COLUMNS = ["row_number", "shard", "slot"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write the input tables. Documents 0-299 are distinct and the rest should be dropped. Toxic text is synthetic."""
    rng = Random(2)
    path = tmp_path_factory.mktemp("corpus")
    texts = [
        generate_prose(rng, 100) + {0: " you dolt", 1: " ### ###"}.get(doc_id % 10, "")
        for doc_id in range(300)
    ]
    texts += [
        "1234 5678",
        texts[2],
        texts[3] + " and more",
        f"{generate_prose(rng, 80)} {BENCHMARK_ITEM.replace(' of ', ' or ', 1)}",
    ]
    rows = (
        {"doc_id": n, "text": text, "lang": "north", "source": "abb"[n % 3]}
        for n, text in enumerate(texts)
    )
    make_documents(spark, rows).write.parquet(str(path / "documents.parquet"))
    labels = spark.range(200).selectExpr(
        "id AS doc_id", "int(id % 10 != 1) AS quality", "int(id % 10 = 0) AS toxic"
    )
    labels.write.parquet(str(path / "labels.parquet"))
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", {300}),
        ("ngram_jaccard_join", {301, 302}),
        ("benchmark_decontamination", {303}),
    ],
)
def test_filter_stage_drops_only_expected_documents(spark, folder, name, dropped):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert collect_multiset(STAGES[name](spark, docs, folder)) == Counter(
        row for row in collect_multiset(docs) if row[0] not in dropped
    )


def test_end_to_end_run_produces_mostly_clean_shards(spark, folder):
    rows = collect_dicts(corpus_pipeline.run(spark, folder))
    ids = [row["doc_id"] for row in rows]
    assert len(set(ids)) == len(ids) == pytest.approx(180, abs=25) and max(ids) < 300
    assert sum(doc_id % 10 < 2 for doc_id in ids) < 0.11 * len(ids)
    assert sorted(row["slot"] * 40 + row["shard"] for row in rows) == list(
        range(len(rows))
    )


def test_cli_resumes_from_failed_stage(spark, folder, tmp_path, monkeypatch, capsys):
    def failing_stage(spark, docs, sf_dir):
        return docs.filter("assert_true(doc_id < 100, 'disk full') IS NULL")

    def run_cli(data_dir, *stages_to_fail):
        stages = [
            (name, failing_stage if name in stages_to_fail else stage)
            for name, stage in STAGES.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.main(
            [
                "--data",
                data_dir,
                "--work",
                f"{tmp_path}/work",
                "--output",
                f"{tmp_path}/shards",
            ],
            spark,
        )

    with pytest.raises(Exception, match="disk full"):
        run_cli(folder, "benchmark_decontamination")
    run_cli(folder, "language_id", "ngram_jaccard_join")
    monkeypatch.undo()
    shards = spark.read.parquet(f"{tmp_path}/shards")
    assert list(json.loads(capsys.readouterr().out).values()) == [
        303,
        301,
        300,
        shards.count(),
        shards.count(),
    ]
    assert collect_multiset(
        shards.select("doc_id", *POSITION_COLUMNS)
    ) == collect_multiset(
        corpus_pipeline.run(spark, folder).select("doc_id", *POSITION_COLUMNS)
    )

    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="holds language_id of"):
        run_cli(str(tmp_path))


@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_or_drops_edge_case_rows(spark, folder, name):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    result = STAGES[name](spark, docs, folder).toArrow()
    assert result.column_names == docs.columns + POSITION_COLUMNS * (name == "sharding")
    output_rows, input_rows = (
        Counter(map(str, table.select(docs.columns).to_pylist()))
        for table in (result, docs.toArrow())
    )
    assert output_rows and output_rows <= input_rows
    if name in ("benchmark_decontamination", "sharding"):
        assert output_rows == input_rows
    elif name == "ngram_jaccard_join":
        assert output_rows == Counter(set(input_rows))
    else:
        assert all(text and text.strip() for text in result["text"].to_pylist())


def test_empty_corpus_runs_through_all_stages(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == make_documents(spark, []).columns + POSITION_COLUMNS
        and result.isEmpty()
    )
