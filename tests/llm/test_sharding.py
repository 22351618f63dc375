"""Tests that the permutation is invertible and shards are balanced, contiguous and deterministic."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from linehouse.llm import queries
from linehouse.llm.sharding import Permutation, assign_shards, write_shards
from tests.building import collect_multiset, collect_dicts
from tests.llm.corpus import make_documents, make_numbered_documents


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert (
        sorted(positions)
        == indices.tolist()
        == permutation.backward(positions).tolist()
    )


def test_permutation_supports_large_ranges_and_rejects_out_of_range_indices():
    permutation = Permutation(10**18 + 1)
    indices = np.array([0, 1, 10**18])
    assert (permutation.backward(permutation.forward(indices)) == indices).all()
    for invalid_index in (-1, 10**18 + 1):
        with pytest.raises(ValueError, match="takes only"):
            permutation.forward(np.array([invalid_index]))


def test_permutation_is_uncorrelated_with_input_order_and_other_seeds():
    indices = np.arange(20_000)
    first, second = (
        Permutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )


def test_shard_and_slot_depend_only_on_row_rank(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = make_documents(
        spark, ({"doc_id": 7 * i - 50} for i in reversed(range(103)))
    )
    positions = Permutation(103, seed=5).forward(np.arange(103)).tolist()
    expected = Counter(
        (7 * rank - 50, rank, position % 10, position // 10)
        for rank, position in enumerate(positions)
    )
    assert (
        collect_multiset(
            assign_shards(docs_df, 10, seed=5), "doc_id", "row_number", "shard", "slot"
        )
        == expected
    )


def test_assignment_of_tied_and_duplicate_rows_is_independent_of_partitioning(
    spark, settings
):
    rows = [{"doc_id": 1, "text": "same"}] * 40 + [
        {"doc_id": None, "text": str(i)} for i in range(40)
    ]
    rows += [
        {"text": "null"},
        {"lang": "null"},
        {"text": "a, b", "lang": "c"},
        {"text": "a", "lang": "b, c"},
    ]
    assignments = collect_multiset(assign_shards(make_documents(spark, rows), 7))
    settings(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        collect_multiset(
            assign_shards(make_documents(spark, rows[::-1]).repartition(6), 7)
        )
        == assignments
    )
    assert {row[-2:] for row in assignments} == {
        (shard, slot) for shard in range(7) for slot in range(12)
    }


def test_write_shards_sorts_rows_by_slot(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(
        assign_shards(make_numbered_documents(spark, map(str, range(101))), 2),
        str(tmp_path / "shards"),
    )
    for shard, size in enumerate([51, 50]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_shard_places_query_reports_metadata_for_each_document(spark, tmp_path):
    texts = [None, "", "é\U0001f3c0", *map(str, range(80))]
    make_numbered_documents(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_dicts(queries.shard_places(spark, str(tmp_path)))
    for row in rows:
        text_bytes = (texts[row["doc_id"]] or "").encode()
        metadata = (row["size"], row["text_crc32"], row["law"], row["grown_shard"])
        assert metadata == (len(text_bytes) + 16, zlib.crc32(text_bytes), "rows", None)
    assert sorted(row["slot"] * 40 + row["shard"] for row in rows) == list(range(83))
