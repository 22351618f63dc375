"""Tests that scanning flat token files recovers the original documents regardless of block boundaries."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, substring_index

from linehouse.llm.token_counts import count_tokens, list_token_files
from tests.building import collect_multiset

EOS_TOKEN_ID = 258


def write(path, lengths: list[int], dtype: str = "<u2", tail: int = 0) -> list[tuple]:
    """Write synthetic tokens containing the EOS bytes at unaligned offsets and return the expected rows."""
    tokens, expected = [], []
    for index, length in enumerate(lengths + [tail] * bool(tail)):
        is_terminated = index < len(lengths)
        expected.append((path.name, index, len(tokens), length, is_terminated))
        tokens += [0x0201] * length + [EOS_TOKEN_ID] * is_terminated
    path.parent.mkdir(exist_ok=True)
    np.array(tokens, dtype).tofile(path)
    return expected


def collect_token_counts(files_df, *options) -> Counter:
    return collect_multiset(
        count_tokens(files_df, EOS_TOKEN_ID, *options).withColumn(
            "path", substring_index("path", "/", -1)
        )
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u2", 1 << 20)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    rng = Random(block_tokens)
    expected = write(
        tmp_path / "a.bin",
        [rng.choice([0, 0, 1, 6, 7, 30]) for _ in range(60)] + [1000, 2],
        dtype,
    )
    expected += write(tmp_path / "more" / "b 100%.bin", [0, 6], dtype, tail=13)
    expected += write(tmp_path / "open.bin", [], dtype, tail=70) + write(
        tmp_path / "empty.bin", [], dtype
    )
    write(tmp_path / "ignored.idx", [3])
    assert collect_token_counts(
        list_token_files(spark, str(tmp_path)), dtype, block_tokens
    ) == Counter(expected)


def test_handles_duplicates_nulls_empty_input_and_column_name_collisions(
    spark, tmp_path
):
    expected = write(tmp_path / "a.bin", [2, 1])
    rows = [(f"file:{tmp_path}/a.bin", 10)] * 2 + [(None, 4), ("file:/nowhere", None)]
    files_df = spark.createDataFrame(rows, "path string, n_bytes long").withColumns(
        {"block": lit(9), "size": lit("")}
    )
    assert collect_token_counts(files_df) == Counter(expected)
    assert collect_token_counts(files_df.limit(0)) == Counter()


@pytest.mark.parametrize("n_bytes", [9, 12])
def test_truncated_file_raises(spark, tmp_path, n_bytes):
    write(tmp_path / "a.bin", [2, 1])
    with pytest.raises(Exception, match="is cut off"):
        collect_token_counts(
            spark.createDataFrame(
                [(f"file:{tmp_path}/a.bin", n_bytes)], "path string, n_bytes long"
            )
        )
