"""Shuffle a corpus into shards using a Feistel permutation of its row numbers.

A row's position depends only on its row number, the row count and a seed, and the inverse permutation gives
the row at any position. A data loader can therefore resume from any offset, or reshuffle for each epoch,
without a stored index. Cycle walking is from Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
)

from linehouse.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, mix64
from linehouse.llm.frames import typed_literal, content_hash, unique_column_name
from linehouse.session import checkpoint

_ROUNDS = 8
# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers from 0 to ``size - 1``."""

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its shuffled position."""
        return self._walk(indices, lambda values: self._rounds(values, self._keys()))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each shuffled position back to its original index."""
        return self._walk(
            positions, lambda values: self._rounds(values, self._keys()[::-1])
        )

    def _keys(self) -> np.ndarray:
        return mix64(
            mix64(np.full(_ROUNDS, self.seed % 2**64, np.uint64))
            + np.arange(_ROUNDS, dtype=np.uint64) * GOLDEN_RATIO_64
        )

    def _rounds(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Apply Feistel rounds over ``size`` rounded up to a power of four. Reversing the keys inverts them."""
        half_bits = np.uint64(((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << int(half_bits)) - 1)
        left, right = values >> half_bits, values & mask
        for key in keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        return (right << half_bits) | left

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Cycle-walk until every value is in range. This terminates because each cycle starts in range."""
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"A permutation of {self.size} numbers takes only 0 to {self.size - 1}"
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Shard sizes differ by at most one row, and slots are contiguous.

    Rows are numbered from 0, ordered by ``doc_id`` (nulls first) and then by a hash of all columns, so the
    result does not depend on the input partitioning. Duplicate rows get distinct positions.
    Row ``r`` has position ``Permutation(n_rows, seed).forward(r)``, which equals ``slot * n_shards + shard``.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    numbered, n_rows = _assign_row_numbers(docs.drop("row_number", "shard", "slot"))

    @arrow_udf("long")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(Permutation(n_rows, seed).forward(row_numbers.to_numpy()))

    permuted = numbered.withColumn("shard", permute_row_numbers("row_number"))
    return permuted.withColumns(
        {
            "shard": pmod("shard", n_shards).cast("int"),
            "slot": expr(f"shard div {n_shards}"),
        }
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one new directory per shard. Reading its files in name order yields the rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _assign_row_numbers(docs: DataFrame) -> tuple[DataFrame, int]:
    """Number the rows within sorted range partitions and add each partition's offset. Also return the row count."""
    hash_col = unique_column_name(docs, "content")
    source_partition_col = unique_column_name(docs, "origin")
    # The source partition id acts as a salt, spreading heavily duplicated rows over several ranges.
    keyed = docs.withColumns(
        {hash_col: content_hash(docs), source_partition_col: spark_partition_id()}
    )
    ordered = keyed.repartitionByRange(
        "doc_id", hash_col, source_partition_col
    ).sortWithinPartitions("doc_id", hash_col)
    indexed = checkpoint(
        ordered.drop(hash_col, source_partition_col).withColumn(
            "row_number", monotonically_increasing_id()
        )
    )

    partition_id = shiftright("row_number", _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = sizes_to_offsets(
        [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]
    ).tolist()
    row_number = typed_literal(offsets, "array<long>")[partition_id] + col(
        "row_number"
    ) % (1 << _ROW_BITS)
    return indexed.withColumn("row_number", row_number), offsets[-1]
