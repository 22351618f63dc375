"""Point-in-time lookups whose cost per row is nearly independent of the number of versions per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    isnull,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from linehouse.functions.times import SECONDS_PER_DAY
from linehouse.operators.joins import measured, splittable
from linehouse.operators.sequences import time_slice, with_preceding_aggregates
from linehouse.session import checkpoint, checkpoint_with_metrics

# Every timestamp lies within 2**58 microseconds of the Unix epoch.
_TIME_BITS = 58


class Timeline:
    """An index of time-versioned values for as-of joins.

    ``entries`` has the key columns, the effective timestamp and the value, in that order. A key's
    entries form a search tree with ``fan_out`` children per node, and a lookup is one range join per
    level. Each row is therefore compared with at most ``fan_out`` rows per join, however many entries
    its key has, and is not shuffled at all if the levels can be broadcast.
    """

    def __init__(self, entries: DataFrame, fan_out: int = 64):
        self._keys = [f"_key_{n}" for n in range(len(entries.columns) - 2)]
        entries = entries.toDF(*self._keys, "_time", "_value")
        indexed = with_preceding_aggregates(
            entries,
            self._keys,
            ["_time"],
            time_slice("_time", SECONDS_PER_DAY),
            sums={"_number": lit(1)},
        )
        indexed, (max_index,) = checkpoint_with_metrics(
            indexed, zeroifnull(F.max("_number"))
        )

        valid_to = lead("_time").over(
            Window.partitionBy(*self._keys, "_parent").orderBy("_time")
        )
        self._levels, span = [], 1
        while not self._levels or span <= max_index:
            # Each node covers ``span`` entries and is identified by the index of its first entry.
            index = col("_number")
            nodes = indexed.filter(index % span == 0).withColumn(
                "_parent", index - index % (span * fan_out)
            )
            self._levels.insert(0, measured(nodes.withColumn("_until", valid_to)))
            span *= fan_out

    def attach(
        self, df: DataFrame, keys: Sequence[str], time_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the value of the latest entry at or before each row's ``time_col``, or null."""
        key_conditions = [
            col(key) == col(timeline_key)
            for key, timeline_key in zip(keys, self._keys, strict=True)
        ]
        range_condition = (col("_time") <= col(time_col)) & (
            isnull("_until") | (col(time_col) < col("_until"))
        )
        result = df.withColumn("_at", lit(0))
        for nodes in self._levels:
            joined = result.join(
                nodes,
                [*key_conditions, col("_at") == col("_parent"), range_condition],
                "left",
            )
            result = joined.select(
                *df.columns,
                col("_number").alias("_at"),
                col("_value").alias(output_col),
            )
        return result.drop("_at")


def build_min_value_timeline(
    intervals: DataFrame, keys: Sequence[str], owner_col: str, value_col: str
) -> DataFrame:
    """Convert possibly overlapping intervals into a timeline with the keys, ``valid_from`` and ``value_col``.

    An interval runs from ``valid_from`` to ``valid_to`` (exclusive, null if open). Intervals with the same
    ``owner_col`` must not overlap. Each entry holds the minimum active value, or null if no interval is active.
    """
    intervals = checkpoint(
        intervals.select(*keys, owner_col, value_col, "valid_from", "valid_to")
    )
    starts = intervals.select(*keys, "valid_from", value_col)
    ends = intervals.filter(col("valid_to").isNotNull()).select(
        *keys, col("valid_to").alias("valid_from")
    )
    changes = starts.unionByName(ends, allowMissingColumns=True)

    multi_owner_keys = (
        intervals.groupBy(*keys)
        .agg((F.min(owner_col) != F.max(owner_col)).alias("_shared"))
        .filter("_shared")
    )
    if not multi_owner_keys.isEmpty():
        points = (
            changes.join(splittable(multi_owner_keys), list(keys), "left_semi")
            .drop(value_col)
            .distinct()
        )
        multi_owner_intervals = intervals.join(
            splittable(multi_owner_keys), list(keys), "left_semi"
        )
        changes = changes.unionByName(
            _find_covering_values(points, multi_owner_intervals, keys, value_col)
        )
    return changes.groupBy(*keys, "valid_from").agg(F.min(value_col).alias(value_col))


def _find_covering_values(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return candidates for the minimum value covering each point, at most one per block size.

    Each interval is decomposed into aligned blocks of 1, 2, 4... microseconds, at most two of each size,
    and each block keeps its minimum value. A point then looks up the block of each size that contains
    it. This is an equi-join whose size does not depend on how many intervals overlap.
    """
    levels = explode(sequence(lit(0), lit(_TIME_BITS)))
    start_block = expr("-shiftright(-unix_micros(valid_from), _level)")
    end_block = expr(
        f"shiftright(coalesce(unix_micros(valid_to), {2**_TIME_BITS}), _level)"
    )
    boundary_blocks = array(
        when(start_block % 2 != 0, start_block), when(end_block % 2 != 0, end_block - 1)
    )
    blocks = (
        intervals.withColumn("_level", levels)
        .filter(start_block < end_block)
        .withColumn("_block", explode(array_compact(boundary_blocks)))
        .groupBy(*keys, "_level", "_block")
        .agg(F.min(value_col).alias(value_col))
    )
    return (
        points.withColumn("_level", levels)
        .withColumn("_block", expr("shiftright(unix_micros(valid_from), _level)"))
        .join(blocks, [*keys, "_level", "_block"])
        .select(*keys, "valid_from", value_col)
    )
