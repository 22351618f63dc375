"""Prepare a derived table for a join with a much larger, possibly skewed table.

Adaptive query execution splits a skewed key across tasks only if both sides of the join come directly
from a shuffle. A table that was just aggregated by the join key does not, so the key is not split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

from linehouse.session import checkpoint_with_metrics

BROADCAST_LIMIT_CONF_KEY = "spark.linehouse.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def measured(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and add a broadcast hint if its size as JSON is within the limit.

    Knowing the size up front avoids shuffling the large side, which Spark would otherwise start
    before it learns how small this side is. Above the limit, hint a sort-merge join, which supports skew splitting.
    """
    df, (size_bytes,) = checkpoint_with_metrics(
        df, zeroifnull(F.sum(octet_length(to_json(struct(*df.columns)))))
    )
    limit_bytes = int(
        df.sparkSession.conf.get(
            BROADCAST_LIMIT_CONF_KEY, str(_DEFAULT_BROADCAST_LIMIT)
        )
    )
    return broadcast(df) if size_bytes <= limit_bytes else df.hint("merge")


def splittable(df: DataFrame) -> DataFrame:
    """Add a rebalance shuffle so that skewed joins can be split, without materializing the DataFrame."""
    return df.hint("rebalance")


def upsert_rows(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing all rows with a matching key. Key comparison is null-safe."""
    update_keys = updates.select(*(col(key).alias(f"_new_{key}") for key in keys))
    unchanged = existing.join(
        update_keys,
        [col(key).eqNullSafe(col(f"_new_{key}")) for key in keys],
        "left_anti",
    )
    return unchanged.unionByName(updates.select(*existing.columns))
