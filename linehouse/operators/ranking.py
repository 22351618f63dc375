"""Top-N per key and global row numbering, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from linehouse.operators.sequences import with_preceding_aggregates
from linehouse.session import checkpoint


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows for a skewed key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def with_range_partition_id(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Range-partition the rows evenly on ``order_by`` and add the ascending partition ID as ``output_col``.

    Range boundaries are sampled, so the result is checkpointed to give all consumers the same IDs.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(output_col, spark_partition_id())
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in ascending ``order_by`` order, computed per range partition."""
    partitioned = with_range_partition_id(df, order_by, "_range")
    indexed = with_preceding_aggregates(
        partitioned, [], order_by, col("_range"), sums={output_col: lit(1)}
    )
    return indexed.withColumn(output_col, col(output_col) + 1).drop("_range")


def with_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    **percents: int,
) -> DataFrame:
    """Add a column for each keyword argument with that nearest-rank percentile of ``value_col`` per key.

    The histogram has one row per key and value, so the window spans distinct values rather than observations.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = histogram.withColumns(
        {
            "_up_to": F.sum(count_col).over(cumulative_window),
            "_total": F.sum(count_col).over(full_window),
        }
    )
    percentiles = {
        name: F.min(
            when(col("_up_to") * 100 >= col("_total") * percent, col(value_col))
        ).over(full_window)
        for name, percent in percents.items()
    }
    return cumulative_counts.withColumns(percentiles).drop("_up_to", "_total")
