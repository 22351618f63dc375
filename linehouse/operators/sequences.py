"""Skew-resistant window operations that never load a key's full history into one task.

A plain window sends all rows of a key to one task. These operators window each *slice* of a key
(one week by default) independently, then exchange only per-slice summaries. The result is identical
to that of the plain window. A slice expression must be non-decreasing in the sort order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from linehouse.functions.times import SECONDS_PER_WEEK, epoch_period_index

_SLICE_COLUMN = "_slice"


def time_slice(time_col: Column | str, slice_seconds: int = SECONDS_PER_WEEK) -> Column:
    """Return the index of the fixed-duration slice that contains the timestamp."""
    # A non-nullable result stops a join from adding a null filter to one side only, which would prevent shuffle reuse.
    return coalesce(epoch_period_index(time_col, slice_seconds), lit(0))


def repartition_by_time_slice(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    slice_seconds: int = SECONDS_PER_WEEK,
) -> DataFrame:
    """Repartition by key and time slice, keeping the slice column so downstream operators avoid another shuffle."""
    return df.withColumn(
        _SLICE_COLUMN, time_slice(time_col, slice_seconds)
    ).repartition(*keys, _SLICE_COLUMN)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    first: Mapping[str, str] | None = None,
    slice_seconds: int = SECONDS_PER_WEEK,
) -> DataFrame:
    """Add values from the previous (lag), following (lead) and first row within each key.

    Each mapping goes from output column to source column. Keys must not be null, and ``time_col``
    must be unique within a key. Existing slices from ``repartition_by_time_slice`` are reused.
    """
    previous, following, first = previous or {}, following or {}, first or {}
    partition_keys = [*keys, _SLICE_COLUMN]
    # The windows and the slice summaries share this shuffle, so the input is computed once.
    sliced = (
        df
        if _SLICE_COLUMN in df.columns
        else repartition_by_time_slice(df, keys, time_col, slice_seconds)
    )

    # Compute the values each slice needs from its key's other slices, named as the output column with a
    # leading underscore. Most keys fit in one slice and need none, so few rows are left to join.
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    boundary_values = (
        sliced.groupBy(*partition_keys)
        .agg(
            *(
                lag(max_by(source, time_col)).over(cross_slice_window).alias(f"_{name}")
                for name, source in previous.items()
            ),
            *(
                lead(min_by(source, time_col))
                .over(cross_slice_window)
                .alias(f"_{name}")
                for name, source in following.items()
            ),
            *(
                F.first(min_by(source, time_col))
                .over(cross_slice_window)
                .alias(f"_{name}")
                for name, source in first.items()
            ),
            lag(_SLICE_COLUMN).over(cross_slice_window).isNotNull().alias("_continues"),
            lead(_SLICE_COLUMN)
            .over(cross_slice_window)
            .isNotNull()
            .alias("_is_continued"),
        )
        .filter(col("_continues") | (col("_is_continued") & bool(following)))
    )

    slice_window = Window.partitionBy(*partition_keys).orderBy(time_col)
    windowed = sliced.withColumns(
        {
            "_opens": lag(time_col).over(slice_window).isNull(),
            "_closes": lead(time_col).over(slice_window).isNull(),
            **{
                name: lag(source).over(slice_window)
                for name, source in previous.items()
            },
            **{
                name: lead(source).over(slice_window)
                for name, source in following.items()
            },
            **{
                name: F.first(source).over(slice_window)
                for name, source in first.items()
            },
        }
    )
    output_columns = [
        when(col(boundary_flag), col(f"_{name}")).otherwise(col(name)).alias(name)
        for names, boundary_flag in (
            (previous, "_opens"),
            (following, "_closes"),
            (first, "_continues"),
        )
        for name in names
    ]
    return (
        windowed.join(boundary_values, partition_keys, "left")
        .select(*df.columns, *output_columns)
        .drop(_SLICE_COLUMN)
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slices: Column,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, excluding the current row.

    A key's first row gets 0 for a sum and null for a maximum. Keys must not be null.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = [(name, F.sum, value) for name, value in sums.items()]
    aggregates += [(name, F.max, value) for name, value in maxima.items()]
    partition_keys = [*keys, _SLICE_COLUMN]
    sliced = df.withColumn(_SLICE_COLUMN, slices)

    cross_slice_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_slice_aggregates = sliced.groupBy(*partition_keys).agg(
        *(
            agg_func(agg_func(value)).over(cross_slice_window).alias(f"_{name}")
            for name, agg_func, value in aggregates
        )
    )
    slice_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    windowed = sliced.withColumns(
        {
            name: agg_func(value).over(slice_window)
            for name, agg_func, value in aggregates
        }
    )
    return windowed.join(prior_slice_aggregates, partition_keys, "left").select(
        *df.columns,
        *((zeroifnull(name) + zeroifnull(f"_{name}")).alias(name) for name in sums),
        *(greatest(name, f"_{name}").alias(name) for name in maxima),
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    *,
    counts: Mapping[str, Column] | None = None,
    slices: Column | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into one row, using null-safe equality.

    Returns the keys and values, the number of rows in the run matching each condition in ``counts``, and
    three ``order_col`` values: ``valid_from`` (the run's first row), ``last_seen`` (its last row) and
    ``valid_to`` (the first row of the next run, or null). ``order_col`` must be unique within a key, and a
    timestamp unless ``slices`` is given. Existing slices from ``repartition_by_time_slice`` are reused by default.
    """
    counts = counts or {}
    if slices is None:
        slices = (
            col(_SLICE_COLUMN) if _SLICE_COLUMN in df.columns else time_slice(order_col)
        )
    partial_runs = df.select(
        *keys,
        *value_cols,
        slices.alias(_SLICE_COLUMN),
        col(order_col).alias("valid_from"),
        col(order_col).alias("last_seen"),
        lit(None).cast(df.schema[order_col].dataType).alias("valid_to"),
        *(
            when(condition, 1).otherwise(0).alias(name)
            for name, condition in counts.items()
        ),
    )
    slice_runs = _merge_partial_runs(partial_runs, keys, value_cols, list(counts))
    # Only a slice's first and last runs can cross a slice boundary, so only those are regrouped by key.
    regrouped = slice_runs.withColumn(
        _SLICE_COLUMN, when(col("_is_inner"), col(_SLICE_COLUMN))
    )
    return _merge_partial_runs(regrouped, keys, value_cols, list(counts)).drop(
        _SLICE_COLUMN, "_is_inner"
    )


def _merge_partial_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    sums: Sequence[str],
) -> DataFrame:
    """Merge partial runs in one sort: keep each run's last row and derive its start and sums from the previous run's."""
    window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy("last_seen")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    next_start = lead("valid_from").over(window)
    run_continues = isnull("valid_to") & next_start.isNotNull()
    for name in value_cols:
        run_continues &= lead(name).over(window).eqNullSafe(col(name))
    run_ends = partial_runs.withColumns(
        {
            "_goes_on": run_continues,
            "_next_start": next_start,
            "_first_start": F.first("valid_from").over(cumulative_window),
            **{name: F.sum(name).over(cumulative_window) for name in sums},
        }
    ).filter(~col("_goes_on"))

    run_start = lag("_next_start").over(window)
    return run_ends.select(
        *keys,
        *value_cols,
        _SLICE_COLUMN,
        coalesce(run_start, "_first_start").alias("valid_from"),
        "last_seen",
        coalesce("valid_to", "_next_start").alias("valid_to"),
        *((col(name) - lag(name, default=0).over(window)).alias(name) for name in sums),
        (run_start.isNotNull() & isnotnull("_next_start")).alias("_is_inner"),
    )
