"""Data freshness checks for missed polls, load latency and feed outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    struct,
    unix_date,
    unix_seconds,
    when,
)

from linehouse.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
    snapshot_instant,
    utc_date,
)
from linehouse.operators.documents import game_count
from linehouse.operators.quotes import parse_valid_snapshot_times
from linehouse.operators.ranking import with_percentiles, with_range_partition_id
from linehouse.operators.sequences import (
    collapse_runs,
    time_slice,
    with_preceding_aggregates,
    with_neighbours,
)
from linehouse.session import checkpoint
from linehouse.sources.feed import filter_active_schedule, with_failure_reason


def find_snapshot_gaps(snapshots: DataFrame, schedule: DataFrame) -> DataFrame:
    """Find gaps longer than two polling intervals between consecutive snapshots of each scheduled sport."""
    polls = parse_valid_snapshot_times(
        snapshots.filter(isnotnull("sport_key"))
        .select("sport_key", "snapshot_time")
        .distinct()
    )
    consecutive_polls = with_neighbours(
        polls, ["sport_key"], "snapshot_time", previous={"gap_start": "snapshot_time"}
    )
    poll_intervals = filter_active_schedule(schedule).select(
        col("sport").alias("sport_key"),
        (col("poll_minutes").cast("bigint") * 60).alias("period"),
    )
    gap_seconds = seconds_between("gap_start", "snapshot_time")
    interval_seconds = col("period")
    return (
        consecutive_polls.join(poll_intervals, "sport_key")
        .filter(gap_seconds > 2 * interval_seconds)
        .select(
            "sport_key",
            "gap_start",
            col("snapshot_time").alias("gap_end"),
            gap_seconds.alias("gap_seconds"),
            (floor(gap_seconds / interval_seconds + 0.5) - 1).alias("n_missed"),
        )
    )


def compute_load_latency(snapshots: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per sport and load date, and count late rows a high-water mark would skip.

    Rows are pre-aggregated by delivery, and the percentiles are computed from a histogram of delays in seconds.
    """
    deliveries = checkpoint(
        parse_valid_snapshot_times(
            snapshots.groupBy("sport_key", "loaded_at", "snapshot_time").count()
        )
    )
    latest_per_load = deliveries.groupBy("loaded_at").agg(
        F.max("snapshot_time").alias("newest")
    )
    high_water_marks = with_preceding_aggregates(
        latest_per_load,
        [],
        ["loaded_at"],
        time_slice("loaded_at", SECONDS_PER_HOUR),
        maxima={"mark": col("newest")},
    )

    n_late_rows = when(col("snapshot_time") <= col("mark"), col("count")).otherwise(0)
    histogram = (
        deliveries.join(high_water_marks, "loaded_at")
        .groupBy(
            "sport_key",
            utc_date("loaded_at").alias("load_date"),
            seconds_between("snapshot_time", "loaded_at").alias("delay"),
        )
        .agg(F.sum("count").alias("n_rows"), F.sum(n_late_rows).alias("n_behind_mark"))
    )
    group_keys = ["sport_key", "load_date"]
    return (
        with_percentiles(
            histogram, group_keys, "delay", "n_rows", median_delay=50, p95_delay=95
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max("median_delay").alias("median_delay"),
            F.max("p95_delay").alias("p95_delay"),
            F.max("delay").alias("max_delay"),
            F.sum("n_behind_mark").alias("n_behind_mark"),
        )
    )


def compute_source_freshness(
    snapshots: DataFrame,
    schedule: DataFrame,
    warn_polls: int = 2,
    error_polls: int = 12,
) -> DataFrame:
    """Compute each scheduled sport's end-of-day lag in polls, for every date from the first load to the last.

    Simulates a nightly freshness check: only rows loaded by the end of each day count, and snapshots
    dated after their load time are ignored. ``status`` is ``pass``, ``warn``, ``error`` or ``never_seen``.
    """
    latest_snapshot = F.max(
        when(snapshot_instant() <= col("loaded_at"), snapshot_instant())
    )
    loads = snapshots.groupBy("sport_key", "snapshot_time", "loaded_at").count()
    latest_per_day = checkpoint(
        loads.groupBy("sport_key", utc_date("loaded_at").alias("load_date")).agg(
            latest_snapshot.alias("newest")
        )
    )
    load_dates = latest_per_day.agg(
        sequence(F.min("load_date"), F.max("load_date"))
    ).scalar()
    date_spine = filter_active_schedule(schedule).select(
        col("sport").alias("sport_key"),
        "poll_minutes",
        explode(load_dates).alias("load_date"),
    )
    age_seconds = (
        unix_date("load_date").cast("bigint") + 1
    ) * SECONDS_PER_DAY - unix_seconds("newest_snapshot")
    poll_lag = floor(age_seconds / 60 / col("poll_minutes"))
    status = (
        when(poll_lag >= error_polls, "error")
        .when(poll_lag >= warn_polls, "warn")
        .when(poll_lag.isNotNull(), "pass")
    )
    return (
        date_spine.join(latest_per_day, ["sport_key", "load_date"], "left")
        .withColumn(
            "newest_snapshot",
            F.max("newest").over(Window.partitionBy("sport_key").orderBy("load_date")),
        )
        .withColumns(
            {"polls_behind": poll_lag, "status": status.otherwise("never_seen")}
        )
        .drop("poll_minutes", "newest")
    )


def summarize_feed_health(responses: DataFrame) -> DataFrame:
    """Summarize request counts, failures by reason, responses with no games and latency per sport and day."""
    group_keys = ["sport", "fetch_date"]
    failure = col("failure")
    count_conditions = {
        "n_requests": lit(True),
        "n_timeouts": failure == "timeout",
        "n_refused": failure == "refused",
        "n_bad_bodies": failure == "bad_body",
        "n_empty": failure.isNull() & (game_count(col("document")) == 0),
    }
    histogram = (
        with_failure_reason(responses)
        .groupBy("sport", utc_date("fetched_at").alias("fetch_date"), "elapsed_ms")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    return (
        with_percentiles(
            histogram, group_keys, "elapsed_ms", "n_requests", median_ms=50, p95_ms=95
        )
        .groupBy(*group_keys, "median_ms", "p95_ms")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
        .select(*group_keys, *count_conditions, "median_ms", "p95_ms")
    )


def find_feed_outages(responses: DataFrame) -> DataFrame:
    """Find runs of consecutive failed requests per sport, with the time of the next successful request."""
    # Range partitioning scans its input twice, so checkpoint to avoid repeating the expensive body parsing.
    request_results = checkpoint(
        with_failure_reason(responses).select(
            "sport", "fetched_at", "request_id", "failure"
        )
    )
    requests = with_range_partition_id(
        request_results, ["sport", "fetched_at", "request_id"], "range"
    ).withColumns(
        {"request": struct("fetched_at", "request_id"), "failed": isnotnull("failure")}
    )
    failure = col("failure")
    count_conditions = {
        "n_failed": col("failed"),
        "n_timeouts": failure == "timeout",
        "n_bad_bodies": failure == "bad_body",
    }
    runs = collapse_runs(
        requests,
        ["sport"],
        "request",
        ["failed"],
        counts=count_conditions,
        slices=col("range"),
    )
    return runs.filter("failed").select(
        "sport",
        col("valid_from.request_id").alias("first_request_id"),
        col("valid_from.fetched_at").alias("started_at"),
        col("last_seen.fetched_at").alias("last_failed_at"),
        col("valid_to.fetched_at").alias("recovered_at"),
        *count_conditions,
    )
