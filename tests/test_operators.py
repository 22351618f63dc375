"""Tests that the skew-resistant operators match simple, single-task reference implementations."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import groupby
from operator import itemgetter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lag, lead, lit, zeroifnull

from linehouse.operators.components import find_connected_components
from linehouse.operators.intervals import Timeline, build_min_value_timeline
from linehouse.operators.ranking import with_global_row_number
from linehouse.operators.ratings import fit_ridge_ratings
from linehouse.operators.sequences import (
    collapse_runs,
    time_slice,
    with_preceding_aggregates,
    with_neighbours,
)
from tests.building import collect_multiset, utc

ORIGIN = utc("1969-11-01 00:00")


def make_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


@pytest.fixture(scope="module")
def events():
    """Return (key, time, value) rows spanning half a year, with empty weeks, long runs and null values."""
    rng = Random(1)
    return [
        (key, ORIGIN + timedelta(hours=hour), rng.choice([1, 1, 1, 1, 2, None]))
        for key, size in (("busy", 300), ("sparse", 12), ("single", 1))
        for hour in sorted(rng.sample(range(4000), size))
    ]


def test_neighbours_and_running_aggregates_match_window_functions(spark, events):
    df = make_df(spark, events, "key", "time", "value")
    window = Window.partitionBy("key").orderBy("time")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)

    neighbour_columns = {
        "previous": {"a": "value"},
        "following": {"b": "value"},
        "first": {"c": "value"},
    }
    result_df = with_neighbours(df, ["key"], "time", **neighbour_columns)
    assert collect_multiset(result_df) == collect_multiset(
        df.select(
            "*", *(window_fn("value").over(window) for window_fn in (lag, lead, first))
        )
    )

    value = col("value")
    result_df = with_preceding_aggregates(
        df,
        ["key"],
        ["time"],
        time_slice("time"),
        sums={"a": value},
        maxima={"b": value},
    )
    assert collect_multiset(result_df) == collect_multiset(
        df.select(
            "*",
            zeroifnull(F.sum(value).over(preceding_window)),
            F.max(value).over(preceding_window),
        )
    )


def test_runs_are_merged_across_time_slices(spark, events):
    expected = Counter()
    for key, key_events in groupby(events, itemgetter(0)):
        runs = [
            (value, [time for _, time, _ in run])
            for value, run in groupby(key_events, itemgetter(2))
        ]
        next_starts = [times[0] for _, times in runs[1:]] + [None]
        for (value, times), next_start in zip(runs, next_starts):
            expected[key, value, times[0], times[-1], next_start, len(times)] += 1
    result_df = collapse_runs(
        make_df(spark, events, "key", "time", "value"),
        ["key"],
        "time",
        ["value"],
        counts={"n": lit(True)},
    )
    assert (
        collect_multiset(
            result_df, "key", "value", "valid_from", "last_seen", "valid_to", "n"
        )
        == expected
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_global_row_number(spark.range(500, 0, -1), ["id"], "position")
    assert collect_multiset(numbered_df) == Counter((n, n) for n in range(1, 501))


@pytest.mark.parametrize("fan_out", [4, 20, 1000])
def test_timeline_asof_join_returns_latest_value_for_any_fan_out(
    spark, events, fan_out
):
    probes = [
        (key, time + timedelta(seconds=offset))
        for key, time, _ in events[::3]
        for offset in (-1, 0, 0, 1)
    ]
    probes += [("unknown", ORIGIN), (None, ORIGIN), ("busy", None)]

    def get_value_asof(key, time):
        return next(
            (
                value
                for k, t, value in reversed(events)
                if k == key and time and t <= time
            ),
            None,
        )

    timeline = Timeline(make_df(spark, events, "key", "time", "value"), fan_out)
    result_df = timeline.attach(
        make_df(spark, probes, "name", "at"), ["name"], "at", "value"
    )
    assert collect_multiset(result_df) == Counter(
        (*probe, get_value_asof(*probe)) for probe in probes
    )


def test_min_value_timeline_handles_overlapping_intervals(spark):
    rng, intervals = Random(2), []
    for holder_id in range(60):
        start = utc("1970-01-01") + timedelta(microseconds=rng.randrange(-200, 200))
        end = (
            None
            if holder_id > 55
            else start + timedelta(microseconds=rng.randrange(1, 40))
        )
        intervals.append(
            ("shared" if holder_id else "alone", holder_id, holder_id, start, end)
        )

    def get_min_active_value(key, time):
        started = (
            (value, end)
            for k, _, value, start, end in intervals
            if k == key and start <= time
        )
        active_values = (value for value, end in started if not end or time < end)
        return min(active_values, default=None)

    boundaries = {
        (key, time) for key, _, _, *times in intervals for time in times if time
    }
    df = make_df(spark, intervals, "key", "holder", "value", "valid_from", "valid_to")
    result_df = build_min_value_timeline(df, ["key"], "holder", "value")
    assert collect_multiset(result_df) == Counter(
        (*boundary, get_min_active_value(*boundary)) for boundary in boundaries
    )


def test_finds_connected_components_in_chain_and_star_graphs(spark):
    rng = Random(3)
    chains = [rng.sample(range(start, start + 150), 150) for start in (0, 1000)]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (2099, n) for n in range(2000, 2100)
    ]
    rng.shuffle(edges)
    expected = Counter(
        (root + n, root)
        for root, size in ((0, 150), (1000, 150), (2000, 100))
        for n in range(1, size)
    )
    assert (
        collect_multiset(
            find_connected_components(make_df(spark, edges, "a", "b").repartition(4))
        )
        == expected
    )


def test_ridge_ratings_match_closed_form_solution(spark):
    rng = Random(4)
    comparisons = [
        ("large", *rng.sample("abcde", 2), rng.uniform(-1, 1)) for _ in range(30)
    ]
    comparisons.append(("small", "a", "b", 0.3))
    nodes = sorted(
        {(league, node) for league, *pair, _ in comparisons for node in pair}
    )
    design = np.array(
        [
            [(n == (league, a)) - (n == (league, b)) for n in nodes]
            for league, a, b, _ in comparisons
        ]
    )
    expected = np.linalg.solve(
        design.T @ design + np.eye(len(nodes)),
        design.T @ [row[3] for row in comparisons],
    )

    df = make_df(spark, comparisons, "league", "first", "second", "difference")
    actual = sorted(collect_multiset(fit_ridge_ratings(df)))
    assert [row[:3] for row in actual] == [
        (*node, n) for node, n in zip(nodes, abs(design).sum(0))
    ]
    assert [row[3] for row in actual] == pytest.approx(expected, abs=1e-10)
    assert fit_ridge_ratings(df.limit(0)).isEmpty()
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_ridge_ratings(df, max_steps=2)
