"""Tests that scan tasks do not buffer rows, since even a large Parquet row group cannot be split across tasks."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from linehouse.cli import QUERIES
from linehouse.session import setting
from tests.building import make_arrow_table, make_quote, quotes, utc

N_QUOTES = 37


class Task(NamedTuple):
    rows_read: int
    rows_shuffled: int
    rows_written: int
    bytes_held: int


@pytest.fixture
def folder(tmp_path) -> str:
    """Write one game's quotes (as a single row group) and its final score, and return the input directory."""
    snapshot_times = (f"20260110T12{minute:02d}00Z" for minute in range(N_QUOTES))
    quote_rows = (
        make_quote(snapshot_time=time, loaded_at=utc("2026-01-10 13:00"))
        for time in snapshot_times
    )
    final_result = {
        "report_id": 1,
        "game_id": "g1",
        "game_status": "final",
        "home_score": 2,
        "away_score": 1,
    }
    for name, rows in (
        ("odds_snapshots", quote_rows),
        ("game_results", [{**final_result, "reported_at": utc("2026-01-11")}]),
    ):
        (tmp_path / f"{name}.parquet").mkdir()
        pq.write_table(
            make_arrow_table(name, rows), tmp_path / f"{name}.parquet" / "all.parquet"
        )
    return str(tmp_path)


@pytest.fixture
def events(spark, tmp_path):
    """Yield a function that returns the Spark events logged since the start of the test."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    log_dir = tmp_path / "events"
    log_dir.mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)

    def read_events() -> list[dict]:
        sc.listenerBus().waitUntilEmpty()
        *complete_lines, _ = (log_dir / "log.inprogress").read_text().split("\n")
        return [json.loads(line) for line in complete_lines]

    yield read_events
    sc.removeSparkListener(listener)
    listener.stop()


def tasks(events: Iterable[dict]) -> list[Task]:
    return [
        Task(
            metrics["Input Metrics"]["Records Read"],
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
            metrics["Output Metrics"]["Records Written"],
            metrics["Peak Execution Memory"],
        )
        for event in events
        if (metrics := event.get("Task Metrics"))
    ]


@pytest.mark.parametrize(
    "name",
    [
        "bookmaker_similarity",
        "price_spells",
        "top_movers",
        "line_movement",
        "steam_moves",
        "price_move_classifier",
    ],
)
def test_scan_task_does_not_buffer_row_group(spark, folder, events, name):
    QUERIES[name](spark, folder).collect()
    event_log = events()
    # Ignore streaming tasks: they re-read the quotes from input batches with bounded row group sizes.
    stream_start_indices = (
        n
        for n, event in enumerate(event_log)
        if event["Event"].endswith("QueryStartedEvent")
    )
    assert {
        task.bytes_held
        for task in tasks(event_log[: next(stream_start_indices, None)])
        if task.rows_read == N_QUOTES
    } == {0}


@pytest.mark.parametrize("before", [None, "2"])
def test_setting_is_restored_after_error(spark, before):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if before:
        session.conf.set(conf_key, before)
    with pytest.raises(RuntimeError), setting(session, conf_key, 9):
        assert session.conf.get(conf_key) == "9"
        raise RuntimeError
    assert session.conf.get(conf_key, None) == before


@pytest.mark.parametrize(
    "name",
    [
        "bookmaker_similarity",
        "price_spells",
        "line_movement",
        "steam_moves",
        "price_move_classifier",
    ],
)
def test_cleaning_and_analysis_share_one_shuffle(spark, folder, events, name):
    QUERIES[name](spark, folder).collect()
    assert (
        N_QUOTES <= sum(task.rows_shuffled for task in tasks(events())) < 2 * N_QUOTES
    )
