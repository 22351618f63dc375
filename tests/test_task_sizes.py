"""Tests that tasks processing quotes are sized by row count, even when the input files are small."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from linehouse.cli import QUERIES
from linehouse.operators.quotes import clean_quotes
from linehouse.session import ROWS_PER_TASK_SETTING
from linehouse.sources.inputs import read_snapshots
from tests.building import make_arrow_table, collect_multiset, make_quote, quotes

N_FILES, ROWS_PER_FILE = 12, 3


@pytest.fixture
def folder(tmp_path) -> str:
    snapshots_dir = tmp_path / "odds_snapshots.parquet"
    snapshots_dir.mkdir()
    for game in range(N_FILES):
        rows = (
            make_quote(game_id=str(game), bookmaker_key=str(bookmaker))
            for bookmaker in range(ROWS_PER_FILE)
        )
        pq.write_table(
            make_arrow_table("odds_snapshots", rows), snapshots_dir / f"{game}.parquet"
        )
    pq.write_table(
        make_arrow_table("game_results", []), tmp_path / "game_results.parquet"
    )
    return str(tmp_path)


@pytest.fixture
def session(spark) -> SparkSession:
    new_session = spark.newSession()
    new_session.conf.set(ROWS_PER_TASK_SETTING, str(ROWS_PER_FILE))
    return new_session


def max_partition_rows(df: DataFrame) -> int:
    return max(collect_multiset(df.select(spark_partition_id())).values())


def test_scan_is_partitioned_by_row_count(session, folder):
    assert max_partition_rows(read_snapshots(session, folder)) == ROWS_PER_FILE


@pytest.mark.parametrize(
    ("analysis", "column", "prices"),
    [
        (clean_quotes, "odds", [1.9, 2.0, 2.1, 9.0]),
    ],
)
def test_market_with_many_outcomes_is_split_across_tasks(
    session, analysis, column, prices
):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    runners = [f"Runner {n}" for n in range(90)]
    odds_by_bookmaker = {"a": 1.9, "b": 2.0, "c": 2.1, "d": 9.0}
    rows = (
        {"team": team, "bookmaker_key": bookmaker, "odds": odds}
        for team in runners
        for bookmaker, odds in odds_by_bookmaker.items()
    )
    result_df = analysis(quotes(session, *rows))
    assert collect_multiset(result_df, "team", column) == {
        (team, odds): 1 for team in runners for odds in prices
    }
    assert max_partition_rows(result_df) < len(runners) * len(prices) / 2


def test_preserves_session_config_that_produces_smaller_tasks(session, folder):
    overrides = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    }
    for key, value in overrides.items():
        session.conf.set(key, value)
    read_snapshots(session, folder)
    assert {key: session.conf.get(key) for key in overrides} == overrides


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
def test_query_task_count_scales_with_row_count(session, folder, name):
    sc = session.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        QUERIES[name](session, folder).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        >= N_FILES
    )
