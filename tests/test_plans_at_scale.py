"""Tests for the physical plan properties that jobs rely on when tables are large or skewed."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, md5, when

from linehouse.analytics import movement
from linehouse.operators.documents import flatten_documents, with_parsed_document
from linehouse.operators.joins import BROADCAST_LIMIT_CONF_KEY, measured, splittable
from linehouse.plans import conform, queries, sql
from linehouse.plans.fact import is_after_watermark, filter_after_watermark
from linehouse.plans.lakehouse import Lakehouse
from linehouse.sources.inputs import read_input, read_snapshots
from tests.building import collect_multiset, make_document, table, utc
from tests.comparing import assert_matches_sql


@pytest.fixture
def final_plan(capsys):
    def execute_and_explain(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


def test_flatten_parses_once_without_shuffle_or_python_udfs(
    spark, awkward_tables, final_plan
):
    plan = final_plan(
        flatten_documents(
            with_parsed_document(read_input(spark, awkward_tables, "bronze_objects"))
        )
    )
    assert (
        plan.count("parseJson") == 1 and "Exchange" not in plan and "Python" not in plan
    )


@pytest.mark.parametrize(
    "analysis",
    [movement.line_movement, movement.steam_moves, movement.price_spells],
)
def test_source_is_scanned_once_with_column_pruning(
    spark, awkward_tables, final_plan, analysis
):
    plan = final_plan(analysis(read_snapshots(spark, awkward_tables)))
    assert (
        plan.count("FileScan") == 1 and "home_team" not in plan and "Python" not in plan
    )


def test_watermark_filter_is_pushed_down_to_parquet_scan(
    spark, awkward_tables, final_plan
):
    plan = final_plan(
        read_snapshots(spark, awkward_tables).filter(
            is_after_watermark(utc("2026-03-01"))
        )
    )
    assert "GreaterThan(snapshot_time,20260301T000000Z)" in plan


def test_incremental_load_scans_only_newer_undated_and_misfiled_partitions(
    spark, raw, final_plan, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    cases = {
        "old": ("01/", 1),
        "misfiled": ("01/", 9),
        "new": ("09/", 9),
        "undated": ("xx/", 9),
        "early": ("09/", 1),
    }
    object_keys = {
        game: f"bronze/odds/s/2026-01-{folder}2026010{day}T120000Z.json"
        for game, (folder, day) in cases.items()
    }
    lakehouse = Lakehouse(spark, raw.uri, prefix="pruned_")
    objects = (
        {"object_key": key, "body": make_document(game)}
        for game, key in object_keys.items()
    )
    lakehouse.silver.rebuild(table(spark, "bronze_objects", objects))
    lakehouse.publish_silver()
    # Corrupt the old partition's file so that the read fails unless the partition is pruned.
    (old_file,) = Path(raw.uri.removeprefix("file:")).glob(
        "silver/quotes/*/*=false/*=2026-01-01/*.parquet"
    )
    old_file.write_bytes(b"not Parquet")

    incremental_df = filter_after_watermark(
        spark.table(lakehouse.silver_name), utc("2026-01-05")
    )
    assert collect_multiset(incremental_df, "game_id") == {
        "misfiled": 1,
        "new": 1,
        "undated": 1,
    }
    assert re.search(
        r"PartitionFilters: \[[^]]*snapshot_date#\d+ >= 2026-01-05",
        final_plan(incremental_df),
    )


def test_top_movers_applies_window_limit_before_shuffle(
    spark, awkward_tables, final_plan
):
    assert "row_number(), 10, Partial" in final_plan(
        movement.top_movers(read_snapshots(spark, awkward_tables))
    )


def test_conformed_quotes_are_not_sorted_in_scan_stage(
    spark, awkward_tables, final_plan
):
    _, scan_stage = final_plan(
        conform.build_conformed_quotes(read_snapshots(spark, awkward_tables))
    ).split("Exchange")
    assert "Sort" not in scan_stage


def test_change_feed_shuffle_keys_exclude_team(spark, awkward_tables, final_plan):
    plan = final_plan(movement.build_change_feed(read_snapshots(spark, awkward_tables)))
    shuffle_keys = re.findall(r"hashpartitioning\([^)]*", plan)
    assert shuffle_keys and not any("team" in key for key in shuffle_keys)


def test_small_lookups_are_joined_without_shuffle(spark, awkward_tables, final_plan):
    assert "hashpartitioning" not in final_plan(
        queries.quotes_with_team_asof(spark, awkward_tables)
    )


def test_large_lookups_are_not_broadcast(spark, awkward_tables, final_plan, settings):
    settings({BROADCAST_LIMIT_CONF_KEY: "0"})
    result_df = queries.quotes_with_team_asof(spark, awkward_tables)
    assert "Broadcast" not in final_plan(result_df)
    assert_matches_sql(result_df, sql.QUOTES_WITH_FRANCHISES, awkward_tables)


@pytest.mark.parametrize("prepare", [measured, splittable])
def test_skewed_join_key_is_split_across_tasks(spark, final_plan, settings, prepare):
    settings(
        {
            BROADCAST_LIMIT_CONF_KEY: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(0, 30_000, 1, 4).select(
        join_key.alias("key"), md5(col("id").cast("string"))
    )
    assert "skew=true" in final_plan(df.join(prepare(df.groupBy("key").count()), "key"))
