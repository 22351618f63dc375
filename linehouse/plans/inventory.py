"""Reports built from the Bronze and Silver file listings, without parsing file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from linehouse.functions.keys import (
    is_bronze_key,
    is_silver_key,
    key_date,
    key_snapshot,
    key_sport,
    silver_key,
)
from linehouse.operators.joins import splittable
from linehouse.operators.ranking import with_global_row_number


def build_inventory(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Aggregate both listings (``object_key``, ``last_modified``, ``size_bytes``) by layer, sport and date."""
    key = col("object_key")
    columns = ("object_key", "last_modified", "size_bytes")
    bronze_files = bronze.filter(is_bronze_key(key)).select(
        lit("bronze").alias("layer"), *columns
    )
    silver_files = silver.filter(is_silver_key(key)).select(
        lit("silver").alias("layer"), *columns
    )
    return (
        bronze_files.unionByName(silver_files)
        .groupBy(
            "layer", key_sport(key).alias("sport"), key_date(key).alias("snapshot_date")
        )
        .agg(
            count("*").alias("n_objects"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
            F.max("last_modified").alias("newest_modified"),
        )
    )


def find_backlog(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return Bronze files with no matching Silver file, numbered in key order both globally and per sport."""
    pending = (
        _select_bronze_files(bronze)
        .drop("bronze_modified")
        .join(_select_silver_files(silver), "silver_key", "left_anti")
    )
    key = col("bronze_key")
    position = col("backlog_position")
    numbered = with_global_row_number(
        pending, ["bronze_key"], "backlog_position"
    ).withColumn("sport", key_sport(key))
    # A sport's keys share a prefix and so are numbered consecutively; no window per sport is needed.
    sport_offsets = numbered.groupBy("sport").agg(F.min(position).alias("sport_start"))
    return numbered.join(splittable(sport_offsets), "sport").select(
        "bronze_key",
        "silver_key",
        "sport",
        key_snapshot(key).alias("snapshot_time"),
        position,
        (position - col("sport_start") + 1).alias("sport_position"),
    )


def reconcile_listings(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Classify files as ``pending``, ``orphan``, ``stale`` or ``done`` by comparing keys and modification times.

    The Silver load matches on key only, so it never detects a raw file that was modified after being flattened.
    """
    state = (
        when(isnull("silver_modified"), "pending")
        .when(isnull("bronze_key"), "orphan")
        .when(col("bronze_modified") > col("silver_modified"), "stale")
        .otherwise("done")
    )
    joined = _select_bronze_files(bronze).join(
        _select_silver_files(silver), "silver_key", "full"
    )
    return joined.select(
        "silver_key",
        "bronze_key",
        state.alias("state"),
        "bronze_modified",
        "silver_modified",
    )


def _select_bronze_files(bronze: DataFrame) -> DataFrame:
    key = col("object_key")
    return bronze.filter(is_bronze_key(key)).select(
        key.alias("bronze_key"),
        silver_key(key).alias("silver_key"),
        col("last_modified").alias("bronze_modified"),
    )


def _select_silver_files(silver: DataFrame) -> DataFrame:
    key = col("object_key")
    return silver.filter(is_silver_key(key)).select(
        key.alias("silver_key"), col("last_modified").alias("silver_modified")
    )
