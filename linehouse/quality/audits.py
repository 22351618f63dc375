"""Source table audits that supplement the declared data quality checks and help diagnose their failures."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    isnull,
    lit,
    lower,
    min_by,
    pandas_udf,
    struct,
    trim,
    when,
)

from linehouse.functions.keys import QUOTE_GRAIN, quote_id
from linehouse.functions.prices import (
    HEAD_TO_HEAD,
    all_non_empty,
    implied_probability,
    is_valid_price,
    outcome_side,
)
from linehouse.functions.times import snapshot_instant, utc_date
from linehouse.operators.joins import measured
from linehouse.operators.quotes import explode_teams
from linehouse.operators.ranking import first_per_key
from linehouse.plans.dimensions import CALENDAR_END, CALENDAR_START


def classify_duplicate_quotes(snapshots: DataFrame) -> DataFrame:
    """Classify each duplicate quote ID as a key collision, price conflict, reload or repeat within one load."""
    quotes = snapshots.select(
        quote_id().alias("snapshot_id"), *QUOTE_GRAIN, "odds", "loaded_at"
    )
    # Duplicate IDs are rare, so filter to them before computing the expensive distinct counts.
    duplicate_ids = quotes.groupBy("snapshot_id").count().where(col("count") > 1)
    audit = (
        quotes.join(measured(duplicate_ids.drop("count")), "snapshot_id", "left_semi")
        .groupBy("snapshot_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(struct(*QUOTE_GRAIN)).alias("n_grains"),
            count_distinct(struct("odds")).alias("n_prices"),
            count_distinct("loaded_at").alias("n_loads"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
    )
    cause = (
        when(col("n_grains") > 1, "key_collision")
        .when(col("n_prices") > 1, "price_conflict")
        .when(col("n_loads") > 1, "reloaded")
        .otherwise("repeated")
    )
    return audit.select("snapshot_id", cause.alias("cause"), *audit.columns[1:])


def compute_correction_impact(
    snapshots: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Count corrected quotes by bookmaker and effect: ``added``, ``voided``, ``repriced`` or ``unchanged``.

    Each quote's latest correction is compared with its highest original price. ``mean_shift`` is the mean
    absolute change in implied probability where both prices are valid.
    """
    keyed_corrections = corrections.withColumn("snapshot_id", quote_id())
    latest_corrections = first_per_key(
        keyed_corrections, ["snapshot_id"], [desc("issued_at"), desc("correction_id")]
    )
    corrected_prices = measured(
        latest_corrections.select("snapshot_id", "bookmaker_key", "odds")
    )
    original_prices = (
        snapshots.select(quote_id().alias("snapshot_id"), "odds")
        .join(corrected_prices, "snapshot_id", "left_semi")
        .groupBy("snapshot_id")
        .agg(F.max("odds").alias("old_odds"), count("*").alias("n_rows"))
    )
    effect = (
        when(isnull("n_rows"), "added")
        .when(col("odds").eqNullSafe(col("old_odds")), "unchanged")
        .when(isnull("odds"), "voided")
        .otherwise("repriced")
    )
    shift = when(
        is_valid_price() & is_valid_price("old_odds"),
        F.abs(implied_probability() - implied_probability("old_odds")),
    )
    return (
        corrected_prices.join(original_prices, "snapshot_id", "left")
        .groupBy("bookmaker_key", effect.alias("effect"))
        .agg(count("*").alias("n_quotes"), avg(shift).alias("mean_shift"))
    )


def count_referential_violations(
    snapshots: DataFrame, schedule: DataFrame, team_records: DataFrame
) -> DataFrame:
    """Count rows per sport with an unknown date, sport, team or outcome side, or an invalid price.

    Rows are pre-aggregated by fixture and check result to reduce the input to the lookup joins.
    """
    is_head_to_head = col("market_key").eqNullSafe(HEAD_TO_HEAD)
    fixtures = snapshots.groupBy(
        "sport_key",
        "home_team",
        "away_team",
        is_head_to_head.alias("head_to_head"),
        utc_date(snapshot_instant())
        .between(CALENDAR_START, CALENDAR_END)
        .alias("in_calendar"),
        is_valid_price().alias("possible_price"),
        outcome_side().isNotNull().alias("outcome_is_side"),
    ).count()

    known_sports = schedule.select(
        col("sport").alias("sport_key"), lit(True).alias("known_sport")
    )
    fixtures = fixtures.join(known_sports, "sport_key", "left")
    known_teams = team_records.select("sport_key", "team_name", lit(True)).distinct()
    for team_col in ("home_team", "away_team"):
        fixtures = fixtures.join(
            known_teams.toDF("sport_key", team_col, f"known_{team_col}"),
            ["sport_key", team_col],
            "left",
        )
    fixtures = fixtures.withColumn(
        "known_teams", col("known_home_team") & col("known_away_team")
    )

    all_market_rules = ["in_calendar", "known_sport", "possible_price"]
    rule_results = fixtures.unpivot(
        ["sport_key", "head_to_head", "count"],
        [*all_market_rules, "known_teams", "outcome_is_side"],
        "rule_name",
        "holds",
    )
    n_checked = when(
        col("rule_name").isin(all_market_rules) | col("head_to_head"), col("count")
    ).otherwise(0)
    return rule_results.groupBy("sport_key", "rule_name").agg(
        F.sum(n_checked).alias("n_checked"),
        F.sum(when(col("holds"), 0).otherwise(n_checked)).alias("n_failed"),
    )


def find_name_variants(snapshots: DataFrame) -> DataFrame:
    """Map team names that differ only in surrounding spaces, case or Unicode form to their most frequent spelling."""
    name_counts = (
        explode_teams(snapshots.where(all_non_empty("sport_key")))
        .groupBy("sport_key", "team_name")
        .agg(count("*").alias("n_appearances"))
        .where(trim("team_name") != "")
    )
    # Spark has no built-in Unicode normalization, so run a pandas UDF on the distinct names only.
    normalize_udf = pandas_udf(_normalize_nfc, "string").asNondeterministic()
    normalized = name_counts.withColumn(
        "folded", normalize_udf(lower(trim("team_name")))
    )
    groups = normalized.groupBy("sport_key", "folded").agg(
        min_by("team_name", struct(-col("n_appearances"), "team_name")).alias(
            "usual_name"
        ),
        count("*").alias("n_variants"),
    )
    variants = normalized.join(
        groups.where(col("n_variants") > 1), ["sport_key", "folded"]
    )
    return variants.select(
        "sport_key", "team_name", "usual_name", "n_appearances", "n_variants"
    )


def _normalize_nfc(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC")
