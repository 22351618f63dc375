"""Forecast a line's closing price from the data available six hours before its game starts.

A price that deviates from other bookmakers' prices or from its own history tends to revert. Small gaps
revert partially and large ones, mostly pricing errors, revert fully, so each gets its own weight.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    least,
    median,
    min_by,
    when,
)

from linehouse.functions.prices import implied_probability
from linehouse.functions.times import SECONDS_PER_HOUR, seconds_between
from linehouse.learning.linear import (
    HOLDOUT_START,
    Weights,
    clip,
    fit,
    linear_score,
    save_model,
)
from linehouse.operators.joins import measured
from linehouse.operators.quotes import clean_quotes, get_game_start_times
from linehouse.schemas import OUTCOME_KEYS, SERIES_KEYS
from linehouse.session import checkpoint
from linehouse.sources.tables import Store

CUTOFF_SECONDS = 6 * SECONDS_PER_HOUR
FEATURES = ("small_peer_gap", "large_peer_gap", "small_own_gap", "large_own_gap")

# Largest gap in implied probability that counts as small.
_SMALL_GAP_THRESHOLD = 0.1

# A line with no quotes for this long before the cutoff has most likely closed already.
_DORMANT_SECONDS = 8 * SECONDS_PER_HOUR


def build_line_features(snapshots: DataFrame) -> DataFrame:
    """Return ``known_odds`` and features as of the cutoff, plus ``closing_odds``, for each series quoted by then."""
    lead_seconds = seconds_between("snapshot_time", "start_time")
    is_known = lead_seconds >= CUTOFF_SECONDS
    lines = (
        clean_quotes(snapshots)
        .join(measured(get_game_start_times(snapshots)), "game_id")
        .filter(lead_seconds > 0)
        .groupBy(*SERIES_KEYS, "start_time")
        .agg(
            min_by("odds", when(is_known, lead_seconds)).alias("known_odds"),
            F.min(when(is_known, lead_seconds - CUTOFF_SECONDS)).alias("silence"),
            avg(when(is_known, implied_probability())).alias("own"),
            min_by("odds", lead_seconds).alias("closing_odds"),
        )
        .filter(isnotnull("known_odds"))
        .withColumn(
            "peer",
            median(implied_probability("known_odds")).over(
                Window.partitionBy(*OUTCOME_KEYS)
            ),
        )
    )
    features = {}
    for reference in ("peer", "own"):
        gap = when(
            col("silence") < _DORMANT_SECONDS,
            col(reference) - implied_probability("known_odds"),
        ).otherwise(0.0)
        small_gap = clip(gap, -_SMALL_GAP_THRESHOLD, _SMALL_GAP_THRESHOLD)
        features.update(
            {
                f"small_{reference}_gap": small_gap,
                f"large_{reference}_gap": gap - small_gap,
            }
        )
    return lines.withColumns(features).drop("silence")


def forecast_odds(weights: Weights) -> Column:
    """Predict closing odds for ``build_line_features`` rows, clipped so they never overshoot the reference levels."""
    known_probability = implied_probability("known_odds")
    lower = least(known_probability, "own", "peer")
    upper = greatest(known_probability, "own", "peer")
    return 1 / clip(clip(known_probability + linear_score(weights), lower, upper))


def train_and_score(
    snapshots: DataFrame, store: Store, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train on games that start before ``holdout_start``, save the model, and forecast all holdout lines."""
    lines = checkpoint(build_line_features(snapshots))
    is_holdout = col("start_time") >= holdout_start
    late_move = implied_probability("closing_odds") - implied_probability("known_odds")
    weights = fit(
        lines.filter(~is_holdout), FEATURES, late_move, "gaussian", penalty=0.05
    )
    scored = lines.filter(is_holdout).withColumn(
        "forecast_odds", forecast_odds(weights)
    )
    metrics = scored.agg(
        count("*").alias("n_lines"),
        avg(
            (implied_probability("closing_odds") - implied_probability("forecast_odds"))
            ** 2
        ).alias("mean_squared_error"),
        avg(late_move**2).alias("baseline_mean_squared_error"),
    )
    with store.load() as load:
        save_model(load, weights, metrics)
    return scored.select(*SERIES_KEYS, "known_odds", "closing_odds", "forecast_odds")
