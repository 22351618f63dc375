"""Predict the home win probability as a learned correction to the market-implied probability."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, ln, struct

from linehouse.functions.prices import HEAD_TO_HEAD, implied_probability
from linehouse.learning.linear import (
    HOLDOUT_START,
    Weights,
    clip,
    fit,
    linear_score,
    logistic,
    logit,
    save_model,
)
from linehouse.operators.joins import measured
from linehouse.operators.quotes import (
    get_game_start_times,
    get_game_winners,
    filter_priced_rows,
)
from linehouse.session import checkpoint
from linehouse.sources.tables import Store

FEATURES = ("market_logit", "late_drift")


def build_game_features(snapshots: DataFrame) -> DataFrame:
    """Compute each game's mean pre-game implied home probability and the closing drift from it, both in log odds."""
    home_prices = snapshots.filter(
        (col("market_key") == HEAD_TO_HEAD) & (col("team") == col("home_team"))
    )
    per_bookmaker = (
        filter_priced_rows(home_prices, ["game_id"])
        .join(measured(get_game_start_times(snapshots)), "game_id")
        .filter(col("snapshot_time") < col("start_time"))
        .groupBy("game_id", "start_time", "bookmaker_key")
        .agg(
            count("*").alias("n"),
            F.sum(implied_probability()).alias("total"),
            F.max(struct("snapshot_time", "odds")).alias("last"),
        )
    )
    market_logit = logit(F.sum("total") / F.sum("n"))
    return per_bookmaker.groupBy("game_id", "start_time").agg(
        market_logit.alias("market_logit"),
        clip(
            logit(avg(implied_probability("last.odds"))) - market_logit, -0.5, 0.5
        ).alias("late_drift"),
    )


def home_win_probability(weights: Weights) -> Column:
    """Predict the home win probability for ``build_game_features`` rows."""
    return logistic(col("market_logit") + linear_score(weights))


def train_and_score(
    snapshots: DataFrame,
    reports: DataFrame,
    store: Store,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train on completed games that start before ``holdout_start``, save the model, and score all holdout games."""
    results = get_game_winners(reports).select(
        "game_id", (col("winner") == "home").cast("double").alias("home_won")
    )
    games = checkpoint(build_game_features(snapshots).join(results, "game_id", "left"))
    label = col("home_won")
    is_holdout = col("start_time") >= holdout_start
    train_df = games.filter(~is_holdout & label.isNotNull())
    weights = fit(
        train_df, FEATURES, label, "binomial", penalty=10.0, offset=col("market_logit")
    )
    scored = games.filter(is_holdout).withColumn(
        "home_win_probability", home_win_probability(weights)
    )

    def log_loss(probability: Column) -> Column:
        return avg(-label * ln(probability) - (1 - label) * ln(1 - probability))

    (home_win_rate,) = train_df.agg(clip(coalesce(avg(label), lit(0.5)))).first()
    metrics = scored.agg(
        count(label).alias("n_results"),
        log_loss(col("home_win_probability")).alias("log_loss"),
        log_loss(lit(home_win_rate)).alias("baseline_log_loss"),
    )
    with store.load() as load:
        save_model(load, weights, metrics)
    return scored.select("game_id", "start_time", "home_win_probability")
