"""Predict the probability that a bookmaker changes a price at its next snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    log2,
    rint,
    try_divide,
    zeroifnull,
)

from linehouse.functions.prices import implied_probability
from linehouse.functions.times import SECONDS_PER_HOUR, seconds_between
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
from linehouse.operators.quotes import clean_quotes
from linehouse.operators.sequences import with_neighbours
from linehouse.schemas import SERIES_KEYS
from linehouse.session import checkpoint
from linehouse.sources.tables import Store, Table

# Prior log odds of a price move per bookmaker and market, used as the model's offset.
MOVE_PRIORS = Table(
    "habits", {"bookmaker_key": "string", "market_key": "string", "habit": "double"}
)

FEATURES = ("is_opening", "just_moved", "pause", "evenness")

_BOOKMAKER_MARKET_KEYS = ["bookmaker_key", "market_key"]


def build_quote_features(snapshots: DataFrame) -> DataFrame:
    """Build point-in-time features for each clean quote, plus the look-ahead columns ``moved`` and ``next_time``.

    The features have low cardinality, so training can run on aggregated counts instead of individual quotes.
    """
    quotes = with_neighbours(
        clean_quotes(snapshots, sliced=True),
        SERIES_KEYS,
        "snapshot_time",
        previous={"previous_odds": "odds", "previous_time": "snapshot_time"},
        following={"next_odds": "odds", "next_time": "snapshot_time"},
    )
    gap_hours = coalesce(
        seconds_between("previous_time", "snapshot_time") / SECONDS_PER_HOUR, lit(1.0)
    )
    return quotes.select(
        *SERIES_KEYS,
        "snapshot_time",
        "next_time",
        (col("next_odds") != col("odds")).alias("moved"),
        isnull("previous_odds").cast("int").alias("is_opening"),
        zeroifnull((col("odds") != col("previous_odds")).cast("int")).alias(
            "just_moved"
        ),
        clip(rint(log2(gap_hours)), -4.0, 4.0).alias("pause"),
        (rint(40 * implied_probability() * (1 - implied_probability())) / 10).alias(
            "evenness"
        ),
    )


def with_move_probability(
    quotes: DataFrame, priors: DataFrame, weights: Weights
) -> DataFrame:
    """Score ``build_quote_features`` rows. An unseen bookmaker-market pair gets a prior probability of 0.5."""
    probability = logistic(zeroifnull("habit") + linear_score(weights))
    return quotes.join(priors, _BOOKMAKER_MARKET_KEYS, "left").select(
        *quotes.columns, probability.alias("move_probability")
    )


def train_and_score(
    snapshots: DataFrame, store: Store, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train on labels observed before ``holdout_start``, save the model, and score all holdout quotes."""
    quotes = checkpoint(build_quote_features(snapshots))
    move_counts = checkpoint(
        quotes.filter(col("next_time") < holdout_start)
        .groupBy(*_BOOKMAKER_MARKET_KEYS, *FEATURES)
        .agg(count("*").alias("n"), count_if("moved").alias("n_moved"))
    )
    with store.load() as load:
        # Additive smoothing (5 moves in 10 pseudo-observations) keeps the prior near 0.5 for bookmakers with few quotes.
        prior = logit((F.sum("n_moved") + 5) / (F.sum("n") + 10))
        priors = store.scan(
            MOVE_PRIORS,
            load.replace(
                MOVE_PRIORS,
                move_counts.groupBy(*_BOOKMAKER_MARKET_KEYS).agg(prior.alias("habit")),
            ),
        )
        move_rate = col("n_moved") / col("n")
        train_df = move_counts.join(priors, _BOOKMAKER_MARKET_KEYS)
        weights = fit(
            train_df,
            FEATURES,
            move_rate,
            "binomial",
            penalty=10.0,
            offset=col("habit"),
            count=col("n"),
        )
        scored = with_move_probability(
            quotes.filter(col("snapshot_time") >= holdout_start), priors, weights
        )
        save_model(load, weights, area_under_curve(scored))
    return scored.select(*SERIES_KEYS, "snapshot_time", "moved", "move_probability")


def area_under_curve(scored: DataFrame, n_bins: int = 100_000) -> DataFrame:
    """Return one row with the ROC AUC of the labelled quotes, from a histogram of at most ``n_bins`` bins."""
    histogram = scored.groupBy(
        floor(col("move_probability") * n_bins).alias("band")
    ).agg(
        count_if("moved").cast("double").alias("movers"),
        count_if(~col("moved")).cast("double").alias("stayers"),
    )
    negatives_below = F.sum("stayers").over(Window.orderBy("band")) - col("stayers") / 2
    return histogram.withColumn("wins", col("movers") * negatives_below).agg(
        F.sum(col("movers") + col("stayers")).alias("n_labelled"),
        try_divide(F.sum("wins"), F.sum("movers") * F.sum("stayers")).alias(
            "area_under_curve"
        ),
    )
