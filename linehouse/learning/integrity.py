"""Score games by how anomalous their line movement is for their sport and market.

Informed betting shows up as a large pre-game move across bookmakers. Taking the median move
keeps a single bookmaker's data entry error from inflating the score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    isnull,
    lit,
    max_by,
    median,
    min_by,
    percentile_approx,
    when,
)

from linehouse.functions.prices import all_non_empty, implied_probability
from linehouse.functions.times import parse_iso_timestamp
from linehouse.learning.linear import logit
from linehouse.operators.joins import measured
from linehouse.operators.quotes import clean_quotes, get_game_start_times
from linehouse.operators.ranking import first_per_key
from linehouse.schemas import OUTCOME_KEYS, SERIES_KEYS
from linehouse.session import checkpoint
from linehouse.sources.tables import Store, Table

BASELINES = Table(
    "norms",
    {
        "sport_key": "string",
        "market_key": "string",
        "n_outcomes": "bigint",
        "usual_move": "double",
        "spread": "double",
    },
)

_BASELINE_KEYS = ["sport_key", "market_key"]

# The middle 80 percent of a normal distribution spans this many standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563

# About one price tick in log odds. Keeps a single tick from looking anomalous in a low-variance market.
_MIN_SPREAD = 0.02


def compute_outcome_moves(snapshots: DataFrame) -> DataFrame:
    """Compute each outcome's median open-to-close move in log odds, over bookmakers with at least two quotes."""
    lines = (
        clean_quotes(snapshots, ["sport_key", *SERIES_KEYS])
        .join(measured(get_game_start_times(snapshots)), "game_id")
        .filter(col("snapshot_time") < col("start_time"))
        .groupBy("sport_key", *SERIES_KEYS)
        .agg(
            min_by(implied_probability(), "snapshot_time").alias("opening"),
            max_by(implied_probability(), "snapshot_time").alias("closing"),
            count("*").alias("n_quotes"),
        )
        .filter(col("n_quotes") > 1)
    )
    return lines.groupBy("sport_key", *OUTCOME_KEYS).agg(
        count("*").alias("n_bookmakers"),
        median("opening").alias("opening_probability"),
        median("closing").alias("closing_probability"),
        median(logit(col("closing")) - logit(col("opening"))).alias("move"),
    )


def score_games(
    snapshots: DataFrame,
    store: Store,
    review_threshold: float = 5.0,
    min_bookmakers: int = 3,
) -> DataFrame:
    """Return one row per game with its most anomalous outcome, whose ``score`` is an absolute robust z-score.

    A game needs review if that score reaches ``review_threshold`` with at least ``min_bookmakers`` bookmakers.
    Outcomes with enough bookmakers rank ahead of those without. The fitted baselines are saved.
    A game that cannot be scored has a null score and an ``unscored_reason`` of either ``no_start_time``
    or ``no_repeated_quote`` (none of its lines was quoted twice before the start).
    """
    moves = checkpoint(compute_outcome_moves(snapshots))
    deciles = percentile_approx("move", [0.1, 0.5, 0.9])
    baselines = moves.groupBy(*_BASELINE_KEYS).agg(
        count("*").alias("n_outcomes"),
        deciles[1].alias("usual_move"),
        greatest(
            (deciles[2] - deciles[0]) / _NORMAL_INTERDECILE_RANGE, lit(_MIN_SPREAD)
        ).alias("spread"),
    )
    score = F.abs(col("move") - col("usual_move")) / col("spread")
    has_min_bookmakers = col("n_bookmakers") >= min_bookmakers
    scored = moves.join(store.replace(BASELINES, baselines), _BASELINE_KEYS).withColumn(
        "score", score
    )
    top_outcomes = first_per_key(
        scored,
        ["game_id"],
        [has_min_bookmakers.desc(), desc("score"), *_BASELINE_KEYS, "team"],
    ).select(
        "game_id",
        *_BASELINE_KEYS,
        "team",
        "n_bookmakers",
        "opening_probability",
        "closing_probability",
        "score",
        (has_min_bookmakers & (col("score") >= review_threshold)).alias("needs_review"),
    )
    commence_times = (
        snapshots.filter(all_non_empty("game_id"))
        .select("game_id", "commence_time")
        .distinct()
    )
    games = commence_times.groupBy("game_id").agg(
        count(parse_iso_timestamp("commence_time")).alias("n_starts")
    )
    reason = when(col("n_starts") == 0, "no_start_time").when(
        isnull("score"), "no_repeated_quote"
    )
    all_games = games.join(top_outcomes, "game_id", "left").fillna(
        {"needs_review": False}
    )
    return all_games.select(*top_outcomes.columns, reason.alias("unscored_reason"))
