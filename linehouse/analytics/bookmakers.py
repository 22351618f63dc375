"""Bookmaker comparisons: margins, lead-lag, price similarity and pricing accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from linehouse.analytics.market import consensus
from linehouse.analytics.movement import with_previous_odds
from linehouse.functions.prices import HEAD_TO_HEAD, implied_probability, outcome_side
from linehouse.functions.times import SECONDS_PER_HOUR, snapshot_instant, utc_month
from linehouse.operators.joins import measured
from linehouse.operators.quotes import (
    GAME_SNAPSHOT_KEYS,
    OFFER_KEYS,
    clean_quotes,
    get_game_start_times,
    get_game_winners,
    get_quotes_with_overround,
    filter_priced_rows,
)
from linehouse.schemas import OUTCOME_KEYS, SERIES_KEYS
from linehouse.session import checkpoint


def compute_margins(snapshots: DataFrame) -> DataFrame:
    """Aggregate the overround of complete offers by bookmaker, market and month."""
    overround = when(col("is_complete"), col("overround"))
    offers = (
        get_quotes_with_overround(snapshots)
        .groupBy(*OFFER_KEYS)
        .agg(F.max(overround).alias("overround"))
    )
    return offers.groupBy(
        "bookmaker_key",
        "market_key",
        utc_month("snapshot_time").alias("snapshot_month"),
    ).agg(
        count("*").alias("n_offers"),
        count("overround").alias("n_complete"),
        avg("overround").alias("mean_overround"),
        F.min("overround").alias("min_overround"),
        F.max("overround").alias("max_overround"),
    )


def compute_lead_lag(snapshots: DataFrame, max_lag_hours: int = 6) -> DataFrame:
    """Compute how often and how quickly one bookmaker follows another's price move in the same direction.

    To avoid a pairwise self-join, moves are bucketed by time and joined to the distinct bookmakers
    that moved the same outcome in that bucket or the next. A single descending window then finds
    each follower's next move after every leader move.
    """
    max_lag_seconds = max_lag_hours * SECONDS_PER_HOUR
    odds = col("odds")
    previous_odds = col("previous_odds")
    epoch_seconds = col("second")
    moves = checkpoint(
        with_previous_odds(snapshots)
        .filter(odds != previous_odds)
        .select(
            *OUTCOME_KEYS,
            (odds > previous_odds).alias("went_up"),
            col("bookmaker_key").alias("leader_key"),
            unix_seconds("snapshot_time").alias("second"),
        )
    )
    join_keys = [*OUTCOME_KEYS, "went_up", "block"]
    bucketed_moves = moves.withColumn(
        "blocks_ahead", explode(array(lit(0), lit(1)))
    ).withColumn("block", floor(epoch_seconds / max_lag_seconds) - col("blocks_ahead"))
    candidate_followers = bucketed_moves.select(
        *join_keys, col("leader_key").alias("follower_key")
    ).distinct()

    is_follower_move = col("leader_key") == col("follower_key")
    descending_window = Window.partitionBy(*join_keys, "follower_key").orderBy(
        epoch_seconds.desc()
    )
    later_moves_window = descending_window.rangeBetween(Window.unboundedPreceding, -1)
    pair_stats = (
        bucketed_moves.join(candidate_followers.hint("merge"), join_keys)
        .filter(is_follower_move | (col("blocks_ahead") == 0))
        .withColumn(
            "delay",
            F.min(when(is_follower_move, epoch_seconds)).over(later_moves_window)
            - epoch_seconds,
        )
        .filter(~is_follower_move & (col("delay") <= max_lag_seconds))
        .groupBy("leader_key", "follower_key")
        .agg(count("*").alias("n_followed"), avg("delay").alias("mean_delay_seconds"))
    )
    leader_totals = moves.groupBy("leader_key").agg(count("*").alias("n_leader_moves"))
    return pair_stats.join(leader_totals, "leader_key").select(
        "leader_key",
        "follower_key",
        "n_leader_moves",
        "n_followed",
        "mean_delay_seconds",
    )


def compute_pairwise_similarity(snapshots: DataFrame) -> DataFrame:
    """Compute price similarity for each pair of bookmakers quoting the same outcome at the same time.

    Pairs are generated within each outcome and snapshot, so the bookmaker count bounds the work per quote.
    They are aggregated per game in the stage that generates them, so individual pairs are never shuffled.
    """
    outcome_quotes = (
        clean_quotes(snapshots, by=GAME_SNAPSHOT_KEYS)
        .groupBy(*OUTCOME_KEYS, "snapshot_time")
        .agg(sort_array(collect_list(struct("bookmaker_key", "odds"))).alias("board"))
    )
    a_odds, b_odds = col("a.odds"), col("b.odds")
    game_stats = (
        outcome_quotes.select(
            "game_id", "board", posexplode("board").alias("place", "a")
        )
        .select(
            "game_id",
            "a",
            explode(F.slice("board", col("place") + 2, array_size("board"))).alias("b"),
        )
        .withColumns(
            {
                "bookmaker_a": col("a.bookmaker_key"),
                "bookmaker_b": col("b.bookmaker_key"),
            }
        )
        .groupBy("game_id", "bookmaker_a", "bookmaker_b")
        .agg(
            count("*").alias("n_shared"),
            count_if(a_odds == b_odds).alias("n_equal"),
            count_if(a_odds > b_odds).alias("n_a_higher"),
            F.sum(
                F.abs(implied_probability("a.odds") - implied_probability("b.odds"))
            ).alias("total_gap"),
        )
    )
    return game_stats.groupBy("bookmaker_a", "bookmaker_b").agg(
        F.sum("n_shared").alias("n_shared"),
        count("*").alias("n_games"),
        F.sum("n_equal").alias("n_equal"),
        F.sum("n_a_higher").alias("n_a_higher"),
        (F.sum("total_gap") / F.sum("n_shared")).alias("mean_gap"),
    )


def compute_closing_calibration(
    snapshots: DataFrame, game_results: DataFrame
) -> DataFrame:
    """Compare each bookmaker's closing head-to-head prices with results, in implied probability bins of width 0.1."""
    settled_games = measured(
        get_game_start_times(snapshots).join(
            get_game_winners(game_results).drop("reported_at"), "game_id"
        )
    )
    closing_prices = (
        filter_priced_rows(
            snapshots.filter(
                (col("market_key") == HEAD_TO_HEAD) & outcome_side().isNotNull()
            ),
            ["bookmaker_key"],
        )
        .join(settled_games, "game_id")
        .filter(col("snapshot_time") < col("start_time"))
        .groupBy("game_id", "bookmaker_key", outcome_side().alias("side"), "winner")
        .agg(F.max(struct("snapshot_time", "odds"))["odds"].alias("odds"))
    )
    is_winner = col("side") == col("winner")
    return closing_prices.groupBy(
        "bookmaker_key", floor(10 / col("odds")).cast("int").alias("band")
    ).agg(
        count("*").alias("n_prices"),
        count_if(is_winner).alias("n_won"),
        avg(implied_probability()).alias("mean_probability"),
        avg(when(is_winner, col("odds")).otherwise(0)).alias("mean_payout"),
    )


def compute_closing_line_value(snapshots: DataFrame) -> DataFrame:
    """Compute the closing line value (CLV) of opening prices by bookmaker and market.

    CLV is the expected return: opening odds times the outcome's last pre-game consensus probability, minus 1.
    Only lines that opened before that consensus snapshot are included.
    """
    start_times = measured(get_game_start_times(snapshots))
    pregame_snapshots = snapshots.join(start_times, "game_id").filter(
        snapshot_instant() < col("start_time")
    )
    closing_consensus = (
        consensus(pregame_snapshots)
        .groupBy(*OUTCOME_KEYS)
        .agg(
            F.max("snapshot_time").alias("closed_at"),
            max_by("probability", "snapshot_time").alias("probability"),
        )
    )
    opening_prices = (
        filter_priced_rows(pregame_snapshots)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("snapshot_time").alias("opened_at"),
            min_by("odds", struct("snapshot_time", -col("odds"))).alias("odds"),
        )
    )
    expected_return = col("odds") * col("probability") - 1
    return (
        opening_prices.join(closing_consensus, list(OUTCOME_KEYS))
        .filter(col("opened_at") < col("closed_at"))
        .groupBy("bookmaker_key", "market_key")
        .agg(
            count("*").alias("n_lines"),
            count_if(F.round(expected_return, 9) > 0).alias("n_beating_close"),
            avg(expected_return).alias("mean_value"),
        )
    )
