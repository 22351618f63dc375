"""Betting strategies: cross-bookmaker middles, value bets and backtesting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    median,
    sort_array,
    struct,
    when,
)

from linehouse.functions.json_values import only_text
from linehouse.functions.keys import is_bronze_key
from linehouse.functions.prices import (
    HEAD_TO_HEAD,
    all_non_empty,
    finite_or_null,
    is_valid_price,
    price_ratio,
    outcome_side,
)
from linehouse.operators.documents import flatten_documents, with_parsed_document
from linehouse.operators.joins import measured
from linehouse.operators.quotes import (
    get_game_start_times,
    get_game_winners,
    parse_valid_snapshot_times,
)
from linehouse.operators.ranking import first_per_key, with_range_partition_id
from linehouse.operators.sequences import with_preceding_aggregates
from linehouse.session import checkpoint


def find_widest_middles(objects: DataFrame) -> DataFrame:
    """Return the widest middle (opposing bets at two bookmakers) per raw document, game and market.

    The first and second legs are Over and Under for totals, and the home and away team for spreads. Neither
    loses if the result falls between the two lines. Ties on width are broken by the best odds.

    Each leg contributes to the width independently, so the best middle uses one of the top two bookmakers on each
    side. At most four pairs are evaluated, regardless of the number of bookmakers.
    """
    group_keys = ["object_key", "game_id", "market_key"]
    outcome_name = col("team")
    point = col("point")
    quotes = flatten_documents(
        with_parsed_document(objects.filter(is_bronze_key(col("object_key")))),
        only_text,
    )
    valid_quotes = quotes.filter(
        all_non_empty("team", "game_id", "bookmaker_key")
        & is_valid_price()
        & finite_or_null(point).isNotNull()
    )

    def best_leg(totals_outcome: str, leg_width: Column, team_col: str) -> Column:
        is_totals, is_spreads = (
            col("market_key") == market for market in ("totals", "spreads")
        )
        leg_width = when(is_totals & (outcome_name == totals_outcome), leg_width).when(
            is_spreads & (outcome_name == col(team_col)), point
        )
        leg = struct(
            (-leg_width).alias("shortfall"),
            (-col("odds")).alias("cost"),
            "bookmaker_key",
            "point",
            "odds",
        )
        return F.min(when(leg_width.isNotNull(), leg))

    legs = {
        "first": best_leg("Over", -point, "home_team"),
        "second": best_leg("Under", point, "away_team"),
    }
    candidate_pairs = (
        valid_quotes.filter(col("market_key").isin("totals", "spreads"))
        .groupBy(*group_keys, "bookmaker_key")
        .agg(*(leg.alias(leg_name) for leg_name, leg in legs.items()))
        .groupBy(*group_keys)
        .agg(
            *(
                F.slice(sort_array(collect_list(leg_name)), 1, 2).alias(leg_name)
                for leg_name in legs
            )
        )
        .withColumn("first", explode("first"))
        .withColumn("second", explode("second"))
    )
    fields_by_suffix = {"bookmaker": "bookmaker_key", "point": "point", "odds": "odds"}
    middles = candidate_pairs.select(
        *group_keys,
        *(
            col(leg_name)[field].alias(f"{leg_name}_{suffix}")
            for leg_name in legs
            for suffix, field in fields_by_suffix.items()
        ),
        (-col("first.shortfall") - col("second.shortfall")).alias("width"),
    ).filter((col("width") > 0) & (col("first_bookmaker") != col("second_bookmaker")))
    order_by = map(desc, ("width", "first_odds", "second_odds", "first_point"))
    return first_per_key(
        middles, group_keys, [*order_by, "first_bookmaker", "second_bookmaker"]
    )


def find_value_bets(
    snapshots: DataFrame,
    min_ratio: float = 1.05,
    max_ratio: float = 1.25,
    min_bookmakers: int = 3,
) -> DataFrame:
    """Return the earliest pre-game value bet for each game.

    The best head-to-head price qualifies if it is ``min_ratio`` to ``max_ratio`` times the median. Anything higher
    is treated as a pricing error. Ties on time are broken by the highest ratio.
    """
    is_h2h_outcome = (
        (col("market_key") == HEAD_TO_HEAD)
        & all_non_empty("game_id", "bookmaker_key")
        & outcome_side().isNotNull()
    )
    signal_keys = ["game_id", "start_time", "placed_at", "side"]
    signals = (
        parse_valid_snapshot_times(snapshots.filter(is_h2h_outcome & is_valid_price()))
        .withColumns({"side": outcome_side(), "placed_at": col("snapshot_time")})
        .join(measured(get_game_start_times(snapshots)), "game_id")
        .filter(col("placed_at") < col("start_time"))
        .groupBy(*signal_keys, "bookmaker_key")
        .agg(F.max("odds").alias("odds"))
        .groupBy(*signal_keys)
        .agg(
            count("*").alias("n_bookmakers"),
            F.max("odds").alias("odds"),
            median("odds").alias("median"),
        )
        .withColumn("ratio", price_ratio(col("odds"), col("median")))
        .filter(
            (col("n_bookmakers") >= min_bookmakers)
            & col("ratio").between(min_ratio, max_ratio)
        )
    )
    return first_per_key(
        signals, ["game_id"], ["placed_at", desc("ratio"), "side"]
    ).select(*signal_keys, "odds")


def backtest(bets: DataFrame, game_results: DataFrame) -> DataFrame:
    """Settle each bet at a unit stake and compute running profit and drawdown, ordered by game start time.

    The stake is refunded if the game has no final score. Drawdown is the drop from the peak running profit so far.
    """
    order_by = ["start_time", "game_id"]
    winner = col("winner")
    profit = (
        when(col("side") == winner, col("odds") - 1)
        .when(winner.isNotNull(), -1.0)
        .otherwise(0.0)
    )
    bets_with_winners = bets.join(get_game_winners(game_results), "game_id", "left")
    settled_bets = checkpoint(
        bets_with_winners.select(*bets.columns, profit.alias("profit"))
    )
    partitioned_bets = with_range_partition_id(settled_bets, order_by, "range")
    with_prior_profit = with_preceding_aggregates(
        partitioned_bets, [], order_by, col("range"), sums={"earlier": col("profit")}
    )
    running_profit = col("earlier") + col("profit")
    return with_preceding_aggregates(
        with_prior_profit, [], order_by, col("range"), maxima={"peak": running_profit}
    ).select(
        *settled_bets.columns,
        F.round(running_profit, 6).alias("running_profit"),
        F.round(greatest("peak", running_profit, lit(0.0)) - running_profit, 6).alias(
            "drawdown"
        ),
    )
