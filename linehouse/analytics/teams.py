"""Team and fixture analytics: price trends, rebrand comparisons, strength ratings and relisted games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    exp,
    inline,
    isnotnull,
    lit,
    ln,
    struct,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from linehouse.functions.prices import (
    DRAW,
    HEAD_TO_HEAD,
    WINNER_MARKETS,
    all_non_empty,
    implied_probability,
    is_valid_price,
)
from linehouse.functions.times import SECONDS_PER_DAY, parse_iso_timestamp, utc_date
from linehouse.operators.components import find_connected_components
from linehouse.operators.joins import measured, splittable
from linehouse.operators.quotes import clean_quotes
from linehouse.operators.ratings import fit_ridge_ratings
from linehouse.operators.sequences import (
    time_slice,
    with_preceding_aggregates,
    with_neighbours,
)
from linehouse.plans.history import deduplicate_franchise_records
from linehouse.schemas import SERIES_KEYS
from linehouse.session import checkpoint

_TEAM_KEYS = ["sport_key", "team"]


def compute_price_trend(snapshots: DataFrame, trailing_days: int = 28) -> DataFrame:
    """Compute each team's mean implied win probability per day and over a trailing window."""
    team_snapshots = snapshots.filter(
        col("market_key").isin(*WINNER_MARKETS) & (col("team") != DRAW)
    )
    daily_totals = (
        clean_quotes(team_snapshots, ["sport_key", *SERIES_KEYS])
        .groupBy(*_TEAM_KEYS, utc_date("snapshot_time").alias("snapshot_date"))
        .agg(count("*").alias("n_quotes"), F.sum(implied_probability()).alias("total"))
    )
    trailing_window = (
        Window.partitionBy(*_TEAM_KEYS)
        .orderBy(unix_date("snapshot_date"))
        .rangeBetween(1 - trailing_days, 0)
    )
    return daily_totals.select(
        *_TEAM_KEYS,
        "snapshot_date",
        "n_quotes",
        (col("total") / col("n_quotes")).alias("day_probability"),
        F.sum("n_quotes").over(trailing_window).alias("trailing_quotes"),
        (
            F.sum("total").over(trailing_window)
            / F.sum("n_quotes").over(trailing_window)
        ).alias("trailing_probability"),
    )


def compare_rebrand_periods(
    snapshots: DataFrame, team_records: DataFrame, period_days: int = 30
) -> DataFrame:
    """Compare a team's mean implied probability in the periods before and after each name change.

    A period's total is the difference between the running totals at its end and start, so each quote is read
    once, regardless of how many periods contain it.
    """
    named_records = deduplicate_franchise_records(
        team_records.filter(isnotnull("team_name"))
    )
    renames = checkpoint(
        with_neighbours(
            named_records,
            ["franchise_id"],
            "observed_at",
            previous={"old_name": "team_name"},
            slice_seconds=SECONDS_PER_DAY,
        )
        .filter(col("team_name") != col("old_name"))
        .withColumnsRenamed({"observed_at": "changed_at", "team_name": "new_name"})
        .select("franchise_id", "changed_at", "old_name", "new_name", "sport_key")
    )

    def build_boundary(
        period: str, team_col: str, offset_days: int, sign: int
    ) -> Column:
        boundary_time = timestamp_micros(
            unix_micros("changed_at") + offset_days * SECONDS_PER_DAY * 1_000_000
        )
        fields = {
            "period": lit(period),
            "team": col(team_col),
            "snapshot_time": boundary_time,
            "sign": lit(sign),
        }
        return struct(*(value.alias(field) for field, value in fields.items()))

    before_bounds = build_boundary(
        "before", "old_name", -period_days, -1
    ), build_boundary("before", "old_name", 0, 1)
    after_bounds = build_boundary("after", "new_name", 0, -1), build_boundary(
        "after", "new_name", period_days, 1
    )
    boundaries = renames.select("*", inline(array(*before_bounds, *after_bounds)))

    renamed_teams = measured(boundaries.select(*_TEAM_KEYS).distinct())
    team_snapshots = snapshots.filter(col("market_key") == HEAD_TO_HEAD).join(
        renamed_teams, _TEAM_KEYS, "left_semi"
    )
    # Cast to decimal to avoid losing precision when subtracting large running totals.
    snapshot_totals = (
        clean_quotes(team_snapshots, ["sport_key", *SERIES_KEYS])
        .groupBy(*_TEAM_KEYS, "snapshot_time")
        .agg(
            count("*").alias("n"),
            F.sum(implied_probability()).cast("decimal(28, 18)").alias("total"),
        )
    )
    running_totals = with_preceding_aggregates(
        boundaries.unionByName(snapshot_totals, allowMissingColumns=True),
        _TEAM_KEYS,
        ["snapshot_time", asc_nulls_first("n")],
        time_slice("snapshot_time"),
        sums={"n_so_far": col("n"), "total_so_far": col("total")},
    )

    def period_total(period: str, col_name: str) -> Column:
        return F.sum(
            when(
                col("period") == period,
                when(col("sign") > 0, col(col_name)).otherwise(-col(col_name)),
            )
        )

    def period_mean(period: str) -> Column:
        return try_divide(
            period_total(period, "total_so_far").cast("double"),
            period_total(period, "n_so_far"),
        )

    return (
        running_totals.filter(isnotnull("period"))
        .groupBy("franchise_id", "changed_at", "old_name", "new_name")
        .agg(
            period_total("before", "n_so_far").alias("n_before"),
            period_total("after", "n_so_far").alias("n_after"),
            period_mean("before").alias("probability_before"),
            period_mean("after").alias("probability_after"),
        )
    )


def compute_strength_ratings(snapshots: DataFrame) -> DataFrame:
    """Fit a strength rating per team so that strength ratios best match those implied by head-to-head odds."""
    match_keys = ("sport_key", "game_id", "home_team", "away_team")

    def mean_log_odds(team_col: str) -> Column:
        return avg(when(col("team") == col(team_col), ln("odds")))

    log_odds_diffs = (
        snapshots.filter(
            (col("market_key") == HEAD_TO_HEAD)
            & is_valid_price()
            & all_non_empty(*match_keys)
        )
        .filter(col("home_team") != col("away_team"))
        .groupBy(*match_keys)
        .agg((mean_log_odds("away_team") - mean_log_odds("home_team")).alias("edge"))
        .filter(isnotnull("edge"))
    )
    ratings = fit_ridge_ratings(
        log_odds_diffs.drop("game_id").toDF("league", "first", "second", "difference")
    )
    return ratings.withColumn("rating", exp("rating")).toDF(
        "sport_key", "team_name", "n_matches", "strength"
    )


def resolve_relisted_games(snapshots: DataFrame) -> DataFrame:
    """Map each game ID to a canonical fixture ID, following any chain of postponements.

    Two IDs belong to the same fixture if they were ever listed with the same sport, teams and start time. Each ID
    is linked only to the smallest ID in its listing, which avoids generating all pairs.
    """
    listing_keys = ["sport_key", "home_team", "away_team", "commence_time"]
    listings = checkpoint(
        snapshots.filter(all_non_empty("game_id"))
        .select("game_id", *listing_keys)
        .distinct()
    )
    valid_listings = listings.filter(
        all_non_empty(*listing_keys) & parse_iso_timestamp("commence_time").isNotNull()
    )
    anchors = valid_listings.groupBy(*listing_keys).agg(
        F.min("game_id").alias("anchor"), count("*").alias("n_ids")
    )
    duplicate_listings = splittable(anchors.filter(col("n_ids") > 1))
    edges = (
        valid_listings.join(duplicate_listings, listing_keys)
        .filter(col("game_id") != col("anchor"))
        .orderBy(*listing_keys, "game_id")
    )

    components = find_connected_components(edges.select("game_id", "anchor")).toDF(
        "game_id", "fixture_id"
    )
    duplicate_counts = components.groupBy("fixture_id").agg(
        count("*").alias("n_others")
    )
    return (
        listings.select("game_id")
        .distinct()
        .join(components, "game_id", "left")
        .withColumn("fixture_id", coalesce("fixture_id", "game_id"))
        .join(splittable(duplicate_counts), "fixture_id", "left")
        .select("game_id", "fixture_id", (zeroifnull("n_others") + 1).alias("n_ids"))
    )
