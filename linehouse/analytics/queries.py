"""Entry points that run each analysis on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linehouse.analytics import bookmakers, coverage, movement, strategies, teams
from linehouse.sources.inputs import read_input, read_snapshots
from linehouse.sources.tables import create_scratch_store


def line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous price, opening price and price changes to each quote."""
    return movement.line_movement(read_snapshots(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full snapshots into a change feed of added, removed and repriced quotes."""
    return movement.build_change_feed(read_snapshots(spark, data_dir))


def opening_closing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's opening and closing prices and its prices 24 and 6 hours before the game."""
    return movement.get_opening_and_closing_prices(read_snapshots(spark, data_dir))


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each line into intervals of constant price."""
    return movement.price_spells(read_snapshots(spark, data_dir))


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily OHLC candles for each line."""
    return movement.build_daily_candles(read_snapshots(spark, data_dir))


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each line onto an hourly grid."""
    return movement.resample_hourly(read_snapshots(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten lines that moved most, per sport and day."""
    return movement.top_movers(read_snapshots(spark, data_dir))


def steam_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when three or more bookmakers cut an outcome's price within three hours."""
    return movement.steam_moves(read_snapshots(spark, data_dir))


def bookmaker_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bookmaker's margin by market and month."""
    return bookmakers.compute_margins(read_snapshots(spark, data_dir))


def bookmaker_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag statistics between bookmakers' price moves."""
    return bookmakers.compute_lead_lag(read_snapshots(spark, data_dir))


def bookmaker_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise price similarity to identify bookmakers that share a price source."""
    return bookmakers.compute_pairwise_similarity(read_snapshots(spark, data_dir))


def closing_line_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of each bookmaker's closing prices against game results."""
    return bookmakers.compute_closing_calibration(
        read_snapshots(spark, data_dir), read_input(spark, data_dir, "game_results")
    )


def closing_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected return of each bookmaker's opening prices at the closing consensus probability."""
    return bookmakers.compute_closing_line_value(read_snapshots(spark, data_dir))


def team_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how strongly the market favours each team."""
    return teams.compute_price_trend(read_snapshots(spark, data_dir))


def rebrand_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's prices before and after a name change."""
    return teams.compare_rebrand_periods(
        read_snapshots(spark, data_dir), read_input(spark, data_dir, "team_records")
    )


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team ratings adjusted for opponent strength."""
    return teams.compute_strength_ratings(read_snapshots(spark, data_dir))


def relisted_game_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster game ids that refer to the same fixture."""
    return teams.resolve_relisted_games(read_snapshots(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes and games for every calendar day."""
    return coverage.daily_trend(read_snapshots(spark, data_dir))


def coverage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes and games by sport, bookmaker and month, with subtotals."""
    return coverage.build_coverage_cube(read_snapshots(spark, data_dir))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every quote column of the source table."""
    return coverage.profile_columns(read_snapshots(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per bookmaker and market."""
    return coverage.estimate_price_quantiles(read_snapshots(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate distinct games and lines from the stored sketches."""
    sketches = coverage.build_daily_sketches(read_snapshots(spark, data_dir))
    return coverage.estimate_coverage_from_sketches(
        create_scratch_store(spark, "sketches").replace(
            coverage.DAILY_SKETCHES, sketches
        )
    )


def middle_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the widest middle of each game's spreads and totals in every raw document."""
    return strategies.find_widest_middles(read_input(spark, data_dir, "bronze_objects"))


def value_bet_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest betting on prices well above the market's, tracking profit and drawdown."""
    bets = strategies.find_value_bets(read_snapshots(spark, data_dir))
    return strategies.backtest(bets, read_input(spark, data_dir, "game_results"))
