"""Shared source transformations: snapshot time parsing, clean quotes, offers, start times and results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    when,
)

from linehouse.functions.prices import (
    all_non_empty,
    implied_probability,
    is_final_score,
    is_valid_price,
    winning_side,
)
from linehouse.functions.times import parse_iso_timestamp, snapshot_instant
from linehouse.operators.ranking import first_per_key
from linehouse.operators.sequences import repartition_by_time_slice
from linehouse.schemas import OUTCOME_KEYS, SERIES_KEYS

# Keys of a game or market at one snapshot time. Each group comes from one feed document, which bounds its size.
GAME_SNAPSHOT_KEYS = ("game_id", "snapshot_time")
MARKET_SNAPSHOT_KEYS = ("game_id", "market_key", "snapshot_time")
OFFER_KEYS = (*MARKET_SNAPSHOT_KEYS, "bookmaker_key")

# Keys of an outcome at one snapshot time: one clean quote per bookmaker, however many outcomes the game lists.
OUTCOME_SNAPSHOT_KEYS = (*OUTCOME_KEYS, "snapshot_time")


def parse_valid_snapshot_times(snapshots: DataFrame) -> DataFrame:
    """Parse ``snapshot_time`` as a timestamp and drop rows where it is invalid."""
    # Exploding a one-element array parses once per row. With a plain column, this filter and every
    # downstream time filter would be pushed below the projection and parse the string again.
    parsed = snapshots.withColumn("snapshot_time", explode(array(snapshot_instant())))
    return parsed.filter(isnotnull("snapshot_time"))


def filter_priced_rows(
    snapshots: DataFrame, series_keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return rows with non-empty series keys, a valid price and a parsed snapshot time, without deduplicating."""
    return parse_valid_snapshot_times(
        snapshots.filter(all_non_empty(*series_keys) & is_valid_price())
    )


def clean_quotes(
    snapshots: DataFrame,
    series_keys: Sequence[str] = SERIES_KEYS,
    *,
    by: Sequence[str] = OUTCOME_SNAPSHOT_KEYS,
    sliced: bool = False,
) -> DataFrame:
    """Deduplicate valid quotes to the highest price per series and second, partitioned by the ``by`` columns.

    Rows are shuffled first: duplicates are rare, so map-side aggregation would buffer nearly all of a task's input.
    If ``sliced`` is set, partition each series with ``repartition_by_time_slice`` instead, for time-ordered processing.
    """
    quotes = filter_priced_rows(snapshots, series_keys).select(
        *series_keys, "snapshot_time", "odds"
    )
    partitioned = (
        repartition_by_time_slice(quotes, series_keys, "snapshot_time")
        if sliced
        else quotes.repartition(*by)
    )
    return partitioned.groupBy(*partitioned.drop("odds").columns).agg(
        F.max("odds").alias("odds")
    )


def explode_teams(df: DataFrame) -> DataFrame:
    """Unpivot ``home_team`` and ``away_team`` into ``team_name``, producing two rows per input row."""
    return df.withColumn("team_name", explode(array("home_team", "away_team"))).drop(
        "home_team", "away_team"
    )


def select_outcome_rows(snapshots: DataFrame) -> DataFrame:
    """Return rows with outcome keys and a parsed snapshot time, nulling the bookmaker and odds of invalid quotes."""
    is_valid_quote = all_non_empty("bookmaker_key") & is_valid_price()
    masked_columns = {
        name: when(is_valid_quote, col(name)) for name in ("bookmaker_key", "odds")
    }
    return parse_valid_snapshot_times(
        snapshots.filter(all_non_empty(*OUTCOME_KEYS))
    ).withColumns(masked_columns)


def get_quotes_with_overround(snapshots: DataFrame) -> DataFrame:
    """Return clean quotes with their offer's ``overround`` and ``is_complete``.

    An offer is one bookmaker's prices in a market at one snapshot time. Its margin is meaningful only
    if it is complete: it has at least two prices and covers every outcome listed by any bookmaker.
    """
    # The offer frame is the rows that tie on bookmaker, so the offer and market windows share one sort.
    by_bookmaker = Window.partitionBy(*MARKET_SNAPSHOT_KEYS).orderBy("bookmaker_key")
    offer_window = by_bookmaker.rangeBetween(Window.currentRow, Window.currentRow)
    market_window = by_bookmaker.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_outcomes = array_size(collect_set("team").over(market_window))
    is_complete = count("odds").over(offer_window) == greatest(n_outcomes, lit(2))
    return (
        select_outcome_rows(snapshots)
        .groupBy(*SERIES_KEYS, "snapshot_time")
        .agg(F.max("odds").alias("odds"))
        .withColumns(
            {
                "overround": F.sum(implied_probability()).over(offer_window),
                "is_complete": is_complete,
            }
        )
        .filter(isnotnull("odds"))
    )


def get_game_start_times(snapshots: DataFrame) -> DataFrame:
    """Return each game's maximum valid ``commence_time`` as ``start_time``, omitting games without one."""
    commence_times = snapshots.select("game_id", "commence_time").distinct()
    start_times = commence_times.groupBy("game_id").agg(
        F.max(parse_iso_timestamp("commence_time")).alias("start_time")
    )
    return start_times.filter(isnotnull("start_time"))


def get_game_winners(reports: DataFrame) -> DataFrame:
    """Return the ``winner`` side and ``reported_at`` for each game whose latest report is a final score."""
    latest_reports = first_per_key(
        reports, ["game_id"], [desc("reported_at"), desc("report_id")]
    )
    return latest_reports.filter(is_final_score()).select(
        "game_id", winning_side().alias("winner"), "reported_at"
    )
