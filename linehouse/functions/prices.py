"""What makes a quote usable, and which side of a game it backs."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

HEAD_TO_HEAD = "h2h"
WINNER_MARKETS = (HEAD_TO_HEAD, "outrights")
DRAW = "Draw"


def all_non_empty(*names: str) -> Column:
    """Whether every named text column is neither null nor empty."""
    return reduce(and_, (col(name).isNotNull() & (col(name) != "") for name in names))


def blank_to_null(name: str) -> Column:
    """The text column with empty text turned into null."""
    return nullif(name, lit(""))


def finite_or_null(number: Column) -> Column:
    """The number, or null where it is NaN or infinite."""
    return when(F.abs(number) < math.inf, number)


def is_valid_price(odds: str = "odds") -> Column:
    """Whether the price is one to bet at: finite and above 1. NaN sorts above infinity."""
    return (col(odds) > 1) & (col(odds) < math.inf)


def implied_probability(odds: str = "odds") -> Column:
    """The probability that a decimal price implies, margin included."""
    return 1 / col(odds)


def price_ratio(odds: Column, base: Column) -> Column:
    """One price over another, to nine decimals so that float noise cannot cross a threshold."""
    return F.round(odds / base, 9)


def outcome_side() -> Column:
    """``home``, ``away`` or ``draw`` for a head-to-head outcome; null if it names none of them."""
    team = col("team")
    is_home = team == col("home_team")
    is_away = team == col("away_team")
    return when(is_home, "home").when(is_away, "away").when(team == DRAW, "draw")


def is_final_score() -> Column:
    """Whether a score report is final and gives both scores."""
    return (
        (col("game_status") == "final")
        & col("home_score").isNotNull()
        & col("away_score").isNotNull()
    )


def winning_side() -> Column:
    """The side that a final score bears out."""
    home = col("home_score")
    away = col("away_score")
    return (
        when(home > away, "home").when(home < away, "away").when(home == away, "draw")
    )
