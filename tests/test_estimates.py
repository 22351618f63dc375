"""Tests for analyses with no SQL equivalent: check sketches against exact values and solvers against their equations."""

from __future__ import annotations

import numpy as np
import pytest

from linehouse.analytics import queries
from linehouse.operators.sql import SERIES_KEYS, SOURCE_CTE
from linehouse.schemas import QUOTE_SCHEMA
from tests.building import collect_multiset, quotes
from tests.comparing import create_duckdb_connection


@pytest.fixture(params=["awkward_tables", "sample_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def close_to(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_profile(spark, tables):
    actual = {
        column: stats
        for column, *stats in collect_multiset(
            queries.approx_source_profile(spark, tables)
        )
    }
    assert set(actual) == set(QUOTE_SCHEMA)
    for column in QUOTE_SCHEMA:
        string_stats_sql = (
            "NULL, NULL"
            if column == "odds"
            else f"count(*) FILTER ({column} = ''), max(length({column}))"
        )
        sql = f"SELECT count(*), count(*) - count({column}), {string_stats_sql}, count(DISTINCT {column}) FROM odds_snapshots"
        *exact_stats, n_distinct = (
            create_duckdb_connection(tables).execute(sql).fetchone()
        )
        assert actual[column] == [*exact_stats, close_to(n_distinct)]


def test_distinct_coverage(spark, tables):
    exact_counts = create_duckdb_connection(tables).execute(
        f"""WITH {SOURCE_CTE}
        SELECT sport_key, CAST(date_trunc('month', instant) AS DATE) AS month,
            count(*), count(DISTINCT game_id), count(DISTINCT ({SERIES_KEYS}))
        FROM source WHERE named AND sport_key <> '' AND instant IS NOT NULL GROUP BY sport_key, ROLLUP (month)"""
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_multiset(queries.approx_distinct_coverage(spark, tables))
    }
    assert actual == {
        row[:2]: (row[2], close_to(row[3]), close_to(row[4]))
        for row in exact_counts.fetchall()
    }


def test_price_quantiles(spark, tables):
    sql = f"""WITH {SOURCE_CTE}
        SELECT bookmaker_key, market_key, list(odds ORDER BY odds) FROM source WHERE priced GROUP BY ALL"""
    prices_by_group = {
        row[:2]: row[2]
        for row in create_duckdb_connection(tables).execute(sql).fetchall()
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_multiset(queries.approx_price_quantiles(spark, tables))
    }
    assert set(actual) == set(prices_by_group)
    for group, (n, *estimates) in actual.items():
        assert n == len(prices_by_group[group]) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), estimates):
            prices_within_tolerance = [
                price
                for rank, price in enumerate(prices_by_group[group], 1)
                if abs(rank - quantile * n) <= n / 100 + 1
            ]
            assert estimate in prices_within_tolerance


def test_team_strengths_satisfy_normal_equations(spark, tables):
    games = create_duckdb_connection(tables).execute(f"""WITH {SOURCE_CTE}
        SELECT sport_key, home_team, away_team,
            avg(ln(odds)) FILTER (team = away_team) - avg(ln(odds)) FILTER (team = home_team) AS edge
        FROM source WHERE market_key = 'h2h' AND priced AND sport_key <> '' AND game_id <> ''
            AND home_team <> '' AND away_team <> '' AND home_team <> away_team
        GROUP BY sport_key, game_id, home_team, away_team HAVING edge IS NOT NULL""")
    actual = {
        row[:2]: row[2:]
        for row in collect_multiset(queries.team_strength_ratings(spark, tables))
    }
    ratings = {team: np.log(strength) for team, (_, strength) in actual.items()}
    gradient = dict(ratings)
    games_played = dict.fromkeys(ratings, 0)
    for sport, home, away, edge in games.fetchall():
        for team, sign in ((home, 1), (away, -1)):
            gradient[sport, team] += sign * (
                ratings[sport, home] - ratings[sport, away] - edge
            )
            games_played[sport, team] += 1
    assert games_played == {team: n for team, (n, _) in actual.items()}
    assert max(map(abs, gradient.values())) < 1e-9
