"""Tests comparing each job that can be expressed in SQL with its reference query, row by row."""

from __future__ import annotations

import pytest

from linehouse.analytics import queries as analytics
from linehouse.analytics import sql as analytics_sql
from linehouse.plans import queries as plans
from linehouse.plans import sql as plans_sql
from linehouse.quality import queries as quality
from linehouse.quality import sql as quality_sql
from tests.comparing import assert_matches_sql, create_duckdb_connection

REFERENCE_SQL = {
    plans.ingest_snapshots: plans_sql.LANDED_RESPONSES,
    plans.flatten_typed_payloads: plans_sql.FLAT_PAYLOADS,
    plans.bronze_to_silver: plans_sql.PENDING_QUOTES,
    plans.bronze_to_silver_restart: plans_sql.DOCUMENT_SUMMARY,
    plans.replay_from_bronze: plans_sql.REPLAYED_QUOTES,
    plans.backfill_line_points: plans_sql.LINE_POINTS,
    plans.silver_conformed: plans_sql.CONFORMED_QUOTES,
    plans.object_inventory: plans_sql.INVENTORY,
    plans.ordered_backlog: plans_sql.BACKLOG,
    plans.layer_reconciliation: plans_sql.RECONCILIATION,
    plans.feed_to_gold: plans_sql.FACT_FROM_FEED,
    plans.dim_teams_history: plans_sql.TEAM_HISTORY,
    plans.franchise_history_merge: plans_sql.FRANCHISE_HISTORY,
    plans.fct_incremental: plans_sql.INCREMENTAL_FACT,
    plans.fct_lookback: plans_sql.FACT_WITH_LOOKBACK,
    plans.fct_incremental_restart: plans_sql.FACT_RUN_LOG,
    plans.fct_full_refresh: plans_sql.RECOVERED_ROWS,
    plans.fct_late_merge: plans_sql.LATEST_DELIVERIES,
    plans.merge_upsert: plans_sql.CORRECTED_FACT,
    plans.quotes_with_team_asof: plans_sql.QUOTES_WITH_FRANCHISES,
    quality.declared_checks_gate: quality_sql.GATED_DELIVERIES,
    quality.duplicate_quote_audit: quality_sql.DUPLICATE_QUOTES,
    quality.referential_checks: quality_sql.REFERENTIAL_VIOLATIONS,
    quality.correction_impact: quality_sql.CORRECTION_IMPACT,
    quality.team_name_variants: quality_sql.NAME_VARIANTS,
    quality.snapshot_gaps: quality_sql.SNAPSHOT_GAPS,
    quality.load_lateness: quality_sql.LOAD_LATENCY,
    quality.source_freshness: quality_sql.SOURCE_FRESHNESS,
    quality.feed_health: quality_sql.FEED_HEALTH,
    quality.feed_outages: quality_sql.FEED_OUTAGES,
    quality.payload_overview: quality_sql.PAYLOAD_OVERVIEW,
    quality.payload_validation: quality_sql.PAYLOAD_VALIDATION,
    quality.payload_schema_drift: quality_sql.SCHEMA_DRIFT,
    analytics.line_movement: analytics_sql.LINE_MOVEMENT,
    analytics.snapshot_diff: analytics_sql.CHANGE_FEED,
    analytics.opening_closing_lines: analytics_sql.OPENING_AND_CLOSING,
    analytics.price_spells: analytics_sql.PRICE_SPELLS,
    analytics.price_candles: analytics_sql.DAILY_CANDLES,
    analytics.hourly_price_grid: analytics_sql.HOURLY_GRID,
    analytics.top_movers: analytics_sql.TOP_MOVERS,
    analytics.steam_moves: analytics_sql.STEAM_MOVES,
    analytics.middle_search: analytics_sql.WIDEST_MIDDLES,
    analytics.value_bet_backtest: analytics_sql.VALUE_BET_RECORD,
    analytics.bookmaker_margin: analytics_sql.MARGINS,
    analytics.bookmaker_lead_lag: analytics_sql.LEAD_LAG,
    analytics.bookmaker_similarity: analytics_sql.SIMILARITY,
    analytics.closing_line_calibration: analytics_sql.CLOSING_CALIBRATION,
    analytics.closing_line_value: analytics_sql.CLOSING_LINE_VALUE,
    analytics.team_price_trend: analytics_sql.PRICE_TREND,
    analytics.rebrand_comparison: analytics_sql.REBRAND_COMPARISON,
    analytics.relisted_game_clusters: analytics_sql.RELISTED_GAMES,
    analytics.daily_trend: analytics_sql.DAILY_TREND,
    analytics.coverage_cube: analytics_sql.COVERAGE_CUBE,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_edge_case_tables(spark, awkward_tables, query):
    assert (
        create_duckdb_connection(awkward_tables).sql(REFERENCE_SQL[query]).fetchall()
    ), "the tables give this job nothing to do"
    assert_matches_sql(
        query(spark, awkward_tables), REFERENCE_SQL[query], awkward_tables
    )
