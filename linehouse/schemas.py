"""Input table schemas, defined as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

QUOTE_SCHEMA = {
    "game_id": "string",
    "sport_key": "string",
    "sport_title": "string",
    "commence_time": "string",
    "home_team": "string",
    "away_team": "string",
    "bookmaker_key": "string",
    "bookmaker_title": "string",
    "market_key": "string",
    "team": "string",
    "odds": "double",
    "snapshot_time": "string",
}

# An outcome is a single betting selection. A series (or line) is one bookmaker's price history for an outcome.
OUTCOME_KEYS = ("game_id", "market_key", "team")
SERIES_KEYS = ("game_id", "bookmaker_key", "market_key", "team")

GAMES_TYPE = """array<struct<
    id: string, sport_key: string, sport_title: string, commence_time: string,
    home_team: string, away_team: string,
    bookmakers: array<struct<
        key: string, title: string,
        markets: array<struct<
            key: string,
            outcomes: array<struct<name: string, price: double>>>>>>>>"""

INPUT_SCHEMAS: dict[str, Columns] = {
    "odds_snapshots": {**QUOTE_SCHEMA, "loaded_at": "timestamp"},
    "quote_corrections": {
        "correction_id": "bigint",
        "issued_at": "timestamp",
        **QUOTE_SCHEMA,
    },
    "bronze_objects": {
        "object_key": "string",
        "last_modified": "timestamp",
        "body": "string",
    },
    "silver_objects": {
        "object_key": "string",
        "last_modified": "timestamp",
        "size_bytes": "bigint",
    },
    "feed_schedule": {
        "sport": "string",
        "regions": "string",
        "markets": "string",
        "poll_minutes": "int",
    },
    "feed_payloads": {
        "payload_id": "bigint",
        "sport": "string",
        "fetched_at": "timestamp",
        "games": GAMES_TYPE,
    },
    "feed_responses": {
        "request_id": "bigint",
        "sport": "string",
        "regions": "string",
        "markets": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "elapsed_ms": "int",
        "body": "string",
    },
    "team_records": {
        "record_id": "bigint",
        "franchise_id": "bigint",
        "sport_key": "string",
        "team_name": "string",
        "city": "string",
        "venue": "string",
        "observed_at": "timestamp",
        "loaded_at": "timestamp",
    },
    "game_results": {
        "report_id": "bigint",
        "game_id": "string",
        "game_status": "string",
        "home_score": "int",
        "away_score": "int",
        "reported_at": "timestamp",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
