"""Helpers for building test input rows. All names, prices and documents in the tests are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linehouse.schemas import GAMES_TYPE, INPUT_SCHEMAS


def _list_of_structs(**fields: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct(fields))


_STRING_TYPE = pa.string()
_MARKETS_TYPE = _list_of_structs(
    key=_STRING_TYPE, outcomes=_list_of_structs(name=_STRING_TYPE, price=pa.float64())
)
_GAME_FIELDS = dict.fromkeys(
    ("id", "sport_key", "sport_title", "commence_time", "home_team", "away_team"),
    _STRING_TYPE,
)
_ARROW_TYPES = {
    "string": _STRING_TYPE,
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    GAMES_TYPE: _list_of_structs(
        **_GAME_FIELDS,
        bookmakers=_list_of_structs(
            key=_STRING_TYPE, title=_STRING_TYPE, markets=_MARKETS_TYPE
        ),
    ),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``. Columns omitted from a row are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUT_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_quote(**overrides) -> dict:
    """Build a valid ``odds_snapshots`` row and apply any field overrides."""
    return {
        "game_id": "g1",
        "sport_key": "basketball_nba",
        "sport_title": "League",
        "commence_time": "2026-01-12T19:00:00Z",
        "home_team": "Hawks",
        "away_team": "Owls",
        "bookmaker_key": "alpha",
        "bookmaker_title": "Alpha",
        "market_key": "h2h",
        "team": "Hawks",
        "odds": 1.8,
        "snapshot_time": "20260110T120000Z",
        "loaded_at": utc("2026-01-10 12:01"),
        **overrides,
    }


def quotes(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    return table(
        spark,
        "odds_snapshots",
        (make_quote(**overrides) for overrides in row_overrides),
    )


def make_document(game_id: str = "g1", **prices: float) -> str:
    """Build a JSON feed document with one game, one bookmaker and one market."""
    outcomes = [
        {"name": name, "price": price, "point": 1.5}
        for name, price in (prices or {"Hawks": 1.8}).items()
    ]
    bookmaker = {
        "key": "alpha",
        "title": "Alpha",
        "markets": [{"key": "h2h", "outcomes": outcomes}],
    }
    game_fields = {
        "sport_key": "basketball_nba",
        "home_team": "Hawks",
        "away_team": "Owls",
    }
    return json.dumps([{"id": game_id, **game_fields, "bookmakers": [bookmaker]}])


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps converted to UTC."""
    return [
        {
            name: (
                value.astimezone(timezone.utc) if isinstance(value, datetime) else value
            )
            for name, value in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, or of scalar values if a single column is given."""
    values = (
        tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))
    )
    return Counter(row[0] if len(columns) == 1 else row for row in values)
