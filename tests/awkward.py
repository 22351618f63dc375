"""Generate small input tables covering the edge cases that their schemas allow.

All data is synthetic, including the malformed documents. Values are drawn from small
pools, so ties, key collisions and boundary values are common.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.building import make_arrow_table, make_quote, utc

START = utc("2026-02-24 00:00")
DST_CHANGE_EVE = utc("2026-03-07 22:30")
SPORTS = ["basketball_nba", "soccer_north"]
TEAMS = ["Hawks", "Owls", "Café", "Foxes"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a|b",
    " hawks",
    "HAWKS ",
    "Cafe\u0301",
    "\U0001f3c0",
    "\uff21",
    "x" * 300,
]
PRICES = [1.25, 1.6, 1.8, 1.9, 2.0, 2.0, 2.2, 2.5, 4.0]
EDGE_CASE_PRICES = [None, 1.0, 0.0, -3.0, math.nan, math.inf, -math.inf, 1.0001, 250.0]
EDGE_CASE_SNAPSHOT_TIMES = [
    *(
        None,
        "",
        "latest",
        "2026-02-25",
        "20260230T120000Z",
        "20260225T240000Z",
        "20260225T120060Z",
    ),
    *(
        "20260225T120000Z\n",
        "20260225T120000+01",
        "20260225t120000z",
        "20240229T120000Z",
        "19691231T235959Z",
    ),
]
EDGE_CASE_START_TIMES = [
    None,
    "",
    "TBD",
    "2026-03-01",
    "2026-02-30T19:00:00Z",
    "2026-03-01T19:00:00+00:00",
]
EDGE_CASE_BODIES = [
    *(
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        "<html>",
        '[{"id":',
        "[] []",
        '{"id":"a"}}',
        "1,2",
        "[]]",
    ),
    '{"id":"a","id":"b","bookmakers":7,"bookmakers":[{"markets":[{"outcomes":[{"price":1,"price":"2.5"}]}]}]}',
]
EDGE_CASE_JSON_VALUES = [None, "", 17, True, "2.35", "off", ["x"], {"a": 1}]
EDGE_CASE_KEYS = [
    *(
        "bronze/odds/basketball_nba/latest.json",
        "bronze/odds/basketball_nba/2026-02-30/a.json",
        "bronze/odds/a.json",
    ),
    *(
        "bronze/odds//2026-01-01/a.json",
        "bronze/trial/basketball_nba/a.json",
        "bronze/odds/s=1 %41/2026-01-01/a.json",
    ),
    *(
        "bronze/odds/basketball_nba/2026-01-01",
        "bronze/odds/basketball_nba/../../a.json",
    ),
    *(
        f"bronze/odds/basketball_nba/2026-02-15/{name}"
        for name in ("_a.json", ".json", "a.JSON", "a.json.json")
    ),
    *(
        f"bronze/odds/basketball_nba/2026-02-15/{name}"
        for name in ("a (1).json", "retry//a.json", "é*.json")
    ),
    *(
        f"bronze/odds/basketball_nba/2026-02-15{rest}"
        for rest in ("", "/_a.json/b.json", "/" + "é" * 300 + ".json")
    ),
    *(
        "bronze/odds/basketball_nba/2025-12-14/_late/20260217T000000Z.json",
        "unrelated/" + "x" * 300,
    ),
]


class RandomDataGenerator(Random):
    def mostly(self, default, edge_cases: Sequence, rate: float = 0.03):
        return self.choice(edge_cases) if self.random() < rate else default

    def instant(self, hours: int = 8 * 24) -> datetime:
        return START + timedelta(
            hours=self.randrange(hours), seconds=self.choice([0, 0, 0, 1, 1800])
        )


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = RandomDataGenerator(seed)
    snapshots = [*_generate_snapshots(rng), *_generate_colliding_quotes()]
    bronze = list(_generate_bronze_objects(rng))
    tables = {
        "odds_snapshots": snapshots,
        "quote_corrections": _generate_corrections(rng, snapshots),
        "bronze_objects": bronze,
        "silver_objects": _generate_silver_objects(rng, bronze),
        "feed_responses": _generate_responses(rng),
        "feed_payloads": _generate_payloads(rng),
        "feed_schedule": (
            {"sport": s, "poll_minutes": m}
            for s, m in zip([*SPORTS, "", "idle"], [20, 40, 0, 60])
        ),
        "team_records": _generate_team_records(rng),
        "game_results": _generate_results(rng),
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def _generate_snapshots(rng: RandomDataGenerator) -> Iterator[dict]:
    delays = [
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=-3),
        timedelta(days=35),
    ]
    for game in range(16):
        home, away = rng.sample(TEAMS, 2)
        event_time = rng.instant(5 * 24)
        for _ in range(14):
            event_time += timedelta(
                hours=rng.choice([1, 1, 2, 3, 6, 8, 9]),
                seconds=rng.choice([0, 0, 0, 0, 1, -1]),
            )
            loaded_at = event_time + rng.mostly(timedelta(seconds=30.5), delays, 0.3)
            commence_time = START + timedelta(
                days=3 + game % 4 + rng.mostly(0, [1], 0.1), hours=12
            )
            for bookmaker in rng.sample(
                ["alpha", "beta", "gamma", "Delta", "écho"], rng.choice([2, 4, 5])
            ):
                for market, team in [
                    ("h2h", home),
                    ("h2h", away),
                    ("h2h", "Draw"),
                    ("totals", "Over"),
                ][: 2 + game % 3]:
                    row = {
                        "game_id": rng.mostly(f"g{game}", [None, ""]),
                        "sport_key": rng.mostly(
                            SPORTS[game % 2], [None, "", "Soccer_North"]
                        ),
                        "sport_title": rng.mostly(
                            "Cup" if event_time.day % 3 else None, ["League", ""]
                        ),
                        "commence_time": rng.mostly(
                            f"{commence_time:%Y-%m-%dT%H:%M:%SZ}", EDGE_CASE_START_TIMES
                        ),
                        "home_team": rng.mostly(home, EDGE_CASE_TEXTS),
                        "away_team": rng.mostly(away, [*EDGE_CASE_TEXTS, home]),
                        "bookmaker_key": rng.mostly(bookmaker, [None, ""]),
                        "bookmaker_title": rng.mostly(
                            f"{bookmaker} {event_time.month}", EDGE_CASE_TEXTS
                        ),
                        "market_key": rng.mostly(market, [None, "", "outrights"]),
                        "team": rng.mostly(team, EDGE_CASE_TEXTS, 0.01),
                        "odds": rng.mostly(rng.choice(PRICES), EDGE_CASE_PRICES, 0.06),
                        "snapshot_time": rng.mostly(
                            f"{event_time:%Y%m%dT%H%M%SZ}", EDGE_CASE_SNAPSHOT_TIMES
                        ),
                        "loaded_at": loaded_at,
                    }
                    yield row
                    while rng.random() < 0.15:
                        reloaded_at = loaded_at + rng.choice(
                            [timedelta(0), timedelta(days=9)]
                        )
                        yield {
                            **row,
                            "odds": rng.mostly(
                                row["odds"], PRICES + EDGE_CASE_PRICES, 0.5
                            ),
                            "loaded_at": reloaded_at,
                        }


def _generate_colliding_quotes() -> list[dict]:
    """Return three distinct quotes with the same ID: two on different dates and one with a null snapshot time."""
    early = "20260225T120000Z"
    late = "20260309T023000Z"
    return [
        make_quote(
            team=None,
            snapshot_time=early,
            market_key=late,
            loaded_at=utc("2026-02-25 12:01"),
        ),
        make_quote(
            team=f"{early}|{late}",
            snapshot_time=None,
            market_key=None,
            loaded_at=utc("2026-02-25 12:01"),
        ),
        make_quote(
            team=early,
            snapshot_time=late,
            market_key=None,
            loaded_at=utc("2026-03-09 02:31"),
        ),
    ]


def _generate_corrections(
    rng: RandomDataGenerator, snapshots: list[dict]
) -> Iterator[dict]:
    targets = [*rng.sample(snapshots, 15), make_quote(game_id="unseen")]
    for i, target in enumerate([*rng.choices(targets, k=40), snapshots[-1]]):
        odds = rng.choice([None, *PRICES])
        row = {
            **target,
            "correction_id": i * 17 % 41,
            "issued_at": rng.instant(2),
            "odds": odds,
        }
        yield from [row] * rng.choice([1, 1, 2])


def _generate_games(rng: RandomDataGenerator, typed: bool = False) -> list:
    def make_node(**fields):
        edge_cases = [None] if typed else EDGE_CASE_JSON_VALUES
        node = {
            name: rng.mostly(value, edge_cases)
            for name, value in fields.items()
            if rng.random() > 0.03
        }
        return rng.mostly(node, edge_cases)

    def make_list(factory):
        return [factory() for _ in range(rng.choice([0, 1, 2, 2, 3]))]

    def make_outcome():
        price = rng.choice(PRICES + (EDGE_CASE_PRICES if typed else [3]))
        name = rng.choice(["Over", "Under", 'a "b"\n\U0001f3c0'])
        return make_node(name=name, price=price, point=rng.choice([-1.5, 2, 2.5]))

    def make_bookmaker():
        markets = make_list(
            lambda: make_node(
                key="totals",
                outcomes=make_list(make_outcome),
                max_stake=rng.choice(EDGE_CASE_JSON_VALUES),
            )
        )
        updated = rng.mostly("2026-03-08T02:30:00Z", EDGE_CASE_START_TIMES, 0.3)
        return make_node(
            key=rng.choice(["alpha", "beta", "gamma"]),
            title="Alpha",
            last_update=updated,
            markets=markets,
        )

    game_fields = {
        "id": "g1",
        "sport_key": SPORTS[0],
        "home_team": "Hawks",
        "away_team": "Owls",
    }
    return make_list(
        lambda: make_node(**game_fields, bookmakers=make_list(make_bookmaker))
    )


def _generate_bodies(rng: RandomDataGenerator, count: int) -> list[str]:
    payloads = [_generate_games(rng) for _ in range(count - len(EDGE_CASE_BODIES))]
    bodies = [
        json.dumps(games[0] if len(games) == 1 else games, indent=rng.choice([None, 2]))
        for games in payloads
    ]
    return rng.sample(bodies + EDGE_CASE_BODIES, count)


def _generate_bronze_objects(rng: RandomDataGenerator) -> Iterator[dict]:
    days = ["2025-12-14", "2025-12-15", "2026-02-15", "2026-02-16"]
    keys = [
        f"bronze/odds/{s}/{d}/{d.replace('-', '')}T0{n}0000Z.json"
        for s in SPORTS
        for d in days
        for n in range(8)
    ]
    keys += EDGE_CASE_KEYS
    for key, body in zip(keys, _generate_bodies(rng, len(keys))):
        yield {"object_key": key, "last_modified": rng.instant(), "body": body}


def _generate_silver_objects(
    rng: RandomDataGenerator, bronze: list[dict]
) -> Iterator[dict]:
    silver_keys = [
        f"silver{row['object_key'][6:-5]}.parquet"
        for row in rng.sample(bronze[: -len(EDGE_CASE_KEYS)], 20)
    ]
    for key in [
        *silver_keys[1:],
        silver_keys[0] + ".tmp",
        "silver/odds/gone/2026-01-01/a.parquet",
    ]:
        yield {
            "object_key": key,
            "last_modified": rng.instant(),
            "size_bytes": rng.randrange(5000),
        }


def _generate_responses(rng: RandomDataGenerator) -> Iterator[dict]:
    for i, body in enumerate(_generate_bodies(rng, 90)):
        yield {
            "request_id": i * 37 % 91,
            "sport": rng.mostly(rng.choice(SPORTS), ["", "/x", "x" * 300], 0.15),
            "regions": rng.choice([None, "", "eu"]),
            "markets": rng.choice([None, "h2h,totals"]),
            "fetched_at": DST_CHANGE_EVE
            + timedelta(hours=rng.randrange(12), seconds=rng.choice([0, 0.999])),
            "http_status": rng.mostly(200, [None, 399, 400, 503], 0.3),
            "elapsed_ms": i * i % 47,
            "body": rng.mostly(body, [None]),
        }


def _generate_payloads(rng: RandomDataGenerator) -> Iterator[dict]:
    for i in range(40):
        games = rng.mostly(_generate_games(rng, typed=True), [None], 0.1)
        fetched_at = rng.instant(6) + timedelta(seconds=rng.choice([0, 0.5]))
        yield {
            "payload_id": i * 7 % 41,
            "sport": rng.choice(SPORTS),
            "fetched_at": fetched_at,
            "games": games,
        }


def _generate_team_records(rng: RandomDataGenerator) -> Iterator[dict]:
    for i in range(150):
        franchise_id = rng.randrange(6)
        observed_at = rng.instant() + timedelta(seconds=rng.choice([0, 0, 0.5]))
        yield {
            "record_id": i * 7 % 151,
            "franchise_id": franchise_id,
            "sport_key": rng.mostly(SPORTS[franchise_id % 2], [None, ""], 0.1),
            "team_name": rng.mostly(TEAMS[franchise_id % 3], [None, "", *TEAMS], 0.3),
            "city": rng.mostly("Port", [None, "Hill"], 0.1),
            "venue": rng.mostly(None, ["Dome"], 0.1),
            "observed_at": observed_at,
            "loaded_at": observed_at + timedelta(days=rng.choice([0, 0, 35])),
        }


def _generate_results(rng: RandomDataGenerator) -> Iterator[dict]:
    for i in range(60):
        yield {
            "report_id": i * 7 % 61,
            "game_id": rng.mostly(f"g{rng.randrange(17)}", [""]),
            "game_status": rng.mostly("final", [None, "live", "cancelled"], 0.2),
            "home_score": rng.mostly(rng.randrange(3), [None]),
            "away_score": rng.mostly(rng.randrange(3), [None]),
            "reported_at": rng.instant(),
        }
