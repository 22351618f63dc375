"""Tests for bronze ingestion and silver flattening, including reruns and interrupted runs.

All documents, including the truncated and corrupt ones, are synthetic.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta, timezone
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linehouse.plans import bronze, queries
from linehouse.plans.drills import simulate_write_failure
from linehouse.plans.lakehouse import Lakehouse
from linehouse.plans.silver import (
    LEDGER,
    SILVER,
    WIDE_SILVER,
    SilverTable,
    UnreadableDocumentError,
)
from linehouse.plans.takeover import build_migration_report
from linehouse.sources import feed
from linehouse.sources.feed import FeedClient, RecordedFeed
from linehouse.sources.inputs import read_input
from linehouse.sources.objects import RawStore
from linehouse.sources.tables import Store
from tests.building import (
    make_arrow_table,
    collect_multiset,
    make_document,
    collect_dicts,
    table,
    utc,
)

NBA_PREFIX = "bronze/odds/basketball_nba"


def read_raw_files(raw) -> dict[str, str]:
    root = Path(raw.uri.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.read_text()
        for path in root.rglob("*")
        if path.is_file()
    }


def write(raw, key: str, body: str | bytes) -> None:
    path = Path(raw.uri.removeprefix("file:"), key)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(body.encode() if isinstance(body, str) else body)


def make_recorded_feed(spark, *responses) -> RecordedFeed:
    common_fields = {
        "sport": "basketball_nba",
        "fetched_at": utc("2026-01-10 12:00:00.5"),
    }
    rows = (
        dict(common_fields, request_id=n, http_status=status, body=body)
        for n, (status, body) in enumerate(responses)
    )
    return RecordedFeed(table(spark, "feed_responses", rows))


def test_ingest_writes_indented_files_and_reports_failures(spark, raw):
    recorded_feed = make_recorded_feed(
        spark,
        (200, "[]"),
        (200, '{"é":null}'),
        (None, None),
        (429, "[]"),
        (200, "<html>"),
    )
    for _ in range(2):
        ingest_result = bronze.ingest(recorded_feed, raw)
        assert read_raw_files(raw) == {
            f"{NBA_PREFIX}/2026-01-10/20260110T120000Z.json": '{\n  "é": null\n}'
        }
    assert bronze.report_failures(ingest_result) == {
        "timeout": 1,
        "refused": 1,
        "bad_body": 1,
    }


def test_write_failure_aborts_ingest_and_rerun_leaves_no_temp_files(spark, raw):
    key = f"{NBA_PREFIX}/2026-01-10/20260110T120000Z.json"
    conflicting_dir = Path(raw.uri.removeprefix("file:"), key)
    conflicting_dir.mkdir(parents=True)
    with pytest.raises(Exception, match="directory"):
        bronze.ingest(make_recorded_feed(spark, (200, "[]")), raw)
    conflicting_dir.rmdir()
    bronze.ingest(make_recorded_feed(spark, (200, "[]")), raw)
    assert read_raw_files(raw) == {key: "[]"}


def test_landed_payloads_round_trip_through_json(spark, awkward_tables):
    latest_by_key = {
        f"bronze/odds/{row['sport']}/{row['fetched_at']:%Y-%m-%d/%Y%m%dT%H%M%SZ}.json": row
        for row in collect_dicts(
            read_input(spark, awkward_tables, "feed_payloads").orderBy(
                "fetched_at", "payload_id"
            )
        )
        if row["games"] is not None
    }
    landed_rows = collect_dicts(queries.land_typed_payloads(spark, awkward_tables))
    assert sorted(row["object_key"] for row in landed_rows) == sorted(latest_by_key)
    for row in landed_rows:
        latest_payload = latest_by_key[row["object_key"]]
        nodes = games = json.loads(
            json.dumps(latest_payload["games"]), parse_constant=lambda _: None
        )
        for level in ("bookmakers", "markets", "outcomes"):
            nodes = [
                child for node in nodes if node for child in node[level] or [] if child
            ]
        assert json.loads(row["document"], parse_constant=lambda _: math.nan) == games
        assert not any(games) or "\n  " in row["document"]
        expected_counts = (
            len(games),
            len(nodes),
            sum(outcome["price"] is None for outcome in nodes),
        )
        assert (
            row["n_games"],
            row["n_outcomes"],
            row["n_null_prices"],
        ) == expected_counts
        assert row["payload_id"] == latest_payload["payload_id"]


def test_poll_requests_only_sports_that_are_due(spark, raw, store):
    def fake_http_get(url, timeout):
        return (
            (503, b"") if "flaky" in url else (200, json.dumps([url, timeout]).encode())
        )

    # The URL and API key are fake, and no network requests are made.
    client = FeedClient("https://feed.invalid/v1/", "made-up-key", fake_http_get)
    poll_intervals = [("steady", 10**9), ("flaky", 10**9), ("brisk", 1), ("paused", 0)]
    schedule_df = table(
        spark,
        "feed_schedule",
        (
            {"sport": sport, "poll_minutes": minutes}
            for sport, minutes in poll_intervals
        ),
    )
    now = datetime.now(timezone.utc)

    assert set(
        collect_multiset(bronze.poll(schedule_df, client, raw, store, now), "sport")
    ) == {"steady", "flaky", "brisk"}
    assert set(
        collect_multiset(
            bronze.poll(schedule_df, client, raw, store, now + timedelta(hours=1)),
            "sport",
        )
    ) == {"flaky", "brisk"}
    url = "https://feed.invalid/v1/sports/steady/odds?apiKey=made-up-key&regions=us&markets=h2h&oddsFormat=decimal"
    assert [url, 60] in map(json.loads, read_raw_files(raw).values())
    assert collect_multiset(store.read(bronze.REQUEST_LOG), "failure") == {
        None: 3,
        "refused": 2,
    }
    assert "made-up-key" not in repr(client)


def test_feed_client_requires_api_key():
    with pytest.raises(ValueError, match="API key"):
        FeedClient("https://feed.invalid", "")


@pytest.mark.parametrize(
    ("error", "reply"),
    [
        (TimeoutError(), (None, None)),
        (HTTPError("url", 429, "", {}, BytesIO(b"slow down")), (429, b"slow down")),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, error, reply):
    def raise_error(url, timeout):
        raise error

    monkeypatch.setattr(feed, "urlopen", raise_error)
    assert feed.http_get("https://feed.invalid", 60) == reply


def test_non_string_values_preserve_their_json_literals(raw, store):
    ids = [
        "1",
        "1.0",
        "1.10",
        "-0",
        "2E3",
        "1" * 41,
        "1" * 40 + "2",
        "true",
        '{"b":[1.0,"é"],"a":{"id":2.50}}',
    ]
    for i, literal in enumerate(ids):
        write(
            raw,
            f"{NBA_PREFIX}/2026-01-10/{i}.json",
            make_document("?").replace('"?"', literal.replace(":", " : ")),
        )
    write(
        raw,
        f"{NBA_PREFIX}/2026-01-10/escaped.json",
        make_document("?").replace('"id": "?"', '"\\u0069d": 7.0'),
    )
    SilverTable(store).load(raw)
    assert collect_multiset(SilverTable(store).quotes(), "game_id", "odds") == {
        (literal, 1.8): 1 for literal in [*ids, "7.0"]
    }


def test_valid_documents_exceeding_parser_limits_get_distinct_quarantine_reason(
    raw, store
):
    for name, body in {
        "deep": "[" * 1100 + "]" * 1100,
        "long": "9" * 1100,
        "cut": "[{",
    }.items():
        write(raw, f"{NBA_PREFIX}/{name}.json", body)
    assert SilverTable(store).load(raw) == (0, 3)
    assert collect_multiset(SilverTable(store).quarantined(), "reason") == {
        "beyond_parser_limits": 2,
        "malformed": 1,
    }


def test_load_handles_directory_markers_and_long_object_keys(spark, tmp_path):
    day_prefix = f"{NBA_PREFIX}/2026-01-10"
    games_by_key = {
        day_prefix: "marker",
        f"{day_prefix}/a.json": "a",
        f"{day_prefix}/a.json/b.json": "b",
        f"{day_prefix}/{'n' * 300}.json": "long",
    }
    objects = [
        {"object_key": key, "body": make_document(game_id)}
        for key, game_id in {**games_by_key, "x" * 300: "other"}.items()
    ]
    for name, rows in (("bronze_objects", objects), ("silver_objects", [])):
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
    flattened = collect_multiset(
        queries.bronze_to_silver(spark, str(tmp_path)), "game_id", "snapshot_time"
    )
    assert flattened == {("a", "a"): 1, ("b", "b"): 1, ("long", "n" * 300): 1}


def test_every_landed_sport_is_loaded_into_fact_table(spark, tmp_path):
    sports = ["", "/x", "a/b", ".."]
    common_fields = {"http_status": 200, "fetched_at": utc("2026-01-10 12:00")}
    responses = [
        {**common_fields, "request_id": n, "sport": sport, "body": make_document(sport)}
        for n, sport in enumerate(sports)
    ]
    pq.write_table(
        make_arrow_table("feed_responses", responses),
        tmp_path / "feed_responses.parquet",
    )
    assert collect_multiset(
        queries.feed_to_gold(spark, str(tmp_path)), "game_id"
    ) == dict.fromkeys(sports, 1)


def test_migration_adopts_existing_silver_files_and_flattens_remaining_documents(
    spark, raw
):
    def make_parquet_bytes(**columns: list) -> bytes:
        sink = BytesIO()
        pq.write_table(pa.table(columns), sink)
        return sink.getvalue()

    documents = {
        "_twinned": make_document("unread"),
        "hollow": "[{",
        "new": make_document("new"),
        "cut": "[{",
    }
    silver_files = {
        "_twinned": make_parquet_bytes(game_id=[7, 8], odds=["2.5", "off"]),
        "hollow": b"",
        "orphan": make_parquet_bytes(odds=[3]),
    }
    for name, body in documents.items():
        write(raw, f"{NBA_PREFIX}/2026-01-10/{name}.json", body)
    for name, content in silver_files.items():
        write(raw, f"silver/odds/basketball_nba/2026-01-10/{name}.parquet", content)

    lakehouse = Lakehouse(spark, raw.uri, prefix="taken_over_")
    assert [lakehouse.flatten(), lakehouse.flatten()] == [(1, 1), (0, 1)]
    published_df = spark.table(lakehouse.silver_name)
    assert collect_multiset(published_df, "game_id", "odds") == {
        ("7", 2.5): 1,
        ("8", None): 1,
        (None, 3.0): 1,
        ("new", 1.8): 1,
    }
    assert {
        Path(key).stem: values
        for key, *values in collect_multiset(
            build_migration_report(lakehouse.silver, raw, published_df)
        )
    } == {
        "_twinned": ["adopted", 2],
        "hollow": ["adopted", 0],
        "orphan": ["orphan", 1],
        "new": ["flattened", 1],
        "cut": ["quarantined", 0],
    }


def test_load_flattens_each_document_once_and_retries_unreadable_documents(raw, store):
    silver = SilverTable(store)
    write(raw, f"{NBA_PREFIX}/2026-01-10/a.json", make_document("a"))
    write(raw, f"{NBA_PREFIX}/2026-01-10/empty.json", "[]")
    write(raw, f"{NBA_PREFIX}/2026-01-10/garbled.json", b'["\xff"]')
    write(raw, "bronze/odds/other/2026-01-10/b%20(100%).json", make_document("b"))
    assert [silver.load(raw), silver.load(raw)] == [(2, 1), (0, 1)]
    assert collect_multiset(silver.quarantined(), "object_key") == {
        f"{NBA_PREFIX}/2026-01-10/garbled.json": 1
    }

    write(raw, f"{NBA_PREFIX}/2026-01-10/garbled.json", make_document("repaired"))
    assert silver.load(raw, sport=None) == (2, 0)
    assert collect_multiset(silver.quotes(), "game_id") == {
        "a": 1,
        "b": 1,
        "repaired": 1,
    }
    assert silver.quarantined().isEmpty()


def test_strict_mode_failure_or_interrupted_load_commits_nothing(raw, store):
    write(raw, f"{NBA_PREFIX}/2026-01-10/a.json", make_document("a"))
    write(raw, f"{NBA_PREFIX}/2026-01-10/cut.json", "[{")
    with pytest.raises(UnreadableDocumentError, match="cut.json"):
        SilverTable(store, strict=True).load(raw)
    simulate_write_failure(
        store, lambda failing_store: SilverTable(failing_store).load(raw)
    )
    assert (
        store.unused_folders(SILVER) and not store.has(SILVER) and not store.has(LEDGER)
    )

    SilverTable(store).load(raw)
    assert collect_multiset(SilverTable(store).quotes(), "game_id") == {"a": 1}


def test_replay_overwrites_rows_and_backfills_new_columns_only_within_date_range(
    raw, store
):
    for day in (9, 10, 11):
        write(raw, f"{NBA_PREFIX}/2026-01-{day:02}/a.json", make_document(f"old {day}"))
    SilverTable(store).load(raw)
    for day, body in (
        (9, make_document("new 9")),
        (10, make_document("new 10")),
        (11, "[{"),
    ):
        write(raw, f"{NBA_PREFIX}/2026-01-{day:02}/a.json", body)

    wide_silver = SilverTable(store, WIDE_SILVER)
    for _ in range(2):
        assert wide_silver.replay(raw, date(2026, 1, 10), date(2026, 1, 11)) == (1, 1)
        assert collect_multiset(wide_silver.quotes(), "game_id", "point") == {
            ("old 9", None): 1,
            ("new 10", 1.5): 1,
        }
        assert collect_multiset(wide_silver.quarantined(), "body") == {"[{": 1}


def test_repair_replaces_only_rows_from_changed_files(raw, store):
    silver = SilverTable(store)
    for name in ("kept", "changed", "emptied"):
        write(raw, f"{NBA_PREFIX}/2026-01-10/{name}.json", make_document(name))
    silver.load(raw)
    write(raw, f"{NBA_PREFIX}/2026-01-10/changed.json", make_document("new"))
    write(raw, f"{NBA_PREFIX}/2026-01-10/emptied.json", "[]")
    assert silver.repair(raw.read(silver.outdated(raw.list()))) == (2, 0)
    assert collect_multiset(silver.quotes(), "game_id") == {"kept": 1, "new": 1}
    assert silver.outdated(raw.list()).isEmpty()


def test_load_fails_on_concurrent_commit_without_duplicating_rows(spark, raw, store):
    class ConcurrentLoadRawStore(RawStore):
        def with_bodies(self, objects, **options):
            SilverTable(Store(spark, store.folder.uri)).load(raw)
            return super().with_bodies(objects, **options)

    write(raw, f"{NBA_PREFIX}/2026-01-10/a.json", make_document("a"))
    with pytest.raises(FileExistsError):
        SilverTable(store).load(ConcurrentLoadRawStore(spark, raw.uri))
    assert collect_multiset(SilverTable(store).quotes(), "game_id") == {"a": 1}
