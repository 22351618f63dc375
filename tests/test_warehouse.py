"""Tests for the fact table, dimensions and data quality checks across repeated and interrupted runs."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col

from linehouse.plans import conform, history
from linehouse.plans.drills import simulate_write_failure
from linehouse.plans.fact import (
    EPOCH,
    FACT,
    FACT_COLUMNS,
    RUN_LOG,
    SKIPPED_ROWS,
    FactTable,
    InvalidSnapshotTimeError,
)
from linehouse.quality import gate, payloads
from linehouse.sources.tables import StagedLoad
from tests.building import collect_multiset, make_quote, quotes, table, utc

EARLY, NOON, LATE = (
    {"snapshot_time": f"202601{day}T120000Z", "game_id": day}
    for day in ("09", "10", "11")
)


def test_late_arriving_rows_are_skipped_until_full_refresh(spark, store):
    fact = FactTable(store)
    assert fact.mark() == EPOCH
    fact.load(quotes(spark, NOON))
    original_folders = store.folders(FACT)

    source_df = quotes(spark, NOON, {**NOON, "team": "Owls"}, EARLY, LATE, LATE)
    fact.load(source_df)
    assert collect_multiset(fact.read(), "game_id") == {"10": 1, "11": 2}
    assert set(original_folders) < set(store.folders(FACT))

    simulate_write_failure(
        store,
        lambda failing_store: FactTable(failing_store).load(
            source_df, full_refresh=True
        ),
    )
    assert fact.read().count() == 3
    fact.load(source_df, full_refresh=True)
    fact.load(source_df)
    assert collect_multiset(fact.read(), "game_id") == {"09": 1, "10": 2, "11": 2}


def test_lookback_loads_recent_late_arriving_rows_without_duplicates(spark, store):
    fact = FactTable(store)
    fact.load(quotes(spark, NOON, LATE))
    for _ in range(2):
        fact.load(
            quotes(spark, EARLY, NOON, {**NOON, "team": "Owls"}, LATE),
            lookback=timedelta(hours=36),
        )
    assert collect_multiset(fact.read(), "game_id", "team") == {
        ("10", "Hawks"): 1,
        ("10", "Owls"): 1,
        ("11", "Hawks"): 1,
    }


def test_lookback_upserts_redelivered_row_with_new_price(spark, store):
    fact = FactTable(store)
    redelivery = {"odds": 2.5, "loaded_at": utc("2026-01-12")}
    fact.load(quotes(spark, EARLY, NOON, LATE, LATE))
    for _ in range(2):
        source_df = quotes(
            spark,
            EARLY,
            NOON,
            LATE,
            LATE,
            {**NOON, **redelivery},
            {**EARLY, **redelivery},
        )
        fact.load(source_df, lookback=timedelta(hours=36))
        assert collect_multiset(fact.read(), "game_id", "odds") == {
            ("09", 1.8): 1,
            ("10", 2.5): 1,
            ("11", 1.8): 2,
        }


def test_lookback_hashes_ids_after_single_shuffle(spark, store, monkeypatch, capsys):
    fact = FactTable(store)
    fact.load(quotes(spark, NOON))
    monkeypatch.setattr(
        StagedLoad,
        "append",
        lambda load, target, df, arranged=False: arranged and df.explain(),
    )
    fact.load(quotes(spark, NOON, LATE), lookback=timedelta(days=1))
    after_shuffle, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert (
        "md5" in after_shuffle
        and "md5" not in before_shuffle
        and after_shuffle.count("Sort ") == 1
    )


def test_interrupted_refresh_is_atomic_for_catalog_readers(spark, store, monkeypatch):
    fact = FactTable(store)
    original_sql = spark.sql
    observed_states = []
    fact.load(quotes(spark, NOON, LATE))
    fact.publish("refreshed_fact")

    def record_table_state() -> None:
        assert spark.table("refreshed_fact").dtypes == list(FACT_COLUMNS.items())
        observed_states.append(
            sorted(
                collect_multiset(spark.table("refreshed_fact"), "game_id").elements()
            )
        )

    def interrupt_after_new_alter(statement: str, executed: set[str]):
        result = original_sql(statement)
        if statement.startswith("ALTER") and statement not in executed:
            executed.add(statement)
            raise InterruptedError
        return result

    source_df = quotes(spark, EARLY, NOON, LATE)
    simulate_write_failure(
        store,
        lambda failing_store: FactTable(failing_store).load(
            source_df, full_refresh=True
        ),
    )
    record_table_state()
    fact.load(source_df, full_refresh=True)
    record_table_state()
    monkeypatch.setattr(
        spark, "sql", partial(interrupt_after_new_alter, executed=set())
    )
    for _ in range(4):
        with pytest.raises(InterruptedError):
            fact.publish("refreshed_fact")
        record_table_state()
    assert observed_states == [["10", "11"]] * 3 + [["09", "10", "11"]] * 3


def test_failed_run_does_not_update_watermark_or_run_log(spark, store):
    fact = FactTable(store)
    source_df = quotes(spark, NOON, EARLY, LATE)
    fact.load(quotes(spark, NOON), run="first")
    simulate_write_failure(
        store,
        lambda failing_store: FactTable(failing_store).load(source_df, run="second"),
    )
    assert store.unused_folders(FACT) and fact.mark() == utc("2026-01-10 12:00")
    for _ in range(2):
        fact.load(source_df, run="second")
    watermark = utc("2026-01-10 12:00")
    assert collect_multiset(store.read(RUN_LOG)) == {
        ("first", None, 1, 1, 0, 1): 1,
        ("second", watermark, 2, 1, 1, 2): 1,
    }


def test_invalid_snapshot_times_are_logged_or_rejected_in_strict_mode(
    spark, store, caplog
):
    source_df = quotes(spark, NOON, {"snapshot_time": "latest", "game_id": "untimed"})
    with pytest.raises(InvalidSnapshotTimeError, match="latest"):
        FactTable(store, strict=True).load(source_df)
    assert not store.has(FACT)
    FactTable(store).load(source_df)
    assert collect_multiset(FactTable(store).untimed(), "game_id") == {"untimed": 1}
    assert "1 fact row(s)" in caplog.text


def test_merge_keeps_latest_record_regardless_of_batch_order(spark, store):
    fact = FactTable(store)
    newer_df = quotes(
        spark,
        {"odds": 1.5, "loaded_at": utc("2026-02-01")},
        {"snapshot_time": "latest"},
    )
    for batch_df in (newer_df, quotes(spark, {"odds": 3.0}, EARLY), newer_df):
        fact.merge_deliveries(batch_df)
    assert collect_multiset(fact.read(), "game_id", "odds") == {
        ("g1", 1.5): 1,
        ("09", 1.8): 1,
    }
    assert collect_multiset(store.read(SKIPPED_ROWS), "snapshot_time", "reason") == {
        ("latest", "invalid_time"): 1
    }


def test_late_snapshot_is_appended_without_rewriting_partition(spark, store):
    fact = FactTable(store)
    fact.merge_deliveries(quotes(spark, NOON))
    original_folders = store.folders(FACT)
    fact.merge_deliveries(quotes(spark, {"snapshot_time": "20260110T080000Z"}))
    assert set(original_folders) < set(store.folders(FACT)) and collect_multiset(
        fact.read(), "game_id"
    ) == {"10": 1, "g1": 1}


def test_merge_upserts_by_id_across_snapshot_times_and_keeps_unrelated_duplicates(
    spark, store
):
    fact = FactTable(store)
    early = EARLY["snapshot_time"]
    noon = NOON["snapshot_time"]
    different_time_row = {
        "game_id": "a",
        "snapshot_time": early,
        "market_key": f"{noon}|h2h",
    }
    null_time_row = {"game_id": "b", "snapshot_time": None, "market_key": f"{noon}|h2h"}
    unrelated_rows = [
        NOON,
        NOON,
        {"snapshot_time": "20260110T080000Z"},
        *[{"snapshot_time": "latest"}] * 2,
    ]
    fact.load(quotes(spark, different_time_row, null_time_row, *unrelated_rows))
    fact.merge_deliveries(
        quotes(
            spark,
            {"game_id": "a", "team": f"Hawks|{early}", "odds": 2.0},
            {"game_id": "b", "odds": 2.0},
        )
    )
    assert collect_multiset(fact.read(), "game_id", "odds") == {
        ("a", 2.0): 1,
        ("b", 2.0): 1,
        ("10", 1.8): 2,
        ("g1", 1.8): 3,
    }


def test_corrections_are_idempotent_across_failures_and_reloads(spark, store):
    def make_corrections_df(issue_date, *changes):
        rows = (
            make_quote(**change, correction_id=n, issued_at=utc(issue_date))
            for n, change in enumerate(changes)
        )
        return table(spark, "quote_corrections", rows)

    fact = FactTable(store)
    batch_df = make_corrections_df("2026-02-02", {**NOON, "odds": None}, EARLY)
    fact.load(quotes(spark, NOON, NOON, LATE, LATE))
    simulate_write_failure(
        store,
        lambda failing_store: FactTable(failing_store).merge_corrections(batch_df),
    )
    assert [fact.merge_corrections(batch_df), fact.merge_corrections(batch_df)] == [
        (1, 1),
        (2, 0),
    ]
    assert fact.merge_corrections(
        make_corrections_df("2026-02-01", {**NOON, "odds": 9.0})
    ) == (0, 0)
    merged = collect_multiset(
        fact.read("correction_id"), "game_id", "odds", "correction_id"
    )
    assert merged == {("09", 1.8, 1): 1, ("10", None, 0): 1, ("11", 1.8, None): 2}

    for load_options in ({"full_refresh": True}, {"lookback": timedelta(days=9)}):
        fact.load(quotes(spark, NOON, NOON, LATE, LATE), **load_options)
        assert (
            collect_multiset(
                fact.read("correction_id"), "game_id", "odds", "correction_id"
            )
            == merged
        )


def test_quality_gate_quarantines_batch_just_above_failure_threshold(spark, store):
    def make_batch(day: int, n_valid: int) -> list[dict]:
        return [
            {"game_id": game, "loaded_at": utc(f"2026-01-{day}")}
            for game in [None, *"a" * n_valid]
        ]

    def collect_report() -> set:
        return {
            (day.day, *rest)
            for day, *rest in collect_multiset(
                gate.read_gate_report(store).drop("severity", "n_rows")
            )
        }

    source_df = quotes(spark, *make_batch(10, 3), *make_batch(11, 2))
    rules = gate.parse_rules(
        """[{"name": "named", "fails_when": "game_id IS NULL", "tolerated_percent": 25},
        {"name": "once", "unique": ["game_id"], "severity": "warn"}]"""
    )
    expected_first_day = {(10, "named", 1, True, 4), (10, "once", 3, False, 4)}
    for _ in range(2):
        gate.load_passing_deliveries(source_df, store, rules)
        assert collect_report() == expected_first_day | {
            (11, "named", 1, False, 0),
            (11, "once", 2, False, 0),
        }
        assert collect_multiset(
            store.read(gate.QUARANTINED_DELIVERIES), "load_date"
        ) == {date(2026, 1, 11): 3}

    gate.load_passing_deliveries(source_df, store, rules[1:])
    assert (
        collect_report() == expected_first_day | {(11, "once", 2, False, 3)}
        and store.read(gate.QUARANTINED_DELIVERIES).isEmpty()
    )


def test_late_arriving_records_split_and_merge_franchise_versions(spark, store):
    def merge_and_get_names(*records):
        rows = (
            {
                "record_id": record_id,
                "franchise_id": 1,
                "team_name": name,
                "observed_at": utc(f"2026-01-0{day}"),
            }
            for record_id, day, name in records
        )
        history.merge_franchise_records(table(spark, "team_records", rows), store)
        versions = collect_multiset(
            store.read(history.FRANCHISE_HISTORY), "version_number", "team_name"
        )
        return [name for _, name in sorted(versions.elements())]

    assert merge_and_get_names((1, 1, "Hawks"), (2, 5, "Hawks")) == ["Hawks"]
    assert (
        merge_and_get_names((3, 3, "Kites"))
        == merge_and_get_names((3, 3, "Kites"))
        == ["Hawks", "Kites", "Hawks"]
    )
    assert merge_and_get_names((4, 3, "Hawks")) == ["Hawks"]


def test_rejected_rows_are_stored_with_reason(spark, store):
    conform.write_conformed(
        quotes(
            spark, {}, {}, {"team": ""}, {"game_id": None}, {"snapshot_time": "latest"}
        ),
        store,
    )
    assert store.read(conform.CONFORMED).count() == 1
    reasons = collect_multiset(store.read(conform.REJECTED), "reason")
    assert reasons == {
        "missing_team": 1,
        "missing_game_id": 1,
        "invalid_snapshot_time": 1,
    }


def test_validation_quarantines_malformed_documents(spark, store):
    # The truncated document is synthetic test data.
    objects_df = table(
        spark,
        "bronze_objects",
        [{"object_key": "ok", "body": "[]"}, {"object_key": "cut", "body": "[{"}],
    )
    assert payloads.validate(objects_df, store).filter(col("is_readable")).count() == 1
    assert collect_multiset(store.read(payloads.QUARANTINE)) == {
        ("cut", "malformed", "[{"): 1
    }
