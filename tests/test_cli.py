"""End-to-end tests of the lakehouse lifecycle through the CLI."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from linehouse import cli
from tests.building import (
    make_arrow_table,
    collect_multiset,
    make_document,
    make_quote,
    utc,
)


@pytest.fixture
def command(spark, tmp_path, capsys):
    def run_command(name: str, *options: str, **inputs: list[dict]) -> tuple[int, str]:
        for table_name, rows in inputs.items():
            pq.write_table(
                make_arrow_table(table_name, rows), tmp_path / f"{table_name}.parquet"
            )
        paths = [str(tmp_path / f"{table_name}.parquet") for table_name in inputs]
        exit_code = cli.main(
            [
                name,
                *paths,
                *options,
                "--root",
                str(tmp_path),
                "--prefix",
                f"{tmp_path.name}_",
            ],
            spark,
        )
        return exit_code, capsys.readouterr().out

    return run_command


def make_response(hour: int, body: str) -> dict:
    fetched_at = utc(f"2026-01-10 {hour}:00")
    return {
        "request_id": hour,
        "sport": "basketball_nba",
        "fetched_at": fetched_at,
        "http_status": 200,
        "body": body,
    }


def test_end_to_end_from_feed_to_validated_warehouse(spark, command, tmp_path):
    def collect_fact_rows():
        return collect_multiset(
            spark.table(f"{tmp_path.name}_fct_odds_snapshots"), "game_id", "odds"
        )

    for _ in range(2):
        assert (
            command("run", feed_responses=[make_response(11, make_document("first"))])[
                0
            ]
            == 0
        )
        assert collect_fact_rows() == {("first", 1.8): 1}

    # The HTML error page is synthetic.
    _, stdout = command(
        "ingest",
        feed_responses=[
            make_response(10, make_document(None)),
            make_response(12, "<html>"),
        ],
    )
    assert "2026-01-10/20260110T100000Z.json" in stdout and "bad_body" in stdout
    assert "Processed 0 document" in command("flatten", "--sport", "curling")[1]
    assert "Processed 1 document" in command("flatten")[1]
    assert "2 row(s) went from 2 file(s) into 1" in command("compact")[1]
    assert (
        "Processed 2 document"
        in command("replay", "--first", "2026-01-01", "--last", "2026-01-31")[1]
    )
    assert "Processed 0 document" in command("repair")[1]
    command("build", "--full-refresh")
    assert collect_fact_rows() == {("first", 1.8): 1, (None, 1.8): 1}
    assert command("check")[0] == 1
    (tmp_path / "checks.json").write_text(
        '{"fct_odds_snapshots": {"odds": ["not_null"], "game_id": ["unique"]}}'
    )
    assert command("check", "--checks", str(tmp_path / "checks.json"))[0] == 0

    repriced_quote = make_quote(
        game_id="first", snapshot_time="20260110T110000Z", odds=2.0
    )
    correction = {**repriced_quote, "correction_id": 1, "issued_at": utc("2026-02-01")}
    assert (
        "Updated 1 key(s) and inserted 0"
        in command("merge-corrections", quote_corrections=[correction])[1]
    )
    assert collect_fact_rows() == {("first", 2.0): 1, (None, 1.8): 1}


def test_follow_streams_landed_files_into_fact_table(spark, command, tmp_path):
    for hour, game_id in ((11, "first"), (10, "late"), (12, "second")):
        command("ingest", feed_responses=[make_response(hour, make_document(game_id))])
        if game_id != "late":
            assert command("follow")[0] == 0
    assert collect_multiset(
        spark.table(f"{tmp_path.name}_fct_odds_snapshots"), "game_id"
    ) == {"first": 1, "second": 1}
    assert "Processed 0 document" in command("flatten")[1]
    assert spark.table(f"{tmp_path.name}_odds_snapshots").count() == 3


def test_admit_exits_nonzero_when_quality_gate_rejects_a_batch(
    spark, command, tmp_path
):
    (tmp_path / "rules.json").write_text(
        '[{"name": "priced", "fails_when": "odds <= 1"}]'
    )
    quote_rows = [make_quote(), make_quote(odds=0.5, loaded_at=utc("2026-01-11"))]
    assert (
        command(
            "admit", "--checks", str(tmp_path / "rules.json"), odds_snapshots=quote_rows
        )[0]
        == 1
    )
    assert collect_multiset(
        spark.table(f"{tmp_path.name}_fct_odds_snapshots"), "odds"
    ) == {1.8: 1}
    assert command("admit", odds_snapshots=quote_rows)[0] == 0


def test_rejects_input_with_missing_columns(command):
    with pytest.raises(ValueError, match="lacks the columns game_id"):
        command(
            "merge-bookmakers", feed_schedule=[{"sport": "curling", "poll_minutes": 5}]
        )


def test_query_writes_result_to_parquet(spark, awkward_tables, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "daily_trend",
                "--data",
                awkward_tables,
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1095
