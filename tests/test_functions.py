"""Tests for timestamp parsing, key functions and JSON document parsing."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnotnull

from linehouse.functions import keys, times
from linehouse.functions.json_text import indent_json
from linehouse.operators.documents import flatten_documents, with_parsed_document
from tests.awkward import EDGE_CASE_START_TIMES
from tests.building import collect_multiset, quotes, table, utc


def evaluate(spark, expression, texts) -> dict:
    df = table(spark, "bronze_objects", ({"body": text} for text in texts))
    return dict(list(collect_multiset(df.select("body", expression.alias("value")))))


def test_snapshot_time_parsing_is_strict(spark):
    valid = {
        "20240229T235959Z": utc("2024-02-29 23:59:59"),
        "20260308T023000Z": utc("2026-03-08 02:30"),
        "19691231T235959Z": utc("1969-12-31 23:59:59"),
    }
    invalid = [
        "20250229T000000Z",
        "20260101T240000Z",
        "20260101T000060Z",
        "20260101T000000Z\n",
        "00000101T000000Z",
    ]
    expected = {
        **valid,
        **dict.fromkeys([*invalid, "20260101T000000+01", "latest", "", None]),
    }
    assert evaluate(spark, times.snapshot_instant("body"), expected) == expected
    assert evaluate(
        spark, times.format_snapshot_time(times.snapshot_instant("body")), valid
    ) == {text: text for text in valid}


def test_start_time_parsing_is_strict(spark):
    expected = {
        "2026-03-08T02:30:00Z": utc("2026-03-08 02:30"),
        **dict.fromkeys(EDGE_CASE_START_TIMES),
    }
    assert evaluate(spark, times.parse_iso_timestamp("body"), expected) == expected


def test_quote_ids_skip_nulls_but_team_keys_do_not(spark):
    common_fields = {"bookmaker_key": "bk_a", "snapshot_time": "20250110T120000Z"}
    df = quotes(spark, {**common_fields, "team": None}, {**common_fields, "team": ""})
    assert collect_multiset(
        df.withColumn("team_name", col("team")).select(
            "team", keys.quote_id(), keys.team_key()
        )
    ) == {
        (
            None,
            "3cac4339ca712fd620bd6a59053748b8",
            "5a082b9268e736e3b1cbae6c3380d155",
        ): 1,
        ("", "031cb05ceea8f4cf85e173e5d8b4ae7c", "5a082b9268e736e3b1cbae6c3380d155"): 1,
    }


def test_parses_object_key_components(spark):
    key = col("object_key")
    paths = [
        "x/2026-01-10/a.json",
        "x/bronze.json.json",
        "x/a.JSON",
        "a.json",
        "x/a.json\n",
    ]
    objects_df = table(
        spark,
        "bronze_objects",
        ({"object_key": f"bronze/odds/{path}"} for path in paths),
    )
    extractors = (keys.silver_key, keys.key_sport, keys.key_date, keys.key_snapshot)
    assert set(
        collect_multiset(
            objects_df.filter(keys.is_bronze_key(key)).select(
                *(extract(key) for extract in extractors)
            )
        )
    ) == {
        ("silver/odds/x/2026-01-10/a.parquet", "x", date(2026, 1, 10), "a"),
        ("silver/odds/x/bronze.json.parquet", "x", None, "bronze.json"),
    }


def test_document_must_be_single_valid_json_value(spark):
    # The malformed documents are synthetic test data.
    malformed = [
        "",
        " ",
        "[1] [2]",
        "1,2",
        "1]",
        "[1,]",
        "NaN",
        "{'a': 1}",
        '{"a": 01}',
        "\ufeff[]",
        '"a\tb"',
        None,
    ]
    valid = [" [] \n", "null", "0", '""', '{"a": 1, "a": 2}']
    expected = {body: body in valid for body in valid + malformed}
    parsed_df = with_parsed_document(
        table(spark, "bronze_objects", ({"body": body} for body in expected))
    )
    assert (
        dict(list(collect_multiset(parsed_df.select("body", isnotnull("document")))))
        == expected
    )


@pytest.mark.parametrize(
    ("body", "rows"),
    [
        ('{"id":"a","bookmakers":{"markets":[{"outcomes":[{}]}]}}', []),
        (
            '{"bookmakers":[{"markets":[{"outcomes":[{"Name":"T"}]}]}]}',
            [("", "", None)],
        ),
        (
            '{"id":null,"bookmakers":[{"markets":[{"outcomes":[{"name":null,"price":true}]}]}]}',
            [(None, None, None)],
        ),
        (
            '[1,{"id":7,"bookmakers":["x",{"markets":[null,{"outcomes":[[],{"price":2}]}]}]}]',
            [("7", "", 2.0)],
        ),
        (
            '{"id":"a","id":"b","bookmakers":[{"markets":[{"outcomes":[{"price":"2.5"}]}]}]}',
            [("b", "", 2.5)],
        ),
        (
            '{"bookmakers":[{"markets":[{"outcomes":[{"price":"NaN"},{"price":"2d"}]}]}]}',
            [("", "", None)] * 2,
        ),
    ],
)
def test_flattens_irregular_documents(spark, body, rows):
    documents_df = with_parsed_document(
        table(spark, "bronze_objects", [{"object_key": "a.json", "body": body}])
    )
    assert collect_multiset(
        flatten_documents(documents_df), "game_id", "team", "odds"
    ) == Counter(rows)


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=12,
)


@given(JSON_VALUES)
def test_indent_json_matches_json_dumps(value):
    assert indent_json(json.dumps(value, ensure_ascii=False)) == json.dumps(
        value, indent=2, ensure_ascii=False
    )


def test_indent_json_preserves_numeric_precision():
    assert (
        indent_json("[1.10000000000000000000001,1e999]")
        == "[\n  1.10000000000000000000001,\n  1e999\n]"
    )
