"""Parse feed documents and unnest them: games, then bookmakers, then markets, then outcomes.

All transformations here are narrow, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    flatten,
    lit,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

from linehouse.functions.json_text import is_json, stringify_fields
from linehouse.functions.json_values import (
    as_number,
    as_text,
    is_object,
    list_length,
    only_text,
)
from linehouse.functions.keys import key_snapshot
from linehouse.functions.times import parse_iso_timestamp, format_snapshot_time
from linehouse.schemas import QUOTE_SCHEMA


class NestingLevel(NamedTuple):
    """One nesting level of a document: its array field, identifier field, and column-to-field mapping."""

    name: str
    list_field: str
    naming_field: str
    fields: dict[str, str]


LEVELS = (
    NestingLevel(
        "game",
        "games",
        "id",
        {
            "game_id": "id",
            "sport_key": "sport_key",
            "sport_title": "sport_title",
            "commence_time": "commence_time",
            "home_team": "home_team",
            "away_team": "away_team",
        },
    ),
    NestingLevel(
        "bookmaker",
        "bookmakers",
        "key",
        {
            "bookmaker_key": "key",
            "bookmaker_title": "title",
            "last_update": "last_update",
        },
    ),
    NestingLevel("market", "markets", "key", {"market_key": "key"}),
    NestingLevel(
        "outcome",
        "outcomes",
        "name",
        {"team": "name", "odds": "price", "point": "point"},
    ),
)

_FIELD_PARSERS = {
    "odds": as_number,
    "point": as_number,
    "last_update": lambda value: parse_iso_timestamp(only_text(value)),
}
_TEXT_FIELDS = {
    field
    for level in LEVELS
    for name, field in level.fields.items()
    if name not in _FIELD_PARSERS
}

# Matches a text field, or a Unicode-escaped name that could be one, followed by a value that parsing would normalize.
_NEEDS_STRINGIFY_PATTERN = (
    rf'"(?:{"|".join(sorted(_TEXT_FIELDS))}|[a-z_]*\\u00[^"]*)"\s*:\s*'
    + r"(?:[\[{]|-0|-?\d{19}|-?\d+[.eE])"
)


def with_parsed_document(df: DataFrame) -> DataFrame:
    """Add ``document``: ``body`` parsed as a VARIANT, or null unless it is exactly one UTF-8 JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the body is
    wrapped in an array with its checksum, which must parse as the second element. Also enables
    ``spark.sql.variant.allowDuplicateKeys`` on the session, so duplicate keys keep their last value.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = xxhash64("body").cast("string")
    wrapped = try_parse_json(
        concat(lit("["), try_validate_utf8("body"), lit(","), checksum, lit("]"))
    )
    checksum_matches = try_variant_get("_sealed", "$[1]", "string") == checksum
    # The explode blocks predicate pushdown, which would make downstream filters parse the body again.
    return (
        df.withColumn("_sealed", explode(array(wrapped)))
        .withColumn(
            "document",
            when(checksum_matches, try_variant_get("_sealed", "$[0]", "variant")),
        )
        .drop("_sealed")
    )


def spell_text_fields(bodies: pa.BinaryArray) -> pa.BinaryArray:
    """Stringify decimals, very large numbers, arrays and objects found in the text fields of JSON bodies.

    Parsing would turn ``1.0`` into ``1``, round long numbers and sort object keys, causing distinct IDs to collide.
    """
    needs_stringify = pc.match_substring_regex(
        bodies, _NEEDS_STRINGIFY_PATTERN
    ).fill_null(False)
    stringified = [
        stringify_fields(body, _TEXT_FIELDS)
        for body in bodies.filter(needs_stringify).to_pylist()
    ]
    return (
        pc.replace_with_mask(
            bodies, needs_stringify, pa.array(stringified, bodies.type)
        )
        if stringified
        else bodies
    )


def with_stringified_text_fields(df: DataFrame) -> DataFrame:
    """Apply ``spell_text_fields`` to ``body``. Only the few bodies that need it are sent to the Python UDF."""
    candidate_body = when(
        col("body").rlike(_NEEDS_STRINGIFY_PATTERN), col("body").cast("binary")
    )
    stringified = arrow_udf(lambda bodies: spell_text_fields(bodies), "binary")(
        candidate_body
    )
    return df.withColumn("body", coalesce(stringified.cast("string"), "body"))


def parse_failure_reason(body: Column) -> Column:
    """Classify a body that failed to parse: ``beyond_parser_limits`` if it is valid JSON, otherwise ``malformed``.

    Spark's parser rejects strings over 20 million characters, numbers over 1,000 digits and 1,000 levels of nesting.
    """

    @arrow_udf("boolean")
    def is_valid(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [body is not None and is_json(body) for body in bodies.to_pylist()],
            pa.bool_(),
        )

    return when(is_valid(try_validate_utf8(body)), "beyond_parser_limits").otherwise(
        "malformed"
    )


def game_count(document: Column) -> Column:
    """Count games: the length of an array, 1 for an object, 0 for any other value, and null for a null document."""
    return when(
        document.isNotNull(),
        coalesce(list_length(document), is_object(document).cast("bigint")),
    )


def game_list(document: Column, game_type: str | None = None) -> Column:
    """Return the document's games as an array, wrapping a single object in a one-element array.

    By default each game is cast to the nested feed schema with VARIANT leaves. Unlike ``from_json``,
    the cast nulls only the element or child array with the wrong type and preserves its siblings.
    """
    game_type = game_type or _node_type(LEVELS)
    return coalesce(
        document.try_cast(f"array<{game_type}>"),
        array_compact(array(document.try_cast(game_type))),
    )


def flatten_children(nodes: Column, list_field: str) -> Column:
    """Flatten the nodes' child arrays into one array. Elements of the wrong type are null."""
    return flatten(array_compact(nodes[list_field]))


def flatten_outcomes(games: Column) -> Column:
    """Flatten an array of games into one array of outcomes."""
    return array_compact(
        flatten_children(
            flatten_children(flatten_children(games, "bookmakers"), "markets"),
            "outcomes",
        )
    )


def flatten_documents(
    documents: DataFrame,
    text_parser: Callable[[Column], Column] = as_text,
    keep: Column | bool = False,
) -> DataFrame:
    """Flatten each parsed ``document`` to one row per outcome, without deduplicating.

    Returns the quote columns, ``point``, ``last_update`` and the remaining input columns. The snapshot
    time is derived from ``object_key``, and text fields are parsed with ``text_parser``.
    A row with a null document is passed through once if ``keep`` is true for it.
    """
    passthrough_columns = [name for name in documents.columns if name != "document"]
    games = documents.select(
        *passthrough_columns,
        key_snapshot(col("object_key")).alias("snapshot_time"),
        game_list(col("document")).alias("games"),
    )
    columns = [*QUOTE_SCHEMA, "point", "last_update", *passthrough_columns]
    return _unnest(
        games,
        columns,
        lambda name, value: _FIELD_PARSERS.get(name, text_parser)(value),
        keep,
    )


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Flatten typed payloads to one row per outcome, with ``payload_id`` and the quote columns."""
    games = payloads.select(
        "payload_id", format_snapshot_time("fetched_at").alias("snapshot_time"), "games"
    )
    return _unnest(games, ["payload_id", *QUOTE_SCHEMA], lambda _, value: value)


def _node_type(levels: Sequence[NestingLevel]) -> str:
    level, *child_levels = levels
    fields = [f"{field}: variant" for field in level.fields.values()]
    if child_levels:
        fields.append(
            f"{child_levels[0].list_field}: array<{_node_type(child_levels)}>"
        )
    return f"struct<{', '.join(fields)}>"


def _unnest(
    df: DataFrame,
    columns: Sequence[str],
    parse_field: Callable[[str, Column], Column],
    keep: Column | bool = False,
) -> DataFrame:
    parent = None
    for level in LEVELS:
        nodes = col(level.list_field) if parent is None else parent[level.list_field]
        node = col(f"_{level.name}")
        values = {
            name: parse_field(name, node[field])
            for name, field in level.fields.items()
            if name in columns
        }
        df = df.withColumn(f"_{level.name}", explode_outer(nodes)).filter(
            node.isNotNull() | keep
        )
        df, parent = df.withColumns(values), node
    return df.select(*columns)
