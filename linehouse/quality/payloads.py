"""Profile and validate raw JSON documents, including issues that flattening would silently ignore."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    create_map,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

from linehouse.functions.json_values import (
    as_number,
    is_object,
    json_type,
    list_length,
    only_text,
)
from linehouse.operators.documents import (
    LEVELS,
    flatten_children,
    game_count,
    game_list,
    parse_failure_reason,
    with_parsed_document,
)
from linehouse.sources.tables import Store, Table

_COUNT_COLUMNS = ("n_outcomes", "n_strays", "n_childless", "n_unnamed", "n_unpriced")
_VARIANT_MAP_TYPE = "map<string, variant>"

VALIDATION = Table(
    "validation",
    {
        "object_key": "string",
        "is_readable": "boolean",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    },
)
QUARANTINE = Table(
    "quarantine", {"object_key": "string", "reason": "string", "body": "string"}
)


def summarize_documents(objects_df: DataFrame) -> DataFrame:
    """Return each document's JSON shape, game count, and first game's ID and teams as a smoke check."""
    document = col("document")
    shape = (
        when(document.isNull(), "invalid")
        .when(is_object(document), "object")
        .when(list_length(document).isNotNull(), "list")
        .otherwise("scalar")
    )
    first_game = coalesce(try_variant_get(document, "$[0]", "variant"), document)
    fields = {
        "first_game_id": "id",
        "first_home_team": "home_team",
        "first_away_team": "away_team",
    }
    return (
        with_parsed_document(objects_df)
        .withColumn(
            "game",
            first_game.try_cast(
                "struct<id: variant, home_team: variant, away_team: variant>"
            ),
        )
        .select(
            "object_key",
            shape.alias("shape"),
            game_count(document).alias("n_games"),
            *(
                only_text(col("game")[field]).alias(name)
                for name, field in fields.items()
            ),
        )
    )


def build_validation_report(objects_df: DataFrame) -> DataFrame:
    """Count outcomes and data quality issues per document without a shuffle.

    ``n_strays`` counts non-object array elements, ``n_childless`` nodes with a missing or empty child array,
    ``n_unnamed`` nodes without a valid ID, key or name, and ``n_unpriced`` outcomes without a numeric price.
    """
    parsed_df = with_parsed_document(objects_df).withColumn(
        "games", game_list(col("document"))
    )
    for parent, level in zip(LEVELS, LEVELS[1:]):
        parsed_df = parsed_df.withColumn(
            level.list_field, flatten_children(col(parent.list_field), level.list_field)
        )

    def count_invalid_objects(
        nodes: str, field: str, is_invalid: Callable[[Column], Column]
    ) -> Column:
        return array_size(
            F.filter(nodes, lambda node: node.isNotNull() & is_invalid(node[field]))
        )

    counts = (
        array_size(array_compact("outcomes")),
        sum(array_size(F.filter(level.list_field, isnull)) for level in LEVELS),
        sum(
            count_invalid_objects(parent.list_field, level.list_field, _is_empty)
            for parent, level in zip(LEVELS, LEVELS[1:])
        ),
        sum(
            count_invalid_objects(
                level.list_field, level.naming_field, _is_missing_name
            )
            for level in LEVELS
        ),
        count_invalid_objects(
            "outcomes", "price", lambda price: as_number(price).isNull()
        ),
    )
    is_readable = isnotnull("document")
    return parsed_df.select(
        "object_key",
        is_readable.alias("is_readable"),
        *(
            when(is_readable, count).cast("bigint").alias(name)
            for name, count in zip(_COUNT_COLUMNS, counts)
        ),
    )


def validate(objects_df: DataFrame, store: Store) -> DataFrame:
    """Write and return the validation report, and quarantine unparseable documents with their raw bodies."""
    with store.load() as load:
        written = load.replace(VALIDATION, build_validation_report(objects_df))
        unreadable_df = store.scan(VALIDATION, written).filter(~col("is_readable"))
        quarantine_df = objects_df.join(unreadable_df, "object_key", "left_semi")
        load.replace(
            QUARANTINE,
            quarantine_df.withColumn("reason", parse_failure_reason(col("body"))),
        )
    return store.read(VALIDATION)


def detect_schema_drift(objects_df: DataFrame) -> DataFrame:
    """Report counts and first/last seen times per nesting level, field and JSON type, including unknown fields."""
    parsed_df = with_parsed_document(objects_df).withColumn(
        "games", game_list(col("document"), _VARIANT_MAP_TYPE)
    )
    for parent, level in zip(LEVELS, LEVELS[1:]):
        parsed_df = parsed_df.withColumn(
            level.list_field, _extract_child_maps(parent.list_field, level.list_field)
        )

    nodes_by_level = create_map(
        *(part for level in LEVELS for part in (lit(level.name), col(level.list_field)))
    )
    document_columns = ("object_key", "last_modified")
    field_counts_df = (
        parsed_df.select(
            *document_columns, explode(nodes_by_level).alias("node_level", "nodes")
        )
        .select(*document_columns, "node_level", explode("nodes").alias("node"))
        .select(
            *document_columns,
            "node_level",
            explode("node").alias("field_name", "value"),
        )
        .groupBy(
            *document_columns,
            "node_level",
            "field_name",
            json_type(col("value")).alias("json_type"),
        )
        .count()
    )
    return field_counts_df.groupBy("node_level", "field_name", "json_type").agg(
        F.sum("count").alias("n_values"),
        F.count("*").alias("n_documents"),
        F.min("last_modified").alias("first_modified"),
        F.max("last_modified").alias("last_modified"),
    )


def _is_empty(nodes: Column) -> Column:
    return zeroifnull(array_size(nodes)) == 0


def _is_missing_name(value: Column) -> Column:
    return coalesce(only_text(value), lit("")) == ""


def _extract_child_maps(nodes: str, list_field: str) -> Column:
    child_arrays = transform(
        nodes, lambda node: node[list_field].try_cast(f"array<{_VARIANT_MAP_TYPE}>")
    )
    return flatten(array_compact(child_arrays))
