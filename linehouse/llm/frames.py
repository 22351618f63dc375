"""DataFrame helpers for adding operator results to a corpus, regardless of its other columns."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    from_json,
    lit,
    struct,
    transform,
    xxhash64,
)

from linehouse.operators.joins import measured


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct ``result`` as a column, replacing any existing column with the same name."""
    struct_col = unique_column_name(df, "result")
    return _flatten_struct(df.withColumn(struct_col, result), struct_col)


def row_key(*columns: str) -> Column:
    """Build a key from ``doc_id`` and a hash of ``columns`` to distinguish rows even with null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("doc_id", *columns).alias("hash"),
    )


def content_hash(df: DataFrame) -> Column:
    """Hash all columns of a row, regardless of name or type, for use as a deterministic tiebreaker."""
    columns = [col("`" + name.replace("`", "``") + "`") for name in df.columns]
    return xxhash64(
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    )


def join_results(
    df: DataFrame,
    join_key: Column,
    results: DataFrame,
    prepare: Callable[[DataFrame], DataFrame] = measured,
) -> DataFrame:
    """Join ``results`` onto ``df``. Its ``key`` column must contain each value of ``join_key`` exactly once."""
    key_col = unique_column_name(df, "key")
    struct_col = unique_column_name(df, "result")
    packed = results.select(
        col("key").alias(key_col),
        struct(*results.drop("key").columns).alias(struct_col),
    )
    return _flatten_struct(
        df.withColumn(key_col, join_key).join(prepare(packed), key_col).drop(key_col),
        struct_col,
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deterministic sample of at most ``max_examples`` rows of ``docs`` with their ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are ignored. A document counts
    once per distinct label. If several documents share an id, the greatest row in struct ordering is used.
    """
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(
        xxhash64("doc_id"), "doc_id", "label"
    ).limit(max_examples)
    examples = docs.join(broadcast(sampled_labels), "doc_id").groupBy("doc_id", "label")
    return examples.agg(F.max(struct(*docs.columns)).alias("row")).select(
        "row.*", "label"
    )


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a list or dictionary of bounded size to a single literal of the Spark type ``data_type``."""
    return from_json(lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)
