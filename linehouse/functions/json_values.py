"""Column expressions for JSON values stored as VARIANT, where SQL null represents a missing field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_size, schema_of_variant, when

DECIMAL_PATTERN = r"\A[+-]?\d+(?:\.\d+)?\z"


def as_text(value: Column) -> Column:
    """Cast to string: missing fields become empty strings, JSON null becomes null and other non-strings JSON text."""
    return when(value.isNull(), "").otherwise(value.cast("string"))


def only_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Cast a number or decimal string to double, otherwise return null. A plain cast would convert ``true`` to 1."""
    variant_type = schema_of_variant(value)
    should_cast = when(
        variant_type == "STRING", value.cast("string").rlike(DECIMAL_PATTERN)
    ).otherwise(variant_type != "BOOLEAN")
    return when(should_cast, value.try_cast("double"))


def list_length(value: Column) -> Column:
    """Return the number of elements if the value is a JSON array, otherwise null."""
    elements = value.try_cast("array<struct<>>")
    return array_size(elements).cast("bigint")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object."""
    return value.try_cast("struct<>").isNotNull()


def json_type(value: Column) -> Column:
    """Return ``object``, ``list``, ``string``, ``boolean``, ``null`` or ``number`` without traversing nested values."""
    variant_type = schema_of_variant(value)
    return (
        when(is_object(value), "object")
        .when(list_length(value).isNotNull(), "list")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(value.isNotNull(), "number")
    )
