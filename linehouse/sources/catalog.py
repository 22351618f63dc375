"""Register stored tables in the catalog and read the warehouse's source table by name."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from linehouse.schemas import QUOTE_SCHEMA, to_ddl
from linehouse.sources.folders import Folder
from linehouse.sources.tables import (
    LOAD_ID_COLUMN,
    NULL_PARTITION,
    Store,
    Table,
    get_last_run_number,
)


class SourceTableError(LookupError):
    """Raised when the warehouse's source table does not exist or lacks a required column."""


def publish_table(
    store: Store, table: Table, name: str, columns: Iterable[str] | None = None
) -> None:
    """Expose the published rows as the view ``name``, optionally limited to ``columns``. Call after every load.

    The view reads from an external Parquet table, ``{name}__files``. New partitions are added while the view still
    filters them out, a single statement switches the view, and replaced partitions are then dropped without deleting
    their files. If any step fails, readers still see either the complete old table or the complete new one.
    """
    spark = store.spark
    location = store.location(table)
    view = quoted(name)
    external_table = quoted(f"{name}__files")
    partition_columns = [LOAD_ID_COLUMN, *table.partition_by]
    for existing_name in filter(spark.catalog.tableExists, (view, external_table)):
        if spark.catalog.getTable(existing_name).description != location:
            raise ValueError(
                f"The catalog name {name} already stands for something other than {location}"
            )
    Folder(spark, location).create()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({to_ddl({**table.columns, LOAD_ID_COLUMN: 'string'})}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {_sql_literal(location)} COMMENT {_sql_literal(location)}"
    )

    registered = {
        folder for (folder,) in spark.sql(f"SHOW PARTITIONS {external_table}").collect()
    }
    published = store.folders(table)
    to_add = set(published) - registered
    to_drop = registered - set(published)
    if to_add:
        spark.sql(
            f"ALTER TABLE {external_table} ADD {' '.join(map(_partition_spec, to_add))}"
        )

    view_query = f"SELECT {', '.join(map(quoted, columns or table.columns))} FROM {external_table} "
    view_query += (
        f"WHERE {LOAD_ID_COLUMN} < '{get_last_run_number(published) + 1:010d}'"
    )
    if to_drop:
        segments = (
            f"'{column}=' || ifnull(string({column}), '{NULL_PARTITION}')"
            for column in partition_columns
        )
        view_query += f" AND concat_ws('/', {', '.join(segments)}) NOT IN ({', '.join(map(_sql_literal, sorted(to_drop)))})"
    # CREATE OR REPLACE would drop the view first.
    if spark.catalog.tableExists(view):
        spark.sql(f"ALTER VIEW {view} AS {view_query}")
    else:
        spark.sql(
            f"CREATE VIEW {view} COMMENT {_sql_literal(location)} AS {view_query}"
        )

    if to_drop:
        spark.sql(
            f"ALTER TABLE {external_table} DROP {', '.join(map(_partition_spec, to_drop))}"
        )


def read_source(spark: SparkSession, name: str) -> DataFrame:
    """Read the table or view ``name``, validating that it exists and has all quote columns."""
    if not spark.catalog.tableExists(quoted(name)):
        raise SourceTableError(
            f"The source table {name} does not exist; publish Silver under that name first"
        )
    source_df = spark.table(quoted(name))
    missing_columns = [
        column for column in QUOTE_SCHEMA if column not in source_df.columns
    ]
    if missing_columns:
        raise SourceTableError(
            f"The source table {name} lacks the columns {', '.join(missing_columns)}"
        )
    return source_df


def new_scratch_prefix() -> str:
    """Return a unique catalog name prefix to avoid collisions between runs."""
    return f"scratch_{uuid.uuid4().hex[:12]}_"


def quoted(name: str) -> str:
    """Escape and backtick-quote each part of a dotted identifier for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(partition_path: str) -> str:
    pairs = (segment.split("=", 1) for segment in partition_path.split("/"))
    assignments = (
        f"{column} = {'NULL' if text == NULL_PARTITION else _sql_literal(text)}"
        for column, text in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"
