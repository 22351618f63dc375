"""Migrate a data lake whose legacy Silver layer has one Parquet file per raw document.

Legacy files are copied into the Silver table and recorded in the ledger, marking their documents as processed.
The legacy files and raw documents are not modified.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, when, zeroifnull

from linehouse.functions.json_values import DECIMAL_PATTERN
from linehouse.functions.keys import (
    SILVER_PREFIX,
    is_bronze_key,
    is_silver_key,
    silver_to_bronze_key,
    silver_key,
)
from linehouse.plans.silver import (
    LEDGER,
    SilverTable,
    ledger_week,
    repartition_by_day,
    with_partition_columns,
)
from linehouse.schemas import QUOTE_SCHEMA, to_ddl
from linehouse.session import checkpoint
from linehouse.sources.objects import RawStore

ADOPTED = "adopted"


def migrate_legacy_files(silver: SilverTable, raw_store: RawStore) -> int:
    """Append the rows from legacy files not yet marked as processed, and return the number of files migrated.

    A file may have zero bytes, no rows, missing columns or mismatched types, as happens when the schema was inferred
    from a single document. Prices that are neither numeric nor decimal strings become null.
    """
    key = col("object_key")
    with silver.store.load() as load:
        processed = silver.done_keys().select(silver_key(key).alias("object_key"))
        files = checkpoint(
            raw_store.list(layer=SILVER_PREFIX)
            .filter(is_silver_key(key))
            .join(processed, "object_key", "anti")
        )
        n_files = files.count()
        if n_files:
            contents = raw_store.with_bodies(
                repartition_by_day(files.select(key)), "binary"
            )
            quotes = contents.mapInArrow(
                _read_quote_batches, to_ddl({**QUOTE_SCHEMA, "object_key": "string"})
            )
            entries = files.withColumns(
                {"state": lit("done"), "run": lit(ADOPTED), "week": ledger_week()}
            )
            for table, df in (
                (silver.table, with_partition_columns(quotes)),
                (LEDGER, entries),
            ):
                conformed = df.withColumns(
                    {
                        name: lit(None)
                        for name in table.columns
                        if name not in df.columns
                    }
                )
                load.append(
                    table,
                    conformed.withColumn("object_key", silver_to_bronze_key(key)),
                    arranged=table is silver.table,
                )
    return n_files


def build_migration_report(
    silver: SilverTable, raw_store: RawStore, published: DataFrame
) -> DataFrame:
    """Report the ``state`` and ``published`` row count (``n_rows``) of each expected or existing ``silver_key``.

    A migrated file is ``adopted``, or ``orphan`` if it has no raw document. Other documents are ``flattened``,
    ``quarantined``, or ``pending`` if no run has processed them yet.
    """
    key = col("object_key")
    documents = (
        raw_store.list()
        .filter(is_bronze_key(key))
        .select(key, lit(True).alias("has_document"))
    )
    ledger_status = (
        silver.store.read(LEDGER)
        .groupBy(key)
        .agg(
            bool_or(col("run") == ADOPTED).alias("is_adopted"),
            bool_or(col("state") == "done").alias("is_done"),
        )
    )
    state = (
        when(col("is_adopted"), when(col("has_document"), ADOPTED).otherwise("orphan"))
        .when(col("is_done"), "flattened")
        .when(~col("is_done"), "quarantined")
        .otherwise("pending")
    )
    return (
        ledger_status.join(documents, "object_key", "full")
        .join(published.groupBy(key).count(), "object_key", "left")
        .select(
            silver_key(key).alias("silver_key"),
            state.alias("state"),
            zeroifnull("count").alias("n_rows"),
        )
    )


def _read_quote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, body in zip(batch["object_key"], batch["body"]):
            if not body.as_buffer().size:
                continue
            try:
                for quotes in pq.ParquetFile(body.as_buffer()).iter_batches(
                    use_threads=False
                ):
                    columns = {
                        name: _cast_to_declared_type(quotes, name, dtype)
                        for name, dtype in QUOTE_SCHEMA.items()
                    }
                    yield pa.record_batch(
                        {**columns, "object_key": pa.repeat(key, len(quotes))}
                    )
            except pa.ArrowException as error:
                raise ValueError(
                    f"The flattened file {key} cannot be adopted"
                ) from error


def _cast_to_declared_type(batch: pa.RecordBatch, name: str, dtype: str) -> pa.Array:
    values = batch[name] if name in batch.column_names else pa.nulls(len(batch))
    if dtype == "double" and not (
        pa.types.is_floating(values.type) or pa.types.is_integer(values.type)
    ):
        strings = values.cast("string")
        values = pc.if_else(
            pc.match_substring_regex(strings, DECIMAL_PATTERN), strings, None
        )
    return values.cast(dtype, safe=False)
