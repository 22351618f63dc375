"""Flatten raw documents into the Silver table, one row per quoted outcome."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
)

from linehouse.functions.keys import is_bronze_key, key_date, key_snapshot, silver_key
from linehouse.functions.times import snapshot_instant, utc_date
from linehouse.operators.documents import (
    flatten_documents,
    spell_text_fields,
    parse_failure_reason,
    with_parsed_document,
    with_stringified_text_fields,
)
from linehouse.operators.joins import measured, upsert_rows
from linehouse.operators.ranking import first_per_key
from linehouse.schemas import QUOTE_SCHEMA
from linehouse.session import checkpoint, task_count
from linehouse.sources.objects import RawStore
from linehouse.sources.tables import (
    NULL_PARTITION,
    DateRange,
    StagedLoad,
    PartitionValues,
    Store,
    Table,
    collect_partition_values,
)

logger = logging.getLogger(__name__)

DEFAULT_SPORT = "basketball_nba"

# The quote columns, plus each row's source document key and that document's date partition. A row is misfiled if its
# snapshot date differs from the partition date. Misfiled rows are partitioned separately so date scans don't miss them.
SILVER = Table(
    "quotes",
    {
        **QUOTE_SCHEMA,
        "object_key": "string",
        "is_misfiled": "boolean",
        "snapshot_date": "date",
    },
    ("is_misfiled", "snapshot_date"),
)

# The same table with two additional columns, which are read as null from files written without them.
WIDE_SILVER = replace(
    SILVER, columns={**SILVER.columns, "point": "double", "last_update": "timestamp"}
)

# Processing state per document: 'done' (even if it produced no rows) or 'quarantined' (stored with the failure
# reason and raw body). Partitioned by the week of the document's date partition.
LEDGER = Table(
    "ledger",
    {
        "object_key": "string",
        "last_modified": "timestamp",
        "state": "string",
        "run": "string",
        "reason": "string",
        "body": "string",
        "week": "date",
    },
    ("week",),
)

# Per-document ledger columns, staged alongside the quote rows in the partition where ``is_misfiled`` is null.
_LEDGER_ENTRY_COLUMNS = {
    name: LEDGER.columns[name]
    for name in ("object_key", "last_modified", "state", "body")
}


class UnreadableDocumentError(ValueError):
    """Raised in strict mode when a document is not exactly one JSON value."""


class SilverRun(NamedTuple):
    """Counts of flattened and unreadable documents for a run."""

    n_processed: int
    n_unreadable: int


class SilverTable:
    """The Silver table and its document ledger, which every run publishes together.

    With ``strict``, an unreadable document fails the run, and nothing is published. Otherwise it
    is quarantined and stays pending, so a repaired file is picked up by the next run.
    """

    def __init__(self, store: Store, table: Table = SILVER, *, strict: bool = False):
        self.store = store
        self.table = table
        self.strict = strict

    def quotes(self, dates: PartitionValues | None = None) -> DataFrame:
        """Return the flattened quote rows."""
        return self.store.read(self.table, dates)

    def ledger(self, state: str, weeks: PartitionValues | None = None) -> DataFrame:
        """Return the ledger entries with the given state."""
        return self.store.read(LEDGER, weeks).filter(col("state") == state)

    def done_keys(self, weeks: PartitionValues | None = None) -> DataFrame:
        """Return the processed document keys, hinted to use a sort-merge join regardless of estimated size."""
        return self.ledger("done", weeks).select("object_key").hint("merge")

    def quarantined(self) -> DataFrame:
        """Return the quarantined documents that have not been repaired yet."""
        return self.ledger("quarantined").join(
            self.ledger("done"), "object_key", "left_anti"
        )

    def outdated(self, objects: DataFrame) -> DataFrame:
        """Return the documents in ``objects`` that are newer than their flattened version."""
        processed = self.ledger("done").select(
            "object_key", col("last_modified").alias("flattened_version")
        )
        changed = objects.join(processed, "object_key").filter(
            col("last_modified") > col("flattened_version")
        )
        return changed.select(*objects.columns)

    def load(
        self,
        raw_store: RawStore,
        sport: str | None = DEFAULT_SPORT,
        *,
        flattened_files: DataFrame | None = None,
        landed: DataFrame | None = None,
        run: str | None = None,
    ) -> SilverRun:
        """Flatten the pending files for one sport, or for all sports if ``None``. Only pending files are read.

        ``flattened_files`` lists legacy per-document Parquet files that predate the ledger; documents with a matching
        file count as processed. Keys in ``landed`` are included even if their sport is not a valid directory name.
        """
        key = col("object_key")
        files = raw_store.list(sport)
        if landed is None:
            objects = files.filter(is_bronze_key(key))
        else:
            nonstandard_keys = (
                landed.filter(~is_bronze_key(key))
                .select(key, lit(True).alias("is_landed"))
                .distinct()
            )
            objects = files.join(nonstandard_keys, "object_key", "left").filter(
                is_bronze_key(key) | col("is_landed")
            )
        if flattened_files is not None:
            objects = objects.join(
                flattened_files.select(key.alias("twin")),
                silver_key(key) == col("twin"),
                "anti",
            )
        return self._add_files(raw_store, objects, None, run)

    def add_files(self, raw_store: RawStore, objects: DataFrame) -> SilverRun:
        """Flatten the pending files in ``objects``, reading only the ledger partitions for their weeks."""
        objects = checkpoint(objects)
        return self._add_files(
            raw_store, objects, collect_partition_values(objects, ledger_week()), None
        )

    def add_documents(self, documents: DataFrame) -> SilverRun:
        """Like ``add_files``, but for documents supplied as ``object_key``, ``last_modified`` and ``body`` columns.

        The input is deduplicated by key, keeping the latest version.
        """
        weeks = collect_partition_values(documents, ledger_week())
        with self.store.load() as load:
            pending = documents.join(
                self.ledger("done", weeks), "object_key", "left_anti"
            )
            latest = first_per_key(
                pending, ["object_key"], [desc("last_modified"), "body"]
            )
            return self._add(load, _prepare_documents_by_day(latest), weeks, None)

    def replay(
        self, raw_store: RawStore, start_date: date, end_date: date
    ) -> SilverRun:
        """Rebuild ``start_date`` through ``end_date`` from the raw files, including those already processed."""
        objects = raw_store.list(dates=(start_date, end_date)).filter(
            is_bronze_key(col("object_key"))
        )
        with self.store.load() as load:
            return self._replace(
                load,
                _read_documents_by_day(raw_store, objects),
                DateRange(start_date, end_date),
            )

    def repair(self, documents: DataFrame) -> SilverRun:
        """Reprocess documents, replacing their existing rows. Only the affected date partitions are rewritten."""
        documents = checkpoint(documents)
        dates = collect_partition_values(documents, key_date(col("object_key")))
        with self.store.load() as load:
            unaffected = self.quotes(dates).join(
                measured(documents.select("object_key")), "object_key", "left_anti"
            )
            load.append(self.table, unaffected)
            return self._replace(load, _prepare_documents_by_day(documents), dates)

    def rebuild(self, documents: DataFrame) -> SilverRun:
        """Overwrite the entire table with the rows from ``documents``."""
        with self.store.load() as load:
            return self._replace(load, _prepare_documents_by_day(documents), None)

    def _add_files(
        self,
        raw_store: RawStore,
        objects: DataFrame,
        weeks: PartitionValues | None,
        run: str | None,
    ) -> SilverRun:
        with self.store.load() as load:
            pending = objects.join(self.done_keys(weeks), "object_key", "left_anti")
            return self._add(
                load, _read_documents_by_day(raw_store, pending), weeks, run
            )

    def _add(
        self,
        load: StagedLoad,
        documents: DataFrame,
        weeks: PartitionValues | None,
        run: str | None,
    ) -> SilverRun:
        entries, summary = self._write(load, documents, run)
        if summary.n_unreadable:
            entries = entries.join(
                self.ledger("quarantined", weeks), ["object_key", "state"], "left_anti"
            )
        load.append(LEDGER, entries)
        return summary

    def _replace(
        self, load: StagedLoad, documents: DataFrame, dates: PartitionValues | None
    ) -> SilverRun:
        load.withdraw(self.table, self.store.folders(self.table, dates))
        entries, summary = self._write(load, documents, "rebuild")
        weeks = collect_partition_values(entries, "week")
        load.replace(
            LEDGER,
            upsert_rows(self.store.read(LEDGER, weeks), entries, ["object_key"]),
            weeks,
        )
        return summary

    def _write(
        self, load: StagedLoad, documents: DataFrame, run: str | None
    ) -> tuple[DataFrame, SilverRun]:
        """Stage the flattened rows and return the ledger entries and run summary.

        Each document is read and parsed once, and its rows are not shuffled. Its ledger entry is staged in the
        same write, which keeps the table and the ledger consistent.
        """
        staging_table = replace(
            self.table, columns={**self.table.columns, **_LEDGER_ENTRY_COLUMNS}
        )
        written_folders = load.append(
            staging_table, _flatten_with_ledger_entries(documents), arranged=True
        )
        entry_folders = [
            folder
            for folder in written_folders
            if f"/is_misfiled={NULL_PARTITION}/" in folder
        ]
        load.withdraw(self.table, entry_folders)
        entries = self.store.scan(staging_table, entry_folders).select(
            *_LEDGER_ENTRY_COLUMNS
        )

        failed_key = when(col("state") == "quarantined", col("object_key"))
        n_read, n_unreadable, example_key = entries.agg(
            count("*"), count(failed_key), F.min(failed_key)
        ).first()
        if n_unreadable and self.strict:
            raise UnreadableDocumentError(
                f"{n_unreadable} document(s) cannot be read, the first being {example_key}"
            )
        summary = SilverRun(n_read - n_unreadable, n_unreadable)
        logger.info("Flattened %d document(s); %d cannot be read", *summary)
        reason = when(failed_key.isNotNull(), parse_failure_reason(col("body")))
        return (
            entries.withColumns(
                {"run": lit(run), "reason": reason, "week": ledger_week()}
            ),
            summary,
        )


def ledger_week() -> Column:
    """Derive the ledger's ``week`` partition value from ``object_key``."""
    return trunc(key_date(col("object_key")), "week")


def with_partition_columns(df: DataFrame) -> DataFrame:
    """Add the Silver partition columns, derived from ``object_key`` and ``snapshot_time``."""
    partition_date = key_date(col("object_key"))
    snapshot_date = utc_date(snapshot_instant())
    return df.withColumns(
        {
            "snapshot_date": partition_date,
            "is_misfiled": ~coalesce(snapshot_date, partition_date).eqNullSafe(
                partition_date
            ),
        }
    )


def repartition_by_day(df: DataFrame) -> DataFrame:
    """Range-partition documents, or their keys, by date and object key.

    Each task then writes to few date partitions, and high-volume days span several tasks. The partition count is
    fixed because adaptive query execution cannot estimate the workload from keys or compressed JSON.
    """
    key = col("object_key")
    return df.repartitionByRange(task_count(df.sparkSession), key_date(key), key)


def _read_documents_by_day(raw_store: RawStore, objects: DataFrame) -> DataFrame:
    keys = checkpoint(objects.select("object_key", "last_modified"))
    return raw_store.with_bodies(repartition_by_day(keys), prepare=spell_text_fields)


def _prepare_documents_by_day(documents: DataFrame) -> DataFrame:
    return with_stringified_text_fields(repartition_by_day(documents))


def _flatten_with_ledger_entries(documents: DataFrame) -> DataFrame:
    is_ledger_entry = col("is_note")
    is_unreadable = isnull("document")
    with_partitions = with_partition_columns(
        documents.withColumn("snapshot_time", key_snapshot(col("object_key")))
    )
    documents_and_entries = (
        with_parsed_document(with_partitions)
        .withColumn("is_note", explode(lit([False, True])))
        .select(
            "object_key",
            *(
                when(~is_ledger_entry, col(name)).alias(name)
                for name in (*SILVER.partition_by, "document")
            ),
            when(is_ledger_entry, col("last_modified")).alias("last_modified"),
            when(is_ledger_entry & is_unreadable, "quarantined")
            .when(is_ledger_entry, "done")
            .alias("state"),
            when(is_ledger_entry & is_unreadable, col("body")).alias("body"),
        )
    )
    return flatten_documents(documents_and_entries, keep=isnotnull("state"))
