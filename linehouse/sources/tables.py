"""Parquet tables with staged writes and atomic publishing, so an interrupted run never exposes partial output.

Overwriting Parquet in place loses data if the job fails mid-write. Instead, each write is staged in a new
directory, ``{table}/load_id={id}/{column}={value}/``, and a run commits by adding a small manifest that
lists the active directories. Nothing is overwritten or deleted; ``Store.unused_folders`` lists the
directories that a retention policy may expire.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Container, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from linehouse.schemas import Columns, to_ddl
from linehouse.session import new_scratch_path
from linehouse.sources.folders import Folder

LOAD_ID_COLUMN = "load_id"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PARQUET_OPTIONS = {
    # A row group is the smallest unit that a task can read or a filter can skip. These rows compress
    # well, so with only a size limit a single row group would hold tens of millions of them.
    "parquet.block.row.count.limit": "250000",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# A partition is identified by the value of the table's last partition column: a day, a week or a bucket number.
PartitionValue = date | int | None
PartitionValues = Container[PartitionValue]


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.first <= day <= self.last


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, partition columns and an optional override of the session's codec."""

    name: str
    columns: Columns
    partition_by: tuple[str, ...] = ()
    compression: str | None = None


class Store:
    """A job's output directory, holding tables that are published together. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._run, self._folders = 0, {}

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been published, even if empty."""
        return table.name in self._published()

    def location(self, table: Table) -> str:
        """Return the table's base path."""
        return f"{self.folder.uri}/{table.name}"

    def folders(
        self, table: Table, partitions: PartitionValues | None = None
    ) -> list[str]:
        """List the published directories relative to the table's base path, optionally filtered by partition."""
        return _prune_partitions(
            table, self._published().get(table.name, []), partitions
        )

    def parts(self, table: Table) -> Counter[PartitionValue]:
        """Count the published directories in each non-empty partition of a partitioned table."""
        return Counter(
            _parse_partition_value(table, folder) for folder in self.folders(table)
        )

    def read(
        self, table: Table, partitions: PartitionValues | None = None
    ) -> DataFrame:
        """Read the published rows, optionally filtered by partition. A table that was never written reads as empty."""
        return self.scan(table, self.folders(table, partitions))

    def scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given directories of a table. Columns missing from older files are read as null."""
        if not folders:
            null_columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in table.columns.items()
            )
            return self.spark.sql(f"SELECT {null_columns} WHERE false")
        base = self.location(table)
        reader = self.spark.read.schema(
            to_ddl({**table.columns, LOAD_ID_COLUMN: "string"})
        ).option("basePath", base)
        return reader.parquet(*(f"{base}/{folder}" for folder in folders)).selectExpr(
            *table.columns
        )

    def written_folders(self, table: Table, load_id: str = "*") -> list[str]:
        """List the directories in storage for ``load_id`` (all loads by default), whether published or not."""
        pattern = "/".join(
            [
                table.name,
                f"{LOAD_ID_COLUMN}={load_id}",
                *(f"{name}=*" for name in table.partition_by),
            ]
        )
        return [
            name.removeprefix(f"{table.name}/")
            for name in self.folder.matching(pattern)
        ]

    def unused_folders(self, table: Table) -> list[str]:
        """List the full paths of superseded or never-published directories. Call only when no run is active."""
        unused = set(self.written_folders(table)) - set(self.folders(table))
        return [f"{self.location(table)}/{folder}" for folder in sorted(unused)]

    def replace(
        self, table: Table, df: DataFrame, partitions: PartitionValues | None = None
    ) -> DataFrame:
        """Replace a table or the given partitions in a separate run, then read back the written rows."""
        with self.load() as load:
            written_folders = load.replace(table, df, partitions)
        return self.scan(table, written_folders)

    @contextmanager
    def load(self) -> Iterator[StagedLoad]:
        """Stage a run's writes and publish them atomically if the block exits without an error."""
        previous_manifest = self._published()
        load = StagedLoad(self, self._run + 1, dict(previous_manifest))
        yield load
        if load.folders != previous_manifest:
            self.publish(load)

    def publish(self, load: StagedLoad) -> None:
        """Write the run's manifest, making its directories visible to readers."""
        self.folder.create_text(_manifest_path(load.run), json.dumps(load.folders))
        self._run, self._folders = load.run, load.folders

    def _published(self) -> dict[str, list[str]]:
        if self.folder.exists(_manifest_path(self._run + 1)):
            latest_manifest_path = self.folder.last_matching("_published/*.json")
            self._run = int(
                latest_manifest_path.removeprefix("_published/").removesuffix(".json")
            )
            self._folders = json.loads(self.folder.read_text(latest_manifest_path))
        return self._folders


@dataclass
class StagedLoad:
    """The staged writes of one run, not yet visible to readers of the store."""

    store: Store
    run: int
    folders: dict[str, list[str]]

    def append(
        self, table: Table, df: DataFrame, *, arranged: bool = False
    ) -> list[str]:
        """Append rows and return the directories written.

        Rows are first rebalanced by the partition columns so that each task does not write a small file to
        every directory, and adaptive query execution splits skewed partitions across tasks. Set ``arranged``
        to preserve the caller's partitioning.
        """
        df = df.selectExpr(
            *(f"CAST(`{name}` AS {dtype})" for name, dtype in table.columns.items())
        )
        if table.partition_by and not arranged:
            df = df.hint("rebalance", *table.partition_by)
        load_id = f"{self.run:010d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.partitionBy(*table.partition_by).options(**PARQUET_OPTIONS)
        writer.parquet(
            f"{self.store.location(table)}/{LOAD_ID_COLUMN}={load_id}",
            compression=table.compression,
        )
        new_folders = self.store.written_folders(table, load_id)
        self.folders[table.name] = [*self.folders.get(table.name, []), *new_folders]
        return new_folders

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: PartitionValues | None = None,
        *,
        arranged: bool = False,
    ) -> list[str]:
        """Replace the published table or the given partitions, including partitions that receive no new rows."""
        self.withdraw(table, self.store.folders(table, partitions))
        return self.append(table, df, arranged=arranged)

    def withdraw(self, table: Table, folders: Iterable[str]) -> None:
        """Remove directories from the staged manifest without deleting their files."""
        self.folders[table.name] = sorted(
            set(self.folders.get(table.name, [])) - set(folders)
        )


def create_scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in the cluster's shared directory."""
    return Store(spark, new_scratch_path(spark, label))


def collect_partition_values(
    df: DataFrame, partition_col: Column | str
) -> set[PartitionValue]:
    """Collect the distinct partition values. The result size is bounded by the date range or bucket count."""
    return {value for (value,) in df.select(partition_col).distinct().collect()}


def get_last_run_number(folders: Iterable[str]) -> int:
    """Return the number of the latest run that wrote any of these directories, or 0 if there are none."""
    return max(
        (
            int(folder.removeprefix(f"{LOAD_ID_COLUMN}=").partition("-")[0])
            for folder in folders
        ),
        default=0,
    )


def _manifest_path(run_number: int) -> str:
    return f"_published/{run_number:010d}.json"


def _prune_partitions(
    table: Table, folders: Sequence[str], partitions: PartitionValues | None
) -> list[str]:
    return [
        folder
        for folder in folders
        if partitions is None or _parse_partition_value(table, folder) in partitions
    ]


def _parse_partition_value(table: Table, folder: str) -> PartitionValue:
    raw_value = folder.rpartition("=")[2]
    parse = (
        date.fromisoformat if table.columns[table.partition_by[-1]] == "date" else int
    )
    return None if raw_value == NULL_PARTITION else parse(raw_value)
