"""Streaming source that lists files in the raw layer.

Spark's file source skips empty files and names that start with an underscore. This source's offset holds a digest
of each date folder's listing, and each micro-batch lists the folders whose digest changed. Existing files in those
folders are re-emitted and must be deduplicated by the Silver ledger. There is no cutoff for old or late-arriving files.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from linehouse.functions.keys import BRONZE_PREFIX
from linehouse.sources.objects import LISTING_SCHEMA, RawStore, walk

_LISTING_THREADS = 32


def read_file_stream(raw_store: RawStore) -> DataFrame:
    """Return a stream of ``object_key``, ``last_modified`` and ``size_bytes`` that includes every new or changed file."""
    raw_store.spark.dataSource.register(_RawFileDataSource)
    tasks = raw_store.spark.sparkContext.defaultParallelism
    return (
        raw_store.spark.readStream.format(_RawFileDataSource.name())
        .options(uri=raw_store.uri, tasks=tasks)
        .load()
    )


class _RawFileDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "linehouse_raw_folders"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ChangedFileStreamReader(self.options["uri"], int(self.options["tasks"]))


class _ChangedFileStreamReader(DataSourceStreamReader):
    def __init__(self, uri: str, tasks: int):
        self.uri, self.tasks = uri, tasks

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        sport_folders = [
            entry["object_key"]
            for entry in walk(self.uri, BRONZE_PREFIX, 1)
            if entry["size_bytes"] is None
        ]
        date_folders = [
            entry["object_key"]
            for entry in walk(self.uri, BRONZE_PREFIX, 2)
            if entry["size_bytes"] is None
        ]
        folders = sorted([*sport_folders, *date_folders])
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            return {
                folder: digest
                for folder, digest in zip(folders, pool.map(self._digest, folders))
                if digest
            }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        folders_by_task = defaultdict(list)
        for index, folder in enumerate(
            folder for folder in end if start.get(folder) != end[folder]
        ):
            folders_by_task[index % self.tasks].append(folder)
        return [InputPartition(folders) for folders in folders_by_task.values()] or [
            InputPartition([])
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return (
            tuple(entry.values())
            for folder in partition.value
            for entry in self._files(folder)
        )

    def _files(self, folder: str) -> Iterator[dict]:
        """List files recursively for a date folder, or non-recursively for a sport folder."""
        depth = None if "/" in folder.removeprefix(BRONZE_PREFIX).strip("/") else 1
        return (
            entry
            for entry in walk(self.uri, folder, depth)
            if entry["size_bytes"] is not None
        )

    def _digest(self, folder: str) -> int:
        hashes = (
            hashlib.sha256(repr(entry).encode()).digest()[:8]
            for entry in self._files(folder)
        )
        return sum(int.from_bytes(entry_hash, "big") for entry_hash in hashes) % 2**63
