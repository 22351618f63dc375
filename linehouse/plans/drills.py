"""Fault injection: interrupt a run mid-write to verify that a restart neither loses nor duplicates data."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from linehouse.sources.tables import Store, Table


class _InjectedFailure(Exception):
    pass


class _FailingStore(Store):
    def written_folders(self, table: Table, load_id: str = "*") -> list[str]:
        raise _InjectedFailure


def simulate_write_failure(store: Store, job: Callable[[Store], object]) -> None:
    """Run ``job`` against the store and abort it once the files of its first write reach storage."""
    with suppress(_InjectedFailure):
        job(_FailingStore(store.spark, store.folder.uri))
