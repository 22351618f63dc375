"""The Bronze, Silver and Gold layers under one root folder, and the pipeline from the feed to validated Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linehouse.plans.bronze import REQUEST_LOG, ingest, log_requests
from linehouse.plans.gold import Warehouse
from linehouse.plans.silver import WIDE_SILVER, SilverTable, SilverRun
from linehouse.plans.takeover import migrate_legacy_files
from linehouse.sources.catalog import publish_table
from linehouse.sources.feed import Feed
from linehouse.sources.objects import RawStore
from linehouse.sources.tables import Store


class Lakehouse:
    """Manages ``bronze/``, ``silver/``, ``gold/`` and ``requests/`` under ``root``, which must exist.

    Silver is published in the catalog as ``prefix`` plus ``odds_snapshots``, and Gold reads from
    that table unless ``source`` specifies another one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        prefix: str = "",
        source: str | None = None,
        strict: bool = False,
    ):
        self.raw = RawStore(spark, root)
        self.requests = self.store("requests")
        self.silver = SilverTable(self.store("silver"), WIDE_SILVER, strict=strict)
        self.silver_name = f"{prefix}odds_snapshots"
        self.warehouse = Warehouse(
            spark, f"{root}/gold", source or self.silver_name, prefix, strict=strict
        )

    def store(self, name: str) -> Store:
        """Return a job's store, located in the ``name`` folder under the root."""
        return Store(self.raw.spark, f"{self.raw.uri}/{name}")

    def publish_silver(self) -> None:
        """Sync the catalog table with Silver's current folders."""
        publish_table(self.silver.store, self.silver.table, self.silver_name)

    def flatten(self, sport: str | None = None) -> SilverRun:
        """Load the raw files for one sport, or all sports, into Silver and update its catalog table.

        If a raw document already has a legacy flattened file, that file's rows are migrated and the document is not read.
        """
        migrate_legacy_files(self.silver, self.raw)
        summary = self.silver.load(
            self.raw, sport, landed=self.requests.read(REQUEST_LOG)
        )
        self.publish_silver()
        return summary

    def run(self, feed: Feed) -> DataFrame:
        """Ingest, flatten, publish, build and validate all sports, and return the data quality report.

        Every stage is idempotent, so an interrupted run can safely be restarted.
        """
        log_requests(ingest(feed, self.raw), self.requests)
        self.flatten()
        self.warehouse.build()
        return self.warehouse.check()
