"""SCD Type 2 histories of teams and franchises, and the as-of lookup of the version valid at a snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct

from linehouse.functions.keys import key_bucket, team_key
from linehouse.functions.prices import all_non_empty
from linehouse.functions.times import SECONDS_PER_DAY, snapshot_instant
from linehouse.operators.intervals import Timeline, build_min_value_timeline
from linehouse.operators.joins import splittable
from linehouse.operators.quotes import explode_teams, parse_valid_snapshot_times
from linehouse.operators.ranking import first_per_key
from linehouse.operators.sequences import (
    collapse_runs,
    time_slice,
    with_preceding_aggregates,
)
from linehouse.schemas import INPUT_SCHEMAS, SERIES_KEYS
from linehouse.session import run_concurrently
from linehouse.sources.tables import Store, Table, collect_partition_values

_VALIDITY_COLUMNS = {
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "is_current": "boolean",
}
_FRANCHISE_ATTRIBUTES = {
    "sport_key": "string",
    "team_name": "string",
    "city": "string",
    "venue": "string",
}
_TEAM_KEYS = ("sport_key", "team_name")

TEAM_HISTORY = Table(
    "dim_teams_history",
    {
        "team_key": "string",
        "sport_key": "string",
        "team_name": "string",
        "version_number": "bigint",
        "sport_title": "string",
        **_VALIDITY_COLUMNS,
    },
)
FRANCHISE_RECORDS = Table(
    "franchise_records", {**INPUT_SCHEMAS["team_records"], "bucket": "int"}, ("bucket",)
)
FRANCHISE_HISTORY = Table(
    "franchise_history",
    {
        "franchise_id": "bigint",
        "version_number": "bigint",
        **_FRANCHISE_ATTRIBUTES,
        **_VALIDITY_COLUMNS,
        "bucket": "int",
    },
    ("bucket",),
)


def build_team_versions(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 team versions, starting a new version whenever ``sport_title`` changes."""
    fixtures = snapshots.select(
        "sport_key", "home_team", "away_team", "sport_title", "snapshot_time"
    ).distinct()
    titles = (
        explode_teams(parse_valid_snapshot_times(fixtures))
        .filter(all_non_empty(*_TEAM_KEYS))
        .groupBy(*_TEAM_KEYS, "snapshot_time")
        .agg(F.max("sport_title").alias("sport_title"))
    )
    versions = _with_version_numbers(
        collapse_runs(titles, _TEAM_KEYS, "snapshot_time", ["sport_title"]), _TEAM_KEYS
    )
    return versions.withColumn("team_key", team_key()).select(*TEAM_HISTORY.columns)


def build_franchise_versions(records: DataFrame) -> DataFrame:
    """Build one version, from ``valid_from`` to ``valid_to``, per interval of unchanged franchise attributes."""
    deduplicated = deduplicate_franchise_records(records)
    day_slices = time_slice("observed_at", SECONDS_PER_DAY)
    return collapse_runs(
        deduplicated,
        ["franchise_id"],
        "observed_at",
        list(_FRANCHISE_ATTRIBUTES),
        slices=day_slices,
    )


def deduplicate_franchise_records(records: DataFrame) -> DataFrame:
    """Keep the record with the highest ``record_id`` for each franchise and ``observed_at``."""
    return first_per_key(records, ["franchise_id", "observed_at"], [desc("record_id")])


def merge_franchise_records(batch: DataFrame, store: Store) -> None:
    """Idempotently merge a batch of team records into the stored franchise history.

    A late-arriving record can split a version, and a later no-change record may then be the only evidence
    that the attributes reverted. The source records are therefore stored alongside the history. Versions
    are rebuilt only for the franchises in the batch, and only their buckets are read.
    """
    bucket = key_bucket("franchise_id")
    batch = batch.select(*INPUT_SCHEMAS["team_records"], bucket.alias("bucket"))
    affected_ids = splittable(batch.select("franchise_id").distinct())
    buckets = collect_partition_values(batch, "bucket")
    with store.load() as load:
        existing = store.read(FRANCHISE_RECORDS, buckets)
        records = existing.join(affected_ids, "franchise_id", "left_semi").unionByName(
            batch
        )
        rebuilt = _with_version_numbers(
            build_franchise_versions(records), ["franchise_id"]
        ).withColumn("bucket", bucket)
        unchanged = store.read(FRANCHISE_HISTORY, buckets).join(
            affected_ids, "franchise_id", "left_anti"
        )
        run_concurrently(
            store.spark,
            lambda: load.replace(
                FRANCHISE_HISTORY,
                unchanged.union(rebuilt.select(*unchanged.columns)),
                buckets,
            ),
            lambda: load.append(
                FRANCHISE_RECORDS, batch.join(existing, "record_id", "left_anti")
            ),
        )


def with_franchises(snapshots: DataFrame, records: DataFrame) -> DataFrame:
    """Enrich each quote with the id, city and venue of its home and away franchises as of the snapshot time.

    If several franchises had the same team name at that time, the one with the lowest id is used.
    """
    attributes = ("franchise_id", "city", "venue")
    sides = ("home", "away")
    versions = (
        build_franchise_versions(records)
        .dropna(subset=list(_TEAM_KEYS))
        .withColumn("franchise", struct(*attributes))
    )
    timeline = Timeline(
        build_min_value_timeline(versions, _TEAM_KEYS, "franchise_id", "franchise")
    )

    quote_columns = (
        "sport_key",
        *SERIES_KEYS,
        "odds",
        "snapshot_time",
        "home_team",
        "away_team",
    )
    quotes = snapshots.withColumn("snapshot_time", snapshot_instant()).select(
        *quote_columns
    )
    for side in sides:
        quotes = timeline.attach(
            quotes, ["sport_key", f"{side}_team"], "snapshot_time", side
        )
    return quotes.select(
        *quote_columns,
        *(
            col(side)[name].alias(f"{side}_{name}")
            for side in sides
            for name in attributes
        ),
    )


def _with_version_numbers(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    counted = with_preceding_aggregates(
        versions,
        keys,
        ["valid_from"],
        time_slice("valid_from"),
        sums={"n_earlier": lit(1)},
    )
    return counted.withColumns(
        {"version_number": col("n_earlier") + 1, "is_current": isnull("valid_to")}
    )
