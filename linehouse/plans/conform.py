"""Conformed Silver layer: typed and deduplicated to one row per quote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    isnotnull,
    when,
)

from linehouse.functions.prices import blank_to_null, all_non_empty, finite_or_null
from linehouse.functions.times import parse_iso_timestamp, snapshot_instant, utc_date
from linehouse.operators.quotes import parse_valid_snapshot_times
from linehouse.operators.ranking import first_per_key
from linehouse.schemas import QUOTE_SCHEMA, SERIES_KEYS
from linehouse.session import run_concurrently
from linehouse.sources.tables import Store, Table

CONFORMED = Table(
    "conformed",
    {
        **QUOTE_SCHEMA,
        "commence_time": "timestamp",
        "snapshot_time": "timestamp",
        "snapshot_date": "date",
    },
    ("snapshot_date",),
)
REJECTED = Table("rejected", {**QUOTE_SCHEMA, "reason": "string"})

_TIEBREAK_COLUMNS = (
    "sport_key",
    "sport_title",
    "commence_time",
    "home_team",
    "away_team",
    "bookmaker_title",
)


def rejection_reason() -> Column:
    """Return the reason code for the first missing key or an invalid snapshot time, or null for a valid row."""
    missing_key_reasons = (
        when(~all_non_empty(name), f"missing_{name}") for name in SERIES_KEYS
    )
    return coalesce(
        *missing_key_reasons, when(snapshot_instant().isNull(), "invalid_snapshot_time")
    )


def build_conformed_quotes(snapshots: DataFrame) -> DataFrame:
    """Cast valid rows and deduplicate by series and snapshot time, keeping the highest odds.

    Ties are broken deterministically. Rows are range-partitioned by time before sorting, so each task covers few dates.
    """
    typed = {
        name: blank_to_null(name)
        for name, dtype in QUOTE_SCHEMA.items()
        if dtype == "string"
    }
    typed["odds"] = finite_or_null(col("odds"))
    typed["commence_time"] = parse_iso_timestamp("commence_time")
    typed["snapshot_time"] = col("snapshot_time")
    accepted = parse_valid_snapshot_times(
        snapshots.filter(all_non_empty(*SERIES_KEYS))
    ).select(*(typed[name].alias(name) for name in QUOTE_SCHEMA))
    dedup_order = [desc_nulls_last("odds"), *map(asc_nulls_last, _TIEBREAK_COLUMNS)]
    partitioned = accepted.repartitionByRange("snapshot_time", "game_id")
    return first_per_key(partitioned, ["snapshot_time", *SERIES_KEYS], dedup_order)


def write_conformed(snapshots: DataFrame, store: Store) -> None:
    """Overwrite the conformed and rejected tables. Rejected rows keep their raw values and gain a reason code."""
    accepted = build_conformed_quotes(snapshots).withColumn(
        "snapshot_date", utc_date("snapshot_time")
    )
    rejected = snapshots.withColumn("reason", rejection_reason()).filter(
        isnotnull("reason")
    )
    with store.load() as load:
        run_concurrently(
            store.spark,
            lambda: load.replace(CONFORMED, accepted, arranged=True),
            lambda: load.replace(REJECTED, rejected),
        )
