"""Warehouse surrogate keys and object key conventions for bronze and silver files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    md5,
    pmod,
    regexp_extract,
    regexp_replace,
    substring_index,
    xxhash64,
)

from linehouse.functions.times import parse_iso_date, format_snapshot_time, utc_date

BRONZE_PREFIX = "bronze/odds/"
SILVER_PREFIX = "silver/odds/"
KEY_BUCKETS = 16

# Natural key columns of a quote, in the order in which they are hashed.
QUOTE_GRAIN = ("game_id", "bookmaker_key", "team", "snapshot_time", "market_key")


def quote_id_text() -> Column:
    """Return the hash input for a quote's ID. Nulls are skipped and ``|`` is not escaped."""
    return concat_ws("|", *QUOTE_GRAIN)


def quote_id() -> Column:
    """Return a quote's surrogate key. ``snapshot_time`` must still be the raw source string."""
    return md5(quote_id_text())


def team_key() -> Column:
    """Return a team's surrogate key. Unlike in ``quote_id``, nulls are treated as empty strings."""
    return md5(
        concat(coalesce("team_name", lit("")), lit("|"), coalesce("sport_key", lit("")))
    )


def key_bucket(*columns: str) -> Column:
    """Return the hash bucket used to partition a table, so that an upsert rewrites only the affected buckets."""
    return pmod(xxhash64(*columns), lit(KEY_BUCKETS)).cast("int")


def bronze_key(sport: Column | str, fetched_at: Column | str) -> Column:
    """Where a fetched document lands: ``bronze/odds/{sport}/{day}/{snapshot}.json``."""
    day = utc_date(fetched_at).cast("string")
    return format_string(
        f"{BRONZE_PREFIX}%s/%s/%s.json", sport, day, format_snapshot_time(fetched_at)
    )


def is_bronze_key(key: Column) -> Column:
    """Check whether the key is a bronze JSON file at any depth under a sport directory."""
    return (
        key.startswith(BRONZE_PREFIX) & key.endswith(".json") & (key_sport(key) != "")
    )


def is_silver_key(key: Column) -> Column:
    """Check whether the key is a silver Parquet file at any depth under a sport directory."""
    return (
        key.startswith(SILVER_PREFIX)
        & key.endswith(".parquet")
        & (key_sport(key) != "")
    )


def silver_key(key: Column) -> Column:
    """Convert a bronze key to the corresponding silver key."""
    return regexp_replace(
        key, rf"(?s)\A{BRONZE_PREFIX}(.*)\.json\z", f"{SILVER_PREFIX}$1.parquet"
    )


def silver_to_bronze_key(key: Column) -> Column:
    """Convert a silver key to the key of its bronze source file."""
    return regexp_replace(
        key, rf"(?s)\A{SILVER_PREFIX}(.*)\.parquet\z", f"{BRONZE_PREFIX}$1.json"
    )


def key_sport(key: Column) -> Column:
    """Extract the sport directory from a key, or an empty string if it has none."""
    return regexp_extract(key, r"\A[^/]+/[^/]+/([^/]+)/", 1)


def key_date(key: Column) -> Column:
    """Parse the date directory directly below the sport. Return null if it is missing or invalid."""
    return parse_iso_date(regexp_extract(key, r"\A[^/]+/[^/]+/[^/]+/([^/]+)/", 1))


def key_snapshot(key: Column) -> Column:
    """Extract the unvalidated snapshot time: the file name with one trailing ``.json`` removed."""
    return regexp_replace(substring_index(key, "/", -1), r"\.json\z", "")
