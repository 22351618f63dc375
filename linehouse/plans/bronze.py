"""Land fetched documents in the raw layer, one indented JSON file per sport and second."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    transform,
    when,
)

from linehouse.functions.json_text import indent_json
from linehouse.functions.keys import bronze_key
from linehouse.functions.prices import finite_or_null
from linehouse.functions.times import utc_week
from linehouse.operators.documents import game_count, flatten_outcomes
from linehouse.operators.joins import upsert_rows
from linehouse.session import checkpoint
from linehouse.sources.feed import (
    Feed,
    FeedClient,
    LiveFeed,
    filter_active_schedule,
    poll_period_start,
    with_failure_reason,
)
from linehouse.sources.objects import RawStore
from linehouse.sources.tables import Store, Table, collect_partition_values

logger = logging.getLogger(__name__)

RECEIPT_COLUMNS = {
    "request_id": "bigint",
    "sport": "string",
    "regions": "string",
    "markets": "string",
    "fetched_at": "timestamp",
    "http_status": "int",
    "failure": "string",
    "object_key": "string",
    "n_games": "bigint",
    "n_replaced": "bigint",
}
REQUEST_LOG = Table("request_log", {**RECEIPT_COLUMNS, "week": "date"}, ("week",))
LAST_SUCCESSFUL_FETCHES = Table(
    "last_answers", {"sport": "string", "fetched_at": "timestamp"}
)


def ingest(feed: Feed, raw_store: RawStore) -> DataFrame:
    """Land the feed's successful responses and return a receipt with the ``RECEIPT_COLUMNS`` schema.

    The receipt has one row per stored object, and one with a ``failure`` and a null key per
    failed request. If several responses share an object key, only the latest is stored.
    """
    succeeded = isnull("failure")
    responses = with_failure_reason(feed.replies()).withColumns(
        {
            "object_key": when(succeeded, bronze_key("sport", "fetched_at")),
            "failed_request": when(~succeeded, col("request_id")),
            "n_games": when(succeeded, game_count(col("document"))),
            "body": when(succeeded, col("body")),
        }
    )
    latest = _deduplicate_by_fetch_time(
        responses.drop("document"), ["object_key", "failed_request"], "request_id"
    )
    return checkpoint(
        raw_store.putting(latest.select(*RECEIPT_COLUMNS, "body"), indent_json)
    )


def report_failures(receipt: DataFrame) -> dict[str, int]:
    """Count a receipt's failed requests by reason, and log a warning if there are any."""
    failures = dict(
        receipt.filter(isnotnull("failure")).groupBy("failure").count().collect()
    )
    if failures:
        logger.warning("Feed requests failed: %s", failures)
    return failures


def log_requests(receipt: DataFrame, log_store: Store) -> None:
    """Upsert a receipt into the request log by ``request_id``."""
    entries = receipt.withColumn("week", utc_week("fetched_at"))
    weeks = collect_partition_values(entries, "week")
    log_store.replace(
        REQUEST_LOG,
        upsert_rows(log_store.read(REQUEST_LOG, weeks), entries, ["request_id"]),
        weeks,
    )


def poll(
    schedule: DataFrame,
    client: FeedClient,
    raw_store: RawStore,
    log_store: Store,
    now: datetime,
) -> DataFrame:
    """Fetch and land every sport that has no successful response yet in its current polling period.

    Intended to run every few minutes, so that failed requests are retried on the next run.
    """
    last_fetches = log_store.read(LAST_SUCCESSFUL_FETCHES)
    is_due = isnull("fetched_at") | (col("fetched_at") < poll_period_start(lit(now)))
    receipt = ingest(
        LiveFeed(
            client,
            filter_active_schedule(schedule)
            .join(last_fetches, "sport", "left")
            .filter(is_due),
        ),
        raw_store,
    )
    if not receipt.isEmpty():
        successful_fetches = last_fetches.unionByName(
            receipt.filter(isnull("failure")).select(*LAST_SUCCESSFUL_FETCHES.columns)
        )
        with log_store.load() as load:
            load.append(REQUEST_LOG, receipt.withColumn("week", utc_week("fetched_at")))
            load.replace(
                LAST_SUCCESSFUL_FETCHES,
                successful_fetches.groupBy("sport").agg(
                    F.max("fetched_at").alias("fetched_at")
                ),
            )
    return receipt


def land_payloads(payloads: DataFrame, raw_store: RawStore) -> DataFrame:
    """Serialize and land typed payloads; return each stored object key with its payload ID and counts.

    Nulls are written explicitly because flattening distinguishes null fields from missing ones. JSON
    has no NaN or infinity, so non-finite prices become null.
    """
    keyed = payloads.filter(isnotnull("games")).withColumn(
        "object_key", bronze_key("sport", "fetched_at")
    )
    latest = _deduplicate_by_fetch_time(keyed, ["object_key"], "payload_id")
    cleaned = latest.withColumn(
        "games",
        _with_finite_prices(col("games"), ["bookmakers", "markets", "outcomes"]),
    )
    documents = cleaned.withColumn("outcomes", flatten_outcomes(col("games"))).select(
        "object_key",
        "payload_id",
        array_size("games").cast("bigint").alias("n_games"),
        array_size("outcomes").cast("bigint").alias("n_outcomes"),
        array_size(F.filter("outcomes.price", isnull))
        .cast("bigint")
        .alias("n_null_prices"),
        to_json("games", {"ignoreNullFields": "false", "pretty": "true"}).alias("body"),
    )
    return checkpoint(raw_store.putting(documents))


def _deduplicate_by_fetch_time(
    df: DataFrame, keys: list[str], tiebreak_col: str
) -> DataFrame:
    """Return the latest row per key, counting dropped duplicates in ``n_replaced``. Uses map-side aggregation."""
    order_by = ["fetched_at", tiebreak_col]
    row_struct = struct(
        *order_by, *(name for name in df.columns if name not in keys + order_by)
    )
    latest = df.groupBy(*keys).agg(
        F.max(row_struct).alias("row"), (count("*") - 1).alias("n_replaced")
    )
    return latest.select(*keys, "row.*", "n_replaced")


def _with_finite_prices(nodes: Column, path: list[str]) -> Column:
    if not path:
        return transform(
            nodes,
            lambda outcome: outcome.withField(
                "price", finite_or_null(outcome["price"])
            ),
        )
    return transform(
        nodes,
        lambda node: node.withField(
            path[0], _with_finite_prices(node[path[0]], path[1:])
        ),
    )
