"""Feed response sources: the live HTTP feed and a drop-in replay of recorded responses."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    pmod,
    shiftrightunsigned,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from linehouse.operators.documents import with_parsed_document
from linehouse.schemas import INPUT_SCHEMAS
from linehouse.session import checkpoint

# Default request parameters and request timeout.
REQUEST_DEFAULTS = {"regions": "us", "markets": "h2h"}
TIMEOUT_SECONDS = 60

Transport = Callable[[str, float], tuple[int | None, bytes | None]]

_RESPONSE_SCHEMA = """sport string, regions string, markets string,
    fetched_at timestamp, http_status int, elapsed_ms int, body binary"""
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "sport": pa.string(),
        "regions": pa.string(),
        "markets": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "elapsed_ms": pa.int32(),
        "body": pa.binary(),
    }
)


class Feed(Protocol):
    """Interface for a source of odds feed responses."""

    def replies(self) -> DataFrame:
        """Return one row per request, with the ``feed_responses`` schema."""


def http_get(url: str, timeout: float) -> tuple[int | None, bytes | None]:
    """Send a GET request and return its status and body, or ``(None, None)`` on a timeout or transport error."""
    try:
        try:
            response = urlopen(url, timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read()
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class FeedClient:
    """HTTP client for the live odds feed."""

    base_url: str
    api_key: str = field(repr=False)
    transport: Transport = http_get

    def __post_init__(self) -> None:
        if not self.api_key:
            raise ValueError("The price feed needs an API key")

    def call(self, sport: str, regions: str, markets: str) -> dict:
        """Fetch decimal odds for a sport. Failures are reported in the result, not raised or retried."""
        query = urlencode(
            {
                "apiKey": self.api_key,
                "regions": regions,
                "markets": markets,
                "oddsFormat": "decimal",
            }
        )
        url = f"{self.base_url.rstrip('/')}/sports/{quote(sport, safe='')}/odds?{query}"
        start_time = time.monotonic()
        status, body = self.transport(url, TIMEOUT_SECONDS)
        elapsed_ms = int((time.monotonic() - start_time) * 1000)
        return {
            "fetched_at": datetime.now(timezone.utc),
            "http_status": status,
            "elapsed_ms": elapsed_ms,
            "body": body,
        }


@dataclass(frozen=True)
class LiveFeed:
    """Calls the feed from the executors, once for each row of ``sport``, ``regions`` and ``markets``."""

    client: FeedClient
    requests: DataFrame

    def replies(self) -> DataFrame:
        """Send the requests eagerly and checkpoint the responses so later actions do not resend them."""
        num_tasks = self.requests.sparkSession.sparkContext.defaultParallelism
        requests_df = (
            self.requests.select("sport", "regions", "markets")
            .fillna(REQUEST_DEFAULTS)
            .repartition(num_tasks)
        )
        raw_responses_df = checkpoint(
            requests_df.mapInArrow(partial(_call_feed, self.client), _RESPONSE_SCHEMA)
        )
        request_id = shiftrightunsigned(
            xxhash64("sport", "regions", "markets", "fetched_at"), 1
        )
        responses_df = raw_responses_df.withColumns(
            {"request_id": request_id, "body": col("body").cast("string")}
        )
        return responses_df.select(*INPUT_SCHEMAS["feed_responses"])


@dataclass(frozen=True)
class RecordedFeed:
    """Replays a table of recorded responses."""

    responses: DataFrame

    def replies(self) -> DataFrame:
        """Return all recorded responses, filling null request parameters with their defaults."""
        return self.responses.fillna(REQUEST_DEFAULTS)


def filter_active_schedule(schedule_df: DataFrame) -> DataFrame:
    """Filter the schedule to sports with a positive polling interval."""
    return schedule_df.filter(col("poll_minutes") > 0)


def poll_period_start(timestamp: Column) -> Column:
    """Round a timestamp down to the start of its ``poll_minutes`` interval."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(
        epoch_seconds - pmod(epoch_seconds, col("poll_minutes").cast("bigint") * 60)
    )


def with_failure_reason(responses_df: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and a ``failure`` column (``timeout``, ``refused``, ``bad_body`` or null)."""
    status = col("http_status")
    failure = (
        when(status.isNull(), "timeout")
        .when(status >= 400, "refused")
        .when(isnull("document"), "bad_body")
    )
    return with_parsed_document(responses_df).withColumn("failure", failure)


def _call_feed(
    client: FeedClient, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for request in batch.to_pylist():
            yield pa.RecordBatch.from_pylist(
                [{**request, **client.call(**request)}], _RESPONSE_ARROW_SCHEMA
            )
