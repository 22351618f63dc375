"""The odds fact table and its load strategies: full refresh, incremental by high-water mark, and upsert."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    concat_ws,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    rank,
    regexp_extract,
    row_number,
    split,
    substring_index,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from linehouse.functions.keys import QUOTE_GRAIN, quote_id, quote_id_text
from linehouse.functions.times import snapshot_instant, format_snapshot_time, utc_date
from linehouse.operators.joins import measured, upsert_rows
from linehouse.operators.ranking import first_per_key
from linehouse.schemas import QUOTE_SCHEMA, SERIES_KEYS
from linehouse.session import run_concurrently, setting
from linehouse.sources.catalog import publish_table, quoted
from linehouse.sources.tables import (
    NULL_PARTITION,
    DateRange,
    StagedLoad,
    PartitionValues,
    Store,
    Table,
    collect_partition_values,
    get_last_run_number,
)

logger = logging.getLogger(__name__)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

FACT_COLUMNS = {
    "snapshot_id": "string",
    "game_id": "string",
    "home_team": "string",
    "away_team": "string",
    "bookmaker_key": "string",
    "team": "string",
    "odds": "double",
    "snapshot_time": "timestamp",
    "commence_time": "string",
}
# Hex ids make up most of the table's size. zstd compresses them by half, while Snappy cannot compress them.
FACT = Table(
    "fct_odds_snapshots",
    {**FACT_COLUMNS, "snapshot_date": "date"},
    ("snapshot_date",),
    "zstd",
)

# The same table with audit columns for merged rows: the load time or, for a correction, the issue time.
# These columns are null for rows loaded without a merge.
MERGED_FACT = replace(
    FACT, columns={**FACT.columns, "loaded_at": "timestamp", "correction_id": "bigint"}
)

# Source rows that a streaming load or a merge skipped, with reason 'invalid_time' or 'late'.
SKIPPED_ROWS = Table("set_aside", {**QUOTE_SCHEMA, "reason": "string"})

RUN_LOG = Table(
    "run_log",
    {
        "run": "string",
        "mark_before": "timestamp",
        "n_arrived": "bigint",
        "n_loaded": "bigint",
        "n_skipped": "bigint",
        "n_fact_rows": "bigint",
    },
)
_RUN_LOG_WITH_STATE = replace(
    RUN_LOG, columns={**RUN_LOG.columns, "last_micros": "bigint", "n_at_last": "bigint"}
)

_DELIVERY_TIEBREAK_COLUMNS = (
    "game_id",
    "home_team",
    "away_team",
    "bookmaker_key",
    "team",
    "commence_time",
)

# Two substrings of the id's hash input, so all rows with the same id share them. Usually the snapshot time and game id.
_RANGE_PARTITION_KEYS = ("_moment", "_head")

# With one concurrent file writer per date in its range, a task can skip sorting its rows by date.
_MAX_OPEN_DAYS = 32


class InvalidSnapshotTimeError(ValueError):
    """Raised when a strict load encounters an unparseable snapshot time."""


class MergeReport(NamedTuple):
    """Number of keys updated and inserted by a merge."""

    n_updated: int
    n_inserted: int


def build_fact_rows(source: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return one fact row per source row, including ``snapshot_date`` and any ``extra_columns``."""
    rows = source.withColumns(
        {"snapshot_id": quote_id(), "snapshot_time": snapshot_instant()}
    )
    return rows.select(
        *FACT_COLUMNS, utc_date("snapshot_time").alias("snapshot_date"), *extra_columns
    )


def is_after_watermark(watermark: datetime) -> Column:
    """Return whether a source row's snapshot time is valid and later than the watermark.

    Valid snapshot time strings sort chronologically. Comparing strings lets Parquet skip old row groups.
    """
    return (
        col("snapshot_time") > format_snapshot_time(lit(watermark))
    ) & snapshot_instant().isNotNull()


def filter_after_watermark(source: DataFrame, watermark: datetime) -> DataFrame:
    """Return the source rows after the watermark, pruning older ``snapshot_date`` partitions if there are any.

    Null-date partitions are always read, as are those that ``is_misfiled`` flags as holding snapshots from other dates.
    """
    if "snapshot_date" in source.columns:
        may_be_newer = isnull("snapshot_date") | (
            col("snapshot_date") >= watermark.date()
        )
        source = source.filter(
            may_be_newer | col("is_misfiled")
            if "is_misfiled" in source.columns
            else may_be_newer
        )
    return source.filter(is_after_watermark(watermark))


class FactTable:
    """The stored fact table, partitioned by snapshot date. Each load is committed atomically."""

    def __init__(self, store: Store, *, strict: bool = False):
        self.store = store
        self.strict = strict

    def read(self, *audit_columns: str) -> DataFrame:
        """Read the nine fact columns and any requested audit columns (``loaded_at``, ``correction_id``)."""
        return self.store.read(MERGED_FACT).select(*FACT_COLUMNS, *audit_columns)

    def publish(self, table_name: str) -> DataFrame:
        """Point the catalog table at the current version of the nine fact columns, and return that table."""
        publish_table(self.store, FACT, table_name, FACT_COLUMNS)
        return self.store.spark.table(quoted(table_name))

    def untimed(self) -> DataFrame:
        """Return the fact rows with an unparseable snapshot time, which are stored in the null partition."""
        return self.store.read(FACT, {None}).select(*FACT_COLUMNS)

    def mark(self) -> datetime:
        """Return the watermark: the latest snapshot time, or 1970-01-01 if none. Reads only the latest partition."""
        dates = set(self.store.parts(FACT)) - {None}
        if not dates:
            return EPOCH
        latest = self.store.read(FACT, {max(dates)}).orderBy(desc("snapshot_time"))
        return EPOCH + timedelta(
            seconds=latest.select(unix_seconds("snapshot_time")).first()[0]
        )

    def load(
        self,
        source: DataFrame,
        *,
        full_refresh: bool = False,
        lookback: timedelta = timedelta(0),
        run: str | None = None,
    ) -> None:
        """Load all of ``source`` on the first run or a full refresh; otherwise load incrementally.

        An incremental load appends snapshots after the watermark. A ``lookback`` also upserts those within that
        interval before it: late quotes are inserted, and redelivered quotes replace their earlier versions. Rows
        older than the lookback window are skipped until a full refresh. Both modes preserve merged corrections.

        If a ``run`` label is given, the load is recorded in the run log and ``source`` must include ``loaded_at``.
        """
        with self.store.load() as load:
            watermark = (
                self.mark() if self.store.has(FACT) and not full_refresh else None
            )
            rows = (
                source
                if watermark is None
                else filter_after_watermark(source, watermark - lookback)
            )
            if watermark is None:
                rows = self._corrected(
                    self._newest_deliveries(rows, set())
                    if lookback
                    else build_fact_rows(rows)
                )
                is_partitioned = bool(lookback) and not self.store.folders(FACT)
                self._report_untimed(
                    source, load.replace(MERGED_FACT, rows, arranged=is_partitioned)
                )
            elif lookback:
                dates = DateRange((watermark - lookback).date(), date.max)
                load.replace(
                    MERGED_FACT,
                    self._newest_deliveries(rows, dates),
                    dates,
                    arranged=True,
                )
            else:
                # The id hash includes the snapshot time, so none of these ids exist yet and an append is enough.
                load.append(FACT, build_fact_rows(rows))
            if run is not None:
                self._log(load, run, source, watermark)

    def extend(self, source: DataFrame) -> None:
        """Append snapshots after the watermark. Unlike an initial ``load``, this always skips invalid times."""
        with self.store.load() as load:
            load.append(
                FACT, build_fact_rows(filter_after_watermark(source, self.mark()))
            )

    def add_batch(self, batch: DataFrame, load: StagedLoad) -> None:
        """Within ``load``, append a micro-batch's rows after the watermark and write the rest to ``SKIPPED_ROWS``.

        New rows are range-partitioned by time and series hash, which splits a skewed date or timestamp. Partitioning
        by date would send all of a row group's rows for one date to one task. Ids are hashed after the shuffle to
        reduce its size.
        """
        is_new = is_after_watermark(self.mark())
        new_rows = batch.filter(is_new).repartitionByRange(
            "snapshot_time", xxhash64(*SERIES_KEYS)
        )
        with setting(
            batch.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            _MAX_OPEN_DAYS,
        ):
            run_concurrently(
                self.store.spark,
                lambda: load.append(FACT, build_fact_rows(new_rows), arranged=True),
                lambda: load.append(
                    SKIPPED_ROWS, _with_skip_reason(batch.filter(~is_new))
                ),
            )

    def merge_deliveries(self, batch: DataFrame) -> None:
        """Upsert source rows regardless of lateness, keeping the row with the latest ``loaded_at`` for each id.

        Only the date partitions covered by the batch are read. Within those, only redelivered snapshots are
        shuffled, and only their partitions are rewritten.
        """
        has_valid_time = snapshot_instant().isNotNull()
        incoming = batch.filter(has_valid_time)
        rejected = _with_skip_reason(batch.filter(~has_valid_time))
        candidate_times = measured(_find_id_collision_times(incoming))
        dedup_order = [
            desc("loaded_at"),
            desc_nulls_last("odds"),
            *map(asc_nulls_last, _DELIVERY_TIEBREAK_COLUMNS),
        ]
        id_window = Window.partitionBy(*_RANGE_PARTITION_KEYS, "snapshot_id").orderBy(
            *dedup_order
        )
        should_keep = (row_number().over(id_window) == 1) | ~bool_or("is_new").over(
            _unbounded_window(id_window)
        )
        with self.store.load() as load:
            existing = self.store.read(
                MERGED_FACT,
                collect_partition_values(candidate_times, utc_date("snapshot_time")),
            )
            candidates = _with_stored_range_keys(
                existing.join(candidate_times, "snapshot_time", "left_semi")
            )
            affected_dates = collect_partition_values(candidates, "snapshot_date")
            unchanged = self.store.read(MERGED_FACT, affected_dates).join(
                candidate_times, "snapshot_time", "left_anti"
            )
            load.append(MERGED_FACT, unchanged, arranged=True)
            if self.store.folders(FACT, {None}):
                candidates = candidates.unionByName(self._untimed_rivals(incoming))
            merged = (
                _union_and_repartition(incoming, candidates)
                .withColumn("stays", should_keep)
                .filter("stays")
            )
            run_concurrently(
                self.store.spark,
                lambda: load.replace(
                    MERGED_FACT, merged, affected_dates | {None}, arranged=True
                ),
                lambda: load.append(
                    SKIPPED_ROWS, rejected.subtract(self.store.read(SKIPPED_ROWS))
                ),
            )

    def merge_corrections(self, corrections: DataFrame) -> MergeReport:
        """Upsert the most recently issued correction for each id, replacing all existing rows with that id.

        A correction is ignored if a later one for the same id has already been merged.
        """
        affected_dates = collect_partition_values(
            _find_id_collision_times(corrections), utc_date("snapshot_time")
        ) | {None}
        incoming = build_fact_rows(
            corrections, col("issued_at").alias("loaded_at"), "correction_id"
        )
        with self.store.load() as load:
            existing = self.store.read(MERGED_FACT, affected_dates)
            existing_corrections = existing.filter(
                isnotnull("correction_id")
            ).withColumn("is_new", lit(False))
            candidates = existing_corrections.unionByName(
                incoming.withColumn("is_new", lit(True))
            )
            latest = first_per_key(
                candidates,
                ["snapshot_id"],
                [*map(desc, ("loaded_at", "correction_id", "is_new"))],
            )
            upserts = measured(latest.filter("is_new").drop("is_new"))

            n_updated = (
                existing.join(upserts, "snapshot_id", "left_semi")
                .select("snapshot_id")
                .distinct()
                .count()
            )
            load.replace(
                MERGED_FACT,
                upsert_rows(existing, upserts, ["snapshot_id"]),
                affected_dates,
            )
        report = MergeReport(n_updated, upserts.count() - n_updated)
        logger.info("Corrections updated %d key(s) and inserted %d", *report)
        return report

    def _untimed_rivals(self, source: DataFrame) -> DataFrame:
        """Return the stored rows with a null snapshot time, with range partition keys added.

        Their hash input cannot be reconstructed, so the keys are taken from source rows with the same id.
        """
        null_time_rows = self.store.read(MERGED_FACT, {None})
        ids = measured(null_time_rows.select("snapshot_id"))
        matching = build_fact_rows(
            _with_source_range_keys(source), *_RANGE_PARTITION_KEYS
        ).join(ids, "snapshot_id", "left_semi")
        keyed = null_time_rows.join(
            matching.select("snapshot_id", *_RANGE_PARTITION_KEYS).distinct(),
            "snapshot_id",
            "left",
        )
        return keyed.withColumn("_head", coalesce("_head", "snapshot_id"))

    def _corrected(self, rows: DataFrame) -> DataFrame:
        """Apply the stored corrections to the given fact rows."""
        corrections = self.store.read(MERGED_FACT).filter(isnotnull("correction_id"))
        rows = corrections.limit(0).unionByName(rows, allowMissingColumns=True)
        return (
            upsert_rows(rows, measured(corrections), ["snapshot_id"])
            if self.store.folders(FACT)
            else rows
        )

    def _newest_deliveries(
        self, source: DataFrame, dates: PartitionValues
    ) -> DataFrame:
        """Merge the source with the stored partitions for ``dates``, keeping the highest-priority rows per quote.

        Corrections take precedence, then the most recently loaded source rows, then the existing rows.
        """
        if "loaded_at" not in source.columns:
            source = source.withColumn("loaded_at", lit(None).cast("timestamp"))
        is_new = col("is_new")
        is_correction = isnotnull("correction_id")
        priority = {
            "standing": when(is_correction, 2).when(is_new, 1),
            "arrival": when(is_new, col("loaded_at")),
        }
        # Both windows share a single sort.
        id_window = Window.partitionBy(*_RANGE_PARTITION_KEYS, "snapshot_id").orderBy(
            "snapshot_time", *map(desc, priority)
        )
        quote_window = Window.partitionBy(
            *_RANGE_PARTITION_KEYS, "snapshot_id", "snapshot_time"
        ).orderBy(*map(desc, priority))
        return (
            _union_and_repartition(
                source, _with_stored_range_keys(self.store.read(MERGED_FACT, dates))
            )
            .withColumns(priority)
            .withColumn(
                "is_corrected",
                bool_or(is_correction).over(_unbounded_window(id_window)),
            )
            .filter(~(is_new & col("is_corrected")))
            .withColumn("age", rank().over(quote_window))
            .filter("age = 1")
            .select(*MERGED_FACT.columns)
        )

    def _report_untimed(self, source: DataFrame, written_folders: list[str]) -> None:
        n_invalid = self.store.scan(
            FACT,
            [folder for folder in written_folders if folder.endswith(NULL_PARTITION)],
        ).count()
        if n_invalid and self.strict:
            (example,) = (
                source.filter(snapshot_instant().isNull())
                .select("snapshot_time")
                .first()
            )
            raise InvalidSnapshotTimeError(
                f"{n_invalid} snapshot time(s) cannot be read, such as {example!r}"
            )
        if n_invalid:
            logger.warning(
                "%d fact row(s) have a snapshot time that cannot be read", n_invalid
            )

    def _log(
        self, load: StagedLoad, run: str, source: DataFrame, watermark: datetime | None
    ) -> None:
        """Record the run unless it is already logged. ``n_arrived`` counts source rows added since the last entry.

        Totals are carried forward from that entry. Only source rows at or after its latest ``loaded_at`` are counted.
        Only changed fact folders are scanned, unless an unlogged run has happened since.
        """

        def count_rows(folders: set[str]) -> int:
            return self.store.scan(FACT, sorted(folders)).count() if folders else 0

        latest_log = sorted(self.store.folders(RUN_LOG))[-1:]
        totals = (
            self.store.scan(_RUN_LOG_WITH_STATE, latest_log)
            .select("n_fact_rows", "last_micros", "n_at_last")
            .first()
        )
        n_before, last_micros, n_at_last = totals or (0, None, 0)
        folders_before = set() if watermark is None else set(self.store.folders(FACT))
        folders_after = set(load.folders[FACT.name])
        if not folders_before or get_last_run_number(
            folders_before
        ) > get_last_run_number(latest_log):
            n_before = count_rows(folders_before)
        n_loaded = count_rows(folders_after - folders_before) - count_rows(
            folders_before - folders_after
        )

        if last_micros is not None:
            source = source.filter(
                col("loaded_at") >= timestamp_micros(lit(last_micros))
            )
        n_arrived = zeroifnull(F.sum("count")) - n_at_last
        metrics = {
            "run": lit(run),
            "mark_before": lit(watermark),
            "n_arrived": n_arrived,
            "n_loaded": lit(n_loaded),
            "n_skipped": n_arrived - n_loaded,
            "n_fact_rows": lit(n_before + n_loaded),
            "last_micros": unix_micros(F.max("loaded_at")),
            "n_at_last": zeroifnull(max_by("count", "loaded_at")),
        }
        entry = (
            source.groupBy("loaded_at")
            .count()
            .agg(*(value.alias(name) for name, value in metrics.items()))
        )
        if self.store.read(RUN_LOG).filter(col("run") == run).isEmpty():
            load.append(_RUN_LOG_WITH_STATE, entry)


def _with_skip_reason(rows: DataFrame) -> DataFrame:
    return rows.select(
        *QUOTE_SCHEMA,
        when(snapshot_instant().isNull(), "invalid_time")
        .otherwise("late")
        .alias("reason"),
    )


def _union_and_repartition(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Union source rows, flagged ``is_new``, with stored rows and return them as range-partitioned fact rows.

    ``stored`` must already have the range partition keys. This single shuffle co-locates rows with the same id and
    leaves each task few dates to write. New ids are hashed after the shuffle, as they would dominate its size.
    """
    required_columns = [
        name for name in QUOTE_SCHEMA if name in FACT_COLUMNS or name in QUOTE_GRAIN
    ]
    incoming = _with_source_range_keys(
        source.select(*required_columns, "loaded_at", lit(True).alias("is_new"))
    )
    existing = (
        stored.withColumnRenamed("snapshot_time", "_time")
        .drop("snapshot_date")
        .withColumn("is_new", lit(False))
    )
    rows = incoming.unionByName(existing, allowMissingColumns=True)
    # Put these columns last so that rows of the same game and snapshot share a byte prefix, which compresses well.
    varying_columns = ("bookmaker_key", "market_key", "team", "odds", "snapshot_id")
    rows = rows.select(
        *rows.drop(*varying_columns).columns, *varying_columns
    ).repartitionByRange(*_RANGE_PARTITION_KEYS)
    keyed = rows.withColumns(
        {
            "snapshot_id": coalesce("snapshot_id", quote_id()),
            "snapshot_time": coalesce("_time", snapshot_instant()),
        }
    )
    return keyed.withColumn("snapshot_date", utc_date("snapshot_time"))


def _with_source_range_keys(
    source: DataFrame, hash_input: Column | None = None
) -> DataFrame:
    """Add the range partition keys: the hash input's first timestamp-like substring and first ``|``-delimited field."""
    hash_input = quote_id_text() if hash_input is None else hash_input
    time_key = regexp_extract(hash_input, r"\d{8}T\d{6}Z", 0)
    prefix_key = substring_index(hash_input, "|", 1)
    return source.withColumns(dict(zip(_RANGE_PARTITION_KEYS, (time_key, prefix_key))))


def _with_stored_range_keys(rows: DataFrame) -> DataFrame:
    """Add the range partition keys to fact rows with a non-null snapshot time.

    Fact rows have no market key, but it comes after both substrings in the hash input.
    """
    return _with_source_range_keys(
        rows,
        concat_ws(
            "|",
            "game_id",
            "bookmaker_key",
            "team",
            format_snapshot_time("snapshot_time"),
        ),
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _find_id_collision_times(source: DataFrame) -> DataFrame:
    """Return every ``snapshot_time`` at which a row could share an id with one of the source rows.

    This is almost always the source row's own time. However, the hash input skips nulls and does not escape ``|``,
    so any field that parses as a timestamp could be a colliding row's time, or that row's time could be null.
    """
    fields = source.select(explode(split(quote_id_text(), r"\|")).alias("part"))
    candidates = fields.filter(
        octet_length("part") == len("yyyyMMddTHHmmssZ")
    ).distinct()
    return candidates.select(snapshot_instant("part").alias("snapshot_time"))
