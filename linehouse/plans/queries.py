"""Entry points that run each batch job from empty stores against the input tables in a data directory.

Stores are created in the cluster's shared folder, and results are read back from them.
Recurring jobs are backfilled with one run per arrival month.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, octet_length, zeroifnull

from linehouse.functions.keys import is_bronze_key, key_snapshot, key_sport, silver_key
from linehouse.functions.times import utc_date
from linehouse.operators.documents import flatten_payloads
from linehouse.plans import bronze, conform, history, inventory
from linehouse.plans.drills import simulate_write_failure
from linehouse.plans.fact import FACT, FACT_COLUMNS, RUN_LOG, FactTable, build_fact_rows
from linehouse.plans.lakehouse import Lakehouse
from linehouse.plans.silver import LEDGER, WIDE_SILVER, SilverTable
from linehouse.schemas import QUOTE_SCHEMA
from linehouse.session import checkpoint
from linehouse.sources.catalog import read_source, new_scratch_prefix
from linehouse.sources.feed import RecordedFeed
from linehouse.sources.inputs import (
    list_arrival_months,
    arrived_in_month,
    read_input,
    read_snapshots,
    arrived_by_month_end,
)
from linehouse.sources.objects import RawStore, create_scratch_raw_store
from linehouse.sources.tables import DateRange, create_scratch_store


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded feed responses as raw files, and list the stored objects."""
    results = bronze.ingest(
        _read_recorded_feed(spark, data_dir), create_scratch_raw_store(spark)
    )
    bronze.report_failures(results)
    landed = results.filter(isnull("failure"))
    return landed.select(
        "object_key",
        "request_id",
        "sport",
        "regions",
        "markets",
        "n_games",
        "n_replaced",
    )


def land_typed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the typed payloads as raw files, then read back and return each file's contents."""
    raw_store = create_scratch_raw_store(spark)
    stored = raw_store.read(
        bronze.land_payloads(read_input(spark, data_dir, "feed_payloads"), raw_store)
    )
    document = col("body").alias("document")
    return stored.select(
        "object_key", "payload_id", document, "n_games", "n_outcomes", "n_null_prices"
    )


def flatten_typed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the typed payloads to one row per outcome."""
    return flatten_payloads(read_input(spark, data_dir, "feed_payloads"))


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the default sport's raw files that have no matching Silver file yet, and return the new rows."""
    silver = SilverTable(create_scratch_store(spark, "silver"))
    silver.load(
        _restore_raw_store(spark, data_dir),
        flattened_files=read_input(spark, data_dir, "silver_objects"),
    )
    return silver.quotes().select(*QUOTE_SCHEMA)


def bronze_to_silver_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all sports by month with one simulated failure and restart, and return each document's load status."""
    documents = _read_raw_documents(spark, data_dir)
    raw_store = create_scratch_raw_store(spark)
    silver = SilverTable(create_scratch_store(spark, "silver"))
    months = list_arrival_months(documents, "last_modified")
    for month in months:
        raw_store.put(documents.filter(arrived_in_month("last_modified", month)))
        if month == months[len(months) // 2]:
            simulate_write_failure(
                silver.store,
                lambda store: SilverTable(store).load(raw_store, sport=None),
            )
        silver.load(raw_store, sport=None, run=month.isoformat())
    if silver.load(raw_store, sport=None).n_processed:
        raise RuntimeError("The monthly runs left documents unprocessed")

    key = col("object_key")
    row_counts = silver.quotes().groupBy(key).count()
    return (
        silver.store.read(LEDGER)
        .join(row_counts, "object_key", "left")
        .select(
            key.alias("bronze_key"),
            silver_key(key).alias("silver_key"),
            key_snapshot(key).alias("snapshot_time"),
            col("run").cast("date").alias("run_month"),
            "state",
            zeroifnull("count").alias("n_rows"),
        )
    )


def replay_from_bronze(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 12, 15),
    last: date = date(2026, 2, 15),
) -> DataFrame:
    """Load Silver, rebuild a date range from the raw files, and return the rows in that range."""
    raw_store = _restore_raw_store(spark, data_dir)
    silver = SilverTable(create_scratch_store(spark, "silver"))
    silver.load(raw_store, sport=None)
    silver.replay(raw_store, first, last)
    rebuilt = silver.quotes(DateRange(first, last))
    return rebuilt.select(
        *QUOTE_SCHEMA, key_sport(col("object_key")).alias("sport"), "snapshot_date"
    )


def backfill_line_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver with each outcome's handicap and each bookmaker's update time."""
    silver = SilverTable(create_scratch_store(spark, "silver"), WIDE_SILVER)
    silver.rebuild(_read_raw_documents(spark, data_dir))
    columns = (
        "object_key",
        "game_id",
        "bookmaker_key",
        "market_key",
        "team",
        "odds",
        "point",
        "last_update",
    )
    return silver.quotes().select(*columns)


def silver_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed, deduplicated quotes. Rejected rows go to a separate table."""
    store = create_scratch_store(spark, "conformed")
    conform.write_conformed(read_snapshots(spark, data_dir), store)
    return store.read(conform.CONFORMED).select(*QUOTE_SCHEMA)


def object_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the Bronze and Silver files by layer, sport and date."""
    return inventory.build_inventory(*_read_listings(spark, data_dir))


def ordered_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw documents that have not been flattened yet, in key order."""
    return inventory.find_backlog(*_read_listings(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, orphaned and stale Silver files."""
    return inventory.reconcile_listings(*_read_listings(spark, data_dir))


def feed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the recorded feed to the validated warehouse, and return the fact table."""
    lakehouse = Lakehouse(
        spark, create_scratch_raw_store(spark).uri, prefix=new_scratch_prefix()
    )
    lakehouse.run(_read_recorded_feed(spark, data_dir))
    return lakehouse.warehouse.fact.read()


def dim_teams_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 team dimension, which tracks changes to ``sport_title``."""
    versions = history.build_team_versions(read_snapshots(spark, data_dir))
    return create_scratch_store(spark, "dimensions").replace(
        history.TEAM_HISTORY, versions
    )


def franchise_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge team records by month into the history of franchise renames and relocations."""
    records = read_input(spark, data_dir, "team_records")
    store = create_scratch_store(spark, "franchises")
    for month in list_arrival_months(records, "loaded_at"):
        history.merge_franchise_records(
            records.filter(arrived_in_month("loaded_at", month)), store
        )
    return store.read(history.FRANCHISE_HISTORY).drop("bucket")


def fct_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table incrementally by month, appending only snapshots after the watermark."""
    return _build_fact_incrementally(read_snapshots(spark, data_dir)).read()


def fct_lookback(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Load the fact table incrementally by month, also upserting snapshots up to ``lookback`` before the watermark."""
    return _build_fact_incrementally(read_snapshots(spark, data_dir), lookback).read()


def fct_incremental_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table incrementally by month with one simulated failure and restart, and return the run log."""
    snapshots = read_snapshots(spark, data_dir)
    fact = FactTable(create_scratch_store(spark, "fact"))
    months = list_arrival_months(snapshots, "loaded_at")
    for month in months:
        source = snapshots.filter(arrived_by_month_end("loaded_at", month))
        if month == months[len(months) // 2]:
            simulate_write_failure(
                fact.store, lambda store, rows=source: FactTable(store).load(rows)
            )
        fact.load(source, run=month.isoformat())
    return (
        fact.store.read(RUN_LOG)
        .withColumn("run", col("run").cast("date"))
        .withColumnRenamed("run", "run_month")
    )


def fct_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of an incrementally loaded fact table, and count the late rows recovered per date."""
    snapshots = read_snapshots(spark, data_dir)
    fact = _build_fact_incrementally(snapshots)
    table_name = new_scratch_prefix() + FACT.name

    def publish_and_count_by_date(count_column: str) -> DataFrame:
        return (
            fact.publish(table_name)
            .groupBy(utc_date("snapshot_time"))
            .count()
            .toDF("snapshot_date", count_column)
        )

    counts_before = checkpoint(publish_and_count_by_date("n_before"))
    fact.load(snapshots, full_refresh=True)
    return (
        counts_before.unionByName(
            publish_and_count_by_date("n_after"), allowMissingColumns=True
        )
        .groupBy("snapshot_date")
        .agg(
            *(
                zeroifnull(F.sum(count_column)).alias(count_column)
                for count_column in ("n_before", "n_after")
            )
        )
        .withColumn("n_recovered", col("n_after") - col("n_before"))
    )


def fct_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert quotes into the fact table by month, accepting late-arriving rows and keeping one row per id."""
    snapshots = read_snapshots(spark, data_dir)
    fact = FactTable(create_scratch_store(spark, "fact"))
    for month in list_arrival_months(snapshots, "loaded_at"):
        fact.merge_deliveries(snapshots.filter(arrived_in_month("loaded_at", month)))
    return fact.read()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, upsert the quote corrections, and return the result with ``correction_id``."""
    fact = FactTable(create_scratch_store(spark, "fact"))
    fact.load(read_snapshots(spark, data_dir))
    fact.merge_corrections(read_input(spark, data_dir, "quote_corrections"))
    return fact.read("correction_id")


def quotes_with_team_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each quote with its home and away franchises as of the snapshot time."""
    return history.with_franchises(
        read_snapshots(spark, data_dir), read_input(spark, data_dir, "team_records")
    )


def _read_recorded_feed(spark: SparkSession, data_dir: str) -> RecordedFeed:
    return RecordedFeed(read_input(spark, data_dir, "feed_responses"))


def _read_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_objects").filter(
        is_bronze_key(col("object_key"))
    )


def _restore_raw_store(spark: SparkSession, data_dir: str) -> RawStore:
    raw_store = create_scratch_raw_store(spark)
    raw_store.put(_read_raw_documents(spark, data_dir))
    return raw_store


def _read_listings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    bronze_files = read_input(spark, data_dir, "bronze_objects").withColumn(
        "size_bytes", octet_length("body").cast("bigint")
    )
    return bronze_files, read_input(spark, data_dir, "silver_objects")


def _build_fact_incrementally(
    snapshots: DataFrame, lookback: timedelta = timedelta(0)
) -> FactTable:
    fact = FactTable(create_scratch_store(snapshots.sparkSession, "fact"))
    for month in list_arrival_months(snapshots, "loaded_at"):
        fact.load(
            snapshots.filter(arrived_by_month_end("loaded_at", month)),
            lookback=lookback,
        )
    return fact
