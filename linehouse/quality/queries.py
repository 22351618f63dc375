"""Entry points that run each data quality check and audit on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from linehouse.plans.fact import FACT, build_fact_rows
from linehouse.quality import audits, freshness, gate, payloads
from linehouse.sources.inputs import read_input, read_snapshots
from linehouse.sources.tables import create_scratch_store


def declared_checks_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily deliveries that pass the standard checks into an empty fact table and return all check results."""
    store = create_scratch_store(spark, "fact")
    gate.load_passing_deliveries(
        read_snapshots(spark, data_dir), store, gate.STANDARD_RULES
    )
    return gate.read_gate_report(store)


def duplicate_quote_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate quote IDs by cause."""
    return audits.classify_duplicate_quotes(read_snapshots(spark, data_dir))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of corrections on each bookmaker's quotes."""
    return audits.compute_correction_impact(
        read_snapshots(spark, data_dir),
        read_input(spark, data_dir, "quote_corrections"),
    )


def referential_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of quotes against the calendar, feed schedule and team records."""
    schedule_df = read_input(spark, data_dir, "feed_schedule")
    team_records_df = read_input(spark, data_dir, "team_records")
    return audits.count_referential_violations(
        read_snapshots(spark, data_dir), schedule_df, team_records_df
    )


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent spellings of the same team name."""
    return audits.find_name_variants(read_snapshots(spark, data_dir))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the quote snapshots where scheduled polls are missing."""
    return freshness.find_snapshot_gaps(
        read_snapshots(spark, data_dir), read_input(spark, data_dir, "feed_schedule")
    )


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quote load latency per sport and day."""
    return freshness.compute_load_latency(read_snapshots(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day freshness status for each scheduled sport."""
    return freshness.compute_source_freshness(
        read_snapshots(spark, data_dir), read_input(spark, data_dir, "feed_schedule")
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feed failures and response times per sport and day."""
    return freshness.summarize_feed_health(
        read_input(spark, data_dir, "feed_responses")
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed feed requests into outages."""
    return freshness.find_feed_outages(read_input(spark, data_dir, "feed_responses"))


def payload_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw document's JSON shape, game count and first game."""
    return payloads.summarize_documents(read_input(spark, data_dir, "bronze_objects"))


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per raw document and quarantine unparseable documents."""
    return payloads.validate(
        read_input(spark, data_dir, "bronze_objects"),
        create_scratch_store(spark, "validation"),
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types in the raw documents, with first and last seen times."""
    return payloads.detect_schema_drift(read_input(spark, data_dir, "bronze_objects"))
