"""The command line: one subcommand per job, each working on a lakehouse under ``--root``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull
from pyspark.sql.streaming import DataStreamWriter

from linehouse.analytics import queries as analytics_queries
from linehouse.learning import queries as learning_queries
from linehouse.plans import bronze, conform, dimensions, history, layout
from linehouse.plans import queries as plan_queries
from linehouse.plans.lakehouse import Lakehouse
from linehouse.plans.silver import DEFAULT_SPORT, SilverRun
from linehouse.plans.takeover import build_migration_report
from linehouse.quality import checks, gate, payloads
from linehouse.quality import queries as quality_queries
from linehouse.schemas import INPUT_SCHEMAS
from linehouse.session import build_session
from linehouse.sources.catalog import read_source
from linehouse.sources.feed import FeedClient, RecordedFeed
from linehouse.sources.inputs import read_with_schema
from linehouse.streaming import activity, loading
from linehouse.streaming import queries as streaming_queries
from linehouse.streaming.jobs import STREAMS
from linehouse.streaming.runner import Inbox, catch_up

API_KEY_ENV_VAR = "LINEHOUSE_FEED_KEY"

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        plan_queries,
        quality_queries,
        analytics_queries,
        streaming_queries,
        learning_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

Arguments = argparse.Namespace


def poll(spark: SparkSession, args: Arguments) -> int:
    """Call the live feed for every sport that is due, and land the replies. Exits with 1 if a call failed."""
    lake = _build_lakehouse(spark, args)
    client = FeedClient(args.url, os.environ.get(API_KEY_ENV_VAR, ""))
    receipt = bronze.poll(
        _read_input(spark, args),
        client,
        lake.raw,
        lake.requests,
        datetime.now(timezone.utc),
    )
    return int(_print_load_result(receipt, args.show))


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Land recorded feed replies, and print the landed keys and the reasons of failed requests."""
    lake = _build_lakehouse(spark, args)
    receipt = bronze.ingest(RecordedFeed(_read_input(spark, args)), lake.raw)
    bronze.log_requests(receipt, lake.requests)
    _print_load_result(receipt, args.show)


def land(spark: SparkSession, args: Arguments) -> None:
    """Serialize typed payloads as JSON and land them."""
    bronze.land_payloads(
        _read_input(spark, args), _build_lakehouse(spark, args).raw
    ).show(args.show, truncate=False)


def validate(spark: SparkSession, args: Arguments) -> None:
    """Count the flaws of every raw file, and quarantine the unreadable ones."""
    lake = _build_lakehouse(spark, args)
    report = payloads.validate(lake.raw.read(lake.raw.list()), lake.store("validation"))
    report.groupBy("is_readable").agg(
        count("*"), *map(F.sum, report.columns[2:])
    ).show()


def flatten(spark: SparkSession, args: Arguments) -> None:
    """Flatten the raw files that are not done yet into Silver. Flattened twins on storage are adopted instead."""
    _print_run_summary(
        _build_lakehouse(spark, args).flatten(
            None if args.sport == "all" else args.sport
        )
    )


def take_over(spark: SparkSession, args: Arguments) -> None:
    """Adopt the flattened files of an existing lake, flatten the rest, and account for both."""
    lake = _build_lakehouse(spark, args)
    lake.flatten()
    report = build_migration_report(
        lake.silver, lake.raw, read_source(spark, lake.silver_name)
    )
    report.groupBy("state").agg(
        count("*").alias("n_files"), F.sum("n_rows").alias("n_rows")
    ).show()


def replay(spark: SparkSession, args: Arguments) -> None:
    """Rebuild a range of Silver's days from the raw files."""
    lake = _build_lakehouse(spark, args)
    _print_run_summary(lake.silver.replay(lake.raw, args.first, args.last))
    lake.publish_silver()


def repair(spark: SparkSession, args: Arguments) -> None:
    """Flatten again the raw files that were changed after they had been flattened."""
    lake = _build_lakehouse(spark, args)
    _print_run_summary(
        lake.silver.repair(lake.raw.read(lake.silver.outdated(lake.raw.list())))
    )
    lake.publish_silver()


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the days of Silver that several runs wrote to, and list the folders no longer in use."""
    lake = _build_lakehouse(spark, args)
    store = lake.silver.store
    table = lake.silver.table
    scattered = {day for day, n_folders in store.parts(table).items() if n_folders > 1}
    before, after = layout.compact(
        store, table, dates=scattered, target_file_bytes=args.file_megabytes << 20
    )
    lake.publish_silver()
    print(
        f"{after.n_rows} row(s) went from {before.n_files} file(s) into {after.n_files}. No longer in use:"
    )
    print(*store.unused_folders(table), sep="\n")


def conform_quotes(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the typed and deduplicated quotes from the source table."""
    lake = _build_lakehouse(spark, args)
    lake.publish_silver()
    conform.write_conformed(
        read_source(spark, lake.warehouse.source), lake.store("conformed")
    )


def build(spark: SparkSession, args: Arguments) -> None:
    """Build the staging view, the dimensions and the fact."""
    lake = _build_lakehouse(spark, args)
    lake.publish_silver()
    lake.warehouse.build(
        full_refresh=args.full_refresh, lookback=timedelta(hours=args.lookback_hours)
    )
    lake.warehouse.summary().show()


def check(spark: SparkSession, args: Arguments) -> int:
    """Run the declared checks on the built warehouse. Exits with 1 unless all pass."""
    lake = _build_lakehouse(spark, args)
    lake.publish_silver()
    lake.warehouse.publish_staging()
    lake.warehouse.publish_tables()
    declared = (
        checks.parse_checks(args.checks.read_text())
        if args.checks
        else checks.DECLARED_CHECKS
    )
    return _print_checks(lake.warehouse.check(declared), args.show)


def admit(spark: SparkSession, args: Arguments) -> int:
    """Add the deliveries that pass the declared checks to the fact. Exits with 1 while any is held back."""
    warehouse = _build_lakehouse(spark, args).warehouse
    rules = (
        gate.parse_rules(args.checks.read_text())
        if args.checks
        else gate.STANDARD_RULES
    )
    gate.load_passing_deliveries(_read_input(spark, args), warehouse.fact.store, rules)
    warehouse.publish_tables()
    failed = warehouse.fact.store.read(gate.GATE_REPORT).filter(~col("passed"))
    failed.orderBy(desc("load_date"), "check_name").show(args.show, truncate=False)
    return int(bool(warehouse.fact.store.parts(gate.QUARANTINED_DELIVERIES)))


def run(spark: SparkSession, args: Arguments) -> int:
    """Run the whole chain from recorded replies to the checked warehouse. Exits with 1 unless all checks pass."""
    return _print_checks(
        _build_lakehouse(spark, args).run(RecordedFeed(_read_input(spark, args))),
        args.show,
    )


def merge_corrections(spark: SparkSession, args: Arguments) -> None:
    """Merge corrected quotes into the fact."""
    warehouse = _build_lakehouse(spark, args).warehouse
    report = warehouse.fact.merge_corrections(_read_input(spark, args))
    warehouse.publish_tables()
    print(f"Updated {report.n_updated} key(s) and inserted {report.n_inserted}.")


def merge_late(spark: SparkSession, args: Arguments) -> None:
    """Upsert a batch of quotes into the fact, however late they are."""
    warehouse = _build_lakehouse(spark, args).warehouse
    warehouse.fact.merge_deliveries(_read_input(spark, args))
    warehouse.publish_tables()


def merge_franchises(spark: SparkSession, args: Arguments) -> None:
    """Merge records of the team register into the franchise history."""
    history.merge_franchise_records(
        _read_input(spark, args), _build_lakehouse(spark, args).store("franchises")
    )


def merge_bookmakers(spark: SparkSession, args: Arguments) -> None:
    """Upsert a batch of quotes into the bookmakers' titles and activity status."""
    dimensions.upsert_bookmaker_status(
        _read_input(spark, args), _build_lakehouse(spark, args).store("bookmakers")
    )


def follow(spark: SparkSession, args: Arguments) -> None:
    """Follow the raw folder as a stream, carrying each landed file through Silver into the fact."""
    _run_stream(loading.lake_stream(_build_lakehouse(spark, args)), args.every)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over the Parquet files delivered to ROOT/inbox/TABLE/."""
    job = STREAMS[args.job]
    store = _build_lakehouse(spark, args).store(f"streams/{args.job}")
    inboxes = (
        Inbox(spark, f"{args.root}/inbox/{name}", INPUT_SCHEMAS[name])
        for name in job.inputs
    )
    _run_stream(job.writer(inboxes, store), args.every)
    if store.has(activity.LATE_COUNTS):
        print(
            f"{activity.too_late_count(store)} row(s) have come too late for their windows."
        )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run one job or analysis over a folder of input tables, and show or save its result."""
    result = QUERIES[args.name](spark, args.data)
    if args.output is None:
        result.show(args.show, truncate=False)
    else:
        result.write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each is named and described after the function that runs it."""
    parser = argparse.ArgumentParser(
        prog="linehouse", description="A Spark lakehouse for bookmaker prices."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        handler: Callable, reads: str | None = None, *, on_lakehouse: bool = True
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        sub.set_defaults(handler=handler, input_table=reads)
        sub.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="how many rows of a result to print",
        )
        if reads:
            sub.add_argument("input", help=f"Parquet with the columns of {reads}")
        if on_lakehouse:
            sub.add_argument(
                "--root", required=True, help="the lakehouse's folder, which must exist"
            )
            sub.add_argument(
                "--prefix",
                default="",
                help="put before every catalog name, such as 'odds.'",
            )
            sub.add_argument(
                "--source", help="the table to build the warehouse from, if not Silver"
            )
            sub.add_argument(
                "--strict",
                action="store_true",
                help="fail on an unreadable document or time",
            )
        return sub

    polling = command(poll, "feed_schedule")
    polling.add_argument(
        "--url",
        required=True,
        help=f"the feed's base URL; its key is read from ${API_KEY_ENV_VAR}",
    )
    command(ingest, "feed_responses")
    command(land, "feed_payloads")
    command(validate)
    command(flatten).add_argument(
        "--sport",
        default=DEFAULT_SPORT,
        help="a sport, or 'all' (default: %(default)s)",
    )
    command(take_over)
    replaying = command(replay)
    replaying.add_argument(
        "--first",
        type=date.fromisoformat,
        required=True,
        help="the first day, as yyyy-MM-dd",
    )
    replaying.add_argument(
        "--last", type=date.fromisoformat, required=True, help="the last day, included"
    )
    command(repair)
    command(compact).add_argument(
        "--file-megabytes", type=int, default=layout.TARGET_FILE_BYTES >> 20
    )
    command(conform_quotes)
    building = command(build)
    building.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the fact, late rows included",
    )
    building.add_argument(
        "--lookback-hours",
        type=int,
        default=0,
        help="also take late rows this far behind the mark",
    )
    command(check).add_argument(
        "--checks", type=Path, help="a JSON file of checks by model and column"
    )
    command(admit, "odds_snapshots").add_argument(
        "--checks", type=Path, help="a JSON file with a list of rules"
    )
    command(run, "feed_responses")
    command(merge_corrections, "quote_corrections")
    command(merge_late, "odds_snapshots")
    command(merge_franchises, "team_records")
    command(merge_bookmakers, "odds_snapshots")
    streaming = command(stream)
    streaming.add_argument("job", choices=STREAMS)
    for sub in (streaming, command(follow)):
        sub.add_argument(
            "--every",
            help="keep running at this interval, such as '1 minute'; else catch up and stop",
        )
    querying = command(query, on_lakehouse=False)
    querying.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    querying.add_argument(
        "--data",
        required=True,
        help="a folder that holds each input table as NAME.parquet",
    )
    querying.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("linehouse").setLevel(logging.INFO)
    return args.handler(spark or build_session(), args) or 0


def _build_lakehouse(spark: SparkSession, args: Arguments) -> Lakehouse:
    return Lakehouse(
        spark, args.root, prefix=args.prefix, source=args.source, strict=args.strict
    )


def _read_input(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_with_schema(spark, args.input, args.input_table)


def _run_stream(writer: DataStreamWriter, interval: str | None) -> None:
    if interval is None:
        catch_up(writer)
    else:
        writer.trigger(processingTime=interval).start().awaitTermination()


def _print_load_result(receipt: DataFrame, rows: int) -> bool:
    landed = receipt.filter(isnull("failure")).select("object_key", "n_games")
    failures = bronze.report_failures(receipt)
    print(
        f"Landed {landed.count()} document(s). Failed requests: {failures or 'none'}."
    )
    landed.orderBy("object_key").show(rows, truncate=False)
    return bool(failures)


def _print_run_summary(summary: SilverRun) -> None:
    print(
        f"Processed {summary.n_processed} document(s); {summary.n_unreadable} could not be read."
    )


def _print_checks(report: DataFrame, rows: int) -> int:
    report.orderBy("passed", "model", "column_name").show(rows, truncate=False)
    return 0 if checks.all_passed(report) else 1
