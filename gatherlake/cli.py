"""Command-line interface. A command exits with status 0 only if all of its work succeeded."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gatherlake.marts import ALL_MARTS
from gatherlake.periods import AS_OF, utc_now
from gatherlake.plans.chain import run_full_pipeline
from gatherlake.plans.cycle import run_incremental_cycle
from gatherlake.plans.export import export_stored_marts, list_exported_files
from gatherlake.plans.load import load_raw
from gatherlake.plans.monitor import freshness, misfits, register_views
from gatherlake.plans.publish import publish, profile_published_columns
from gatherlake.plans.refresh import SAMPLE_PERCENTS, refresh, reports_to_df
from gatherlake.reports import discover_reports
from gatherlake.session import build_session, tune_shuffle_partitions
from gatherlake.sources.inbox import Inbox
from gatherlake.sources.raw import RawTables
from gatherlake.sources.schemas import DATASET_SCHEMAS
from gatherlake.streaming.base import await_all
from gatherlake.streaming.events import StatusLog, VenueTotals
from gatherlake.streaming.load import start_load_streams
from gatherlake.streaming.marts import STREAMABLE_MARTS, MartStream
from gatherlake.streaming.signups import (
    SignupsAfterAnnouncement,
    SignupSessions,
    SignupWindows,
)

Arguments = argparse.Namespace

_MART_STREAMS = {mart.name: mart for mart in STREAMABLE_MARTS}
_TABLE_STREAMS = {
    "venue_totals": VenueTotals,
    "event_status_changes": StatusLog,
    "join_windows": SignupWindows,
    "join_sessions": SignupSessions,
    "joins_after_announcement": SignupsAfterAnnouncement,
}
_DIRECTORY_HELP = {
    "inbox": "folder in which the CSV files land",
    "raw": "folder of the raw tables",
    "marts": "folder of the stored marts",
    "lake": "folder for both raw tables and marts",
    "exports": "folder for the exported CSV files",
    "tables": "folder for the published Parquet tables",
    "state": "folder for the stream's progress and its own tables",
}
_MAX_DISPLAY_ROWS = 100


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load CSV files into the raw tables."""
    return load_raw(
        spark,
        args.inbox,
        args.raw,
        datasets=args.datasets,
        append=args.append,
        loaded_at=utc_now(),
        quarantine_dir=args.quarantine,
    )


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the raw tables into the six marts and export the bridge table."""
    reports = refresh(
        RawTables(spark, args.raw),
        args.marts,
        args.run_at,
        export_dir=args.exports,
        percents=SAMPLE_PERCENTS if args.sampled else None,
        full=args.full,
    )
    return reports_to_df(spark, reports)


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the six marts as gzip CSV and list the files."""
    export_stored_marts(spark, args.marts, args.exports)
    return list_exported_files(spark, args.exports)


def _run_pipeline(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the full pipeline: load, refresh and export."""
    return run_full_pipeline(spark, args.inbox, args.lake, args.exports, args.run_at)


def _run_incremental(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally load new files, merge them into the marts and export the bridge table."""
    return run_incremental_cycle(
        spark, args.inbox, args.lake, args.exports, args.run_at
    )


def _publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the six marts as plain Parquet tables and profile columns for reconciliation."""
    publish(spark, args.marts, args.tables)
    return profile_published_columns(spark, args.tables)


def _show_freshness(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the run timestamps still present in each mart."""
    return freshness(spark, args.marts)


def _show_rejected_rows(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the rows that the last run rejected as incompatible with their mart's column types."""
    return misfits(spark, args.marts)


def _superseded(spark: SparkSession, args: Arguments) -> None:
    """Print the superseded mart directories that a retention job can delete."""
    for mart in ALL_MARTS:
        for directory in mart.table(spark, args.marts).superseded_folders():
            print(directory)


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run Spark SQL over the raw tables and the marts."""
    register_views(spark, args.raw, args.marts)
    return spark.sql(args.statement)


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run an audit, analysis or model on the raw tables."""
    return args.report(
        spark, args.raw, **{name: getattr(args, name) for name in args.options}
    )


def _stream_load(spark: SparkSession, args: Arguments) -> None:
    """Stream CSV files into the raw tables as they arrive."""
    inbox = Inbox(spark, args.inbox)
    queries = start_load_streams(
        inbox, args.raw, args.state, datasets=args.datasets, drain=args.drain
    )
    await_all(queries)


def _stream_mart(spark: SparkSession, args: Arguments) -> None:
    """Update one mart as raw files arrive."""
    raw = RawTables(spark, args.raw)
    mart = _MART_STREAMS[args.name]
    stream = MartStream(raw, args.state, mart, args.marts, export_dir=args.exports)
    await_all([stream.start(args.drain)])


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stream updates to a table of totals, status changes or sign-up activity."""
    stream = _TABLE_STREAMS[args.name](RawTables(spark, args.raw), args.state)
    await_all([stream.start(args.drain)])
    return stream.result()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="gatherlake")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--output", help="new folder for the whole result as Parquet")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *dir_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in dir_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_DIRECTORY_HELP[option]
            )
        return subparser

    load_parser = add_command("load", _load, "inbox", "raw")
    load_parser.add_argument(
        "--append", action="store_true", help="add to the tables, not replace them"
    )
    load_parser.add_argument("--quarantine", help="folder for the skipped records")
    refresh_parser = add_command("refresh", _refresh, "raw", "marts")
    scope = refresh_parser.add_mutually_exclusive_group()
    scope.add_argument(
        "--sampled", action="store_true", help="merge a random share of each mart"
    )
    scope.add_argument("--full", action="store_true", help="merge every key")
    add_command("export", _export, "marts", "exports")
    chain_parser = add_command("chain", _run_pipeline, "inbox", "lake", "exports")
    cycle_parser = add_command("cycle", _run_incremental, "inbox", "lake", "exports")
    add_command("publish", _publish, "marts", "tables")
    add_command("freshness", _show_freshness, "marts")
    add_command("misfits", _show_rejected_rows, "marts")
    add_command("superseded", _superseded, "marts")
    add_command("sql", _sql, "raw", "marts").add_argument("statement")
    _add_report_subcommands(add_command("report", _report))
    stream_load_parser = add_command(
        "stream-load", _stream_load, "inbox", "raw", "state"
    )
    stream_mart_parser = add_command(
        "stream-mart", _stream_mart, "raw", "marts", "state"
    )
    stream_mart_parser.add_argument("name", choices=_MART_STREAMS)
    stream_parser = add_command("stream", _stream, "raw", "state")
    stream_parser.add_argument("name", choices=_TABLE_STREAMS)

    for subparser in (load_parser, stream_load_parser):
        subparser.add_argument(
            "--datasets",
            nargs="+",
            choices=DATASET_SCHEMAS,
            default=list(DATASET_SCHEMAS),
        )
    for subparser in (refresh_parser, chain_parser, cycle_parser):
        subparser.add_argument(
            "--run-at", type=datetime.fromisoformat, default=utc_now(), help="in UTC"
        )
    for subparser in (refresh_parser, stream_mart_parser):
        subparser.add_argument("--exports", help=_DIRECTORY_HELP["exports"])
    for subparser in (stream_load_parser, stream_mart_parser, stream_parser):
        subparser.add_argument(
            "--drain", action="store_true", help="stop when no file is left"
        )
    return parser


def _add_report_subcommands(parser: argparse.ArgumentParser) -> None:
    """Add a subcommand per report, exposing keyword-only parameters of supported types as options.

    Default dates are shifted so that the reporting period ends at the current time.
    """
    date_offset = utc_now() - AS_OF
    converters = {
        int: int,
        float: float,
        str: str,
        str | None: str,
        datetime: datetime.fromisoformat,
    }
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for name, report in discover_reports().items():
        description = inspect.getdoc(report)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("--raw", required=True, help=_DIRECTORY_HELP["raw"])
        parameters = inspect.signature(report).parameters.values()
        options = [
            p
            for p in parameters
            if p.kind is p.KEYWORD_ONLY and p.annotation in converters
        ]
        for option in options:
            is_date = option.annotation is datetime
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=converters[option.annotation],
                default=option.default + date_offset if is_date else option.default,
                help="default: %(default)s",
            )
        subparser.set_defaults(
            report=report, options=[option.name for option in options]
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, or write the full result as Parquet."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gatherlake").setLevel(logging.INFO)
    spark, options = build_session(args.master), vars(args)
    tune_shuffle_partitions(
        spark, options.get("inbox") or options.get("raw") or args.marts
    )
    result = args.run(spark, args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
