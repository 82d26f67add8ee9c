"""Command-line interface with subcommands for batch jobs, streams and predefined queries."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill import plans, schemas, workdays
from barmill.errors import BarmillError, SettingsError
from barmill.jobs import bar_tables, compaction, from_bars, from_files, migration
from barmill.jobs.target import PublishTarget
from barmill.session import build_session
from barmill.settings import load_settings
from barmill.sources.partitioned import distinct_values
from barmill.sources.source_folder import SourceFolder
from barmill.streaming import daily, event_time, first_sightings, latest_prices, notices
from barmill.streaming.job import StreamJob, parquet_stream

Command = Callable[[SparkSession, Namespace], DataFrame]

_BAR_STREAMS = {
    "daily-report": daily.DailyReportStream,
    "distinct-bars": first_sightings.DistinctBarStream,
    "hourly-bars": event_time.HourlyBarStream,
    "market-activity": event_time.MarketActivityStream,
    "trading-sessions": event_time.TradingSessionStream,
    "latest-prices": latest_prices.LatestPriceStream,
}

_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

_ARGUMENT_SPECS = {
    "name": {
        "choices": sorted(plans.catalog()),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "job": {"choices": list(_BAR_STREAMS)},
    "--settings": {"required": True, "help": "a TOML file like examples/settings.toml"},
    "--date": {
        **_DATE,
        "help": "the report date, or the first one (default: as in the settings)",
    },
    "--end": {**_DATE, "help": "the last date (default: today)"},
    "--prefix": {
        "default": "",
        "help": "only the source keys that start so, such as 2021-09",
    },
    "--data": {"required": True, "help": "the folder of Parquet tables"},
    "--bars": {"required": True, "help": "a Parquet table or folder of bars"},
    "--requests": {"required": True, "help": "a Parquet table or folder of requests"},
    "--runs": {"required": True, "help": "a Parquet folder of ledger rows"},
    "--opens": {"required": True, "help": "a Parquet table of daily roll-ups"},
    "--delivery": {
        "required": True,
        "help": "a name under which the bars count only once",
    },
    "--to": {"required": True, "help": "the folder that the job writes to"},
    "--output": {"help": "where a query keeps the table or model that it stores"},
    "--every": {
        "help": "keep polling at this interval, such as '1 minute', instead of ending"
    },
    "--batch-files": {
        "type": int,
        "help": "the most files in one batch (default: all new ones)",
    },
    "--save": {"help": "also write the result as Parquet to this new path"},
    "--show": {
        "type": int,
        "default": 5,
        "help": "how many result rows to print (default: 5)",
    },
}

_STREAM_ARGUMENTS = ("--to", "--every", "--batch-files")

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, print the first rows of its result and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barmill").setLevel(logging.INFO)
    try:
        if "settings" in args:
            args.settings = load_settings(args.settings)
            if getattr(args, "date", None):
                args.settings = replace(args.settings, report_date=args.date)
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except (BarmillError, AnalysisException, StreamingQueryException) as error:
        print(f"barmill: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
        result = result.sparkSession.read.parquet(args.save)
    if args.show:
        # A streaming job returns its entire output table, which is not worth sorting for a preview.
        if "every" not in args:
            result = result.orderBy(*map(schemas.quoted, result.columns))
        result.show(args.show, truncate=40)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="barmill", description="Reports and analytics from minute bars."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in (*arguments, "--save", "--show"):
            subparser.add_argument(argument, **_ARGUMENT_SPECS[argument])
    return parser


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, arguments)
        return command

    return register


def _get_date_range(args: Namespace) -> tuple[date, date]:
    return args.settings.report_date, args.end or date.today()


def _source(spark: SparkSession, args: Namespace) -> SourceFolder:
    return SourceFolder(spark, args.settings.source)


def _build_target(spark: SparkSession, args: Namespace) -> PublishTarget:
    return PublishTarget(spark, args.settings.target)


def _run_streaming_job(
    job: StreamJob, args: Namespace, *streams: DataFrame
) -> DataFrame:
    if args.every:
        job.start(*streams, every=args.every)
        job.spark.streams.awaitAnyTermination()
    else:
        job.catch_up(*streams)
    return job.read()


@_register_command("daily", "--settings", "--date")
def _cmd_daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build and publish one date's report from the CSV files, or return the stored report."""
    return from_files.run_daily_report(spark, args.settings)


@_register_command("backfill", "--settings", "--date", "--end")
def _cmd_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish reports for the workdays in a date range that are missing from the ledger."""
    return from_files.backfill(spark, args.settings, *_get_date_range(args))


@_register_command("close-to-close", "--settings", "--date", "--end")
def _cmd_close_to_close(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the unrounded report for a date range, with the change from the previous close."""
    return from_files.run_close_to_close(spark, args.settings, *_get_date_range(args))


@_register_command("answer", "--settings", "--requests", "--to")
def _cmd_answer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the reports listed in a requests table and export them as JSON."""
    return from_files.process_report_requests(
        spark.read.parquet(args.requests), args.settings, args.to
    )


@_register_command("manifest", "--settings", "--prefix")
def _cmd_manifest(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the dated source files with their sizes."""
    return _source(spark, args).manifest(args.prefix)


@_register_command("audit", "--settings", "--prefix")
def _cmd_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report whether each source file passes strict validation."""
    return _source(spark, args).audit(args.prefix)


@_register_command("profile", "--settings", "--prefix")
def _cmd_profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer column types and profile the values in each source file."""
    return _source(spark, args).column_profiles(args.prefix)


@_register_command("completeness", "--settings", "--prefix")
def _cmd_completeness(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check that each workday has all of its 24 hourly source files."""
    return _source(spark, args).completeness(args.prefix)


@_register_command("ingest", "--settings", "--date", "--end", "--to")
def _cmd_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest source files for a date range into a bar table and show the quarantined records."""
    days = workdays.days_between(*_get_date_range(args))
    return bar_tables.ingest_files(_source(spark, args), args.to, days).quarantined()


@_register_command("upsert-bars", "--bars", "--to")
def _cmd_upsert_bars(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert new and corrected bars into a table that keeps each bar's latest version."""
    table = bar_tables.LatestBarsTable(spark, args.to)
    bars = spark.read.parquet(args.bars)
    table.merge(bars)
    return table.read(distinct_values(bars, "trade_date"))


@_register_command("merge-delivery", "--bars", "--delivery", "--to")
def _cmd_merge_delivery(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge one delivery of bars into the stored daily roll-up."""
    table = bar_tables.DailyRollupTable(spark, args.to)
    bars = spark.read.parquet(args.bars)
    table.merge(bars, args.delivery)
    return table.read(distinct_values(bars, "trade_date"))


@_register_command("compact", "--bars")
def _cmd_compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the small files of a bar table partitioned by trade date, sorting by security."""
    table = compaction.CompactableBarTable(
        spark, args.bars, dict(spark.read.parquet(args.bars).dtypes)
    )
    return spark.range(1).select(F.lit(table.compact()).alias("rewritten_dates"))


@_register_command("stored", "--settings", "--date", "--end")
def _cmd_stored(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the reports recorded in the ledger for a date range, each with its stored columns."""
    return _build_target(spark, args).read_recorded(
        workdays.days_between(*_get_date_range(args))
    )


@_register_command("serve", "--settings", "--bars", "--date", "--end")
def _cmd_serve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return the stored reports for a date range, publishing missing ones from a bar table."""
    days = workdays.days_between(*_get_date_range(args))
    return from_bars.serve_reports(
        spark.read.parquet(args.bars), _build_target(spark, args), days
    )


@_register_command("resume", "--settings", "--bars")
def _cmd_resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reprocess each date in a bar table that is missing a stored report or a ledger entry."""
    return from_bars.resume_publishing(
        spark.read.parquet(args.bars), _build_target(spark, args)
    )


@_register_command("restate", "--settings", "--bars")
def _cmd_restate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace published reports that are stale because of late-arriving bars."""
    return from_bars.restate_reports(
        spark.read.parquet(args.bars), _build_target(spark, args)
    )


@_register_command("rebuild-ledger", "--settings")
def _cmd_rebuild_ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recreate the ledger from the stored reports."""
    return _build_target(spark, args).rebuild_ledger()


@_register_command("migrate", "--settings", "--to")
def _cmd_migrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a one-file-per-day store into a Parquet table partitioned by date."""
    return migration.migrate_store(_build_target(spark, args).store, args.to)


@_register_command("query", "name", "--data", "--output")
def _cmd_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a folder of Parquet tables."""
    query = plans.catalog()[args.name]
    if args.output is None:
        return query(spark, args.data)
    if "output" not in inspect.signature(query).parameters:
        raise SettingsError(
            f"{args.name} stores nothing; use --save to keep its result"
        )
    return query(spark, args.data, output=args.output)


@_register_command("stream", "job", "--bars", *_STREAM_ARGUMENTS)
def _cmd_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update a table as Parquet files of bars land in a folder."""
    bars = parquet_stream(spark, args.bars, schemas.MINUTE_BARS, args.batch_files)
    return _run_streaming_job(_BAR_STREAMS[args.job](spark, args.to), args, bars)


@_register_command("stream-files", "--settings", *_STREAM_ARGUMENTS)
def _cmd_stream_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update the daily roll-up as CSV files land in the source folder."""
    source = _source(spark, args)
    job = daily.SourceRollupStream(source, args.to, args.batch_files)
    return _run_streaming_job(job, args, source.listing_stream())


@_register_command("stream-alerts", "--bars", "--opens", *_STREAM_ARGUMENTS)
def _cmd_stream_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Alert once a day when a security moves five percent from its previous workday's open."""
    bars = parquet_stream(spark, args.bars, schemas.MINUTE_BARS, args.batch_files)
    return _run_streaming_job(
        first_sightings.MoveAlertStream(spark, args.to, args.opens), args, bars
    )


@_register_command(
    "stream-notices", "--settings", "--requests", "--runs", *_STREAM_ARGUMENTS
)
def _cmd_stream_notices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Notify callers when a report is published within a day of their request."""
    default_date = args.settings.report_date
    patterns = args.settings.request_patterns
    return _run_streaming_job(
        notices.ReportNoticeStream(spark, args.to, default_date, patterns),
        args,
        parquet_stream(spark, args.requests, schemas.REPORT_REQUESTS, args.batch_files),
        parquet_stream(spark, args.runs, schemas.LEDGER, args.batch_files),
    )
