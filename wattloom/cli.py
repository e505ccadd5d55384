"""Command-line interface: ``python -m wattloom <command>`` or ``spark-submit wattloom/__main__.py <command>``."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wattloom import schemas
from wattloom.analytics import inspection
from wattloom.operators.gapfill import parse_requests
from wattloom.operators.worksheet import to_fill_requests
from wattloom.plans import (
    corrections,
    gapfill,
    ingest,
    ledger,
    month_end,
    repair,
    rollup,
    runtime,
)
from wattloom.session import build_session
from wattloom.settings import MINUTE, Settings
from wattloom.sources.datasets import BYTES_PER_TRIGGER, stream_files
from wattloom.sources.jdbc import Database, JdbcMart, JdbcSource
from wattloom.sources.mart import (
    HOURLY,
    JOB_STATE,
    SESSIONS,
    TABLES,
    VOIDED_HOURS,
    Mart,
)
from wattloom.sources.parquet_mart import ParquetMart
from wattloom.sources.reading_store import ReadingStore, is_reading_store
from wattloom.sources.readings import FrameSource, ReadingSource
from wattloom.streaming import intake, liveness, marts, windows
from wattloom.streaming.archive import ReadingArchive
from wattloom.streaming.progress import get_dropped_reading_counts
from wattloom.streaming.sinks import (
    append_to_parquet,
    run_available_now,
    run_at_interval,
)

MAX_DISPLAY_ROWS = 200

# These jobs drop readings older than their watermark, so a backlog must not be split into micro-batches by file.
_WATERMARKED_JOBS = ("buckets", "alerts")


@dataclass(frozen=True)
class CommandContext:
    """Spark session, parsed arguments and settings passed to each command handler."""

    spark: SparkSession
    args: argparse.Namespace
    settings: Settings

    @property
    def source(self) -> ReadingSource:
        """The reading source specified by ``--readings``."""
        if self.args.readings.startswith("jdbc:"):
            return JdbcSource(
                self._database(self.args.readings, "SOURCE"), self.args.readings_table
            )
        if is_reading_store(self.spark, self.args.readings):
            return ReadingStore(self.spark, self.args.readings, self.settings.zone)
        day_column = self.args.day_column
        return FrameSource(
            self.read_readings(self.args.readings, day_column),
            day_column,
            self.settings.zone,
        )

    @property
    def mart(self) -> Mart:
        """The mart specified by ``--mart``."""
        return self.open_mart(self.args.mart)

    def open_mart(self, location: str) -> Mart:
        """Open the mart at a directory path or JDBC URL."""
        if location.startswith("jdbc:"):
            return JdbcMart(self._database(location, "MART", self.args.mart_schema))
        return ParquetMart(self.spark, location, self.settings.zone)

    def read_readings(self, path: str, day_column: str | None = None) -> DataFrame:
        """Read a Parquet readings table partitioned by ``day_column``, or all files under ``path`` if it is None."""
        return self.spark.read.schema(schemas.READINGS).parquet(
            path, recursiveFileLookup=day_column is None
        )

    @property
    def requests(self) -> DataFrame:
        """The parsed fill requests loaded from ``--requests``."""
        return parse_requests(
            self.spark.read.schema(schemas.FILL_REQUESTS).parquet(self.args.requests)
        )

    def _database(self, url: str, role: str, schema: str | None = None) -> Database:
        env_vars = {
            name: f"WATTLOOM_{role}_{name.upper()}" for name in ("user", "password")
        }
        credentials = {
            name: os.environ[env_var]
            for name, env_var in env_vars.items()
            if env_var in os.environ
        }
        return Database(self.spark, url, credentials, schema=schema)


def _init(run: CommandContext) -> object:
    """Create the mart tables and add missing columns to existing ones."""
    return run.mart.apply_schema()


def _recover(run: CommandContext) -> object:
    """Complete writes interrupted by a crash without rerunning their jobs. All jobs must be stopped first."""
    return {"restored": run.mart.finish_writes([*TABLES, VOIDED_HOURS])}


def _rollup(run: CommandContext) -> object:
    """Refresh the five aggregate tables."""
    if run.args.dry_run:
        watermark = run.mart.watermark(run.settings.rollup_job)
        return rollup.preview_backlog(
            run.source, watermark, run.args.as_of, run.settings
        ).orderBy("window_start")
    return rollup.refresh_rollups(run.source, run.mart, run.args.as_of, run.settings)


def _recompute_rollups(run: CommandContext) -> object:
    """Recompute the daily and monthly rollups for a time range from the hourly table."""
    return rollup.roll_up_range(run.mart, run.args.start, run.args.end, run.settings)


def _repair(run: CommandContext) -> object:
    """Update the mart with late-arriving readings that fall outside the lookback window."""
    return repair.repair_late_readings(
        run.source, run.mart, run.read_readings(run.args.late), run.settings
    ).written


def _runtime(run: CommandContext) -> object:
    """Refresh the session table, recompute a single day, or rebuild the whole table."""
    args = run.args
    if args.day:
        return runtime.recompute_day(
            run.source, run.mart, args.day, run.settings, dry_run=args.dry_run
        )
    job = runtime.rebuild_sessions if args.rebuild else runtime.refresh_sessions
    return job(run.source, run.mart, args.as_of, run.settings, dry_run=args.dry_run)


def _apply_requests(run: CommandContext, requests: DataFrame) -> object:
    if run.args.dry_run:
        return gapfill.preview_fill(requests, run.mart, run.settings)
    return gapfill.fill_gaps(requests, run.mart, run.settings).written


def _fill(run: CommandContext) -> object:
    """Distribute a known energy total across one meter's missing off-peak hours."""
    args = run.args
    request = (
        1,
        args.meter,
        args.days,
        args.total_kwh,
        args.habit_day,
        args.from_hour,
        args.until_hour,
    )
    requests = parse_requests(
        run.spark.createDataFrame([request], schemas.FILL_REQUESTS)
    )
    status = gapfill.preview_fill(requests, run.mart, run.settings).first().status
    if status != "ok":
        raise SystemExit(f"the request cannot be filled: {status}")
    return _apply_requests(run, requests)


def _fill_many(run: CommandContext) -> object:
    """Apply a Parquet table of fill requests."""
    return _apply_requests(run, run.requests)


def _draft_fill_requests(run: CommandContext) -> object:
    """Draft fill requests for the hours in which a machine ran without recorded energy."""
    hourly = run.mart.read(HOURLY)
    sessions = run.mart.read(SESSIONS)
    return gapfill.export_drafts(
        hourly, sessions, run.args.requests, run.args.first_id, run.settings
    )


def _export_gaps(run: CommandContext) -> object:
    """Export meter-days with missing off-peak hours to a CSV worksheet."""
    return {
        "gaps": gapfill.export_worksheet(
            run.mart.read(HOURLY), run.args.worksheet, run.settings
        ).count()
    }


def _fill_worksheet(run: CommandContext) -> object:
    """Fill gaps using the amounts entered in a worksheet."""
    quarantine_path = None if run.args.dry_run else run.args.quarantine
    amounts = gapfill.import_worksheet(
        run.spark, run.args.worksheet, run.args.habit_day, quarantine_path
    )
    return _apply_requests(run, to_fill_requests(amounts))


def _void_implausible_energy(run: CommandContext) -> object:
    """Void hourly energy values that are implausibly high for the hour's peak power."""
    return corrections.void_hours(
        run.mart, run.args.margin, settings=run.settings
    ).written


def _merge_aliases(run: CommandContext) -> object:
    """Reassign readings with a misspelt meter ID to the correct meter."""
    return corrections.merge_aliases(
        run.source, run.mart, run.args.aliases, run.settings
    ).written


def _restate(run: CommandContext) -> object:
    """Restate the mart's tariff bands using the given peak hours, starting from an effective date."""
    return corrections.restate_bands(run.mart, run.args.valid_from, run.settings)


def _revise(run: CommandContext) -> object:
    """Append revisions caused by late-arriving readings to the billing ledger."""
    args = run.args
    late_readings = run.spark.read.schema(schemas.LATE_READINGS).parquet(args.late)
    rates = (args.peak_rate, args.off_peak_rate)
    return {
        "revisions": ledger.record_revisions(
            run.source.all(), late_readings, args.ledger, *rates, run.settings
        )
    }


def _watermark(run: CommandContext) -> object:
    """Show the job watermarks, or rewind one to reprocess a time range."""
    if run.args.to:
        job = run.args.job or run.settings.rollup_job
        run.mart.move_watermark(job, run.mart.watermark(job), run.args.to)
    return run.mart.read(JOB_STATE)


def _close(run: CommandContext) -> object:
    """Migrate the schema, process the backlog, fill the requested gaps and roll up all days and months."""
    return month_end.close_months(
        run.source, run.mart, run.requests, run.args.as_of, run.settings
    )


def _publish(run: CommandContext) -> object:
    """Copy a Parquet mart into a SQL database, creating the schema and tables if needed."""
    if not run.args.mart.startswith("jdbc:"):
        raise SystemExit("--mart must be a JDBC URL")
    source_mart = ParquetMart(run.spark, run.args.tables, run.settings.zone)
    return month_end.publish(
        {table: source_mart.read(table) for table in TABLES}, run.mart
    )


def _ingest(run: CommandContext) -> object:
    """Load logger export files into a readings table."""
    lines = ingest.read_exports(run.spark, run.args.exports)
    return ingest.ingest_lines(lines, run.args.into, run.args.quarantine, run.settings)


def _import(run: CommandContext) -> object:
    """Backfill missing readings from logger export files into a live deployment and update its mart."""
    lines = ingest.read_exports(run.spark, run.args.exports)
    store = ReadingStore(run.spark, run.args.into, run.settings.zone)
    return ingest.import_exports(
        lines, store, run.mart, run.args.quarantine, run.settings
    )


def _compact(run: CommandContext) -> object:
    """Compact the small files left by direct writes to a readings table. Not safe with concurrent writers."""
    if not is_reading_store(run.spark, run.args.readings):
        raise SystemExit(
            f"{run.args.readings} is not a readings table that wattloom has written"
        )
    return {
        "merged_days": len(
            ReadingStore(run.spark, run.args.readings, run.settings.zone).compact()
        )
    }


def _preview(run: CommandContext) -> object:
    """Show the latest readings with the time buckets and tariff band they would be assigned to."""
    latest_readings = inspection.get_latest_readings(
        run.source.all(), run.args.count, run.args.meter
    )
    return inspection.label_buckets(latest_readings, run.settings)


def _build_streaming_job(run: CommandContext) -> DataStreamWriter:
    args = run.args
    spark = run.spark
    settings = run.settings
    bytes_per_trigger = (
        None if args.job in _WATERMARKED_JOBS else args.bytes_per_trigger
    )
    readings = stream_files(spark, args.landing, schemas.READINGS, bytes_per_trigger)

    def open_archive(path: str = f"{args.state}/archive") -> ReadingArchive:
        return ReadingArchive(spark, path, schemas.READINGS, settings.zone)

    match args.job:
        case "rollups":
            return marts.maintain_rollups(
                readings, open_archive(), run.open_mart(args.into), settings
            )
        case "runtime":
            return marts.maintain_sessions(
                readings, open_archive(), run.open_mart(args.into), settings
            )
        case "buckets":
            return append_to_parquet(
                windows.closed_five_minute_buckets(readings, settings), args.into
            )
        case "alerts":
            return append_to_parquet(
                windows.demand_alerts(readings, args.limit_watts, settings=settings),
                args.into,
            )
        case "status":
            return liveness.status_board(readings, args.into, settings=settings)
        case "outages":
            return liveness.OutageLog(spark, args.into, settings=settings).follow(
                readings
            )
        case _:
            return intake.deduplicate(readings, open_archive(args.into))


def _stream(run: CommandContext) -> object:
    """Run a streaming job on a landing directory of readings, either until it catches up or indefinitely."""
    writer = _build_streaming_job(run)
    checkpoint_path = f"{run.args.state}/checkpoint"
    if run.args.every is None:
        return run_available_now(run.spark, writer, checkpoint_path)
    return run_at_interval(run.spark, writer, checkpoint_path, run.args.every)


def _show_dropped_readings(run: CommandContext) -> object:
    """Show the number of late readings a streaming job has dropped per window."""
    return get_dropped_reading_counts(
        run.spark, f"{run.args.state}/checkpoint"
    ).orderBy("window_end")


def _parse_minutes(text: str) -> timedelta:
    return float(text) * MINUTE


def _build_shared_options() -> dict[str, argparse.ArgumentParser]:
    groups = {
        name: argparse.ArgumentParser(add_help=False)
        for name in ("settings", "source", "mart", "clock", "dry")
    }
    for field in fields(Settings):
        if "timedelta" in field.type:
            default = (
                "unset" if field.default is None else f"{field.default / MINUTE:g}"
            )
            kwargs = {
                "type": _parse_minutes,
                "metavar": "MINUTES",
                "help": f"default {default}",
            }
        else:
            kwargs = {"type": type(field.default), "help": f"default {field.default}"}
        groups["settings"].add_argument(
            f"--{field.name.replace('_', '-')}", default=field.default, **kwargs
        )
    groups["source"].add_argument(
        "--readings", required=True, help="Parquet path or JDBC URL"
    )
    groups["source"].add_argument(
        "--readings-table", default="meter_readings", help="table name for a JDBC URL"
    )
    groups["source"].add_argument(
        "--day-column",
        help="column by whose local dates the Parquet table is partitioned",
    )
    groups["mart"].add_argument("--mart", required=True, help="folder or JDBC URL")
    groups["mart"].add_argument("--mart-schema", help="SQL schema for a JDBC URL")
    groups["clock"].add_argument(
        "--as-of", type=datetime.fromisoformat, help="UTC unless it has an offset"
    )
    groups["dry"].add_argument(
        "--dry-run", action="store_true", help="report without writing"
    )
    groups["dry"].add_argument(
        "--report", help="new Parquet path for all rows of a dry run's report"
    )
    return groups


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattloom", description="Electricity-meter analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    shared_options = _build_shared_options()

    def add_command(name: str, handler, *option_groups: str) -> argparse.ArgumentParser:
        parents = [shared_options[group] for group in (*option_groups, "settings")]
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command("init", _init, "mart")
    add_command("recover", _recover, "mart")
    add_command("rollup", _rollup, "source", "mart", "clock", "dry")

    reroll = add_command("reroll", _recompute_rollups, "mart")
    reroll.add_argument("--start", required=True, type=datetime.fromisoformat)
    reroll.add_argument("--end", required=True, type=datetime.fromisoformat)

    add_command("repair", _repair, "source", "mart").add_argument(
        "--late", required=True, help="Parquet path"
    )

    runtime_scope = add_command(
        "runtime", _runtime, "source", "mart", "clock", "dry"
    ).add_mutually_exclusive_group()
    runtime_scope.add_argument(
        "--day",
        type=date.fromisoformat,
        help="redo only this day and leave the watermark alone",
    )
    runtime_scope.add_argument(
        "--rebuild",
        action="store_true",
        help="drop all sessions and recompute every closed day",
    )

    fill = add_command("fill", _fill, "mart", "dry")
    fill.add_argument("--meter", required=True)
    fill.add_argument("--days", required=True, help="comma-separated dates")
    fill.add_argument(
        "--total-kwh",
        required=True,
        type=float,
        help="energy of all those days together",
    )
    fill.add_argument(
        "--habit-day",
        required=True,
        type=date.fromisoformat,
        help="the day whose shape is copied",
    )
    fill.add_argument("--from-hour", type=int, help="first local hour to fill")
    fill.add_argument("--until-hour", type=int, help="first local hour not to fill")

    add_command("fill-many", _fill_many, "mart", "dry").add_argument(
        "--requests", required=True, help="Parquet path"
    )
    draft = add_command("draft", _draft_fill_requests, "mart")
    draft.add_argument(
        "--requests",
        required=True,
        help="new Parquet path for the drafts that can be applied",
    )
    draft.add_argument(
        "--first-id", type=int, default=1, help="the least request id to use"
    )
    add_command("export-gaps", _export_gaps, "mart").add_argument(
        "--worksheet", required=True, help="new folder"
    )

    fill_worksheet = add_command("fill-worksheet", _fill_worksheet, "mart", "dry")
    fill_worksheet.add_argument("--worksheet", required=True, help="CSV file or folder")
    fill_worksheet.add_argument("--habit-day", required=True, type=date.fromisoformat)
    fill_worksheet.add_argument(
        "--quarantine", required=True, help="Parquet path for invalid rows"
    )

    add_command("void", _void_implausible_energy, "mart").add_argument(
        "--margin", type=float, default=1.5, help="factor on the peak power"
    )
    merge = add_command("merge-aliases", _merge_aliases, "source", "mart")
    merge.add_argument(
        "--aliases", required=True, help="Parquet path for the list of aliases"
    )
    add_command("close", _close, "source", "mart", "clock").add_argument(
        "--requests", required=True, help="Parquet path"
    )
    add_command("publish", _publish, "mart").add_argument(
        "--tables", required=True, help="folder of the mart to copy"
    )

    restate = add_command("restate", _restate, "mart")
    restate.add_argument(
        "--valid-from",
        required=True,
        type=date.fromisoformat,
        help="first day of the new peak hours",
    )

    revise = add_command("revise", _revise, "source")
    revise.add_argument(
        "--late",
        required=True,
        help="Parquet path of all late readings, with arrived_at",
    )
    revise.add_argument("--ledger", required=True, help="Parquet path of the ledger")
    for rate_option in ("--peak-rate", "--off-peak-rate"):
        revise.add_argument(
            rate_option, required=True, type=float, help="price of a kWh"
        )

    watermark = add_command("watermark", _watermark, "mart")
    watermark.add_argument("--job", help="by default the rollup job")
    watermark.add_argument(
        "--to",
        type=datetime.fromisoformat,
        help="the new watermark; UTC unless it has an offset",
    )

    for load_parser in (
        add_command("ingest", _ingest),
        add_command("import", _import, "mart"),
    ):
        load_parser.add_argument("--exports", required=True, help="text file or folder")
        load_parser.add_argument(
            "--into", required=True, help="Parquet path of the readings table"
        )
        load_parser.add_argument(
            "--quarantine", required=True, help="Parquet path for rejected lines"
        )

    add_command("compact", _compact).add_argument(
        "--readings", required=True, help="Parquet path of the readings table"
    )
    add_command("dropped", _show_dropped_readings).add_argument(
        "--state", required=True, help="the state folder of the streaming job"
    )
    stream = add_command("stream", _stream)
    stream.add_argument(
        "job",
        choices=[
            "rollups",
            "runtime",
            "buckets",
            "alerts",
            "status",
            "outages",
            "distinct",
        ],
    )
    stream.add_argument(
        "--landing",
        required=True,
        help="folder in which Parquet files of readings arrive",
    )
    stream.add_argument("--into", required=True, help="the mart or table to maintain")
    stream.add_argument("--mart-schema", help="SQL schema, if the mart is a JDBC URL")
    stream.add_argument(
        "--state", required=True, help="folder for this job's checkpoint and archive"
    )
    stream.add_argument(
        "--every",
        type=_parse_minutes,
        metavar="MINUTES",
        help="keep running at this interval",
    )
    stream.add_argument(
        "--limit-watts",
        type=float,
        default=30_000.0,
        help="demand above which alerts are raised",
    )
    stream.add_argument(
        "--bytes-per-trigger",
        type=int,
        default=BYTES_PER_TRIGGER,
        help="how much of a backlog one batch takes; buckets and alerts take it whole, or they would drop readings",
    )

    preview = add_command("preview", _preview, "source")
    preview.add_argument("--count", type=int, default=10)
    preview.add_argument("--meter")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print its report."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings(
            **{field.name: getattr(args, field.name) for field in fields(Settings)}
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    report = args.action(CommandContext(spark or build_session(), args, settings))
    if not isinstance(report, DataFrame):
        print(report)
        return
    if path := getattr(args, "report", None):
        report.write.parquet(path)
    report.show(max(MAX_DISPLAY_ROWS, getattr(args, "count", 0)), truncate=False)
