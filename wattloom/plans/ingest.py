"""Jobs that load logger exports into a standalone readings table or a live installation."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import StructType

from wattloom.functions import periods
from wattloom.functions.days import DayRanges
from wattloom.functions.energy import total
from wattloom.operators import ingest
from wattloom.operators.joins import prefilter
from wattloom.plans.repair import (
    AffectedHours,
    get_rollup_watermark,
    drop_emptied_periods,
    recompute_hours,
)
from wattloom.schemas import READINGS
from wattloom.session import staging
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources import bundles, folders
from wattloom.sources.bundles import FILE_KEY
from wattloom.sources.mart import Mart, RowCounts
from wattloom.sources.partitions import PartitionedTable
from wattloom.sources.reading_store import ReadingStore

log = logging.getLogger(__name__)

# Export partition in which a source stores readings imported from logger files.
IMPORTED = "imported"

# Spark reports the same local file as both file:/x and file:///x.
_REDUNDANT_SLASHES_PATTERN = "(?<=:)//(?=/)"

_READING_KEY = ["meter_id", "time"]

# Schema of an accepted line. Column order matters: deduplication keeps the minimum row per meter and timestamp.
_ORIGIN_SCHEMA = (
    StructType()
    .add("line_id", "long")
    .add("file_path", "string")
    .add("file_name", "string")
)
_LINES_SCHEMA = StructType([*_ORIGIN_SCHEMA, *READINGS])

_CHANGES_SCHEMA = StructType([READINGS["meter_id"], READINGS["time"]]).add(
    "withdrawn", "boolean"
)


@dataclass(frozen=True)
class IngestReport:
    """Accepted and rejected line counts, which sum to the number of input lines."""

    accepted: int
    rejected: int


@dataclass(frozen=True)
class ImportReport:
    """Summary of an import run.

    Attributes:
        lines: Accepted and rejected line counts.
        imported: Number of readings inserted or updated in the source.
        withdrawn: Number of readings deleted because they no longer appear in any file.
        written: Number of rows written per mart table.
        dropped: Number of periods left with no readings, per table.
    """

    lines: IngestReport
    imported: int
    withdrawn: int
    written: RowCounts
    dropped: RowCounts


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read logger export files as raw lines, each with its ``file_name`` and ``file_path``."""
    return spark.read.text(path).select(
        "_metadata.file_name", "_metadata.file_path", col("value").alias("raw_line")
    )


def _find_empty_file_keys(
    lines: DataFrame, nonempty_files: DataFrame, emptied: Sequence[str]
) -> set[str]:
    """Return the file keys for ``emptied`` and for any zero-byte input files of ``lines``."""

    def to_file_key(file: str) -> str:
        return folders.safe_partition_value(
            re.sub(_REDUNDANT_SLASHES_PATTERN, "", file)
        )

    files = lines.inputFiles() if "file_path" in lines.columns else []
    nonempty_keys = (
        {key for [key] in nonempty_files.select(FILE_KEY).distinct().collect()}
        if files
        else set()
    )
    files_without_rows = (
        file for file in files if to_file_key(file) not in nonempty_keys
    )
    empty_files = (
        file
        for file in files_without_rows
        if not folders.file_size(lines.sparkSession, unquote(file))
    )
    return set(map(to_file_key, [*emptied, *empty_files]))


def _load_files(
    lines: DataFrame, store: ReadingStore, quarantine_path: str, emptied: Sequence[str]
) -> tuple[IngestReport, DayRanges]:
    """Overwrite the stored data for the input files. Return a report and the days with readings in any file version."""
    spark = lines.sparkSession
    source_file = regexp_replace(
        "file_path" if "file_path" in lines.columns else "file_name",
        _REDUNDANT_SLASHES_PATTERN,
        "",
    )
    validated = ingest.check_lines(
        lines.withColumn(
            FILE_KEY, folders.safe_partition_column(coalesce(source_file, lit("")))
        )
    )
    by_file_and_day = validated.groupBy(
        FILE_KEY, periods.local_date("time", store.zone).alias("day")
    )
    with staging() as stage_df:
        file_stats = stage_df(
            by_file_and_day.agg(
                count("*").alias("lines"), count("reason").alias("rejected")
            )
        )
        line_count, rejected_count = file_stats.agg(
            total("lines"), total("rejected")
        ).first()
        if empty_keys := _find_empty_file_keys(lines, file_stats, emptied):
            file_stats = file_stats.union(
                spark.createDataFrame(
                    [(key, None, 0, 0) for key in empty_keys], file_stats.schema
                )
            )
        bundle = bundles.assign_bundle(file_stats, line_count)
        validated, file_stats = (
            df.withColumn("export", bundle) for df in (validated, file_stats)
        )
        store.replace_exports(ingest.accepted_readings(validated), file_stats)

        quarantine = PartitionedTable(spark, quarantine_path, "export")
        quarantine_bundles = file_stats.select(
            FILE_KEY, when(col("rejected") > 0, col("export")).alias("export")
        )
        bundles.replace_files(
            quarantine, ingest.rejected_lines(validated), quarantine_bundles
        )
        return IngestReport(line_count - rejected_count, rejected_count), store.days_of(
            file_stats
        )


def ingest_lines(
    lines: DataFrame,
    readings_path: str,
    quarantine_path: str,
    settings: Settings = DEFAULTS,
    emptied: Sequence[str] = (),
) -> IngestReport:
    """Parse valid lines into a :class:`ReadingStore` and quarantine invalid lines with a rejection reason.

    ``lines`` holds the text in ``raw_line`` and the source file in ``file_path``, falling back to ``file_name``. Other
    columns are passed through to both tables. Lines are not deduplicated. Reloading a file fully replaces its previous
    rows in both tables. This includes a file that is now empty, if it was read from disk or is listed in ``emptied``.
    """
    store = ReadingStore(lines.sparkSession, readings_path, settings.zone)
    report, _ = _load_files(lines, store, quarantine_path, emptied)
    log.info("ingested %s", report)
    return report


def _find_missing_readings(
    source: ReadingStore, line_store: ReadingStore, days: DayRanges
) -> DataFrame:
    """Deduplicate accepted lines on ``days`` by meter and timestamp, excluding keys with a non-imported reading."""
    candidates = line_store.within(days.ranges())
    deduplicated = candidates.groupBy(*_READING_KEY).agg(
        F.min(struct(*_LINES_SCHEMA.names)).alias("line")
    )
    existing_keys = prefilter(
        source.apart_from(IMPORTED, days), candidates, _READING_KEY, candidates.count()
    ).select(*_READING_KEY)
    return (
        deduplicated.join(existing_keys.distinct(), _READING_KEY, "left_anti")
        .select("line.*")
        .select(*READINGS.names)
    )


def _diff_readings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys of inserted, updated and deleted readings, flagging deletions as ``withdrawn``."""
    old, new = (
        df.select(*_READING_KEY, struct("*").alias(name))
        for name, df in (("old", old), ("new", new))
    )
    changes = old.join(new, _READING_KEY, "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    return changes.select(*_READING_KEY, col("new").isNull().alias("withdrawn"))


def _pending_changes_table(source: ReadingStore) -> PartitionedTable:
    return PartitionedTable(source.spark, f"{source.path}/_unsettled", "list")


def _read_pending_changes(source: ReadingStore) -> DataFrame:
    """Read source changes that may not have been applied to the mart yet."""
    table = _pending_changes_table(source)
    return table.read(
        _CHANGES_SCHEMA, [(partition_value,) for partition_value in table.values()]
    )


def _write_pending_changes(source: ReadingStore, changes: DataFrame) -> None:
    _pending_changes_table(source).overwrite(
        changes.withColumn("list", lit("current")), [("current",)], clear=True
    )


def import_exports(
    lines: DataFrame,
    source: ReadingStore,
    mart: Mart,
    quarantine_path: str,
    settings: Settings = DEFAULTS,
    emptied: Sequence[str] = (),
) -> ImportReport:
    """Backfill a live source with missing readings from logger files, and correct the mart up to its watermark.

    See :func:`ingest_lines` for ``lines`` and ``emptied``. A line is skipped if the source has a non-imported reading
    for the same meter and timestamp. Lines are deduplicated across all loaded files, keeping the first by ``line_id``,
    then by file and values. All accepted lines are retained under ``_lines``, so if a new version of a file drops a
    reading, a line from another file replaces it. If there is none, the reading is deleted from the source and the
    mart. Watermarks are unchanged.

    Changed keys are recorded in a write-ahead log under ``_unsettled`` before they are applied, and cleared last. The
    next run therefore completes an interrupted run, regardless of which files it loads.
    """
    spark = lines.sparkSession
    watermark = get_rollup_watermark(mart, settings)
    line_store = ReadingStore(
        spark, f"{source.path}/_lines", source.zone, _LINES_SCHEMA
    )
    ingest_report, days = _load_files(lines, line_store, quarantine_path, emptied)

    days |= DayRanges.listed_in(
        _read_pending_changes(source),
        periods.local_date("time", source.zone),
        source.zone,
    )
    with staging() as stage_df:
        readings = stage_df(_find_missing_readings(source, line_store, days))
        _write_pending_changes(
            source,
            _diff_readings(source.of_export(IMPORTED, days), readings)
            .union(_read_pending_changes(source))
            .distinct(),
        )
        changes = _read_pending_changes(source)
        changed_count, withdrawn_count = changes.agg(
            count("*"), count_if("withdrawn")
        ).first()
        if changed_count:
            source.replace_days(IMPORTED, readings, days)

    dropped = drop_emptied_periods(source, mart, changes.filter("withdrawn"), settings)
    with AffectedHours(changes, settings) as affected:
        written = recompute_hours(source, mart, affected, watermark, settings)
    _write_pending_changes(source, changes.limit(0))
    report = ImportReport(
        ingest_report,
        changed_count - withdrawn_count,
        withdrawn_count,
        written,
        dropped,
    )
    log.info("imported %s", report)
    return report
