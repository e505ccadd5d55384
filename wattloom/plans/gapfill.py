"""Gap-fill jobs: export gaps to a worksheet, import the entered amounts and upsert estimates."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
)

from wattloom.analytics.machines import hourly_utilisation
from wattloom.functions import periods
from wattloom.functions.days import DayRanges
from wattloom.operators import gapfill, worksheet
from wattloom.operators.drafts import draft_requests
from wattloom.plans.rollup import roll_up_days
from wattloom.schemas import FILL_REQUESTS
from wattloom.session import checkpoint, stage
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources import folders
from wattloom.sources.mart import HOURLY, Mart, RowCounts
from wattloom.sources.partitions import PartitionedTable
from wattloom.sources.worksheet import read_worksheet, write_worksheet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FillResult:
    """Row counts written per table, the estimated hourly rows and the requests that have a template."""

    written: RowCounts
    estimates: DataFrame
    usable: DataFrame


def _load_usable_requests_and_hours(
    requests: DataFrame, mart: Mart, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the requests that have target days and a template, and the hourly rows for only the days they need.

    Dates are unconstrained user input, so only days present in the mart are included in the query plan.
    """
    stored_days = mart.stored_days(HOURLY, settings.zone)
    habit_days = stored_days.named_in(requests, col("habit_day"))
    templates = gapfill.build_templates(
        requests, gapfill.get_habit_hours(mart.read(HOURLY, habit_days), settings)
    )
    usable_requests = stage(
        templates.filter(size("days") > 0).select(requests.columns).distinct()
    )
    return usable_requests, mart.read(
        HOURLY, habit_days | stored_days.named_in(usable_requests, explode("days"))
    )


def preview_fill(
    requests: DataFrame, mart: Mart, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run :func:`fill_gaps`, reporting what each request would fill, skip and leave unallocated. Writes nothing."""
    _, hourly = _load_usable_requests_and_hours(requests, mart, settings)
    return gapfill.summarise_requests(requests, hourly, settings)


def upsert_estimates(
    requests: DataFrame, mart: Mart, settings: Settings = DEFAULTS
) -> FillResult:
    """Upsert estimates for ``requests`` into the hourly table without updating the daily or monthly rollups."""
    mart.finish_writes([HOURLY])
    usable_requests, hourly = _load_usable_requests_and_hours(requests, mart, settings)
    estimates = stage(
        gapfill.build_estimated_hours(
            gapfill.allocate(usable_requests, hourly, settings), hourly
        )
    )
    filled_days = DayRanges.of_buckets(estimates, settings.zone)
    return FillResult(
        {
            HOURLY.name: (
                mart.upsert(HOURLY, estimates, filled_days) if filled_days else 0
            )
        },
        estimates,
        usable_requests,
    )


def fill_gaps(
    requests: DataFrame, mart: Mart, settings: Settings = DEFAULTS
) -> FillResult:
    """Upsert estimates for ``requests``, then recompute the requested meter-days and meter-months.

    ``requests`` come from :func:`wattloom.operators.gapfill.parse_requests` or a worksheet. Watermarks are unchanged.
    An estimate is retained until the rollup job recomputes an hour in which its meter has readings.

    Rerunning the same requests is idempotent, unless one of them added hours to another's ``habit_day``.
    """
    result = upsert_estimates(requests, mart, settings)
    # Also roll up days with no new estimates: if a run fails here, its retry finds nothing left to fill.
    requested_days = result.usable.select("meter_id", explode("days").alias("day"))
    days = mart.stored_days(HOURLY, settings.zone).named_in(requested_days, col("day"))
    rollup_keys = requested_days.withColumn(
        "bucket_start", periods.midnight("day", settings.zone)
    )
    result = replace(
        result, written=result.written | roll_up_days(mart, days, settings, rollup_keys)
    )
    log.info("gap fill wrote %s", result.written)
    return result


def export_drafts(
    hourly: DataFrame,
    sessions: DataFrame,
    path: str,
    first_id: int = 1,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Draft fill requests for hours in which a machine ran without recorded energy, and return all drafts.

    Drafts with an amount and a ``habit_day`` are written to a new fill request table for manual review. Their ids are
    unique and at least ``first_id``, but not consecutive. The requests are not applied.
    """
    drafts = stage(
        draft_requests(hourly_utilisation(sessions, settings), hourly, settings)
    )
    requests = drafts.filter(
        isnotnull("total_kwh") & isnotnull("habit_day")
    ).withColumns(
        {
            "request_id": first_id + monotonically_increasing_id(),
            "day_list": col("fill_day").cast("string"),
        }
    )
    requests.select(*FILL_REQUESTS.names).write.parquet(path)
    return drafts


def export_worksheet(
    hourly: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the gaps in an hourly table to a new folder as a staff worksheet, and return the gaps."""
    gaps = checkpoint(worksheet.find_missing_off_peak_hours(hourly, settings))
    write_worksheet(worksheet.build_blank_worksheet(gaps), folder)
    return gaps


def import_worksheet(
    spark: SparkSession, path: str, habit_day: date, quarantine_path: str | None
) -> DataFrame:
    """Read a completed worksheet and return the entered amounts.

    If ``quarantine_path`` is set, invalid rows are written there, replacing any from a previous import of ``path``.
    """
    rows = read_worksheet(spark, path)
    if quarantine_path:
        invalid_rows = worksheet.find_invalid_rows(rows)
        partition_value = folders.safe_partition_value(path)
        table = PartitionedTable(spark, quarantine_path, "worksheet")
        existing_partitions = list(filter(table.holds, [(partition_value,)]))
        table.overwrite(
            invalid_rows.withColumn("worksheet", lit(partition_value)),
            existing_partitions,
            clear=True,
        )
        folders.write_declared_schema(spark, quarantine_path, invalid_rows.schema)
    return worksheet.aggregate_entered_amounts(rows, habit_day)
