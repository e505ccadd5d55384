"""Append-only billing ledger of each meter-month's cost as of each day, with the resulting credit or debit.

Readings are processed in rounds: on-time readings first, then late readings by arrival date, and finally those with
an unknown arrival time. A round that changes a meter-month's energy creates a new revision. Each run appends its
revisions as a single new partition, so the write is atomic and existing revisions are never rewritten.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    greatest,
    lag,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from wattloom.functions import periods
from wattloom.functions.energy import null_to_zero
from wattloom.operators.revisions import energy_by_round
from wattloom.schemas import BUCKET_KEY
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources import folders

log = logging.getLogger(__name__)

# Dated rounds are numbered in days since the epoch. These sentinels sort before and after all dated rounds.
_OPENING, _UNDATED = -(2**31), 2**31 - 1

# The last two columns are run metadata: the run's latest dated round and whether it saw any undated readings.
_LEDGER_SCHEMA = """bucket_start timestamp, meter_id string, revision int, arrival_day date, wbp_kwh double, lwbp_kwh double,
    amount double, adjustment double, last_round int, knew_undated boolean"""


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read all revisions. ``arrival_day`` is null for the opening and undated rounds."""
    return folders.read_partitions(spark, path, _LEDGER_SCHEMA, "run").drop(
        "last_round", "knew_undated"
    )


def _find_new_revisions(
    energy: DataFrame, ledger: DataFrame, peak_rate: float, off_peak_rate: float
) -> DataFrame:
    """Return a revision for each round in ``energy`` that differs from the previous round.

    The first round is compared with the latest revision in ``ledger``.
    """
    kwh_by_band = struct("wbp_kwh", "lwbp_kwh")
    latest = ledger.groupBy(*BUCKET_KEY).agg(
        F.max(struct("revision", "wbp_kwh", "lwbp_kwh", "amount")).alias("last")
    )
    round_window = Window.partitionBy(*BUCKET_KEY).orderBy(asc_nulls_first("round"))
    revision = (
        coalesce(F.max("revision").over(round_window), lit(0))
        + row_number().over(round_window)
        - 1
    )
    return (
        energy.withColumns({band: F.round(band, 4) for band in ("wbp_kwh", "lwbp_kwh")})
        .withColumn(
            "amount",
            F.round(col("wbp_kwh") * peak_rate + col("lwbp_kwh") * off_peak_rate, 2),
        )
        .unionByName(latest.select(*BUCKET_KEY, "last.*"), allowMissingColumns=True)
        .withColumn(
            "revised", ~kwh_by_band.eqNullSafe(lag(kwh_by_band).over(round_window))
        )
        .filter("revised")
        .withColumns(
            {
                "revision": revision,
                "arrival_day": when(
                    ~col("round").isin(_OPENING, _UNDATED), date_from_unix_date("round")
                ),
                "adjustment": F.round(
                    col("amount") - null_to_zero(lag("amount").over(round_window)), 2
                ),
            }
        )
        .filter(col("round").isNotNull())
        .drop("round", "revised")
    )


def record_revisions(
    on_time: DataFrame,
    late: DataFrame,
    path: str,
    peak_rate: float,
    off_peak_rate: float,
    settings: Settings = DEFAULTS,
) -> int:
    """Append revisions for all unrecorded rounds to the ledger at ``path``, and return the number appended.

    ``late`` holds all late readings to date, each with its ``arrived_at``. Rates are per kWh. A meter-month's first
    ``adjustment`` is its full amount, so its adjustments always sum to its latest amount.

    Reruns are idempotent. Newly seen readings that belong to a round recorded by an earlier run produce one additional
    revision, dated to the latest arrival date seen by that earlier run.
    """
    spark = on_time.sparkSession
    ledger = folders.read_partitions(spark, path, _LEDGER_SCHEMA, "run")
    recorded_round, had_undated = ledger.agg(
        coalesce(F.max("last_round"), lit(_OPENING)), F.max("knew_undated")
    ).first()
    arrival_round = unix_date(periods.local_date("arrived_at", settings.zone))
    last_round, undated_count = late.agg(
        greatest(F.max(arrival_round), lit(recorded_round)),
        count_if(arrival_round.isNull()),
    ).first()

    late_round = greatest(
        coalesce(arrival_round, lit(recorded_round if had_undated else _UNDATED)),
        lit(recorded_round),
    )
    on_time_readings, late_readings = (
        df.select("meter_id", "time", "impep", round_number.alias("round"))
        for df, round_number in ((on_time, lit(recorded_round)), (late, late_round))
    )
    revisions = _find_new_revisions(
        energy_by_round(on_time_readings.union(late_readings), settings),
        ledger,
        peak_rate,
        off_peak_rate,
    )

    run_id = (
        max(map(int, folders.list_partition_values(spark, path, "run")), default=0) + 1
    )
    run_metadata = {
        "last_round": lit(last_round),
        "knew_undated": lit(undated_count > 0),
        "run": lit(run_id),
    }
    observation = Observation()
    folders.overwrite_partitions(
        revisions.withColumns(run_metadata).observe(
            observation, count("run").alias("rows")
        ),
        path,
        "run",
    )
    log.info("recorded %d revisions", observation.get["rows"])
    return observation.get["rows"]
