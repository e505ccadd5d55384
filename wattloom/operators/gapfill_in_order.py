"""Apply fill requests sequentially, so that later templates can use earlier estimates.

Order matters only when a request's habit day is filled by a request with a lower id. These dependent requests link
their days and habit days into groups (connected components). All other days are allocated in parallel, as usual. Each
group is replayed in a single step, regardless of the length of its dependency chain.

Before the replay, claims are dropped if their hour already has a value or is guaranteed to go to a lower id. This
pruning runs in parallel and removes most rows for meters with many overlapping requests. The remaining claims stream
through the replay as one row per request and day. Only the filled hours are held in memory, and their number is
bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from wattloom.functions import periods
from wattloom.operators import gapfill
from wattloom.operators.components import find_component_roots
from wattloom.schemas import BUCKET_KEY
from wattloom.session import expose_package_to_workers, stage
from wattloom.settings import DEFAULTS, Settings

_DAY_KEY = ["meter_id", "day"]
_TIMESTAMP_COLUMNS = ("bucket_start", "habit_start")
_FILLED_HOUR_SCHEMA = "bucket_start long, meter_id string, request_id long, habit_start long, habit_kwh double, kwh double"


class _DayRequest(NamedTuple):
    """One request's candidate hours for one day, as three parallel lists in chronological order."""

    meter_id: str
    group: date
    request_id: int
    quota: float
    starts: list[int]
    habit_starts: list[int]
    habit_kwhs: list[float | None]


class _FilledHour(NamedTuple):
    bucket_start: int
    meter_id: str
    request_id: int
    habit_start: int
    habit_kwh: float
    kwh: float


def _build_claims(requests: DataFrame) -> DataFrame:
    """Return one row per request and day. ``borrows`` is true if a request with a lower id targets its habit day."""
    claims = gapfill.explode_request_days(requests)
    first_ids = claims.groupBy("meter_id", col("day").alias("habit_day")).agg(
        F.min("request_id").alias("first_id")
    )
    return claims.join(first_ids, gapfill.HABIT_KEY, "left").withColumn(
        "borrows", col("first_id") < col("request_id")
    )


def _group_dependent_days(claims: DataFrame) -> DataFrame:
    """Return the meter-days linked by dependent requests. ``group`` is the first day of their connected component."""
    endpoints = (
        struct("meter_id", col(name).alias("day")).alias(name)
        for name in ("habit_day", "day")
    )
    edges = claims.filter("borrows").select(*endpoints)
    return (
        edges.select(explode(array("habit_day", "day")).alias("node"))
        .distinct()
        .join(find_component_roots(edges, "habit_day", "day"), "node", "left")
        .select("node.*", coalesce("root.day", "node.day").alias("group"))
    )


def _get_candidate_claims(
    claims: DataFrame, hourly: DataFrame, first_claims: DataFrame, settings: Settings
) -> DataFrame:
    """Expand claims to the hours they may still fill. ``habit_kwh`` is null if it depends on an earlier estimate."""
    existing = hourly.filter(col("impep_delta").isNotNull()).select(*BUCKET_KEY)
    habit_hours = gapfill.get_habit_hours(hourly, settings)
    fallback_habit_start = periods.at_hour("habit_day", col("hour"), settings.zone)
    requested_hours = (
        claims.withColumn("hour", explode(sequence(lit(0), lit(23))))
        .filter(
            gapfill.within_hour_limits()
            & (col("hour") < gapfill.template_end_hour(settings))
        )
        .withColumn("bucket_start", periods.at_hour("day", col("hour"), settings.zone))
    )
    return (
        requested_hours.join(existing, list(BUCKET_KEY), "left_anti")
        .join(
            first_claims.select(*BUCKET_KEY, col("request_id").alias("sure_id")),
            list(BUCKET_KEY),
            "left",
        )
        .filter(col("sure_id").isNull() | (col("request_id") <= col("sure_id")))
        .join(habit_hours, [*gapfill.HABIT_KEY, "hour"], "left")
        .filter(col("habit_kwh").isNotNull() | col("borrows"))
        .withColumn("habit_start", coalesce("habit_start", fallback_habit_start))
        .select(
            *BUCKET_KEY,
            "request_id",
            "habit_start",
            "habit_kwh",
            "group",
            "day",
            "quota",
        )
    )


def _build_day_requests(claims: DataFrame) -> DataFrame:
    """Build :class:`_DayRequest` rows, partitioned by meter and group and sorted by ``request_id`` in each group."""
    hour = struct(
        *(unix_micros(name).alias(name) for name in _TIMESTAMP_COLUMNS), "habit_kwh"
    )
    return (
        claims.groupBy("meter_id", "group", "request_id", "quota", "day")
        .agg(sort_array(collect_list(hour)).alias("hours"))
        .select(
            "meter_id",
            "group",
            "request_id",
            "quota",
            *(f"hours.{name}" for name in (*_TIMESTAMP_COLUMNS, "habit_kwh")),
        )
        .repartition("meter_id", "group")
        .sortWithinPartitions("meter_id", "group", "request_id")
    )


def _replay_requests(day_requests: Iterable[_DayRequest]) -> Iterable[_FilledHour]:
    """Apply one group's requests in order and return the filled hours."""
    filled: dict[int, _FilledHour] = {}
    for request in day_requests:
        claimed = {}
        for start, habit_start, habit_kwh in zip(
            request.starts, request.habit_starts, request.habit_kwhs
        ):
            estimate = filled.get(habit_start)
            if (
                habit_kwh is None
                and estimate
                and estimate.request_id < request.request_id
                and not estimate.kwh <= 0
            ):
                habit_kwh = estimate.kwh
            if habit_kwh is not None and start not in filled:
                claimed.setdefault(start, (habit_start, habit_kwh))
        total_weight = sum(habit_kwh for _, habit_kwh in claimed.values())
        allocated_kwh = 0.0
        for hours_left, (start, (habit_start, habit_kwh)) in zip(
            range(len(claimed), 0, -1), claimed.items()
        ):
            share = (
                request.quota * habit_kwh / total_weight
                if hours_left > 1
                else request.quota - allocated_kwh
            )
            kwh = round(share + gapfill.ROUNDING_NUDGE, gapfill.KWH_DECIMALS)
            filled[start] = _FilledHour(
                start, request.meter_id, request.request_id, habit_start, habit_kwh, kwh
            )
            allocated_kwh += kwh
    return filled.values()


def _replay_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    day_requests = (
        _DayRequest(*row)
        for batch in batches
        for row in zip(*batch.to_pydict().values())
    )
    for _, group_requests in groupby(day_requests, attrgetter("meter_id", "group")):
        if filled := _replay_requests(group_requests):
            yield pa.record_batch(dict(zip(_FilledHour._fields, zip(*filled))))


def allocate_in_order(
    requests: DataFrame, hourly: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Like :func:`wattloom.operators.gapfill.allocate`, but each request can use the estimates of all lower ids."""
    expose_package_to_workers(requests.sparkSession)
    templates = gapfill.build_templates(
        requests, gapfill.get_habit_hours(hourly, settings)
    )
    first_claims = stage(gapfill.select_first_claims(templates, hourly, settings))
    claims = stage(_build_claims(requests))
    dependent_days = stage(_group_dependent_days(claims))

    independent = gapfill.distribute_quotas(
        first_claims.join(dependent_days, _DAY_KEY, "left_anti")
    )
    candidates = _get_candidate_claims(
        claims.join(dependent_days, _DAY_KEY), hourly, first_claims, settings
    )
    replayed = _build_day_requests(candidates).mapInArrow(
        _replay_groups, _FILLED_HOUR_SCHEMA
    )
    replayed = replayed.withColumns(
        {name: timestamp_micros(name) for name in _TIMESTAMP_COLUMNS}
    )
    return independent.unionByName(replayed.select(independent.columns))
