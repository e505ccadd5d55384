"""Order-dependent time series operators that stay parallel when readings are skewed towards one meter.

A window partitioned by meter, or by meter and day, sends all of a high-volume meter's readings to one task. These
operators split each series into short time slices and sort each slice independently. Only the boundary rows of each
slice are then combined in a per-series window, whose size depends on the time range rather than the reporting rate.
For any slice width, results are identical to those of a single window over the whole series.

The second window is partitioned by series and ``lane``. Slice boundary rows have a null ``lane`` and so share a
partition; interior rows use their slice as their ``lane`` and pass through unchanged. This keeps the query plan linear,
so readings are scanned and sorted once. Filtering out the boundary rows and joining them back would do both twice.

All inputs must have an event time column named ``time``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from wattloom.functions.periods import floor_to, micros, micros_between
from wattloom.session import shuffle_partitions
from wattloom.settings import DAY

Measures = Mapping[str, Callable[[str], Column]]

_SLICE_WIDTHS = [
    timedelta(seconds=seconds) for seconds in (3600, 900, 300, 60, 15, 5, 1)
]


def choose_slice_width(spark: SparkSession) -> timedelta:
    """Return the largest slice width that spreads one meter-day across enough of the session's shuffle partitions.

    A meter with a third of all rows then produces no task larger than about four times the average.
    """
    min_slices_per_day = shuffle_partitions(spark) / 12
    return next(
        (width for width in _SLICE_WIDTHS if DAY / width >= min_slices_per_day),
        _SLICE_WIDTHS[-1],
    )


def with_slice(rows: DataFrame, width: timedelta | None) -> DataFrame:
    """Add ``slice``, the start of each row's time slice. If ``width`` is None, it is chosen automatically."""
    return rows.withColumn(
        "slice", floor_to("time", width or choose_slice_width(rows.sparkSession))
    )


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the start of the partition to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _merge_aggregates(measures: Measures) -> list[Column]:
    return [
        agg_fn(name).alias(name)
        for name, agg_fn in {"reading_count": F.sum, **measures}.items()
    ]


def _continues_run(
    window: WindowSpec,
    state: Sequence[str],
    start: str,
    end: str,
    max_gap: timedelta | None,
) -> Column:
    """Return whether a row belongs to the same run as the previous row."""
    same_state = struct(*state).eqNullSafe(
        struct(*(lag(name).over(window).alias(name) for name in state))
    )
    return (
        same_state
        if max_gap is None
        else same_state
        & (micros_between(lag(end).over(window), start) <= micros(max_gap))
    )


def _find_partial_runs(
    rows: DataFrame,
    keys: Sequence[str],
    state: Sequence[str],
    measures: Measures,
    max_gap: timedelta | None,
) -> DataFrame:
    """Find the runs within each slice, numbered from 1 in ``piece``. A slice's last run has a null ``next_time``."""
    slice_window = Window.partitionBy("slice", *keys).orderBy("time", *state)
    is_run_start = ~_continues_run(slice_window, state, "time", "time", max_gap)
    return (
        rows.withColumns(
            {"opens": is_run_start, "next_time": lead("time").over(slice_window)}
        )
        .withColumn("piece", count_if("opens").over(cumulative_window(slice_window)))
        .groupBy(*keys, "slice", "piece", *state)
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            max_by("next_time", "time").alias("next_time"),
            *_merge_aggregates(measures),
        )
    )


def _merge_partial_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    state: Sequence[str],
    measures: Measures,
    max_gap: timedelta | None,
) -> DataFrame:
    """Merge partial runs that continue across slices, assigning each merged run to the ``slice`` in which it ends.

    Where ``lane`` is null, ``lane_no`` is the run's position in its series, because the increment for a slice's last
    partial run also counts that slice's interior runs.
    """
    partial_run_no = col("piece")
    lane_window = Window.partitionBy(*keys, "lane").orderBy("slice", "piece")
    is_continuation = _continues_run(
        lane_window, state, "start_time", "end_time", max_gap
    )
    increment = (
        when(partial_run_no > 1, partial_run_no - 1)
        .when(is_continuation, 0)
        .otherwise(1)
    )
    next_time = coalesce("next_time", lead("start_time").over(lane_window))
    return (
        partial_runs.withColumns({"advance": increment, "next_time": next_time})
        .withColumn("lane_no", F.sum("advance").over(cumulative_window(lane_window)))
        .groupBy(*keys, "lane", "lane_no", *state)
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            max_by("next_time", "slice").alias("next_time"),
            F.max("slice").alias("slice"),
            F.max("piece").alias("piece"),
            *_merge_aggregates(measures),
        )
    )


def find_runs(
    rows: DataFrame,
    keys: Sequence[str],
    state: Sequence[str],
    *,
    measures: Measures | None = None,
    keep: Column | None = None,
    slice_width: timedelta | None = None,
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same state (gaps and islands).

    Each series is ordered by time and then by state.

    Args:
        keys: Columns that identify a series.
        state: Non-null columns; a change in any of them starts a new run.
        measures: Columns to aggregate per run, each mapped to ``F.sum``, ``F.min`` or ``F.max``.
        keep: Optional run filter on state, measures, ``start_time``, ``end_time`` or ``reading_count``.
        max_gap: If set, a longer gap between rows also starts a new run.

    Returns:
        The key, state and measure columns, plus ``start_time`` and ``end_time`` (the run's first and last row),
        ``reading_count``, ``next_time`` (the first row after the run; null at the end of the series) and
        ``run_no`` (the run's 1-based position in its series, before filtering).
    """
    measures = measures or {}
    keep = lit(True) if keep is None else keep

    # Pre-aggregate duplicate readings before the shuffle.
    preaggregated = (
        rows.withColumn("reading_count", lit(1))
        .groupBy(*keys, "time", *state)
        .agg(*_merge_aggregates(measures))
    )
    partial_runs = _find_partial_runs(
        with_slice(preaggregated, slice_width), keys, state, measures, max_gap
    )

    # A slice's interior runs are already complete, so they can be filtered before merging.
    partial_run_no = col("piece")
    is_boundary = (partial_run_no == 1) | isnull("next_time")
    candidate_runs = partial_runs.filter(is_boundary | keep).withColumn(
        "lane", when(~is_boundary, col("slice"))
    )
    merged_runs = _merge_partial_runs(candidate_runs, keys, state, measures, max_gap)

    # Number interior runs relative to the first run that ends in their slice. Spark prunes this if run_no is unused.
    boundary_run_no = when(col("lane").isNull(), col("lane_no"))
    run_no = coalesce(
        boundary_run_no,
        F.min(boundary_run_no).over(Window.partitionBy("slice", *keys))
        + partial_run_no
        - 1,
    )
    return merged_runs.select(
        *keys,
        *state,
        run_no.alias("run_no"),
        "start_time",
        "end_time",
        "next_time",
        "reading_count",
        *measures,
    ).filter(keep)


def with_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    keep: Column,
    slice_width: timedelta | None = None,
) -> DataFrame:
    """Return the ``points`` that match ``keep``, each with its previous and next point regardless of the time gap.

    Timestamps must be unique within a series. The neighbours are added as ``previous`` and ``following``, structs of
    ``time`` and ``value`` that are null at the ends of a series. ``keep`` may reference them.
    """
    point = struct("time", value)
    slice_window = Window.partitionBy("slice", *keys).orderBy("time")
    lane_window = Window.partitionBy(*keys, "lane").orderBy("time")
    is_boundary = col("previous").isNull() | col("following").isNull()
    return (
        with_slice(points, slice_width)
        .withColumns(
            {
                "previous": lag(point).over(slice_window),
                "following": lead(point).over(slice_window),
            }
        )
        .filter(is_boundary | keep)
        .withColumn("lane", when(~is_boundary, col("slice")))
        .withColumns(
            {
                "previous": coalesce("previous", lag(point).over(lane_window)),
                "following": coalesce("following", lead(point).over(lane_window)),
            }
        )
        .filter(keep)
        .drop("slice", "lane")
    )


def as_of_join(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    max_age: timedelta,
    slice_width: timedelta | None = None,
) -> DataFrame:
    """Add to each row of ``probes`` the ``value`` of the latest point at or before its time.

    The value is null if there is no such point within ``max_age``. Point timestamps must be unique within a series.
    """
    lookup_points = points.select(*keys, "time", struct("time", value).alias("point"))
    is_probe = isnull("point")
    is_slice_end = isnull("lane")
    full_slice_window = Window.partitionBy("slice", *keys)
    slice_window = full_slice_window.orderBy("time", is_probe)
    lane = when(lead("time").over(slice_window).isNotNull(), col("slice"))

    # The last row of each slice (null lane) looks up the latest point from all earlier slices.
    preceding_window = (
        Window.partitionBy(*keys, "lane")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest = coalesce("latest", F.max("inherited").over(full_slice_window))
    return (
        with_slice(
            probes.unionByName(lookup_points, allowMissingColumns=True), slice_width
        )
        .withColumns(
            {
                "latest": last("point", ignorenulls=True).over(
                    cumulative_window(slice_window)
                ),
                "lane": lane,
            }
        )
        .filter(is_probe | is_slice_end)
        .withColumn(
            "inherited",
            when(is_slice_end, last("latest", ignorenulls=True).over(preceding_window)),
        )
        .withColumn(
            value,
            when(
                micros_between(latest["time"], "time") <= micros(max_age), latest[value]
            ),
        )
        .filter(is_probe)
        .select(*probes.columns, value)
    )


def integrate(
    points: DataFrame,
    keys: Sequence[str],
    value: str,
    group_by: Sequence[str],
    *,
    ties: Sequence[str] = (),
    max_hold: timedelta,
    slice_width: timedelta | None = None,
) -> DataFrame:
    """Compute the time ``integral`` of ``value`` and the ``seconds`` covered, per series and ``group_by`` columns.

    Each value is held until the next point in its series, up to ``max_hold``. The final point has zero duration.
    ``ties`` lists the tie-breaker columns for points with the same timestamp.
    """

    def seconds_held_until(end: Column) -> Column:
        return (
            least(micros_between("time", coalesce(end, "time")), lit(micros(max_hold)))
            / 1e6
        )

    slice_window = Window.partitionBy("slice", *keys).orderBy("time", *ties)
    is_slice_end = col("next_time").isNull()
    held_seconds = seconds_held_until(col("next_time"))
    partial_aggs = (
        with_slice(points, slice_width)
        .withColumns(
            {
                "next_time": lead("time").over(slice_window),
                "opened": F.min("time").over(cumulative_window(slice_window)),
            }
        )
        .groupBy(
            "slice",
            *keys,
            *group_by,
            "opened",
            when(~is_slice_end, col("slice")).alias("lane"),
        )
        .agg(
            F.sum(held_seconds).alias("seconds"),
            F.sum(held_seconds * col(value)).alias("integral"),
            F.max(when(is_slice_end, col("time"))).alias("time"),
            F.max(when(is_slice_end, col(value))).alias(value),
        )
    )

    # The last point of each slice forms its own group (null lane) and is held until the next slice's first point.
    next_slice_first_time = lead("opened").over(
        Window.partitionBy(*keys, "lane").orderBy("slice")
    )
    return (
        partial_aggs.withColumn(
            "bridge",
            when(col("lane").isNull(), seconds_held_until(next_slice_first_time)),
        )
        .groupBy(*keys, *group_by)
        .agg(
            F.sum(coalesce("bridge", "seconds")).alias("seconds"),
            F.sum(coalesce(col("bridge") * col(value), "integral")).alias("integral"),
        )
    )
