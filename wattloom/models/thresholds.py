"""Per-meter power-on thresholds, computed by iterative selection (Ridler and Calvard, 1978) on log power.

Starting from the site-wide value, the threshold moves to the midpoint between the mean of the on-readings and the mean
of the off-readings until no reading is reclassified.

A meter may have more distinct power values than one task should hold, so the iteration runs on a per-meter histogram
and reclassifies only whole cells (bins). The update is monotonic in the current threshold, so taking a partial step
does not change the fixed point. Most meters converge in this first pass, with the threshold between two cells.

For a meter with dense values, the iteration stops inside a cell, very close to the fixed point. It then resumes with
cells that get narrower towards that threshold. Each refinement pass gains about two digits of precision and reads only
staged values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    expm1,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from wattloom.functions.arrays import let
from wattloom.functions.energy import finite_or_null
from wattloom.operators.joins import prefilter, salted_lookup
from wattloom.operators.ordered import cumulative_window
from wattloom.session import stage
from wattloom.settings import DEFAULTS, Settings

# Cells per unit of log power. About 66,000 cells cover everything up to 10 MW, and only non-empty ones are stored.
CELLS_PER_UNIT = 4096

# In refinement passes, a cell is about this many times narrower than its distance from the threshold.
_REFINEMENT_FACTOR = 512


def _build_histograms(values: DataFrame, cell_index: Column) -> DataFrame:
    """Return each meter's non-empty cells in ascending order, and the number currently classified as off.

    Each cell's ``next_cut`` is the next threshold if that cell is the highest one classified as off.
    """
    log_power, count = col("x"), col("count")
    cells = values.groupBy("meter_id", "is_on", cell_index).agg(
        F.sum(count).alias("count"),
        F.sum(log_power * count).alias("sum"),
        F.min(log_power).alias("low"),
        F.max(log_power).alias("high"),
    )
    by_meter = Window.partitionBy("meter_id")
    cumulative = cumulative_window(by_meter.orderBy("is_on", "low"))
    off_count = F.sum("count").over(cumulative)
    off_sum = F.sum("sum").over(cumulative)
    on_mean = try_divide(
        F.sum("sum").over(by_meter) - off_sum, F.sum("count").over(by_meter) - off_count
    )
    return (
        cells.withColumns(
            {
                "off_count": off_count,
                "next_cut": finite_or_null((off_sum / off_count + on_mean) / 2),
            }
        )
        .groupBy("meter_id")
        .agg(
            sort_array(
                collect_list(struct("off_count", "low", "high", "next_cut"))
            ).alias("cells"),
            count_if(~col("is_on")).cast("int").alias("off_cells"),
            F.sum("count").alias("reading_count"),
        )
    )


def _update_threshold(state: Column, _: Column) -> Column:
    """Run one step of the iteration, which stops when no whole cell is reclassified."""
    prev_off_cells = state["off_cells"]
    threshold = get("cells", prev_off_cells - 1)["next_cut"]

    def build_next_state(cells_below: Column) -> Column:
        in_cell = coalesce(get("cells", cells_below)["low"] <= threshold, lit(False))
        off_cells = when(
            in_cell & (cells_below < prev_off_cells), cells_below + 1
        ).otherwise(cells_below)
        status = (
            when(off_cells != prev_off_cells, "moving")
            .when(in_cell, "inside_cell")
            .otherwise("settled")
        )
        return struct(
            off_cells.alias("off_cells"), threshold.alias("cut"), status.alias("status")
        )

    return (
        when(state["status"] != "moving", state)
        .when(threshold.isNull(), state.withField("status", lit("settled")))
        .otherwise(
            let(
                size(F.filter("cells", lambda cell: cell["high"] <= threshold)),
                build_next_state,
            )
        )
    )


def _run_pass(values: DataFrame, cell_index: Column) -> tuple[DataFrame, int]:
    """Run one histogram pass. Return per-meter thresholds and on/off counts, and the number of unconverged meters."""
    initial_state = struct(
        "off_cells",
        lit(None).cast("double").alias("cut"),
        lit("moving").alias("status"),
    )
    off_count = coalesce(get("cells", col("state.off_cells") - 1)["off_count"], lit(0))
    # The threshold moves monotonically, so one step per cell is enough.
    result = (
        _build_histograms(values, cell_index)
        .withColumn("state", aggregate("cells", initial_state, _update_threshold))
        .select(
            "meter_id",
            "state.cut",
            (col("reading_count") - off_count).alias("on_count"),
            off_count.alias("off_count"),
            (col("state.status") == "inside_cell").alias("unsettled"),
        )
    )
    metrics = Observation()
    return (
        stage(result.observe(metrics, count_if("unsettled").alias("unsettled"))),
        metrics.get["unsettled"],
    )


def tune_thresholds(
    readings: DataFrame,
    settings: Settings = DEFAULTS,
    cells_per_unit: int = CELLS_PER_UNIT,
) -> DataFrame:
    """Compute each meter's threshold and the resulting counts of on- and off-readings, in at most two scans.

    A meter that is always on or always off keeps ``settings.on_threshold``. So does one with a power of NaN or
    infinity, which counts as on and leaves the on-readings without a finite mean. ``cells_per_unit`` trades
    the size of the first histograms against the number of passes and does not change the result.
    """
    log_power, cutoff = col("x"), col("cut")
    powers = readings.filter(isnotnull("pt")).select(
        "meter_id", "pt", log1p(greatest("pt", lit(0))).alias("x")
    )
    labelled = powers.withColumns(
        {"is_on": col("pt") > settings.on_threshold, "count": lit(1)}
    )
    result, unconverged_count = _run_pass(labelled, floor(log_power * cells_per_unit))
    pass_results, value_counts = [result], None
    while unconverged_count:
        cutoffs = result.filter("unsettled").select("meter_id", "cut")
        if value_counts is None:
            value_counts = stage(
                prefilter(powers, cutoffs, ["meter_id"], unconverged_count)
                .groupBy("meter_id", "x")
                .count()
            )
        labelled = (
            salted_lookup(value_counts, cutoffs, "meter_id", "x")
            .filter(cutoff.isNotNull())
            .withColumn("is_on", log_power > cutoff)
        )
        result, unconverged_count = _run_pass(
            labelled, floor(log(F.abs(log_power - cutoff)) * _REFINEMENT_FACTOR)
        )
        pass_results.append(result)

    threshold = coalesce(expm1("cut"), lit(float(settings.on_threshold))).alias(
        "threshold_watts"
    )
    converged = reduce(DataFrame.unionByName, pass_results).filter(~col("unsettled"))
    return converged.select("meter_id", threshold, "on_count", "off_count")
