"""Group meters that share collectors and therefore tend to have simultaneous outages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit

from wattloom.operators.components import find_component_roots
from wattloom.operators.joins import with_group_aggregates
from wattloom.session import stage


def find_connected_meters(readings: DataFrame) -> DataFrame:
    """Assign each meter to its connected component in the graph of shared logging sessions.

    ``group_id`` is the component's minimum ``meter_id``. Each meter in a session is linked to the session's minimum
    ``meter_id`` (its hub) rather than to every other meter, so a session adds only one edge per meter.
    """
    memberships = stage(readings.select("meter_id", "session_id").distinct())
    hub_agg = {"hub": (F.min, "meter_id")}
    edges = stage(
        with_group_aggregates(
            memberships.dropna(), "session_id", hub_agg, spread_by="meter_id"
        ).drop("session_id")
    )
    roots = find_component_roots(edges, "meter_id", "hub").withColumnRenamed(
        "node", "meter_id"
    )

    # Count each session only at its hub to avoid double counting.
    meters = (
        edges.unionByName(
            memberships.filter(isnull("session_id")).select("meter_id"),
            allowMissingColumns=True,
        )
        .groupBy("meter_id")
        .agg(count_if(col("meter_id") == col("hub")).alias("sessions"))
        .join(roots, "meter_id", "left")
        .withColumn("group_id", coalesce("root", "meter_id"))
    )
    group_aggs = {"group_size": (F.sum, lit(1)), "group_sessions": (F.sum, "sessions")}
    return with_group_aggregates(
        meters, "group_id", group_aggs, spread_by="meter_id"
    ).select("meter_id", "group_id", *group_aggs)
