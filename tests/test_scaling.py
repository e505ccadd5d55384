"""Tests for query plan properties that determine scalability on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    rand,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tests.rows import at, hour, hours, reading, readings, values
from wattloom import session
from wattloom.analytics.sketches import power_percentiles
from wattloom.functions import periods
from wattloom.operators import joins
from wattloom.plans.rollup import compute_closed_buckets, get_pending_range
from wattloom.queries import (
    audit,
    counters,
    inspection,
    load,
    machines,
    models,
    quality,
    rollups,
    runtime,
)
from wattloom.queries.trial import reading_source
from wattloom.settings import HOUR
from wattloom.sources import folders
from wattloom.sources.mart import HOURLY
from wattloom.sources.parquet_mart import ParquetMart

RAW_READING_QUERIES = [
    rollups.agg_5min,
    rollups.agg_1h,
    rollups.agg_monthly,
    rollups.counter_daily,
    runtime.runtime_sessions,
    audit.boundary_snapshots,
    audit.energy_method_comparison,
    audit.snapshot_tolerance_sweep,
    counters.counter_reset_events,
    counters.gap_energy_from_counters,
    counters.interpolated_hourly_energy,
    counters.stuck_counters,
    inspection.latest_readings,
    load.fleet_load_curve,
    load.rolling_demand_peak,
    machines.runtime_threshold_sweep,
    machines.session_energy,
    models.machine_operating_states,
    quality.reading_quality_daily,
    quality.voltage_events,
]
ROWS = 60_000


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def shuffle_sizes(df: DataFrame) -> list[list[int]]:
    """Execute the query and return the partition sizes in bytes for each shuffle."""
    df.toArrow()
    sizes = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            sizes.append(list(node.mapStats().get().bytesByPartitionId()))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return sizes


@pytest.fixture(scope="module")
def lopsided_dir(spark, tmp_path_factory) -> str:
    """Write skewed readings: one meter, one day and frequent state changes. A third are duplicates of one row."""
    data_dir = tmp_path_factory.mktemp("lopsided")
    skewed_id = when(col("id") % 3 > 0, col("id")).otherwise(0)
    noise = pmod(xxhash64(skewed_id), 4000).cast("double")
    template_df = readings(spark, [reading("00:00")])
    columns = {name: lit(None).cast(dtype) for name, dtype in template_df.dtypes} | {
        "time": timestamp_micros(
            unix_micros(periods.instant(at("00:00")))
            + skewed_id * (86_400_000_000 // ROWS)
        ),
        "meter_id": lit("m"),
        "device_type": lit("energy"),
        "pt": noise - 2000,
        "ua": noise / 10,
        "impep": noise,
    }
    spark.range(ROWS).withColumns(columns).drop("id").write.parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    return str(data_dir)


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", 199)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", 8)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("query", RAW_READING_QUERIES, ids=lambda query: query.__name__)
def test_hot_meter_day_and_duplicates_do_not_skew_shuffles(spark, lopsided_dir, query):
    shuffles = shuffle_sizes(query(spark, lopsided_dir))
    assert shuffles
    for sizes in shuffles:
        is_preaggregated = max(sizes) < ROWS / 4
        assert is_preaggregated or max(sizes) < sum(sizes) / 6


@pytest.mark.parametrize("query", RAW_READING_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, sample_dir, capsys, query):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        get_query_plan(query(spark, sample_dir), capsys),
    )


def test_percentile_sketch_size_does_not_scale_with_row_count(spark):
    def measure_shuffle_bytes(row_count: int) -> int:
        columns = {
            "time": periods.instant(at("10:00")),
            "meter_id": lit("m"),
            "pt": rand(1),
        }
        [sizes] = shuffle_sizes(
            power_percentiles(
                spark.range(0, row_count, numPartitions=4).withColumns(columns)
            )
        )
        return sum(sizes)

    assert measure_shuffle_bytes(5_000_000) < 1.5 * measure_shuffle_bytes(500_000)


def test_daily_rollup_prunes_unused_gauge_columns(spark, sample_dir, capsys):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema.*", get_query_plan(rollups.agg_daily(spark, sample_dir), capsys)
        )
    )
    assert "uab:" in read_schemas and not re.search(
        r"\b(ubc|qa|pfb|session_id):", read_schemas
    )


def test_scheduled_run_pushes_down_time_filter_to_every_scan(
    spark, sample_dir, tmp_path, capsys
):
    source = reading_source(spark, sample_dir)
    pending_range = get_pending_range(
        source, ParquetMart(spark, str(tmp_path)), source.earliest() + 5 * HOUR
    )
    for change in compute_closed_buckets(pending_range):
        pushed_filters = re.findall(
            "PushedFilters.*", get_query_plan(change.rows, capsys)
        )
        assert pushed_filters and all(
            "GreaterThanOrEqual(time" in f and "LessThan(time" in f
            for f in pushed_filters
        )


def test_prefilter_broadcasts_only_below_its_limit(spark, capsys):
    df, keys_df = spark.range(10), spark.range(3)
    assert values(joins.prefilter(df, keys_df, ["id"], 3)) == [(0,), (1,), (2,)]
    assert "Broadcast" not in get_query_plan(
        joins.prefilter(df, keys_df, ["id"], joins.MAX_BROADCAST_KEYS + 1), capsys
    )


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    mart = ParquetMart(spark, str(tmp_path))
    mart.replace(HOURLY, hours(spark, [hour("10:00", 1.0), hour("08-05 10:00", 0.0)]))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        mart.replace(
            HOURLY, mart.read(HOURLY).withColumn("impep_delta", 5 / col("impep_delta"))
        )
    assert values(mart.read(HOURLY), "impep_delta") == [(0,), (1,)]


def test_intermediate_results_are_staged_in_shared_folder(spark):
    [file] = session.stage(spark.range(0, 1, numPartitions=1)).inputFiles()
    assert session.shared_folder(spark).removeprefix("file:") in file


def test_only_a_staged_table_can_be_discarded(spark):
    staged_df = session.stage(spark.range(0, 1, numPartitions=1))
    [file] = staged_df.inputFiles()
    with pytest.raises(KeyError):
        session.discard(spark.read.parquet(file))
    session.discard(staged_df)
    assert not folders.exists(spark, file)


@pytest.mark.usefixtures("many_partitions")
def test_salted_lookup_distributes_hot_key_and_keeps_unmatched_rows(spark):
    skewed_df = spark.range(ROWS).select(
        "id", when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    )
    lookup_df = spark.range(2).select(
        col("id").alias("key"), lit("found").alias("value")
    )
    with session.configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        joined_df = joins.salted_lookup(skewed_df, lookup_df, "key", "id")
        largest_shuffle = max(shuffle_sizes(joined_df), key=sum)
    assert max(largest_shuffle) < sum(largest_shuffle) / 20
    assert values(joined_df.groupBy("value").count()) == [
        ("found", ROWS // 3 + 1),
        (None, 2 * ROWS // 3 - 1),
    ]
