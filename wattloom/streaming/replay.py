"""Replay historical readings through a streaming job, for backfills and backtests."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from wattloom.session import (
    PARTITIONS_SETTING,
    configured,
    new_scratch_path,
    shuffle_partitions,
)
from wattloom.sources import folders
from wattloom.streaming.progress import StreamReport
from wattloom.streaming.sinks import run_available_now

# A micro-batch gets about this many readings per shuffle partition, in files small enough to distribute evenly.
READINGS_PER_TASK = 2_000_000
READINGS_PER_FILE = 250_000


def _assign_time_buckets(readings: DataFrame, num_buckets: int) -> DataFrame:
    """Assign readings to time buckets (``stretch``) with similar row counts. Equal timestamps share a bucket."""
    with_micros = readings.withColumn("position", unix_micros("time").cast("double"))
    probabilities = [i / num_buckets for i in range(num_buckets)]
    lower_bounds = sorted(
        set(with_micros.approxQuantile("position", probabilities, 0.05 / num_buckets))
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *lower_bounds, math.inf],
        inputCol="position",
        outputCol="stretch",
    )
    bucket_id = greatest(col("stretch").cast("int") - 1, lit(0))
    return (
        bucketizer.transform(with_micros)
        .withColumn("stretch", bucket_id)
        .drop("position")
    )


def replay(
    readings: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    min_batches: int = 2,
) -> StreamReport:
    """Run ``job`` to completion on a stream of ``readings`` in event-time order.

    The files of a stored table are in no particular order, so streaming them a few at a time would push most readings
    behind the watermark, and streaming them all at once would open every window together. Instead, consecutive time
    buckets with similar row counts are moved to a landing folder, and the job resumes from its checkpoint after each.
    """
    spark = readings.sparkSession
    row_count = readings.count()
    num_batches = max(
        min_batches,
        math.ceil(row_count / (READINGS_PER_TASK * shuffle_partitions(spark))),
    )
    bucketed_readings = _assign_time_buckets(readings, num_batches)

    scratch_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    landing_dir = f"{scratch_dir}/landing"
    bucketed_readings.write.option("maxRecordsPerFile", READINGS_PER_FILE).partitionBy(
        "stretch"
    ).parquet(staging_dir)

    # Spark never coalesces streaming state partitions, so cap the partition count for small inputs.
    max_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // READINGS_PER_FILE
    )
    report = StreamReport()
    with configured(
        spark, PARTITIONS_SETTING, min(shuffle_partitions(spark), max_partitions)
    ):
        for bucket_id in range(num_batches):
            if folders.exists(spark, f"{staging_dir}/stretch={bucket_id}"):
                folders.move(
                    spark,
                    f"{staging_dir}/stretch={bucket_id}",
                    f"{landing_dir}/{bucket_id}",
                )
            stream = spark.readStream.schema(readings.schema).parquet(
                f"{landing_dir}/*"
            )
            report += run_available_now(spark, job(stream), f"{scratch_dir}/checkpoint")
    return report
