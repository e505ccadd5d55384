"""Streaming query runners and exactly-once table sinks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from wattloom.functions import periods
from wattloom.session import configured
from wattloom.sources import folders
from wattloom.streaming.progress import StreamReport, follow

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _run(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_location: str
) -> StreamReport:
    """Run a query, defaulting to the RocksDB state store because the state for a large backlog can exceed the heap."""
    with configured(
        spark,
        STATE_STORE_PROVIDER_KEY,
        spark.conf.get(STATE_STORE_PROVIDER_KEY, None) or ROCKSDB_PROVIDER,
    ):
        query = writer.option("checkpointLocation", checkpoint_location).start()
    return follow(spark, query, checkpoint_location)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_location: str
) -> StreamReport:
    """Process all available data, then stop. The next call with the same checkpoint resumes from there."""
    return _run(spark, writer.trigger(availableNow=True), checkpoint_location)


def run_at_interval(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_location: str,
    every: timedelta,
) -> StreamReport:
    """Run a query with a processing-time trigger until it is stopped or fails."""
    return _run(
        spark,
        writer.trigger(processingTime=f"{periods.micros(every)} microseconds"),
        checkpoint_location,
    )


def append_to_parquet(df: DataFrame, path: str) -> DataStreamWriter:
    """Append a stream to a Parquet table. The sink's metadata log hides files from uncommitted batches."""
    return df.writeStream.outputMode("append").format("parquet").option("path", path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store a micro-batch in a partition of its own, so that a replay replaces its rows instead of adding them."""
    folders.overwrite_partitions(
        df.withColumn("batch_id", lit(batch_id)), path, "batch_id"
    )
