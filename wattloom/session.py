"""Spark session helpers and shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# These settings do not affect results. They keep files small and prunable by time, enable checkpoint cleanup, and
# reduce planning time for wide tables: one run of the rollup job generates more classes than Spark caches by default.
# Listing a few months of daily partitions is also faster on the driver than in a separate Spark job.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    app_name: str = "wattloom", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_CONF, **(conf or {})})
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, setting: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def expose_package_to_workers(spark: SparkSession) -> None:
    """Add this package's location to the workers' ``PYTHONPATH``, so a checkout runs without being installed."""
    environment = spark.sparkContext.environment
    source_root = str(Path(__file__).resolve().parents[1])
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if source_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, source_root])


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which is the best available proxy for cluster size."""
    return int(spark.conf.get(PARTITIONS_SETTING))


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wattloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_folder(spark)}/wattloom-{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a checkpoint, so they are unaffected when their source tables are rewritten."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    Unlike a checkpoint, a staged table has size statistics, so join plans do not degrade as a loop iterates.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    staged = spark.read.schema(rows.schema).parquet(path)
    _staged_paths[staged] = path
    return staged


def discard(staged: DataFrame) -> None:
    """Delete the files of a table returned by :func:`stage`. Call this only after its last use."""
    spark = staged.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_staged_paths.pop(staged))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def staging() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a wrapper around :func:`stage` whose staged tables are all deleted on exit."""
    with ExitStack() as cleanup:

        def stage_with_cleanup(rows: DataFrame) -> DataFrame:
            staged = stage(rows)
            cleanup.callback(discard, staged)
            return staged

        yield stage_with_cleanup


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all to finish before returning or raising."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
