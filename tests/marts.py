"""Helpers for tests of jobs that maintain a mart."""

import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from wattloom.operators import rollups, snapshots
from wattloom.settings import DEFAULTS
from wattloom.sources import folders
from wattloom.sources.mart import DAILY, DAY_COUNTERS, FIVE_MINUTE, HOURLY, MONTHLY
from wattloom.sources.parquet_mart import ParquetMart
from wattloom.sources.partitions import PartitionedTable


class FailingMart(ParquetMart):
    """A mart that raises ``OSError`` on upserts to the configured ``table``."""

    table = None

    def upsert(self, table, df, days):
        if table is self.table:
            raise OSError("stopped for the test")
        return super().upsert(table, df, days)


@contextmanager
def stopping_mid_swap(table_path: str):
    """Make a write to ``table_path`` fail after deleting the old partitions but before writing the new ones."""
    original_overwrite = folders.overwrite_partitions

    def delete_partitions_and_fail(df, path, *partition_cols):
        if path != table_path:
            return original_overwrite(df, path, *partition_cols)
        for partition in df.select(*partition_cols).distinct().collect():
            shutil.rmtree(
                Path(path, *map("{}={}".format, partition_cols, partition)),
                ignore_errors=True,
            )
        raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(folders, "overwrite_partitions", delete_partitions_and_fail)
        yield


@contextmanager
def meanwhile(other_job):
    """Simulate concurrency by running ``other_job`` to completion right after the first write stages its rows."""
    list_staged = PartitionedTable._partitions_in
    pending_jobs = [other_job]

    def run_job_then_list_staged(table, root):
        if pending_jobs:
            pending_jobs.pop()()
        return list_staged(table, root)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PartitionedTable, "_partitions_in", run_job_then_list_staged)
        yield
    assert not pending_jobs


def data_files(directory: Path) -> dict[Path, int]:
    """Map each Parquet file under ``directory`` to its modification time in nanoseconds."""
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def assert_mart_matches_full_recompute(mart, readings_df, settings=DEFAULTS):
    """Assert that the five aggregate tables match a full recompute from ``readings_df``."""
    daily_df = rollups.daily_from_readings(readings_df, settings)
    assert_same_rows(
        mart.read(FIVE_MINUTE), rollups.five_minute_rollup(readings_df, settings)
    )
    assert_same_rows(mart.read(HOURLY), rollups.hourly_rollup(readings_df, settings))
    assert_same_rows(
        mart.read(DAY_COUNTERS), snapshots.day_counters(readings_df, settings)
    )
    assert_same_rows(mart.read(DAILY), daily_df)
    assert_same_rows(mart.read(MONTHLY), rollups.monthly_rollup(daily_df, settings))
