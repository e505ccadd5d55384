"""An append-only log of small records for job state, such as watermarks."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wattloom.sources import folders

Record = Mapping[str, Any]

_ENTRY_FILE = "entry.json"


class Journal:
    """A log of immutable records under ``path``, with unique, consecutive sequence numbers starting at 1.

    Each record is committed by renaming a directory. Unlike a file rename, this never replaces an existing record, on
    either HDFS or POSIX file systems. If two writers race for the same sequence number, exactly one succeeds.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def latest(self) -> tuple[int, Record]:
        """Return the latest sequence number and record, or ``(0, {})`` if there is none. Avoids a directory listing."""
        upper_bound = 1
        while self._taken(upper_bound):
            upper_bound *= 16
        seq_no = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda candidate: not self._taken(candidate),
        )
        return seq_no, self._entry(seq_no)["record"] if seq_no else {}

    def append(self, seq_no: int, record: Record) -> bool:
        """Commit a record at ``seq_no``, which must follow the last one read. Return False if another writer claimed it."""
        writer_id = uuid.uuid4().hex
        staging_dir = f"{self.path}/.draft-{writer_id}"
        entry = {"number": seq_no, "writer": writer_id, "record": record}
        folders.write_file(
            self.spark, f"{staging_dir}/{_ENTRY_FILE}", json.dumps(entry).encode()
        )
        try:
            folders.move(self.spark, staging_dir, f"{self.path}/{seq_no}")
        except OSError:
            if not self._taken(seq_no):
                raise
        return self._entry(seq_no)["writer"] == writer_id

    def history(self, fields: str) -> DataFrame:
        """Return one row per record, with its sequence ``number`` and the given ``fields``."""
        schema = f"number long, record struct<{fields}>"
        entries = folders.read_folders(self.spark, schema, [])
        if self._taken(1):
            entries = self.spark.read.schema(schema).json(
                self.path, recursiveFileLookup=True
            )
        return entries.select("number", "record.*")

    def _taken(self, seq_no: int) -> bool:
        return folders.exists(self.spark, f"{self.path}/{seq_no}")

    def _entry(self, seq_no: int) -> Record:
        return json.loads(
            folders.read_file(self.spark, f"{self.path}/{seq_no}/{_ENTRY_FILE}")
        )
