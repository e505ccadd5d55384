"""Read and write the gap worksheet as spreadsheet-compatible CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.schemas import WORKSHEET

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spreadsheets are limited to about a million rows. Multiline CSV is also not splittable, so one task reads each file.
ROWS_PER_FILE = 1_000_000


def read_worksheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a worksheet file or directory with all columns as strings. Cells may contain commas, quotes and newlines."""
    return (
        spark.read.schema(WORKSHEET).options(multiLine=True, **_CSV_OPTIONS).csv(path)
    )


def write_worksheet(df: DataFrame, output_dir: str) -> None:
    """Write worksheet rows to a new directory."""
    writer = df.select(*WORKSHEET.names).write.options(
        quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS
    )
    writer.csv(output_dir)
