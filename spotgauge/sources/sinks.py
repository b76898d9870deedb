"""Output sinks for batch jobs.

Each run writes its datasets to the next numbered folder under the job's output location, then writes a completion
marker. Once the marker exists, the run supersedes earlier runs for all readers. A run's datasets are therefore
published atomically, a failed run leaves the previous results current, and no file is ever overwritten.
"""

import datetime as dt
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from spotgauge.concurrency import run_concurrently
from spotgauge.sources.files import Location
from spotgauge.sources.tables import Paths, to_path_list

_RUN_FOLDER_PATTERN = re.compile(r"run-([0-9]+)")
_COMPLETION_MARKER = "finished.json"

# RFC 4180 quoting. Leading and trailing whitespace in names is preserved on both read and write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class OutputFolder:
    """A folder of named datasets."""

    folder: Location

    def path(self, name: str) -> str:
        return f"{self.folder.path}/{name}"

    def table(self, name: str, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Write a Parquet table, optionally partitioned by `partition_cols`, and read it back."""
        # Rebalancing avoids small files while still splitting partitions that are too large for one task.
        rebalanced_df = df.hint("rebalance", *partition_cols) if partition_cols else df
        rebalanced_df.write.partitionBy(*partition_cols).parquet(self.path(name))
        return (
            df.sparkSession.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def csv(self, name: str, df: DataFrame) -> None:
        """Write CSV files with a header, each sorted by all columns, for spreadsheets and other tools."""
        df.sortWithinPartitions(*df.columns).write.options(**_CSV_OPTIONS).csv(
            self.path(name)
        )

    def report(self, name: str, df: DataFrame) -> None:
        """Write one JSON document per row."""
        df.write.option("ignoreNullFields", False).json(self.path(name))

    def read_report(self, name: str, schema: str) -> DataFrame:
        """Read the report fields listed in `schema`."""
        return self.folder.spark.read.schema(schema).json(self.path(name))

    def reports(self, **reports: DataFrame) -> None:
        run_concurrently(
            self.folder.spark,
            *(partial(self.report, name, df) for name, df in reports.items()),
        )

    def daily(self, df: DataFrame) -> DataFrame:
        """Write daily results to the month-partitioned `daily` table and to `daily_csv`; return the stored table."""
        stored_df = self.daily_table(df)
        self.csv("daily_csv", stored_df)
        return stored_df

    def daily_table(self, df: DataFrame) -> DataFrame:
        return self.table(
            "daily", df.withColumn("month", trunc("date", "month")), "month"
        ).drop("month")

    def read_daily(self, schema: str, date: dt.date | None = None) -> DataFrame:
        """Read the `daily` table. If `date` is given, filter to it and scan only that month's partition."""
        df = self.folder.spark.read.schema(f"{schema}, month date").parquet(
            self.path("daily")
        )
        if date:
            df = df.where((col("month") == date.replace(day=1)) & (col("date") == date))
        return df.drop("month")


def _list_runs(location: Location) -> dict[int, str]:
    return {
        int(match[1]): name
        for name in location.names()
        if (match := _RUN_FOLDER_PATTERN.fullmatch(name))
    }


@contextmanager
def replacing_output(spark: SparkSession, path: str) -> Iterator[OutputFolder]:
    """Yield a new run folder under `path`, which becomes the current output if the `with` block succeeds."""
    location = Location(spark, path)
    folder = location / f"run-{max(_list_runs(location), default=0) + 1:06d}"
    yield OutputFolder(folder)
    (folder / _COMPLETION_MARKER).create_json(
        {"finished_at": dt.datetime.now(dt.UTC).isoformat()}
    )


def list_completed_outputs(spark: SparkSession, path: str) -> Iterator[OutputFolder]:
    """Return the completed runs under `path`, newest first."""
    location = Location(spark, path)
    folders = (
        location / name
        for _, name in sorted(_list_runs(location).items(), reverse=True)
    )
    return (
        OutputFolder(folder)
        for folder in folders
        if (folder / _COMPLETION_MARKER).exists()
    )


def get_current_output(spark: SparkSession, path: str) -> OutputFolder:
    """Return the latest completed run under `path`."""
    for output in list_completed_outputs(spark, path):
        return output
    raise FileNotFoundError(f"No run has finished under {path}")


def read_csv(spark: SparkSession, paths: Paths, schema: str) -> DataFrame:
    """Read files written by `OutputFolder.csv`, failing on any header or value that does not match the schema."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # With any non-empty `nullValue`, an unquoted empty field is read as null and a quoted one as an empty string.
    return reader.csv(to_path_list(paths), nullValue="\0")
