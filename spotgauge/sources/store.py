"""Parquet tables for incremental jobs, with atomic multi-table commits.

Overwriting Parquet in place can leave a table partially written if a job fails. Instead, every change goes to a new
folder and becomes visible only when a small versioned manifest listing the current folders is published. Tables with
a `date` column are partitioned by date, so a change touches only the affected partitions. Nothing is ever deleted.
A store supports one writer at a time.
"""

import bisect
import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from spotgauge.sources.files import Location

_UNDATED_PARTITION = "all"

# Maximum number of upserts that a table or date partition can accumulate before it is compacted.
_MAX_PENDING_UPSERTS = 16
# Tiered compaction fan-in: this many appended folders in one tier are merged into one folder in the next. Folder count
# and write amplification then grow only logarithmically with the number of appends.
_MERGE_WIDTH = 8


@dataclass(frozen=True)
class Table:
    """A table definition: its name, schema, upsert keys, and sort order within date-partitioned files."""

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


def get_distinct_dates(rows: DataFrame) -> list[dt.date]:
    """Return the sorted distinct values of `date`. Dates have low cardinality, so they are safe to collect."""
    return sorted(row.date for row in rows.select("date").distinct().collect())


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


class Store:
    """The latest committed snapshot of the tables under a path, plus this instance's uncommitted changes."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)
        self.version = self._last_version()
        manifest = self._manifest(self.version).read_json() if self.version else {}
        self._folders: dict[str, dict[str, list[str]]] = manifest.get("folders", {})
        self._appends: dict[str, dict[str, int]] = manifest.get("appends", {})
        self.last_batch: int = manifest.get("last_batch", -1)

    def dates(self, table: Table) -> list[dt.date]:
        """Return the dates of all written partitions, including empty ones."""
        return sorted(map(dt.date.fromisoformat, self._folders.get(table.name, {})))

    def read(
        self, table: Table, dates: Iterable[dt.date | str] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the partitions for `dates`."""
        partitions = self._folders.get(table.name, {})
        selected_partitions = [
            partitions.get(str(date), [])
            for date in (partitions if dates is None else dates)
        ]
        if not any(selected_partitions):
            return create_empty_df(self._spark, table.schema)
        df = self._read_folders(
            table, [folder for folders in selected_partitions for folder in folders]
        )
        if table.keys and max(map(len, selected_partitions)) > 1:
            latest_version = F.max("version").over(Window.partitionBy(*table.keys))
            df = df.withColumn("newest", latest_version).where(
                col("version") == col("newest")
            )
        return df.select(*table.columns)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table without keys, applying tiered compaction to each partition's newest folders."""
        append_counts = self._appends.setdefault(table.name, {})
        folders_to_compact = []
        for date in self._add(table, rows):
            append_counts[date] = count = append_counts.get(date, 0) + 1
            num_to_compact = 1
            while count % _MERGE_WIDTH == 0:
                count = count // _MERGE_WIDTH
                num_to_compact = num_to_compact + _MERGE_WIDTH - 1
            if num_to_compact > 1:
                folders_to_compact += self._folders[table.name][date][-num_to_compact:]
                del self._folders[table.name][date][-num_to_compact:]
        if folders_to_compact:
            self._add(table, self._read_folders(table, folders_to_compact))

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        dates: Iterable[dt.date | str] | None = None,
    ) -> None:
        """Replace the whole table, or the partitions for `dates`, with `rows`."""
        partitions = (
            {}
            if dates is None
            else self._folders.get(table.name, {}) | {str(date): [] for date in dates}
        )
        self._folders[table.name] = partitions | {
            date: [folder] for date, folder in self._write(table, rows).items()
        }

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert `rows`, superseding rows with the same keys from earlier commits. A key's date must not change.

        Uses merge-on-read: only `rows` are written, and reads filter out superseded rows until enough upserts
        accumulate to trigger compaction.
        """
        self._add(table, rows)
        to_compact = [
            date
            for date, folders in self._folders[table.name].items()
            if len(folders) > _MAX_PENDING_UPSERTS
        ]
        if to_compact:
            self.replace(table, self.read(table, to_compact), to_compact)

    def commit(self, batch_id: int | None = None) -> None:
        """Commit all changes atomically. Streaming jobs pass their batch ID so that they can detect replays."""
        self.version += 1
        self.last_batch = self.last_batch if batch_id is None else batch_id
        manifest = {
            "last_batch": self.last_batch,
            "folders": self._folders,
            "appends": self._appends,
        }
        self._manifest(self.version).create_json(manifest)

    def _manifest(self, version: int) -> Location:
        return self._root / f"manifests/{version:010d}.json"

    def _last_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search scales to long-running streams."""
        upper_bound = 1
        while self._manifest(upper_bound).exists():
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._manifest(version).exists(),
        )

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        paths = (f"{self._root.path}/{folder}" for folder in folders)
        return self._spark.read.schema(f"{table.schema}, version bigint").parquet(
            *paths
        )

    def _add(self, table: Table, rows: DataFrame) -> list[str]:
        """Write `rows` to new folders, append each to its partition's folder list, and return the affected dates."""
        partitions = self._folders.setdefault(table.name, {})
        new_folders = self._write(table, rows)
        for date, folder in new_folders.items():
            partitions.setdefault(date, []).append(folder)
        return list(new_folders)

    def _write(self, table: Table, rows: DataFrame) -> dict[str, str]:
        folder = f"{table.name}/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        target = self._root / folder
        rows = rows.select(
            *table.columns, lit(self.version + 1).cast("long").alias("version")
        )
        if "date" not in table.columns:
            rows.write.parquet(target.path)
            return {_UNDATED_PARTITION: folder}
        rebalanced_df = rows.withColumn("day", col("date")).hint("rebalance", "day")
        rebalanced_df.sortWithinPartitions("day", *table.sorted_by).write.partitionBy(
            "day"
        ).parquet(target.path)
        return {
            name.removeprefix("day="): f"{folder}/{name}" for name in target.names()
        }
