"""Parquet folders bucketed by key, so that downstream windows and joins on that key avoid a shuffle.

Spark only tracks bucketing in its catalog. A folder is registered as an external table just long enough to write or
open it, so any later session can read it, with or without a metastore. Dropping the table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spotgauge.sources.files import Location


def max_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))


@dataclass(frozen=True)
class BucketSpec:
    """Rows are hashed by `keys` into `count` buckets, and each file is sorted by the keys and then by `order`."""

    count: int
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket keys so that each bucket is written as a single file."""
        return df.repartition(self.count, *self.keys)

    def write(
        self, repartitioned_df: DataFrame, parent: str, folder: str, **options: object
    ) -> None:
        """Write a new bucketed folder, passing `options` to the Parquet writer."""
        writer = (
            repartitioned_df.write.options(**options)
            .bucketBy(self.count, *self.keys)
            .sortBy(*self.keys, *self.order)
        )
        with _temporary_table_name(repartitioned_df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                path=_qualify_path(repartitioned_df.sparkSession, parent, folder),
            )

    def read(
        self, spark: SparkSession, schema: str, parent: str, folders: Sequence[str]
    ) -> DataFrame:
        """Read one or more bucketed folders as a single table with one partition per bucket."""
        bucket_cols = ", ".join(self.keys)
        sort_cols = ", ".join((*self.keys, *self.order))
        bucket_clause = f"CLUSTERED BY ({bucket_cols}) SORTED BY ({sort_cols}) INTO {self.count} BUCKETS"
        location = (
            _qualify_path(spark, parent, f"{{{','.join(folders)}}}")
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(table_name)


def _qualify_path(spark: SparkSession, parent: str, name: str) -> str:
    """Return a fully qualified path, since the catalog resolves relative paths against the warehouse directory."""
    return f"{Location(spark, parent).absolute}/{name}"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spotgauge_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
