"""The streaming source for the live price feed, and the base class for jobs that consume it."""

import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spotgauge.operators.skew import task_count
from spotgauge.session import session_options
from spotgauge.sources.files import Location
from spotgauge.sources.scratch import materialize, create_scratch_folder, scratch_scope
from spotgauge.sources.store import Store, create_empty_df
from spotgauge.sources.tables import PRICE_FEED

# RocksDB keeps message IDs off-heap, and changelog checkpoints scale with batch size rather than state size.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SOURCE_POSITION_COLUMNS = ("file_path", "row_index")


@dataclass(frozen=True)
class Feed:
    """A landing folder where a collector writes Parquet files, usually of price messages. Files are read oldest first.

    Most jobs keep every message ID in state, so files may arrive out of order and late messages are never dropped.
    """

    folder: str
    files_per_batch: int = 1000

    @classmethod
    def replay(
        cls, spark: SparkSession, recording_path: str, num_batches: int = 3
    ) -> Self:
        """Replay a recorded feed table, unchanged, as several batches of files containing consecutive messages."""
        df = PRICE_FEED.read(spark, recording_path)
        return cls.of(
            df.select("*", "_metadata.file_path", "_metadata.row_index"),
            _SOURCE_POSITION_COLUMNS,
            num_batches,
        )

    @classmethod
    def of(cls, df: DataFrame, order_cols: Sequence[str], num_batches: int = 3) -> Self:
        """Create a feed from stored rows, range-partitioned by `order_cols` into several batches of files."""
        spark = df.sparkSession
        folder = Location(spark, create_scratch_folder(spark, "replay")) / "feed"
        files_per_batch = task_count(spark, df.count() // num_batches)
        df.repartitionByRange(num_batches * files_per_batch, *order_cols).drop(
            *_SOURCE_POSITION_COLUMNS
        ).write.parquet(folder.path)
        for mtime_seconds, name in enumerate(
            folder.names(), int(time.time()) - num_batches * files_per_batch
        ):
            (folder / name).set_modified_millis(1000 * mtime_seconds)
        return cls(folder.path, files_per_batch)

    def batches(self, spark: SparkSession) -> Iterator[list[str]]:
        """Return the current file paths in batches, sorted by name, for non-streaming jobs."""
        paths = (
            f"{self.folder}/{name}" for name in Location(spark, self.folder).names()
        )
        return map(list, batched(paths, self.files_per_batch))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        # With the default `maxFileAge`, Spark skips files more than a week older than the newest one.
        options = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        return spark.readStream.schema(schema).options(**options).parquet(self.folder)


class FeedJob(ABC):
    """Base class for streaming queries that incrementally update tables under an output location.

    Offsets and state are checkpointed in `progress`. Each micro-batch updates the store in `tables` in a single commit
    tagged with its batch ID. Restarting the job with the same output resumes it with exactly-once semantics.
    """

    source_schema = PRICE_FEED.schema
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def transform(self, messages_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def save(self, batch_df: DataFrame, store: Store) -> None:
        """Apply one micro-batch of `transform`'s output to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results committed so far."""

    def store(self) -> Store:
        return Store(self.spark, f"{self.output}/tables")

    def start(
        self,
        feed: Feed,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "1 minute") or, if omitted, processing available files.

        `state_partitions` defaults to the session's shuffle partitions and cannot change after the job's first start.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(feed.read(self.spark, self.source_schema))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/progress")
            .foreachBatch(self._commit_batch)
            .trigger(**trigger)
        )
        shuffle_options = (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        with session_options(self.spark, _STATE_OPTIONS | shuffle_options):
            return writer.start()

    def catch_up(self, feed: Feed, state_partitions: int | None = None) -> DataFrame:
        """Process all available files, stop, and return the result."""
        self.start(feed, state_partitions=state_partitions).awaitTermination()
        return self.result()

    def _commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Materializing the batch runs its stateful operators exactly once, which Spark requires even on replay.
            # The union moves it from the stream's cloned session, where AQE is disabled, to the job's session.
            materialized_df = materialize(
                create_empty_df(self.spark, batch_df.schema).unionByName(batch_df)
            )
            store = self.store()
            if batch_id < store.last_batch:
                raise RuntimeError(
                    f"The saved progress under {self.output} is older than its tables"
                )
            if batch_id > store.last_batch:
                self.save(materialized_df, store)
                store.commit(batch_id)
