"""Scratch storage for intermediate results in the cluster's shared folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spotgauge.sources.files import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(TemporaryFolder(spark, tempfile.gettempdir(), "session").path)
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable checkpointing to the shared folder so that iterative MLlib algorithms can truncate their lineage."""
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the enclosing `scratch_scope`, or else the application, exits."""
    return _create_temp_folder(spark, label).path


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_shared_folder(spark), label)
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within a `with` block or decorated job when it exits."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, *apart_by: str) -> DataFrame:
    """Compute `rows` once and truncate its lineage by writing it to Parquet, which lets later reads prune columns.

    The output is partitioned by the flag columns `apart_by`, which move to the end of the schema. Filters on them
    benefit from partition pruning.
    """
    return _stored(rows, _create_temp_folder(rows.sparkSession, "stage"), *apart_by)


def _stored(rows: DataFrame, folder: TemporaryFolder, *apart_by: str) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path, partitionBy=list(apart_by) or None)
    return folder.spark.read.schema(rows.schema).parquet(path)


class IterationCheckpoint:
    """Checkpoints the state of an iterative algorithm, keeping only the latest state on disk.

    `rows` reads the latest state in `spark`, so a query plan can be built once and reused in every iteration. Spark
    reuses what it has computed for a DataFrame, so each iteration must run a new one, such as a `select` on that plan.
    """

    def __init__(self, spark: SparkSession, initial_df: DataFrame):
        self._spark = spark
        self._parent = create_scratch_folder(spark, "states")
        self._latest = self._written(initial_df)
        self.rows = spark.read.schema(initial_df.schema).parquet(
            self._parent, recursiveFileLookup=True
        )
        self._view = f"spotgauge_relay_{uuid.uuid4().hex}"
        self.rows.createTempView(self._view)

    def advance(self, rows: DataFrame) -> None:
        """Replace the current state with `rows`, which may be derived from it."""
        previous_folder, self._latest = self._latest, self._written(rows)
        previous_folder.remove()
        self._spark.catalog.refreshTable(self._view)

    def _written(self, rows: DataFrame) -> TemporaryFolder:
        folder = TemporaryFolder(self._spark, self._parent, "state")
        rows.write.parquet(f"{folder.path}/rows")
        return folder
