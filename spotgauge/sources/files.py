"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import json
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toUri().toString()

    @property
    def absolute(self) -> str:
        """The fully qualified path. Unlike `uri`, it is not percent-encoded."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, excluding hidden and metadata files."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def set_modified_millis(self, millis: int) -> None:
        self._fs.setTimes(self._path, millis, -1)

    def read_json(self) -> dict:
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, document: dict) -> None:
        self.create(json.dumps(document, indent=2).encode())

    def create(self, content: bytes) -> None:
        """Create a new file by renaming a temporary file into place, so readers never see a partial write."""
        temp_file = (
            Location(self.spark, self._path.getParent().toString())
            / f".{uuid.uuid4().hex}.draft"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(
                f"{self.path} was written by another run in the meantime"
            )


class TemporaryFolder(Location):
    """A new, randomly named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/spotgauge-{label}-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
