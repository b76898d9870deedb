"""Distribute this package to the executors for the few steps that run Python inside tasks."""

import io
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from spotgauge.sources.files import TemporaryFolder
from spotgauge.sources.scratch import get_shared_folder

_PACKAGE = Path(__file__).parent
_shipped_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so tasks can import it without installing it."""
    context = spark.sparkContext
    # A package imported from an archive was submitted with `--py-files` and is already on the executors.
    if context in _shipped_contexts or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    zip_path = (
        TemporaryFolder(spark, get_shared_folder(spark), "code")
        / f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    )
    zip_path.create(zip_buffer.getvalue())
    context.addPyFile(zip_path.uri)
    _shipped_contexts.add(context)
