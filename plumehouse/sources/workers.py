"""Helpers for Python code running on executors: package distribution and direct access to shared storage."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession

from plumehouse.sources.filesystem import HadoopPath
from plumehouse.sources.scratch import create_scratch_folder

_PACKAGE = __name__.partition(".")[0]
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_distribution_lock = threading.Lock()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so it needn't be installed there. Runs only once per application."""
    with _distribution_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, module in _modules(files(_PACKAGE), _PACKAGE):
                archive.writestr(name, module.read_bytes())
        zip_path = HadoopPath(
            spark, f"{create_scratch_folder(spark, 'library')}/{_PACKAGE}-modules.zip"
        )
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.uri())
        _contexts_with_package.add(spark.sparkContext)


def resolve_arrow_path(folder_uri: str, key: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a file under ``folder_uri``. ``key`` is appended without URI parsing."""
    scheme, colon, rest = folder_uri.partition(":")
    filesystem, folder = FileSystem.from_uri(
        _ARROW_SCHEMES.get(scheme, scheme) + colon + rest
    )
    return filesystem, f"{folder.rstrip('/')}/{key}"


def _modules(folder: Traversable, prefix: str) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
