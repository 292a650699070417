"""Distribute this package to the Python workers, so executors do not need it installed."""

import io
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from peerlake.sources.files import Location
from peerlake.sources.scratch import new_scratch_path

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source to the shared scratch folder and add it once per SparkContext."""
    if spark.sparkContext in _contexts_with_package:
        return
    package = files("peerlake")
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(package, package.name):
            archive.writestr(name, source)
    path = f"{new_scratch_path(spark, package.name)}.zip"
    Location(spark, path).create(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
