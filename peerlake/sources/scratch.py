"""Intermediate tables in the cluster's shared checkpoint folder.

Jobs truncate their lineage by writing Parquet there. The data survives executor loss and, unlike a
checkpoint, gives Spark column pruning and accurate size statistics for planning downstream joins.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from peerlake.sources.files import TemporaryFolder

COMPRESSION = "zstd"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    with _folder_lock:
        return f"file:{_get_local_temp_folder().name}"


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="peerlake-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for output that has no explicit target."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit.

    Tables materialized outside a scope are retained, like checkpoints, because a lazy result may
    still read them.
    """
    with TemporaryFolder(spark, get_shared_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(
    df: DataFrame, partition_by: str | None = None, reader: SparkSession | None = None
) -> DataFrame:
    """Write `df` to a scratch table and read it back, using the `reader` session if given."""
    spark = reader or df.sparkSession
    path = _new_table_path(spark)
    df.write.parquet(path, partitionBy=partition_by, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it materialized."""
    path = _new_table_path(spark)
    with scratch_scope(spark):
        df = build()
        df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def _new_table_path(spark: SparkSession) -> str:
    return f"{_scope.get() or get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
