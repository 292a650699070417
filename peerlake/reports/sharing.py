"""Cache intermediate results that are shared by reports running together."""

import threading
from collections.abc import Callable, Hashable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.sources.scratch import materialize
from peerlake.sources.tables import Tables

Step = Callable[..., DataFrame]


class SharingTables(Tables):
    """Tables that cache shared steps for a multi-report run. Use within one `scratch_scope`."""

    def __init__(self, tables: Tables):
        super().__init__(tables.spark, tables.contents)
        self._reader = _create_task_per_file_session(tables.spark)
        self._written: dict[Hashable, DataFrame] = {}
        self._locks: dict[Hashable, threading.Lock] = {}
        self._choosing_lock = threading.Lock()

    def once(self, key: Hashable, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the cached result for `key`. The first caller materializes it while others wait."""
        with self._choosing_lock:
            lock = self._locks.setdefault(key, threading.Lock())
        with lock:
            if key not in self._written:
                self._written[key] = materialize(build(), reader=self._reader)
            return self._written[key]


def cached_step(group_by: Sequence[str] = ()) -> Callable[[Step], Step]:
    """Decorate a function of `Tables` and any settings so that `SharingTables` computes it once.

    With plain `Tables`, the step stays in its report's query plan and is not materialized.

    Args:
        group_by: Columns to pre-aggregate by before materializing. Only valid if the reports use
            the remaining columns solely in sums.
    """

    def pre_aggregate(df: DataFrame) -> DataFrame:
        if not group_by:
            return df
        sums = [F.sum(name).alias(name) for name in df.columns if name not in group_by]
        return df.groupBy(*group_by).agg(*sums)

    def decorator(step: Step) -> Step:
        @wraps(step)
        def wrapper(tables: Tables, *settings: Hashable) -> DataFrame:
            if not isinstance(tables, SharingTables):
                return step(tables, *settings)
            return tables.once(
                (step, settings), lambda: pre_aggregate(step(tables, *settings))
            )

        return wrapper

    return decorator


def _create_task_per_file_session(spark: SparkSession) -> SparkSession:
    """Clone the session and configure it to read each file in a separate task.

    Each task reading a cached step then gets the output of one write task. Coalescing small files
    would produce larger partitions than if the step had stayed in its report's query plan.
    """
    reader = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    reader.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    return reader
