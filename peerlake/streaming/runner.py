"""Stream incoming files into a store, committing each batch exactly once.

Events arrive up to weeks late and may be resent at any time, so no watermark could safely expire
a job's state. Most jobs therefore keep their state in stored tables rather than in Spark's
state store: each batch reads the rows for its keys and writes back those that changed.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from peerlake.operators.frames import create_local_df, union_by_name
from peerlake.operators.joins import deduplicate_against_history
from peerlake.schema import ALL_TABLES
from peerlake.session import STATE_STORE_CONFIG, session_settings
from peerlake.sources.files import Location
from peerlake.sources.scratch import materialize, scratch_scope
from peerlake.sources.store import Changes, Store, Upsert
from peerlake.sources.tables import Tables


@dataclass(frozen=True)
class Feed:
    """Source configuration for a streaming job.

    Attributes:
        feed_folder: Landing directory for Parquet files. If omitted, the job is
            backfilled by replaying the source table.
        files_per_batch: Maximum number of files from that directory per batch.
        replay_batches: Number of batches to split a replayed table into.
        poll_seconds: If positive, keep running and poll for new files at this interval. Otherwise
            stop once all available files have been processed.
    """

    feed_folder: str | None = None
    files_per_batch: int = 1_000
    replay_batches: int = 3
    poll_seconds: int = 0


BACKFILL = Feed()


@dataclass(frozen=True)
class BatchStats:
    """Statistics available for a batch without rescanning it.

    Attributes:
        size: Row count including duplicates, or None if not yet counted.
        bounds: Rows with the same min and max values as the batch for selected columns.
    """

    size: int | None
    bounds: DataFrame


class StreamJob:
    """A named streaming job and the store that holds its results, progress and checkpoint.

    Backfill and live progress are tracked separately, so a job can switch between the two modes
    unless it is `stateful`: Spark's streaming state is tied to its source.
    """

    def __init__(self, name: str, store: Store, feed: Feed, stateful: bool = False):
        self.name = name
        self.store = store
        self.feed = feed
        self.stateful = stateful
        mode, other_mode = (
            ("live", "backfill") if feed.feed_folder else ("backfill", "live")
        )
        if stateful and f"{name}.{other_mode}" in store.notes:
            raise ValueError(
                f"The state of {name} in this target belongs to its {other_mode} run."
            )
        self._progress = f"{name}.{mode}"
        self._high_mark = f"{name}.highest_key"

    def read(self, tables: Tables, table: str) -> DataFrame:
        """Read a table's feed as a stream with the table's declared schema."""
        input_dir, files_per_batch = self._folder(tables, table)
        return (
            self._reader(files_per_batch)
            .schema(ALL_TABLES[table].ddl)
            .parquet(input_dir)
        )

    def read_paths(self) -> DataFrame:
        """Stream the `path` of each file in `feed_folder`, at most `files_per_batch` per batch."""
        reader = self._reader(self.feed.files_per_batch).format("binaryFile")
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return reader.schema(schema).load(self.feed.feed_folder).select("path")

    def run(
        self, stream_df: DataFrame, handler: Callable[[DataFrame], Changes]
    ) -> None:
        """Pass each batch's new or changed rows to `handler` and commit the result with the batch id.

        On restart, Spark replays its last uncommitted batch. If the store already has that batch,
        it is still computed to restore any streaming state, but `handler` is not called again.
        """

        def commit_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > self.store.notes.get(self._progress, -1):
                changes = handler(batch_df)
                changes.setdefault("notes", {})[self._progress] = batch_id
                self.store.commit(**changes)

        self._for_each_batch(stream_df, commit_batch_once)

    def run_without_copies(
        self, stream_df: DataFrame, handler: Callable[[DataFrame], Changes]
    ) -> None:
        """Like `run`, but deduplicate across all batches so `handler` receives each `id` once."""
        store = self.store
        seen_table = f"{self.name}_seen_ids"

        def process_new_rows(batch_df: DataFrame) -> Changes:
            high_water_mark = store.notes.get(self._high_mark)
            new_df = (
                deduplicate_against_history(
                    batch_df, store.read(seen_table), "id", high_water_mark
                )
                if seen_table in store
                else batch_df.distinct()
            )
            new_df = materialize(new_df)
            changes = handler(new_df)
            changes.setdefault("append", {})[seen_table] = new_df.select("id")
            if high_water_mark is not None or seen_table not in store:
                high_water_mark = new_df.agg(
                    F.greatest(F.max("id"), F.lit(high_water_mark))
                ).first()[0]
            return changes | {"notes": {self._high_mark: high_water_mark}}

        self.run(stream_df, process_new_rows)

    def run_in_order(
        self,
        tables: Tables,
        table: str,
        handler: Callable[[DataFrame, BatchStats], Changes],
        history_tables: Sequence[str],
        condition: Column | str = "true",
        with_copies: bool = False,
        bounded: Sequence[str] = (),
    ) -> None:
        """Pass a table's distinct rows to `handler` in batches of ascending key ranges.

        All pending files are read together and split by key, so file names and timestamps do not
        matter. Each commit records the highest key processed as a high-water mark. A row arriving
        at or below that mark is a duplicate if its key is in one of the store's `history_tables`.
        Otherwise it is too late to process in order and is quarantined in `<name>_out_of_order`.

        Set `with_copies` if `handler` does its own deduplication, to avoid an extra shuffle and
        write. The pass that finds the range boundaries also provides each batch's `BatchStats`,
        with bounds for the key and the `bounded` columns.
        """
        store, spec = self.store, ALL_TABLES[table]
        key = F.col(spec.key)
        stats_columns = [spec.key, *bounded]
        input_dir, files_per_batch = self._folder(tables, table)

        def process_key_ranges(df: DataFrame, _: int) -> None:
            high_water_mark = store.notes.get(self._high_mark)
            file_stats = _collect_file_stats(df, stats_columns, high_water_mark)
            df = df.drop("file")
            end_keys = sorted(file.end for file in file_stats)
            if high_water_mark is not None:
                seen_keys_df = union_by_name(
                    store.read(history_table).select(key)
                    for history_table in history_tables
                )
                late_df = materialize(
                    deduplicate_against_history(
                        df.where(key <= high_water_mark),
                        seen_keys_df,
                        spec.key,
                        high_water_mark,
                    )
                )
                if not late_df.isEmpty():
                    store.commit(
                        upsert={
                            f"{self.name}_out_of_order": Upsert(late_df, [spec.key])
                        }
                    )
            elif not end_keys:
                # Create the job's tables even if the first batch is empty.
                store.commit(**handler(df, BatchStats(0, df)))
            for end_key in [
                *end_keys[files_per_batch - 1 :: files_per_batch],
                *end_keys[-1:],
            ]:
                if high_water_mark is None or end_key > high_water_mark:
                    in_range = (
                        key <= end_key
                        if high_water_mark is None
                        else key.between(high_water_mark + 1, end_key)
                    )
                    with scratch_scope(store.spark):
                        batch_df = df.where(in_range)
                        stats = _get_batch_stats(
                            batch_df.select(stats_columns),
                            file_stats,
                            high_water_mark,
                            end_key,
                        )
                        batch_df = (
                            batch_df
                            if with_copies
                            else materialize(batch_df.distinct())
                        )
                        store.commit(
                            **handler(batch_df, stats), notes={self._high_mark: end_key}
                        )
                    high_water_mark = end_key

        stream_df = (
            self._reader()
            .schema(spec.ddl)
            .parquet(input_dir)
            .where(condition)
            .where(key.isNotNull())
        )
        self._for_each_batch(
            stream_df.selectExpr("*", "_metadata.file_path AS file"), process_key_ranges
        )

    def _for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        spark = self.store.spark

        def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                # Read back in the main session, as the streaming session may have AQE disabled.
                handler(materialize(batch_df, reader=spark), batch_id)

        poll_seconds = self.feed.poll_seconds
        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        with session_settings(spark, STATE_STORE_CONFIG if self.stateful else {}):
            query = (
                stream_df.writeStream.outputMode("update")
                .option(
                    "checkpointLocation",
                    f"{self.store.folder}/_checkpoints/{self._progress}",
                )
                .trigger(**trigger)
                .foreachBatch(materialize_and_process)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _reader(self, files_per_batch: int | None = None) -> DataStreamReader:
        # By default, Spark ignores files that are a week older than the newest.
        reader = self.store.spark.readStream.option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )

    def _folder(self, tables: Tables, table: str) -> tuple[str, int]:
        """Return the input directory and the number of files per batch.

        A backfill writes the table as files range-partitioned by key and reuses them on restart.
        """
        if self.feed.feed_folder:
            return self.feed.feed_folder, self.feed.files_per_batch
        store = self.store
        replay_table = f"{self.name}_replay"
        num_batches = self.feed.replay_batches
        if replay_table not in store.notes:
            num_partitions = num_batches * store.spark.sparkContext.defaultParallelism
            # Break ties by input partition id to avoid skew from a heavily duplicated row.
            partition_columns = [ALL_TABLES[table].key, F.spark_partition_id()]
            files = store.write(
                replay_table,
                tables[table].repartitionByRange(num_partitions, *partition_columns),
            )
            file_names = Location(store.spark, files.paths[0]).names("part-*")
            store.commit(
                replace={replay_table: files},
                notes={replay_table: math.ceil(len(file_names) / num_batches)},
            )
        return store.files[replay_table].paths[0], store.notes[replay_table]


def add_to_totals(
    store: Store, table: str, deltas_df: DataFrame, key: Sequence[str]
) -> Upsert:
    """Build an upsert that adds the non-key columns of `deltas_df` to a table's totals per `key`."""
    existing_df = store.get(
        table, deltas_df.schema.toDDL(), matching=deltas_df.select(*key).distinct()
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in deltas_df.columns if name not in key
    ]
    return Upsert(
        union_by_name([existing_df, deltas_df]).groupBy(*key).agg(*sum_exprs), key
    )


def _collect_file_stats(
    df: DataFrame, columns: Sequence[str], high_water_mark: int | None
) -> list[Row]:
    """Collect each file's max key (`end`) and statistics for its rows above the high-water mark.

    The statistics are the row count (`size`), the min key (`start`), and the min (`low`) and max
    (`high`) values of `columns`. The first column must be the key.
    """
    key = F.col(columns[0])
    is_new = F.lit(True) if high_water_mark is None else key > high_water_mark

    def aggregate_new_rows(agg_func: Callable[[Column], Column]) -> Column:
        return F.struct(
            *[agg_func(F.when(is_new, F.col(name))).alias(name) for name in columns]
        )

    stats_df = df.groupBy("file").agg(
        F.max(key).alias("end"),
        F.min(F.when(is_new, key)).alias("start"),
        F.count_if(is_new).alias("size"),
        aggregate_new_rows(F.min).alias("low"),
        aggregate_new_rows(F.max).alias("high"),
    )
    return stats_df.drop("file").collect()


def _get_batch_stats(
    batch_df: DataFrame,
    file_stats: list[Row],
    high_water_mark: int | None,
    end_key: int,
) -> BatchStats:
    """Derive batch statistics from file statistics.

    If a file spans multiple batches, the size is unknown and the batch's own rows serve as bounds.
    """
    lower_bound = -math.inf if high_water_mark is None else high_water_mark
    batch_files = [
        file for file in file_stats if file.end > lower_bound and file.start <= end_key
    ]
    if any(file.start <= lower_bound or file.end > end_key for file in batch_files):
        return BatchStats(None, batch_df)
    bounds = [
        values.asDict() for file in batch_files for values in (file.low, file.high)
    ]
    row_count = sum(file.size for file in batch_files)
    return BatchStats(
        row_count,
        create_local_df(batch_df.sparkSession, bounds, batch_df.schema).coalesce(1),
    )
