"""Helpers for reading, keying and batching documents, and materializing intermediate results."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.llm.arrays import sizes_to_offsets, is_run_start
from peerlake.llm.shipping import ship_package
from peerlake.session import session_settings
from peerlake.sources.scratch import materialize

# Target bytes of text that a task converts to arrays per batch. Larger documents are never split.
BATCH_BYTES = 1 << 20

DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

_MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_columns
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the scan would use at most half the cores.

    A Parquet row group is read by a single task, regardless of text length. Inputs with many files
    or row groups are returned unchanged to avoid shuffling a large corpus.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * len(df.inputFiles()) > num_cores:
        return df
    num_non_empty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df if 2 * num_non_empty_partitions > num_cores else df.repartition(num_cores)


def document_key() -> Column:
    """Build `key` from `doc_id` and a text hash, to distinguish texts with null or duplicate IDs."""
    doc_id = F.col("doc_id").cast("long")
    text = F.col("text").cast("string")
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(text).alias("text_hash")).alias(
        "key"
    )


def semi_join_documents(
    docs: DataFrame, included_keys: DataFrame, once: bool = False
) -> DataFrame:
    """Return rows whose `document_key` is in `included_keys.key`, deduplicated by key if `once`."""
    matched = _to_keyed_rows(docs).join(included_keys.select("key"), "key", "left_semi")
    return (matched.dropDuplicates(["key"]) if once else matched).select("row.*")


def anti_join_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return rows whose `document_key` is not in `excluded_keys.key`.

    The keys are materialized first so that Spark knows their size and can broadcast a small key set
    instead of shuffling the texts.
    """
    return (
        _to_keyed_rows(docs)
        .join(materialize_step(excluded_keys.select("key")), "key", "left_anti")
        .select("row.*")
    )


def _to_keyed_rows(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), F.struct("*").alias("row"))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def materialize_step(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared scratch directory and clean up its shuffle files."""
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to Arrow batches that each contain about `BATCH_BYTES` of `text`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            slice_starts = np.flatnonzero(
                is_run_start(sizes_to_offsets(sizes)[:-1] // BATCH_BYTES)
            )
            for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
                yield func(batch.slice(start, end - start))

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)
