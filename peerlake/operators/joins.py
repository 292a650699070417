"""Skew-aware joins that spread the rows of a hot key across multiple tasks."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.operators.frames import all_not_null, union_by_name, filter_to_range_of
from peerlake.operators.ordered import get_min_slice_rows
from peerlake.session import get_shuffle_partitions
from peerlake.sources.scratch import materialize

TILE_ROWS = 1_000_000
# Broadcast threshold for narrow tables, as a multiple of `get_min_slice_rows`.
BROADCAST_SLICES = 5
# Bloom filter sizing, in 64-bit words. Once the size is capped, the false positive rate rises.
KEYS_PER_WORD, MAX_FILTER_WORDS = 4, 2**20


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` that has few rows per key.

    Spark broadcasts `table` if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if both inputs come directly from a shuffle and no later step
    relies on the join's partitioning; an aggregation on the same key before or after the join
    prevents it. Adding a hash of the key to the join keys gives the join its own partitioning. One
    bit of the hash is enough and, unlike the full hash, adds almost no shuffle overhead.
    """
    keys = _validate_join_keys(rows, table, on)
    key_hash = F.hash(*keys).bitwiseAND(1)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(table.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join like `lookup`, but salt skewed keys regardless of the session's skew settings.

    The rows of a skewed key are hashed by content into as many salt buckets as needed, and its
    rows in `table` are replicated for each salt. Null keys never match and are salted too.
    `find_skewed_keys` requires a scan of `rows`; to avoid it, pass the skewed keys of a cheaper
    DataFrame as `hot`.
    """
    keys = _validate_join_keys(rows, table, on)
    key_hash = F.xxhash64(*keys)
    hot = find_skewed_keys(rows, *keys) if hot is None else hot
    num_salts = F.lit(1)
    if hot:
        entries = ", ".join(f"{key}L, {salt_count}" for key, salt_count in hot.items())
        num_salts = F.when(
            key_hash.isin(*hot), F.expr(f"map({entries})")[key_hash]
        ).otherwise(1)
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), num_salts))
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def find_skewed_keys(rows: DataFrame, *keys: Column | str) -> dict[int, int]:
    """Map the hash of each key that would fill over half a partition to its number of salts.

    Uses a frequent-items sketch and returns at most two keys per shuffle partition.
    """
    top_k = 2 * get_shuffle_partitions(rows.sparkSession)
    sketch = f"approx_top_k(key, {top_k}, {min(max(16 * top_k, 1024), 1_000_000)})"
    total, top = (
        rows.select(F.xxhash64(*keys).alias("key"))
        .selectExpr("count(*)", sketch)
        .first()
    )
    salts_by_key = {
        key: math.ceil(count * top_k / total) for key, count in top if count > 1
    }
    return {key: num_salts for key, num_salts in salts_by_key.items() if num_salts > 1}


def _validate_join_keys(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> list[str]:
    """Return the join keys as a list, rejecting mismatched types because they hash differently."""
    keys = [on] if isinstance(on, str) else list(on)
    left = dict(rows.dtypes)
    right = dict(table.dtypes)
    for key in keys:
        if left[key] != right[key]:
            raise TypeError(
                f"cannot look up {key} of type {left[key]} among {right[key]} values"
            )
    return keys


def semi_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in `other`. Either side may be skewed."""
    return lookup(rows, other.select(*on).distinct(), on, "left_semi")


def can_broadcast(rows: DataFrame, size: int) -> bool:
    """Return whether a narrow table of `size` rows is small enough to broadcast."""
    return size <= BROADCAST_SLICES * get_min_slice_rows(rows.sparkSession)


def prefilter_by_keys(
    large_df: DataFrame, other: DataFrame, on: Sequence[str], size: int | None = None
) -> DataFrame:
    """Filter `large_df` to the join keys in `other` without shuffling it, allowing false positives.

    Rows with the same key are kept or dropped together. `size` is the approximate row count of
    `other`, if already known.
    """
    size = other.count() if size is None else size
    if size <= get_min_slice_rows(large_df.sparkSession):
        matched_df = large_df.join(
            F.broadcast(other.select(*on)), list(on), "left_semi"
        )
        return matched_df.select(*large_df.columns)
    return _split_by_bloom_filter(large_df, other, on, size)[0]


def sparse_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    size: int | None = None,
) -> DataFrame:
    """Perform a "left" or "left_anti" join to a narrow `table` that few of the `rows` match.

    If the table is too large to broadcast, only candidate matches are shuffled, and both sides are
    read more than once. `size` is an upper bound on the table's row count, if already known.
    """
    size = table.count() if size is None else size
    if can_broadcast(table, size):
        return rows.join(F.broadcast(table), list(on), how)
    candidates_df, unmatched_df = _split_by_bloom_filter(rows, table, on, size)
    return union_by_name([candidates_df.join(table, list(on), how), unmatched_df])


def _split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, on: Sequence[str], size: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and non-matches using a Bloom filter of `other`'s keys."""
    if rows.select(*on).dtypes != other.select(*on).dtypes:
        # Equal values of different types hash differently, so no row can be ruled out.
        return rows, rows.limit(0)
    num_words = min(size // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    cols = ", ".join(on)
    word_index = F.expr(f"pmod(xxhash64({cols}), {num_words})")
    mask = " | ".join(
        f"shiftleft(1L, shiftright(hash({cols}), {bit}) & 63)" for bit in (0, 6, 12)
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    passes = F.expr(f"(({mask}) & ~coalesce(_bits, 0)) = 0") & all_not_null(*on)
    return probed.where(passes).select(*rows.columns), probed.where(~passes).select(
        *rows.columns
    )


def anti_join_large(
    rows: DataFrame, large_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key does not exist in a much larger table.

    An anti join cannot broadcast its left side, so the large table is filtered to matches first.
    """
    return lookup(
        rows, semi_join(large_df, rows, on).select(*on).distinct(), on, "left_anti"
    )


def deduplicate_against_history(
    rows: DataFrame, history_df: DataFrame, key: str, high_watermark: int | None = None
) -> DataFrame:
    """Return the distinct rows whose `key` is not in a large history table.

    `key` is a number that increases in arrival order, so only keys up to `high_watermark`, the
    highest key in the history, can be duplicates. These few candidates are materialized so that
    Spark knows their size. The history is scanned within their range and only matches are shuffled.
    """
    if high_watermark is None:
        high_watermark = (
            filter_to_range_of(history_df, rows, key).agg(F.max(key)).first()[0]
        )
    candidates_df = materialize(
        rows.where(F.col(key) <= high_watermark).select(key).distinct()
    )
    duplicates_df = filter_to_range_of(history_df, candidates_df, key).join(
        candidates_df, key, "left_semi"
    )
    return rows.distinct().join(duplicates_df, key, "left_anti")


def find_missing_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the distinct keys in `rows` that are missing from `keys`, matching on all its columns.

    Skewed values are deduplicated before the shuffle. The result is materialized so that Spark
    knows how small it is and can join it back to `rows` without shuffling them.
    """
    return materialize(
        rows.select(keys.columns).distinct().join(keys, keys.columns, "left_anti")
    )


def with_match_flag(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a non-null boolean `flag_col` marking the rows that match one of the distinct `keys`."""
    joined_df = lookup(
        rows, keys.withColumn(flag_col, F.lit(True)), keys.columns, "left"
    )
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def tiled_join(
    dfs: Sequence[DataFrame],
    on: Sequence[str],
    tile_rows: int = TILE_ROWS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, for reports that need every combination of matching rows.

    A key with many rows in several inputs produces far more output than input, which AQE cannot
    detect. Its Cartesian product is split into a grid of tiles of about `tile_rows` rows each,
    which are joined separately. Rows are hashed to tiles by content, so inputs should include an id.

    Counting rows per key requires a scan of every input. To avoid it, pass `counts`: one row per
    key, with the `on` columns followed by a count for each input. Keys missing from `counts` are
    joined as a single tile.
    """
    keys = list(on)
    axes = [f"_axis{index}" for index in range(len(dfs))]
    tile_edge = tile_rows ** (1 / len(dfs))
    if counts is None:
        tagged_df = union_by_name(
            rows.select(*keys, F.lit(1).alias(axis)) for rows, axis in zip(dfs, axes)
        )
        counts = tagged_df.groupBy(*keys).agg(*map(F.count, axes))
    num_tiles = F.expr(" * ".join(f"double({axis}_size)" for axis in axes))
    grid_sizes = materialize(
        counts.toDF(*keys, *axes)
        .select(
            *keys,
            *[F.ceil(F.col(axis) / tile_edge).alias(f"{axis}_size") for axis in axes],
        )
        .where(num_tiles > 1)
    )

    def assign_tiles(rows: DataFrame, own_axis: str) -> DataFrame:
        tiled_df = lookup(rows, grid_sizes, keys, "left")
        for axis in axes:
            size = F.coalesce(f"{axis}_size", F.lit(1))
            hash_bucket = F.pmod(F.xxhash64(*rows.columns), size)
            all_buckets = F.explode(F.sequence(F.lit(0), size - 1))
            tiled_df = tiled_df.withColumn(
                axis, hash_bucket if axis == own_axis else all_buckets
            )
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        return tiled_df.select(*rows.columns, *axes).repartition(
            num_partitions, *keys, *axes
        )

    joined_df = reduce(
        lambda left, right: left.join(right, keys + axes), map(assign_tiles, dfs, axes)
    )
    return joined_df.drop(*axes)
