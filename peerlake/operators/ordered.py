"""Running totals and maxima over ordered groups of any size.

A window function processes each group in a single task. This module splits oversized groups into
slices of consecutive rows. Each slice is its own window partition, and the preceding slices are
merged in from one partial aggregate per slice. Slice boundaries come from a sample and affect only
how the work is distributed, never the result.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from peerlake.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"

# Spark config key for the row count below which a group is never split.
MIN_SLICE_ROWS_SETTING = "spark.peerlake.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000
SLICES_PER_PARTITION = 4
# These two limit the size of the collected sample, the boundary list and the broadcast aggregates.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class MergeableAggregate:
    """An input expression, its aggregate function and a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Define the sum of `value` over the preceding rows (0 if there are none). True counts as 1."""
    return MergeableAggregate(
        value.cast("bigint"), F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_max(value: Column) -> MergeableAggregate:
    """Define the maximum non-null `value` over preceding rows. Structs compare field by field."""
    return MergeableAggregate(value, F.max, F.greatest)


class OrderedGroups:
    """Range-partitions rows that are grouped by `group_by` and sorted ascending by `order_by`.

    Args:
        rows: A DataFrame with the same distribution as the data to be processed. It is counted
            and sampled eagerly, so it should be cheap to compute.
        size: Its row count or an upper bound on it, if already known.

    Attributes:
        has_cuts: Whether any group is split into slices.
        has_crowded_position: Whether more rows than fit in a slice tie on `group_by` and
            `order_by`, as duplicates do. No boundary can separate them, so they should be merged
            beforehand.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        size: int | None = None,
    ):
        self.group = list(group_by)
        self.order = list(order_by)
        self._group_hash = f"xxhash64({', '.join(group_by)})"
        sort_keys = rows.selectExpr(f"{self._group_hash} AS _group", *order_by)
        self._position_type = sort_keys.schema
        self._cuts = _choose_slice_boundaries(
            sort_keys, sort_keys.count() if size is None else size
        )
        self.has_cuts = bool(self._cuts)
        self.has_crowded_position = any(
            a == b for a, b in zip(self._cuts, self._cuts[1:])
        )

    def is_cut(self) -> Column:
        """Return a predicate for rows whose group is split into slices."""
        hashes = ", ".join(
            f"{group}L"
            for group in sorted({boundary["_group"] for boundary in self._cuts})
        )
        return F.expr(f"{self._group_hash} IN ({hashes})") if hashes else F.lit(False)

    def first_slice(self) -> Column:
        """Return the `SLICE_COLUMN` value of the first slice in each row's group."""
        return F.expr(f"shiftright({self._group_hash}, 1)")

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`, a slice id that increments at each boundary in a group's sort order.

        Ids start from a hash of the group, because Spark sorts much faster when the first sort
        column already distinguishes most rows.
        """
        first_slice = self.first_slice()
        if not self.has_cuts:
            return rows.withColumn(SLICE_COLUMN, first_slice)
        sort_key = F.struct(F.expr(self._group_hash).alias("_group"), *self.order)
        rows = rows.withColumns(
            {"_position": F.when(self.is_cut(), sort_key), "_passed": F.lit(0)}
        )
        # Binary search for the number of boundaries before the row, unrolled for code generation.
        # Each step resolves one bit of that number and embeds only the boundaries it may need.
        offset = F.col("_passed")
        for bit in reversed(range(len(self._cuts).bit_length())):
            boundaries_json = json.dumps(
                self._cuts[2**bit - 1 :: 2 ** (bit + 1)], default=str
            )
            boundary = F.get(
                F.from_json(F.lit(boundaries_json), ArrayType(self._position_type)),
                offset,
            )
            is_after_boundary = F.when(boundary < F.col("_position"), 1).otherwise(0)
            rows = rows.withColumn("_passed", offset * 2 + is_after_boundary)
        return rows.withColumn(SLICE_COLUMN, first_slice + offset).drop(
            "_position", "_passed"
        )

    def before(self, rows: DataFrame, **aggregates: MergeableAggregate) -> DataFrame:
        """Add a column for each aggregate, computed over the preceding rows of the group.

        An existing `SLICE_COLUMN` is reused and preserved, so chained calls avoid another shuffle.
        """
        sliced_df = rows if SLICE_COLUMN in rows.columns else self.with_slice(rows)
        window = _preceding_rows_window([SLICE_COLUMN, *self.group], self.order)
        prefix_cols = {name: F.lit(None) for name in aggregates}
        if self.has_cuts:
            # Join on a struct for null-safe equality, consistent with grouping.
            sliced_df = sliced_df.withColumn("_group", F.struct(*self.group))
            prefix_df = F.broadcast(self._carries(sliced_df, aggregates))
            sliced_df = sliced_df.join(prefix_df, ["_group", SLICE_COLUMN], "left")
            prefix_cols = {name: F.col(f"_carried_{name}") for name in aggregates}
        result_cols = [
            agg.merge(agg.aggregate(agg.value).over(window), prefix_cols[name]).alias(
                name
            )
            for name, agg in aggregates.items()
        ]
        return sliced_df.select(*rows.columns, *result_cols)

    def _carries(
        self, sliced_df: DataFrame, aggregates: dict[str, MergeableAggregate]
    ) -> DataFrame:
        """Compute the aggregates over all preceding slices, for each slice of a split group."""
        window = _preceding_rows_window(["_group"], [SLICE_COLUMN])
        partials_df = (
            sliced_df.where(self.is_cut())
            .groupBy("_group", SLICE_COLUMN)
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        prefix_cols = [
            agg.aggregate(name).over(window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ]
        return partials_df.select("_group", SLICE_COLUMN, *prefix_cols)


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum slice size, a row count that a single task can always handle."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def _preceding_rows_window(partition_by: list[str], order_by: list[str]) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _choose_slice_boundaries(sort_keys: DataFrame, size: int) -> list[dict]:
    """Sample boundaries that split large groups into slices smaller than a shuffle partition."""
    spark = sort_keys.sparkSession
    num_slices = min(MAX_SLICES, SLICES_PER_PARTITION * get_shuffle_partitions(spark))
    slice_rows = max(get_min_slice_rows(spark), size // num_slices)
    if size <= slice_rows:
        return []
    stride = min(SAMPLES_PER_SLICE, slice_rows)
    sample = sort_keys.sample(stride / slice_rows, seed=0).toArrow()
    sort_order = [(column, "ascending") for column in sample.column_names]
    sorted_sample = sample.sort_by(sort_order, null_placement="at_start").to_pylist()
    return [
        boundary
        for _, group_rows in groupby(sorted_sample, itemgetter("_group"))
        for boundary in list(group_rows)[stride - 1 : -1 : stride]
    ]
