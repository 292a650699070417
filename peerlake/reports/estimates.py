"""Approximate reports that merge sketches instead of shuffling rows."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.facts import (
    rename_id_to_check_id,
    filter_entry_events,
    first_start_us,
    last_verdict_us,
)
from peerlake.functions.blocks import extract_block
from peerlake.operators.frames import filter_not_null
from peerlake.schema import BLOCKS
from peerlake.sources.tables import Source, open_tables

# Sketches of 2^14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# With this many counters, the error in a badge's count is under 0.1% of the month's swipes.
BADGE_COUNTERS = 4_000
# The threshold lies between 1% of swipes (must be reported) and 0.5% (anything below must not be).
OVERUSE_SHARE = 0.0075


def approx_campus_visitors(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct visitors per day, week and month from daily HyperLogLog sketches."""
    daily_sketches = (
        filter_not_null(
            filter_entry_events(open_tables(spark, source).door_events), "event_date"
        )
        .groupBy(F.col("event_date").alias("day"))
        .agg(F.hll_sketch_agg(_hash_for_sketch("peer"), SKETCH_BITS).alias("sketch"))
    )
    return (
        daily_sketches.withColumns(
            {grain: F.trunc("day", grain) for grain in ("week", "month")}
        )
        .unpivot("sketch", ["day", "week", "month"], "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"))
    )


def approx_review_duration_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of review duration for each task."""
    tables = open_tables(spark, source)
    percentiles = (50, 90, 99)
    durations = (
        tables.reviews.groupBy("check_id")
        .agg((last_verdict_us() - first_start_us()).alias("duration_us"))
        .where("duration_us > 0")
    )
    probabilities = [pct / 100 for pct in percentiles]
    quantiles = F.percentile_approx("duration_us", probabilities, QUANTILE_ACCURACY)
    return (
        rename_id_to_check_id(filter_not_null(tables.checks, "task"))
        .join(durations, "check_id")
        .groupBy("task")
        .agg(
            F.count("*").alias("review_count"),
            *[
                quantiles[index].alias(f"p{pct}_us")
                for index, pct in enumerate(percentiles)
            ],
        )
    )


def approx_block_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many peers started either and both blocks of each pair, using theta sketches."""
    block_checks = open_tables(spark, source).checks.withColumn(
        "block", extract_block("task")
    )
    sketches = (
        filter_not_null(block_checks, "peer", "block")
        .groupBy("block")
        .agg(F.theta_sketch_agg(_hash_for_sketch("peer"), SKETCH_BITS).alias("sketch"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("block", "sketch"))).alias(
                "sketches"
            )
        )
    )
    block_pairs = [
        F.struct(F.lit(first).alias("block1"), F.lit(second).alias("block2"))
        for first, second in combinations(sorted(BLOCKS), 2)
    ]
    first, second = (
        F.try_element_at("sketches", F.col(block)) for block in ("block1", "block2")
    )
    union_size = F.theta_sketch_estimate(F.theta_union(first, second, SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection(first, second))
    return (
        sketches.select("sketches", F.inline(F.array(*block_pairs)))
        .where(first.isNotNull() & second.isNotNull())
        .select(
            "block1",
            "block2",
            union_size.alias("started_either"),
            F.least(intersection_size, union_size).alias("started_both"),
        )
    )


def approx_overused_badges(spark: SparkSession, source: Source) -> DataFrame:
    """Find shared or faulty badges: those accounting for about 1% or more of a month's swipes."""
    k = int(1 / OVERUSE_SHARE) + 1
    top_badges = F.call_function(
        "approx_top_k", F.col("peer"), F.lit(k), F.lit(BADGE_COUNTERS)
    )
    return (
        filter_not_null(open_tables(spark, source).door_events, "peer", "event_date")
        .groupBy(F.trunc("event_date", "month").alias("month_start"))
        .agg(F.count("*").alias("all_swipes"), top_badges.alias("busiest"))
        .select(
            "month_start", "all_swipes", F.inline("busiest").alias("peer", "swipes")
        )
        .where(F.col("swipes") >= F.col("all_swipes") * OVERUSE_SHARE)
        .drop("all_swipes")
    )


def _hash_for_sketch(column: str) -> Column:
    """Hash a column so that sketches don't skip empty strings, which are valid names here."""
    return F.xxhash64(column)
