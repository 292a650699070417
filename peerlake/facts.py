"""Transformations shared across jobs, mainly per-check facts derived from the event tables.

Events are aggregated per check before any join, so map-side aggregation reduces duplicate rows and
hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.operators.frames import filter_not_null, union_by_name
from peerlake.operators.joins import lookup
from peerlake.schema import ENTRY, FAILURE, START, STATUSES, SUCCESS, VERDICTS

PASSED = "passed"
FAILED_AUTO_TEST = "failed_auto_test"
FAILED_REVIEW = "failed_review"
IN_REVIEW = "in_review"
NOT_STARTED = "not_started"


def rename_id_to_check_id(checks: DataFrame) -> DataFrame:
    """Rename `id` to `check_id` to match the join key of the event tables."""
    return checks.withColumnRenamed("id", "check_id")


def filter_known_peers(
    df: DataFrame, peers: DataFrame, column: str = "peer"
) -> DataFrame:
    """Return the rows whose `column` matches a nickname in `peers`."""
    return lookup(
        df, peers.select(F.col("nickname").alias(column)), column, "left_semi"
    )


def filter_entry_events(door_events: DataFrame) -> DataFrame:
    """Return the entry events with a non-null `peer`."""
    return filter_not_null(door_events, "peer").where(F.col("direction") == ENTRY)


def with_max_xp(df: DataFrame, tasks: DataFrame, how: str = "inner") -> DataFrame:
    """Add the `max_xp` of each row's `task`."""
    return lookup(df, tasks.selectExpr("title AS task", "max_xp"), "task", how)


def first_start_us() -> Column:
    """Return an aggregate expression for the time of the earliest review Start event."""
    return F.min(F.when(F.col("status") == START, F.col("time_us")))


def last_verdict_us() -> Column:
    """Return an aggregate expression for the time of the latest review verdict."""
    return F.max(F.when(F.col("status").isin(*VERDICTS), F.col("time_us")))


def compute_check_results(reviews: DataFrame, auto_tests: DataFrame) -> DataFrame:
    """Compute `outcome`, `has_failure` and the signed `review_us` for each `check_id` with events.

    A check passes with a successful review, unless an automated test failed and none succeeded.
    A test that has started but has no verdict does not affect the outcome.
    """
    status = F.col("status")
    test_status = F.col("test")
    events = union_by_name(
        [
            reviews.where(status.isin(*STATUSES)).select(
                "check_id", "status", "time_us"
            ),
            auto_tests.selectExpr("check_id", "status AS test").where(
                test_status.isin(*VERDICTS)
            ),
        ]
    )

    def any_equals(column: Column, value: str) -> Column:
        return F.bool_or(column.eqNullSafe(value))

    tests_failed = any_equals(test_status, FAILURE) & ~any_equals(test_status, SUCCESS)
    outcome = (
        F.when(
            any_equals(status, SUCCESS),
            F.when(tests_failed, FAILED_AUTO_TEST).otherwise(PASSED),
        )
        .when(any_equals(status, FAILURE), FAILED_REVIEW)
        .when(any_equals(status, START), IN_REVIEW)
        .otherwise(NOT_STARTED)
    )
    return (
        filter_not_null(events, "check_id")
        .groupBy("check_id")
        .agg(
            outcome.alias("outcome"),
            (any_equals(status, FAILURE) | any_equals(test_status, FAILURE)).alias(
                "has_failure"
            ),
            (last_verdict_us() - first_start_us()).alias("review_us"),
        )
    )


def with_check_results(
    checks: DataFrame, reviews: DataFrame, auto_tests: DataFrame
) -> DataFrame:
    """Add the `compute_check_results` columns to `checks`, which must be unique by `check_id`."""
    results = checks.join(
        compute_check_results(reviews, auto_tests), "check_id", "left"
    )
    return results.withColumn("outcome", F.coalesce("outcome", F.lit(NOT_STARTED)))


def aggregate_awards(xp_awards: DataFrame) -> DataFrame:
    """Compute the award count, non-null amount count, and maximum and total XP per `check_id`."""
    return xp_awards.groupBy("check_id").agg(
        F.count("*").alias("awards"),
        F.count("xp_amount").alias("amounts"),
        F.max("xp_amount").alias("best_xp"),
        F.sum("xp_amount").alias("summed_xp"),
    )


def get_awarded_checks(checks: DataFrame, xp_awards: DataFrame) -> DataFrame:
    """Return the checks that have an award, joined with their `aggregate_awards` metrics."""
    return rename_id_to_check_id(checks).join(aggregate_awards(xp_awards), "check_id")
