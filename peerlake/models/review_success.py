"""Predict the probability that a check passes peer review."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlake.facts import rename_id_to_check_id, with_max_xp
from peerlake.models.classifier import with_predicted_probability
from peerlake.operators.frames import filter_not_null
from peerlake.operators.joins import lookup
from peerlake.schema import SUCCESS, VERDICTS
from peerlake.sources.scratch import materialize
from peerlake.sources.tables import Source, open_tables

# Grouping keys for the features computed from earlier checks, by feature prefix.
HISTORY_FEATURE_KEYS = {"task": ["task"], "peer": ["peer"], "retake": ["peer", "task"]}
# Pseudocounts that smooth short histories toward the typical pass odds.
PRIOR_PASSES, PRIOR_FAILURES = 6, 2


def predict_review_success(
    spark: SparkSession, source: Source, predict_from: date = date(2024, 9, 1)
) -> DataFrame:
    """Train on checks before `predict_from`; return predicted and actual results for the rest.

    The features are the task size and the pass/fail history per task, per peer and per peer-task
    pair, each computed over strictly earlier dates.
    """
    tables = open_tables(spark, source)
    verdicts = (
        tables.reviews.where(F.col("status").isin(*VERDICTS))
        .groupBy("check_id")
        .agg(F.bool_or(F.col("status") == SUCCESS).alias("succeeded"))
    )
    valid_checks = rename_id_to_check_id(
        filter_not_null(tables.checks, "peer", "task", "check_date")
    )
    checks = materialize(valid_checks.join(verdicts, "check_id"))

    dataset = with_max_xp(checks, tables.tasks, "left").select(
        *checks.columns, F.log1p(F.greatest("max_xp", F.lit(0))).alias("task_size")
    )
    for prefix, keys in HISTORY_FEATURE_KEYS.items():
        dataset = lookup(
            dataset,
            _compute_history_features(checks, prefix, keys),
            [*keys, "check_date"],
        )
    dataset = materialize(dataset)

    features = [column for column in dataset.columns if column not in checks.columns]
    is_train = F.col("check_date") < predict_from
    scored = with_predicted_probability(
        dataset.where(~is_train),
        dataset.where(is_train),
        features,
        "succeeded",
        "probability",
    )
    return scored.select("check_id", "succeeded", "probability")


def _compute_history_features(
    checks: DataFrame, prefix: str, keys: list[str]
) -> DataFrame:
    """Compute the pass log odds and log count of checks on earlier dates, per key and date.

    Checks are pre-aggregated by day, so even a skewed key has at most one window row per date.
    """
    by_date = Window.partitionBy(*keys).orderBy("check_date")
    history_window = by_date.rowsBetween(Window.unboundedPreceding, -1)
    passes = F.zeroifnull(F.sum("passes").over(history_window))
    failures = F.zeroifnull(F.sum("failures").over(history_window))
    daily_counts = checks.groupBy(*keys, "check_date").agg(
        F.count_if("succeeded").alias("passes"),
        F.count_if(~F.col("succeeded")).alias("failures"),
    )
    return daily_counts.select(
        *keys,
        "check_date",
        F.ln((passes + PRIOR_PASSES) / (failures + PRIOR_FAILURES)).alias(
            f"{prefix}_odds"
        ),
        F.log1p(passes + failures).alias(f"{prefix}_experience"),
    )
