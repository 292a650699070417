"""Predict which active peers will stop attending and submitting work."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.facts import rename_id_to_check_id, filter_known_peers
from peerlake.models.classifier import with_predicted_probability
from peerlake.operators.frames import filter_not_null, union_by_name
from peerlake.schema import FAILURE
from peerlake.sources.scratch import materialize
from peerlake.sources.tables import Source, Tables, open_tables

# A peer is active at a cutoff if they had activity within this many days up to it.
ACTIVE_DAYS = 30
# Lookback windows for counting active days before a cutoff.
LOOKBACK_DAYS = (7, 14, 30, 90)


def predict_dropout(
    spark: SparkSession,
    source: Source,
    as_of: date = date(2024, 9, 30),
    horizon_days: int = 60,
) -> DataFrame:
    """Return the dropout `risk` and actual outcome for each peer active at `as_of`.

    Dropout means no activity in the next `horizon_days`. The model is trained on earlier cutoffs,
    `ACTIVE_DAYS` apart, back to the first record. Their horizons end by `as_of`, so no future data
    leaks into the risk. Features cover activity recency, frequency and review performance.
    """
    tables = open_tables(spark, source)
    # Generate only the few cutoffs whose lookback window or horizon can contain each day.
    max_step = F.floor(F.datediff(F.lit(as_of), "day") / ACTIVE_DAYS).cast("int")
    steps = F.sequence(
        max_step - (horizon_days + max(LOOKBACK_DAYS)) // ACTIVE_DAYS, max_step
    )
    training_cutoffs = F.transform(
        F.filter(steps, lambda step: step >= 0),
        lambda step: F.date_sub(F.lit(as_of), horizon_days + step * ACTIVE_DAYS),
    )
    cutoffs = F.array_append(training_cutoffs, as_of)
    age_days = F.datediff("cutoff", "day")

    def in_lookback(days: int) -> Column:
        return age_days.between(0, days - 1)

    check_count, failed_count = (
        F.sum(F.when(in_lookback(max(LOOKBACK_DAYS)), F.col(count_col)).otherwise(0))
        for count_col in ("checks", "failed")
    )
    features = {
        "idle_days": F.min(F.when(age_days >= 0, age_days)),
        **{
            f"days_of_{days}": F.log1p(F.count_if(in_lookback(days)))
            for days in LOOKBACK_DAYS
        },
        "recent_checks": F.log1p(check_count),
        "failed_share": (failed_count + 1) / (check_count + 4),
    }
    snapshots = (
        _aggregate_daily_activity(tables)
        .withColumn("cutoff", F.explode(cutoffs))
        .where(age_days.between(-horizon_days, max(LOOKBACK_DAYS)))
        .groupBy("peer", "cutoff")
        .agg(
            F.bool_and(age_days >= 0).alias("dropped_out"),
            *[expr.alias(name) for name, expr in features.items()],
        )
        .where(F.col("idle_days") < ACTIVE_DAYS)
    )
    snapshots = materialize(filter_known_peers(snapshots, tables.peers))
    is_train = F.col("cutoff") < as_of
    scored = with_predicted_probability(
        snapshots.where(~is_train),
        snapshots.where(is_train),
        list(features),
        "dropped_out",
        "risk",
    )
    return scored.select("peer", "dropped_out", "risk")


def _aggregate_daily_activity(tables: Tables) -> DataFrame:
    """Count `checks` and those that `failed` review per `peer` and `day` with a check or swipe."""
    failed_reviews = tables.reviews.where(F.col("status") == FAILURE)
    failed_checks = failed_reviews.select("check_id", "status").distinct()
    checks = rename_id_to_check_id(tables.checks).join(
        failed_checks, "check_id", "left"
    )
    activity = union_by_name(
        [
            checks.selectExpr("peer", "check_date AS day", "check_id", "status"),
            tables.door_events.selectExpr("peer", "event_date AS day"),
        ]
    )
    by_peer_day = filter_not_null(activity, "peer", "day").groupBy("peer", "day")
    return by_peer_day.agg(
        F.count("check_id").alias("checks"), F.count("status").alias("failed")
    )
