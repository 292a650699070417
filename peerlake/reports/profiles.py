"""Peer profiles and cohort retention, aggregated across activities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlake.facts import filter_entry_events
from peerlake.operators.frames import filter_not_null, union_by_name
from peerlake.reports.progress import best_award_totals
from peerlake.reports.social import friends_both_ways
from peerlake.schema import START
from peerlake.sources.store import publish_table
from peerlake.sources.tables import Source, open_tables


def peer_profile(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish one row per peer summarizing their progress, reviews, friends and attendance."""
    tables = open_tables(spark, source)
    summaries = [
        tables.checks.groupBy("peer").agg(F.count("*").alias("attempts")),
        best_award_totals(tables).select("peer", "xp"),
        tables.reviews.where(F.col("status") == START)
        .groupBy(F.col("reviewer").alias("peer"))
        .agg(F.count_distinct("check_id").alias("checks_reviewed")),
        friends_both_ways(tables.friends)
        .groupBy("peer")
        .agg(F.count("*").alias("friend_count")),
        tables.recommendations.where("peer != recommended_peer")
        .selectExpr("recommended_peer AS peer", "peer AS supporter")
        .groupBy("peer")
        .agg(F.count_distinct("supporter").alias("recommended_by")),
        filter_entry_events(tables.door_events)
        .groupBy("peer")
        .agg(
            F.count_distinct("event_date").alias("campus_days"),
            F.max("event_date").alias("last_on_campus"),
        ),
    ]
    profiles = tables.peers.selectExpr("nickname AS peer")
    for summary in summaries:
        profiles = profiles.join(summary, "peer", "left")
    return publish_table(profiles.fillna(0), target, "peer_profile")


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Count the peers of each monthly cohort who are active in each subsequent month.

    A peer is active in any month with a check or a swipe, and their first active month is their
    cohort. Both windows hold one row per month, which bounds their partition size.
    """
    tables = open_tables(spark, source)
    activity = union_by_name(
        [
            tables.checks.select("peer", F.trunc("check_date", "month").alias("month")),
            tables.door_events.select(
                "peer", F.trunc("event_date", "month").alias("month")
            ),
        ]
    )
    months_since = F.expr(
        "12L * (year(month) - year(cohort)) + month(month) - month(cohort)"
    )
    return (
        filter_not_null(activity, "peer", "month")
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("peer")))
        .join(tables.peers.selectExpr("nickname AS peer"), "peer")
        .groupBy(
            F.col("cohort").alias("cohort_month"), months_since.alias("months_since")
        )
        .agg(F.count("*").alias("active_peers"))
        .withColumn(
            "cohort_size",
            F.max("active_peers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.expr("active_peers / cohort_size"))
    )
