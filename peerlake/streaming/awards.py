"""Streaming validation and aggregation of XP awards."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.facts import rename_id_to_check_id, with_max_xp, with_check_results
from peerlake.operators.joins import lookup
from peerlake.sources.scratch import materialize, scratch_scope
from peerlake.sources.store import Changes, Store, Upsert
from peerlake.sources.tables import Source, open_tables
from peerlake.streaming.runner import BACKFILL, Feed, StreamJob, add_to_totals
from peerlake.validation.conduct import why_no_award

_PEER_TASK_KEY = ["peer", "task"]


def stream_xp_totals(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    feed: Feed = BACKFILL,
) -> DataFrame:
    """Validate incoming awards and maintain `xp_totals`, each peer's sum of best awards per task.

    A higher-scoring retake replaces the previous amount in `best_awards` and adds the difference to
    the total. Invalid awards are quarantined in `invalid_awards` with a `reason`. Awards are
    validated against a snapshot of the source's checks taken when the job starts.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    results_df = with_check_results(
        rename_id_to_check_id(tables.checks), tables.reviews, tables.auto_tests
    )
    xp_limits_df = with_max_xp(results_df, tables.tasks, "left")
    with scratch_scope(spark):
        checks_df = materialize(
            xp_limits_df.select("check_id", *_PEER_TASK_KEY, "outcome", "max_xp")
        )
        job = StreamJob("xp_totals", store, feed)
        job.run(
            job.read(tables, "xp_awards"),
            partial(_build_award_upserts, store, checks_df),
        )
    return store.get("xp_totals", "peer string, tasks_done bigint, xp bigint")


def _build_award_upserts(store: Store, checks: DataFrame, awards: DataFrame) -> Changes:
    reason = F.coalesce(
        why_no_award(F.col("outcome")),
        F.when(F.col("peer").isNull(), "missing_peer"),
        F.when(F.expr("(xp_amount <= max_xp) IS NOT TRUE"), "bad_amount"),
    )
    validated_df = materialize(
        lookup(awards, checks, "check_id", "left").withColumn("reason", reason)
    )
    invalid_df = validated_df.where("reason IS NOT NULL").select(
        *awards.columns, "reason"
    )
    incoming_df = (
        validated_df.where("reason IS NULL")
        .groupBy(*_PEER_TASK_KEY)
        .agg(F.max("xp_amount").alias("xp"))
    )
    existing_df = store.get(
        "best_awards",
        incoming_df.schema.toDDL(),
        matching=incoming_df.select(*_PEER_TASK_KEY),
    )
    joined_df = incoming_df.join(
        existing_df.withColumnRenamed("xp", "old_xp"), _PEER_TASK_KEY, "left"
    )
    improved_df = materialize(joined_df.where("old_xp IS NULL OR xp > old_xp"))
    deltas_df = improved_df.selectExpr(
        "peer", "bigint(old_xp IS NULL) AS tasks_done", "xp - coalesce(old_xp, 0) AS xp"
    )
    return {
        "upsert": {
            "invalid_awards": Upsert(invalid_df.distinct(), ["id"]),
            "best_awards": Upsert(improved_df.drop("old_xp"), _PEER_TASK_KEY),
            "xp_totals": add_to_totals(store, "xp_totals", deltas_df, ["peer"]),
        },
    }
