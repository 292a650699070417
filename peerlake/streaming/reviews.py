"""Streaming jobs for review events and review requests. Late events are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.facts import first_start_us
from peerlake.maintenance.apply import (
    JOURNAL,
    JOURNAL_SCHEMA,
    QUARANTINE,
    prepare_requests,
)
from peerlake.maintenance.batch import REVIEW
from peerlake.operators.frames import filter_not_null
from peerlake.reports.points import starts_with_reviewed
from peerlake.schema import START, STATUSES, VERDICTS
from peerlake.sources.scratch import materialize
from peerlake.sources.store import Changes, Store, Upsert
from peerlake.sources.tables import Source, open_or_init_store, open_tables
from peerlake.streaming.runner import (
    BACKFILL,
    BatchStats,
    Feed,
    StreamJob,
    add_to_totals,
)


def stream_record_reviews(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    feed: Feed = BACKFILL,
) -> DataFrame:
    """Update checks, reviews and the ledger from review requests that arrive in `seq` order.

    Each batch is applied like `record_reviews`, and resent requests are deduplicated. A request
    that arrives after later ones were applied is quarantined in `record_reviews_out_of_order`.
    Returns the ids assigned to the accepted requests.
    """
    tables = open_tables(spark, source)
    store = open_or_init_store(tables, target)
    is_review = F.col("kind") == REVIEW

    def apply_batch(requests_df: DataFrame, _: BatchStats) -> Changes:
        return prepare_requests(store, requests_df)

    job = StreamJob("record_reviews", store, feed)
    job.run_in_order(
        tables, "write_requests", apply_batch, (JOURNAL, QUARANTINE), is_review
    )
    accepted_df = store.get(JOURNAL, JOURNAL_SCHEMA).where(is_review)
    return accepted_df.selectExpr(
        "seq", "new_id AS review_id", "recorded_check_id AS check_id"
    )


def stream_points_ledger(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    feed: Feed = BACKFILL,
) -> DataFrame:
    """Maintain `pair_points`, a sparse ledger with a point per review Start, inserting new pairs."""
    tables = open_tables(spark, source)
    store = Store(spark, target)
    pair_key = ["reviewer", "reviewed"]

    def add_points(batch_df: DataFrame) -> Changes:
        starts_by_pair = starts_with_reviewed(batch_df, tables.checks).groupBy(
            *pair_key
        )
        deltas_df = materialize(starts_by_pair.agg(F.count("*").alias("points")))
        return {
            "upsert": {
                "pair_points": add_to_totals(store, "pair_points", deltas_df, pair_key)
            }
        }

    job = StreamJob("pair_points", store, feed)
    starts_df = job.read(tables, "reviews").where(F.col("status") == START)
    job.run_without_copies(starts_df.select("id", "check_id", "reviewer"), add_points)
    return store.get("pair_points", "reviewer string, reviewed string, points bigint")


def stream_review_durations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    feed: Feed = BACKFILL,
) -> DataFrame:
    """Maintain the Start, verdict and duration per check and reviewer in `review_durations`.

    Events may arrive in any order, and a review without a verdict is still open. Duplicates do not
    affect min or max, so this is a plain streaming aggregation.
    """
    job = StreamJob("review_durations", Store(spark, target), feed, stateful=True)
    review_key = ["check_id", "reviewer"]
    status = F.col("status")
    verdict = F.when(status.isin(*VERDICTS), F.struct("time_us", "id", "status"))
    durations_df = (
        filter_not_null(
            job.read(open_tables(spark, source), "reviews"), *review_key, "time_us"
        )
        .where(status.isin(*STATUSES))
        .groupBy(*review_key)
        .agg(first_start_us().alias("start_us"), F.max(verdict).alias("last"))
        .selectExpr(
            *review_key,
            "start_us",
            "last.status AS verdict",
            "last.time_us AS verdict_us"
        )
        .withColumn(
            "duration_us",
            F.expr("if(verdict_us > start_us, verdict_us - start_us, NULL)"),
        )
    )
    job.run(
        durations_df,
        lambda batch_df: {"upsert": {"review_durations": Upsert(batch_df, review_key)}},
    )
    return job.store.get("review_durations", durations_df.schema.toDDL())
