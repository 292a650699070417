"""Entry points that apply the `write_requests` of a source to the store in `target`.

A new store is initialized from the source's record tables; an existing one resumes from its own.
The source is never modified. Each job returns the outcomes of its request kinds in that store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.maintenance.apply import (
    CREDITED_STARTS,
    DELETED_ROWS,
    DELETED_ROWS_SCHEMA,
    OPENED_LEDGER_ROWS,
    apply_requests,
    credit_starts,
    decided_requests,
)
from peerlake.maintenance.batch import (
    AUTO_TEST,
    AWARD,
    DELETIONS,
    DOOR,
    FRIEND,
    LIFECYCLE,
    REGISTER,
    REVIEW,
    is_accepted,
)
from peerlake.maintenance.edges import EDGE_TABLES
from peerlake.maintenance.ledger import with_new_starts
from peerlake.operators.joins import lookup
from peerlake.schema import FRIENDS, RECOMMENDATIONS, START
from peerlake.sources.store import Store
from peerlake.sources.tables import Source, open_or_init_store, open_tables


def record_reviews(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Record peer-review requests: a Start creates a check and earns a point, then verdicts follow.

    An accepted request references its check by `stored_check_id`, or by `start_seq` if the check
    was created by a request.
    """
    outcomes = _apply_and_get_outcomes(spark, source, target, REVIEW)
    accepted_starts = outcomes.where(
        is_accepted() & (F.col("status") == START)
    ).selectExpr("recorded_check_id", "seq AS start_seq")
    return lookup(outcomes, accepted_starts, "recorded_check_id", "left").selectExpr(
        "seq",
        "outcome",
        "nvl2(start_seq, NULL, recorded_check_id) AS stored_check_id",
        "start_seq",
    )


def record_auto_tests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Record automated-test requests for block C checks whose review succeeded."""
    outcomes = _apply_and_get_outcomes(spark, source, target, AUTO_TEST)
    return outcomes.selectExpr(
        "seq", "outcome", "recorded_check_id AS check_id", "new_id"
    )


def award_xp(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Grant requested XP, only for passed checks and within the task's maximum."""
    outcomes = _apply_and_get_outcomes(spark, source, target, AWARD)
    return outcomes.select("seq", "check_id", "xp_amount", "outcome", "new_id")


def record_check_lifecycle(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Record reviews, automated tests and awards together; each request sees earlier writes."""
    outcomes = _apply_and_get_outcomes(spark, source, target, *LIFECYCLE)
    return outcomes.selectExpr(
        "seq", "kind", "outcome", "recorded_check_id AS check_id", "new_id"
    )


def record_door_events(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append new swipes that keep a peer's entries and exits alternating within the day."""
    return _apply_and_get_outcomes(spark, source, target, DOOR).select(
        "seq", "outcome", "new_id"
    )


def append_social_edges(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append requested friendships and recommendations between known peers, assigning new ids."""
    table = F.when(F.col("kind") == FRIEND, FRIENDS.name).otherwise(
        RECOMMENDATIONS.name
    )
    outcomes = _apply_and_get_outcomes(spark, source, target, *EDGE_TABLES)
    return outcomes.select(
        "seq", table.alias("table_name"), "peer", "other_peer", "outcome", "new_id"
    )


def register_peers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Register new peers and return the zero-point ledger rows pairing them with all others."""
    store = _apply_request_kinds(spark, source, target, REGISTER)
    return store.get(
        OPENED_LEDGER_ROWS,
        "reviewer string, reviewed string, points bigint, seq bigint, id bigint",
    )


def delete_cascade(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete peers, tasks and checks with all dependent rows, and return the deleted rows.

    Child tasks and points earned from a deleted check are retained.
    """
    store = _apply_request_kinds(spark, source, target, *DELETIONS)
    return store.get(DELETED_ROWS, DELETED_ROWS_SCHEMA).drop("seq")


def replay_request_log(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply every request in log order, including registrations and cascading deletes.

    Each request sees exactly the state left by earlier ones: a deleted peer is unknown until
    registered again, and a verdict falls back to an older Start if the latest was deleted. Ids of
    deleted rows are not reused. Requests of an unknown kind are quarantined.
    """
    source_tables = open_tables(spark, source)
    store = open_or_init_store(source_tables, target)
    apply_requests(store, source_tables.write_requests)
    return decided_requests(store).selectExpr(
        "seq", "kind", "outcome", "recorded_check_id AS check_id", "new_id"
    )


def accrue_points(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    create_pairs: bool = False,
) -> DataFrame:
    """Add a point to the ledger for each valid review Start, without recording the reviews.

    Missing ledger rows are inserted only if `create_pairs` is set. Credited Starts are persisted so
    that neither a rerun nor `record_reviews` credits them again. Returns the full ledger with the
    number of credited Starts for each pair.
    """
    source_tables = open_tables(spark, source)
    store = open_or_init_store(source_tables, target)
    is_start = (F.col("kind") == REVIEW) & (F.col("status") == START)
    credit_starts(store, source_tables.write_requests.where(is_start), create_pairs)
    ledger = with_new_starts(store.read("points_ledger"), store.read(CREDITED_STARTS))
    return ledger.select("id", "reviewer", "reviewed", "new_starts", "points")


def _apply_request_kinds(
    spark: SparkSession, source: Source, target: str | None, *kinds: str
) -> Store:
    source_tables = open_tables(spark, source)
    store = open_or_init_store(source_tables, target)
    apply_requests(
        store, source_tables.write_requests.where(F.col("kind").isin(*kinds))
    )
    return store


def _apply_and_get_outcomes(
    spark: SparkSession, source: Source, target: str | None, *kinds: str
) -> DataFrame:
    return decided_requests(_apply_request_kinds(spark, source, target, *kinds)).where(
        F.col("kind").isin(*kinds)
    )
