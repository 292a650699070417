"""Streaming jobs for badge swipes. Late swipes update their event date, with no lateness limit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.clock import extract_hour, is_within_day
from peerlake.operators.frames import (
    filter_not_null,
    all_not_null,
    union_by_name,
    filter_to_range_of,
)
from peerlake.operators.gate import gate_state, validate_swipes
from peerlake.schema import DIRECTIONS, DOOR_EVENTS, ENTRY, EXIT
from peerlake.sources.scratch import materialize
from peerlake.sources.store import Changes, Files, Store, Upsert
from peerlake.sources.tables import Source, open_tables
from peerlake.streaming.runner import (
    BACKFILL,
    BatchStats,
    Feed,
    StreamJob,
    add_to_totals,
)

_HOUR_KEY = ["event_date", "hour_of_day"]
_TRAFFIC_SCHEMA = "event_date date, hour_of_day int, entries bigint, exits bigint"

_PEER_DAY_KEY = ["peer", "event_date"]
# `net_us` is the sum of accepted exit times minus the sum of accepted entry times.
_GATE_DAYS_SCHEMA = (
    "peer string, event_date date, accepted bigint, refused bigint, net_us bigint, "
    "latest_entry bigint, latest_exit bigint"
)


def stream_door_traffic(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    feed: Feed = BACKFILL,
) -> DataFrame:
    """Maintain hourly entry and exit counts in `door_traffic` as swipes arrive."""
    store = Store(spark, target)
    time_us = F.col("time_us")
    direction = F.col("direction")

    def aggregate_batch(batch_df: DataFrame) -> Changes:
        hourly_df = batch_df.groupBy(*_HOUR_KEY).agg(
            F.count_if(direction == ENTRY).alias("entries"),
            F.count_if(direction == EXIT).alias("exits"),
        )
        return {
            "upsert": {
                "door_traffic": add_to_totals(
                    store, "door_traffic", hourly_df, _HOUR_KEY
                )
            }
        }

    job = StreamJob("door_traffic", store, feed)
    swipes_df = (
        filter_not_null(
            job.read(open_tables(spark, source), "door_events"), "event_date"
        )
        .where(is_within_day(time_us) & direction.isin(*DIRECTIONS))
        .select(
            "id", "event_date", extract_hour(time_us).alias("hour_of_day"), "direction"
        )
    )
    job.run_without_copies(swipes_df, aggregate_batch)
    return store.get("door_traffic", _TRAFFIC_SCHEMA)


def stream_door_gate(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    feed: Feed = BACKFILL,
) -> DataFrame:
    """Validate incoming swipes in id order and track who is inside on each day.

    Swipes are written to `accepted_swipes` or, with a `reason`, to `refused_swipes`; incomplete ones
    get the reason "ignored". `gate_days` holds the state per peer and day. A swipe that arrives
    after higher ids were processed is quarantined in `door_gate_out_of_order`.
    """
    store = Store(spark, target)
    is_well_formed = all_not_null(*DOOR_EVENTS.columns) & F.col("direction").isin(
        *DIRECTIONS
    )

    def validate_batch(swipes_df: DataFrame, stats: BatchStats) -> Changes:
        state_df = _read_daily_state(store, swipes_df, stats)
        initial_state = gate_state(
            _is_inside(), F.col("latest_entry"), F.col("latest_exit")
        )
        initial_state_df = state_df.select(*_PEER_DAY_KEY, initial_state)
        validated_df = validate_swipes(
            swipes_df, judged=is_well_formed, openings=initial_state_df, size=stats.size
        )
        reason = F.when(is_well_formed, F.col("reason")).otherwise("ignored")
        accepted, refused = store.write_split(
            "swipes",
            validated_df.withColumn("reason", reason),
            F.col("reason").isNull(),
        )
        new_state_df = _update_daily_state(
            state_df,
            union_by_name(
                [accepted.read(spark), refused.read(spark).where(is_well_formed)]
            ),
        )
        return {
            "append": {
                "accepted_swipes": Files(DOOR_EVENTS.ddl, accepted.paths),
                "refused_swipes": refused,
            },
            "upsert": {"gate_days": Upsert(new_state_df, _PEER_DAY_KEY)},
        }

    job = StreamJob("door_gate", store, feed)
    history_tables = ("accepted_swipes", "refused_swipes")
    tables = open_tables(spark, source)
    job.run_in_order(
        tables,
        "door_events",
        validate_batch,
        history_tables,
        with_copies=True,
        bounded=["event_date"],
    )
    open_entry_us = F.when(_is_inside(), F.col("latest_entry")).otherwise(0)
    return store.get("gate_days", _GATE_DAYS_SCHEMA).select(
        *_PEER_DAY_KEY,
        "accepted",
        "refused",
        _is_inside().alias("inside"),
        (F.col("net_us") + open_entry_us).alias("campus_us"),
    )


def _is_inside() -> Column:
    return F.col("accepted") % 2 == 1


def _read_daily_state(
    store: Store, swipes_df: DataFrame, stats: BatchStats
) -> DataFrame:
    """Read the stored state for the (peer, date) keys in the batch.

    Only dates present on both sides can match, so both are pruned to the overlapping date range.
    """
    keys_df = filter_not_null(swipes_df, *_PEER_DAY_KEY).select(*_PEER_DAY_KEY)
    if "gate_days" in store:
        # Superseded rows have the same dates as the current ones, so upserts need no merging here.
        unmerged_df = Files(_GATE_DAYS_SCHEMA, store.files["gate_days"].folders).read(
            store.spark
        )
        overlap_df = filter_to_range_of(unmerged_df, stats.bounds, "event_date")
        keys_df = filter_to_range_of(keys_df, overlap_df, "event_date")
    return materialize(
        store.get("gate_days", _GATE_DAYS_SCHEMA, matching=keys_df.distinct())
    )


def _update_daily_state(state_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    deltas_df = validated_df.selectExpr(
        *_PEER_DAY_KEY,
        "bigint(reason IS NULL) AS accepted",
        "bigint(reason IS NOT NULL) AS refused",
        f"if(reason IS NULL AND direction = {ENTRY}, time_us, NULL) AS latest_entry",
        f"if(reason IS NULL AND direction = {EXIT}, time_us, NULL) AS latest_exit",
    ).withColumn("net_us", F.expr("coalesce(latest_exit, -latest_entry, 0)"))
    return (
        union_by_name([state_df, deltas_df])
        .groupBy(*_PEER_DAY_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in ("accepted", "refused", "net_us")],
            *[F.max(name).alias(name) for name in ("latest_entry", "latest_exit")],
        )
    )
