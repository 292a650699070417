"""Campus gate validation: each peer's swipes must alternate between entry and exit within a day.

Whether a swipe is accepted depends on which earlier swipes were accepted. All swipes before a day's
first violation are valid, so window functions handle them, which also covers every fully valid day.
Only the remaining swipes are processed sequentially, with a state of three integers. A day too
large for one task, such as that of a shared badge, is split into slices that are validated in
parallel once `_resolve_slice_opening_states` has computed the exact start state of each.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from peerlake.operators.frames import create_local_df, union_by_name, filter_to_range_of
from peerlake.operators.joins import semi_join, prefilter_by_keys
from peerlake.operators.kernels import (
    INITIAL_GATE_STATE,
    NO_SWIPE,
    UNBEATABLE,
    UNTIMED,
    GateState,
    judge_sorted_swipes,
)
from peerlake.operators.ordered import SLICE_COLUMN, OrderedGroups
from peerlake.schema import ENTRY, EXIT
from peerlake.sources.scratch import materialize

# Number of candidate start states evaluated per slice in each pass. Affects performance only.
GUESSES_PER_PASS = 4
_INITIAL_STATE_GUESSES = [INITIAL_GATE_STATE, (1, NO_SWIPE, NO_SWIPE)]

_STATE_TYPE = "struct<inside: bigint, latest_entry: bigint, latest_exit: bigint>"


def gate_state(inside: Column, latest_entry: Column, latest_exit: Column) -> Column:
    """Build the `opening` column for `validate_swipes`. A null time means no such swipe yet."""
    return F.struct(
        inside.cast("bigint").alias("inside"),
        F.coalesce(latest_entry, F.lit(NO_SWIPE)).alias("latest_entry"),
        F.coalesce(latest_exit, F.lit(NO_SWIPE)).alias("latest_exit"),
    ).alias("opening")


def get_opening_states(
    stored_swipes: DataFrame,
    new_swipes: DataFrame,
    badge_cols: Sequence[str] = ("peer",),
) -> DataFrame:
    """Compute `openings` for the days in `new_swipes` from all stored swipes, valid or not."""
    in_range = filter_to_range_of(stored_swipes, new_swipes, "event_date")
    day_keys = ["peer", "event_date"]
    prior_swipes = semi_join(
        prefilter_by_keys(in_range, new_swipes, day_keys), new_swipes, day_keys
    ).distinct()
    return prior_swipes.groupBy(*badge_cols, "event_date").agg(_final_state())


def validate_swipes(
    swipes: DataFrame,
    order_col: str = "id",
    badge_cols: Sequence[str] = ("peer",),
    judged: Column | None = None,
    openings: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Add `reason`: null for an accepted swipe, otherwise "sequence" or "too_early".

    An entry requires the peer to be outside and must be later than every accepted exit. Any other
    swipe requires the peer to be inside and must be later than every accepted entry. Rejected
    swipes leave the state unchanged, and a swipe with a null date is validated in isolation.

    Args:
        swipes: Rows with `event_date`, `time_us` and `direction`. Scanned multiple times.
        order_col: The column that defines arrival order. Duplicate rows are returned once.
        badge_cols: The columns that identify the badge holder; must be non-null in validated rows.
        judged: Predicate selecting the rows to validate. Others pass through with a null reason.
        openings: The `badge_cols`, `event_date` and `opening` state of days already in progress.
        size: The number of swipes, if already known.
    """
    judged = F.lit(True) if judged is None else judged
    is_grouped = judged & F.col("event_date").isNotNull()
    df = swipes.withColumn(
        "_alone", F.when(is_grouped, NO_SWIPE).otherwise(F.col(order_col))
    )
    day_groups = OrderedGroups(
        df, [*badge_cols, "event_date", "_alone"], [order_col], size
    )
    if day_groups.has_crowded_position:
        df = df.distinct()
    df = df.withColumn("opening", F.lit(None).cast(_STATE_TYPE))
    if openings is not None:
        # An opening row has a null order column, so it sorts first within its day.
        df = union_by_name([df, openings.withColumn("_alone", F.lit(NO_SWIPE))])
    df = day_groups.with_slice(df)
    if day_groups.has_cuts:
        is_superseded = day_groups.is_cut() & F.col("opening").isNotNull()
        df = union_by_name(
            [
                df.where(~is_superseded),
                _resolve_slice_opening_states(df, day_groups, order_col),
            ]
        )
    # Hashes do not compress, so the one that speeds up the sort is added only after the shuffle.
    keys = [SLICE_COLUMN, *day_groups.group]
    df = df.withColumn(
        SLICE_COLUMN, F.col(SLICE_COLUMN) - day_groups.first_slice()
    ).repartition(*keys)
    # Sorting by date first costs nothing extra and enables data skipping on the written output.
    sort_key = (
        F.shiftleft(F.unix_date("event_date").cast("bigint"), 32)
        + F.xxhash64(*keys) % 2**31
    )
    df = df.withColumn("_by_date", sort_key)
    # The last two columns keep duplicates adjacent even if other swipes tie on the order column.
    df = df.sortWithinPartitions("_by_date", *keys, order_col, "time_us", "direction")
    validated = _validate_days(df, ["_by_date", *keys], order_col, swipes.columns)
    return validated.withColumn("reason", F.when(judged, F.col("reason")))


def _final_state() -> Column:
    return gate_state(F.count("*") % 2, _latest_time(ENTRY), _latest_time(EXIT))


def _latest_time(direction: int) -> Column:
    time_us = F.coalesce("time_us", F.lit(UNBEATABLE))
    return F.max(F.when(F.col("direction") == direction, time_us))


def _validate_days(
    df: DataFrame, keys: list[str], order_col: str, output_cols: list[str]
) -> DataFrame:
    """Return `output_cols` and `reason` per swipe. Rows with an `opening` only seed the state."""
    day_window = Window.partitionBy(*keys).orderBy(order_col)
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    swipe = F.struct(order_col, "time_us", "direction")
    rank_offset = F.first(F.expr("coalesce(opening.inside + 1, 0)")).over(
        running_window
    )
    # The offset accounts for an opening row, which takes the first rank but is not a swipe.
    num_transitions = rank_offset + F.dense_rank().over(day_window) - 1
    state_df = df.select(
        *dict.fromkeys([*keys, order_col, *output_cols]),
        (
            F.col("opening").isNull() & ~F.lag(swipe).over(day_window).eqNullSafe(swipe)
        ).alias("_counts"),
        (num_transitions % 2).alias("_inside"),
        *[
            F.greatest(
                _latest_time(direction).over(
                    day_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.first(f"opening.{name}").over(running_window),
                F.lit(NO_SWIPE),
            ).alias(f"_{name}")
            for direction, name in ((ENTRY, "latest_entry"), (EXIT, "latest_exit"))
        ],
    ).where("_counts")
    is_violation = F.expr(
        f"(direction <=> {ENTRY}) = (_inside = 1)"
        f" OR coalesce(time_us, {UNTIMED}L) <= if(_inside = 1, _latest_entry, _latest_exit)"
    )
    state_df = state_df.withColumn(
        "_offences", F.count_if(is_violation).over(running_window)
    )
    state = F.struct("_inside", "_latest_entry", "_latest_exit")
    revalidated = _validate_sorted_partitions(
        state_df.where("_offences > 0")
        .sortWithinPartitions(*keys, order_col)
        .select(
            *output_cols,
            F.when(is_violation & (F.col("_offences") == 1), state).alias("opening"),
        )
    )
    return union_by_name(
        [revalidated, state_df.where("_offences = 0").select(*output_cols)]
    )


def _validate_sorted_partitions(sorted_df: DataFrame) -> DataFrame:
    schema = StructType([*sorted_df.drop("opening").schema]).add("reason", StringType())
    return sorted_df.mapInArrow(judge_sorted_swipes, schema)


@dataclass
class _SliceSummary:
    """A slice's swipe time ranges and the end state for each start state evaluated so far."""

    keys: dict
    entry_times: tuple[int, int]
    other_times: tuple[int, int]
    start: GateState
    ends: dict[GateState, GateState] = field(default_factory=dict)

    def felt(self, start: GateState) -> GateState:
        """Normalize a start state by clearing times too early to reject any swipe in the slice."""
        inside, latest_entry, latest_exit = start
        return (
            inside,
            latest_entry if latest_entry >= self.other_times[0] else NO_SWIPE,
            latest_exit if latest_exit >= self.entry_times[0] else NO_SWIPE,
        )

    def end_from(self, start: GateState) -> GateState | None:
        inside, latest_entry, latest_exit = start
        if (
            self.other_times[1] <= latest_entry
            if inside
            else self.entry_times[1] <= latest_exit
        ):
            return start
        end = self.ends.get(self.felt(start))
        return end and _merge_latest_times(start, end)


def _merge_latest_times(previous_state: GateState, state: GateState) -> GateState:
    return (state[0], *map(max, previous_state[1:], state[1:]))


def _resolve_slice_opening_states(
    df: DataFrame, day_groups: OrderedGroups, order_col: str
) -> DataFrame:
    """Compute the exact start state of each slice of the days that were split.

    All slices are evaluated in parallel from speculative states, then re-evaluated from their
    predecessors' end states, until each day has a contiguous chain from its actual opening state.
    Every pass extends that chain, and two or three usually complete it, because runs from different
    start states converge quickly. Only a few values per slice are collected to the driver.
    """
    keys = [SLICE_COLUMN, *day_groups.group]
    sliced_df = materialize(
        df.where(day_groups.is_cut())
        .select(*keys, order_col, "time_us", "direction", "opening")
        .distinct()
    )
    chains = _summarize_slices(sliced_df, day_groups.group)
    while trials := [trial for chain in chains for trial in _propagate_states(chain)]:
        _evaluate_start_states(sliced_df, keys, order_col, trials)
    openings = [
        {**summary.keys, "opening": summary.start}
        for chain in chains
        for summary in chain
    ]
    return create_local_df(
        df.sparkSession, openings, sliced_df.select(*keys, "opening").schema
    )


def _summarize_slices(
    sliced_df: DataFrame, group_cols: list[str]
) -> list[list[_SliceSummary]]:
    """Return each split day's slice summaries in order. The first has the day's opening state."""
    time_us = F.when(F.col("opening").isNull(), F.coalesce("time_us", F.lit(UNTIMED)))
    is_entry = F.col("direction").eqNullSafe(ENTRY)
    time_ranges = [
        F.struct(
            F.coalesce(F.min(times), F.lit(UNBEATABLE)),
            F.coalesce(F.max(times), F.lit(NO_SWIPE)),
        )
        for times in (F.when(is_entry, time_us), F.when(~is_entry, time_us))
    ]
    summaries = sliced_df.groupBy(F.struct(*group_cols).alias("day"), SLICE_COLUMN).agg(
        *time_ranges, F.max("opening")
    )
    chains = defaultdict(list)
    sorted_summaries = sorted(
        summaries.collect(), key=lambda summary: summary[SLICE_COLUMN]
    )
    for day, slice_id, entry_times, other_times, opening in sorted_summaries:
        keys = {**day.asDict(), SLICE_COLUMN: slice_id}
        chains[day].append(
            _SliceSummary(
                keys, entry_times, other_times, tuple(opening or INITIAL_GATE_STATE)
            )
        )
    return list(chains.values())


def _propagate_states(
    chain: list[_SliceSummary],
) -> Iterator[tuple[_SliceSummary, GateState]]:
    """Propagate state through the slices, yielding (slice, start state) pairs with no known end.

    States after the first such pair are speculative. If nothing is yielded, every `start` is exact.
    """
    states = [chain[0].start]
    for summary in chain:
        summary.start = states[0]
        ends = [summary.end_from(state) for state in states]
        if None in ends:
            pending = {
                summary.felt(state): None
                for state, end in zip(states, ends)
                if end is None
            }
            yield from ((summary, state) for state in pending)
            guesses = list(reversed(summary.ends.values())) or _INITIAL_STATE_GUESSES
            ends = [
                ends[0] or _merge_latest_times(summary.start, guesses[0]),
                *ends[1:],
                *guesses,
            ]
        states = list(dict.fromkeys(filter(None, ends)))[:GUESSES_PER_PASS]


def _evaluate_start_states(
    sliced_df: DataFrame,
    keys: list[str],
    order_col: str,
    trials: list[tuple[_SliceSummary, GateState]],
) -> None:
    """Evaluate slices in parallel from the given start states and record their end states."""
    start_states = create_local_df(
        sliced_df.sparkSession,
        [
            {**summary.keys, "opening": start, "_trial": i}
            for i, (summary, start) in enumerate(trials)
        ],
        sliced_df.select(*keys, "opening", F.lit(0).alias("_trial")).schema,
    )
    swipes = sliced_df.where("opening IS NULL").join(
        F.broadcast(start_states.drop("opening")), keys
    )
    # Seed each trial with a dummy first swipe, whose invalid direction leaves the state unchanged.
    invalid_direction = F.when(F.col("opening.inside") == 1, ENTRY).otherwise(EXIT)
    df = union_by_name(
        [swipes, start_states.withColumn("direction", invalid_direction)]
    ).drop(*keys)
    sorted_df = df.repartition("_trial").sortWithinPartitions("_trial", order_col)
    accepted = _validate_sorted_partitions(sorted_df).where("reason IS NULL")
    state_deltas = dict(accepted.groupBy("_trial").agg(_final_state()).collect())
    for trial_id, (summary, start) in enumerate(trials):
        parity, *latest_times = state_deltas.get(trial_id, INITIAL_GATE_STATE)
        summary.ends[start] = _merge_latest_times(
            start, (start[0] ^ parity, *latest_times)
        )
