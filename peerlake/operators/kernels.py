"""Python kernels for the two sequential rules, run on executors over rows sorted by Spark."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from peerlake.schema import ENTRY, EXIT

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Daily gate state: (1 if the peer is inside, latest entry time, latest exit time).
GateState = tuple[int, int, int]

# Sentinels that reduce null handling to plain comparisons. A swipe with a null time is later only
# than NO_SWIPE, and once it is accepted, no time compares as later than it.
NO_SWIPE = -(2**63)
UNTIMED = -(2**63) + 1
UNBEATABLE = 2**63 - 1
INITIAL_GATE_STATE: GateState = (0, NO_SWIPE, NO_SWIPE)

_REJECTION_REASONS = (None, "sequence", "too_early")
_SEQUENCE, _TOO_EARLY = 1, 2


def judge_sorted_swipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Validate sorted swipes, replacing `opening` with a rejection `reason` (null if accepted).

    The first swipe of each run holds that run's initial state in `opening`.
    """
    state = INITIAL_GATE_STATE
    for batch in filter(len, batches):
        run_starts = np.flatnonzero(batch["opening"].is_valid())
        states = zip(
            *(
                field.to_pylist()
                for field in batch["opening"].take(run_starts).flatten()
            )
        )
        directions = _to_int_list(batch["direction"], 0)
        times = _to_int_list(batch["time_us"], UNTIMED)
        reason_codes, state = _run_gate_state_machine(
            state, directions, times, dict(zip(run_starts.tolist(), states))
        )
        reasons = pa.array(_REJECTION_REASONS).take(
            np.frombuffer(reason_codes, np.uint8)
        )
        yield batch.drop_columns("opening").append_column("reason", reasons)


def _to_int_list(values: pa.Array, fill_value: int) -> list[int]:
    return values.fill_null(fill_value).to_numpy().tolist()


def _run_gate_state_machine(
    state: GateState,
    directions: list[int],
    times: list[int],
    resets: dict[int, GateState],
) -> tuple[bytearray, GateState]:
    """Validate consecutive swipes and return their reason codes and the final state.

    `resets` maps a swipe's index to the state to load before processing it.
    """
    is_inside, latest_entry, latest_exit = state
    reason_codes = bytearray(len(times))
    for index, (direction, time) in enumerate(zip(directions, times)):
        if index in resets:
            is_inside, latest_entry, latest_exit = resets[index]
        if (direction == ENTRY) == is_inside:
            reason_codes[index] = _SEQUENCE
        elif time <= (latest_entry if is_inside else latest_exit):
            reason_codes[index] = _TOO_EARLY
        else:
            is_inside = 1 - is_inside
            if direction == ENTRY:
                latest_entry = (
                    UNBEATABLE if time == UNTIMED else max(latest_entry, time)
                )
            elif direction == EXIT:
                latest_exit = UNBEATABLE if time == UNTIMED else max(latest_exit, time)
    return reason_codes, (is_inside, latest_entry, latest_exit)


def find_restarts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the `seq` of each repeated Start whose slot was freed by a deletion.

    Events are (`seq`, `slot`, `is_repeat`, `id`) and must be in call order. An event with a null
    slot deletes the check with that id. Any other event is a Start, and its id is the one it would
    be assigned if no repeat were ever accepted.
    """
    id_by_slot, slot_by_id, num_restarts = {}, {}, 0
    for batch in batches:
        accepted_seqs = []
        for seq, slot, is_repeat, check_id in zip(
            *(col.to_pylist() for col in batch.columns)
        ):
            if slot is None:
                id_by_slot.pop(slot_by_id.pop(check_id, None), None)
            elif not (is_repeat and slot in id_by_slot):
                slot_by_id.pop(id_by_slot.get(slot), None)
                id_by_slot[slot], slot_by_id[check_id + num_restarts] = (
                    check_id + num_restarts,
                    slot,
                )
                if is_repeat:
                    accepted_seqs.append(seq)
                    num_restarts += 1
        yield pa.record_batch({"seq": pa.array(accepted_seqs, pa.int64())})
