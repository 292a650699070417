"""Tests that jobs shuffle a large table once to validate it, and never when only reading it."""

from datetime import timedelta

import pytest
from peerlake.maintenance.jobs import replay_request_log
from peerlake.operators import joins
from peerlake.plans import ingesting
from peerlake.streaming.doors import stream_door_gate
from tests.shuffles import (
    FIRST_DAY,
    HISTORY_ROWS,
    generate_long_history,
    count_shuffled_rows,
    shuffles_of_writes,
)
from tests.support import assert_same_rows, to_tuples


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sparse_lookup_shuffles_only_candidate_rows(spark, as_if_large, how):
    df = spark.range(20_000).selectExpr("if(id % 10 = 1, NULL, id % 9000) AS key", "id")
    lookup_df = spark.range(0, 20_000, 100).selectExpr(
        "nullif(id, 0) AS key", "-id AS value"
    )
    assert count_shuffled_rows(joins.sparse_lookup(df, lookup_df, ["key"], how)) < 2_000
    for right in (lookup_df, lookup_df.selectExpr("int(key) AS key", "value")):
        assert_same_rows(
            joins.sparse_lookup(df, right, ["key"], how), df.join(right, "key", how)
        )


def test_saturated_prefilter_has_no_false_negatives(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", 8)
    df = spark.range(-1_000, 1_000)
    keys_df = spark.range(-1_000, 1_000, 7)
    assert set(to_tuples(keys_df)) <= set(
        to_tuples(joins.prefilter_by_keys(df, keys_df, ["id"]))
    )


def test_merging_files_does_not_shuffle_stored_tables(spark, make_dataset, monkeypatch):
    # Each synthetic file has a new record, an existing key and a record that fails validation.
    files = {
        "checks": [
            "9000,p1,C1_Kit,2025-01-01",
            "1,p1,C1_Kit,",
            "9001,p1,C1_Kit,2024-01-01",
        ],
        "reviews": [
            "9000,7,p2,Start,10:00",
            "1,7,p3,Start,10:00",
            "9001,8888,p2,Start,10:00",
        ],
        "door_events": [
            "9000,p1,2024-01-01,10:00,2",
            "1,p1,,,1",
            "9001,p1,2024-01-30,10:00,1",
        ],
    }
    lines = [
        (f"{table}.csv", line_no, table, ",", text)
        for table, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 2)
    ]
    source = make_dataset(**generate_long_history(), followup_lines=lines).path
    with shuffles_of_writes(spark, monkeypatch) as shuffled_row_counts:
        counts_df = ingesting.merge_followup_files(spark, source)
    assert_same_rows(
        counts_df.where("rows_parsed > 0"), [(table, 3, 1, 1, 1) for table in files]
    )
    assert sum(shuffled_row_counts) < HISTORY_ROWS / 2


def test_duplicate_key_detection_uses_one_shuffle(spark, monkeypatch):
    records_df = spark.range(5_003).selectExpr(
        "'a.csv' AS file_name", "id AS line_no", "'friends' AS fit_for"
    )
    records_df = records_df.selectExpr(
        "*", "array(string(line_no % 5000), 'a', 'b') AS fields"
    )
    with shuffles_of_writes(spark, monkeypatch) as shuffled_row_counts:
        flagged_df = ingesting._mark_new_keys(records_df, None)
        assert sum(shuffled_row_counts) + count_shuffled_rows(flagged_df) <= 5_003
    assert_same_rows(
        flagged_df.where("NOT is_new").select("line_no"), [(5000,), (5001,), (5002,)]
    )


def test_replaying_requests_does_not_shuffle_history(spark, make_dataset, monkeypatch):
    review_start = {
        "kind": "review",
        "other_peer": "p2",
        "task": "C1_Kit",
        "status": "Start",
    }
    requests = [
        {"seq": 1, "kind": "delete_peer", "peer": "p5"},
        {"seq": 2, "kind": "delete_check", "check_id": 6},
        {"seq": 3, "kind": "award", "check_id": 5, "xp_amount": 10},
        {"seq": 4, "kind": "award", "check_id": 7, "xp_amount": 10},
        {"seq": 5, "peer": "p1", "request_date": FIRST_DAY, **review_start},
    ]
    source = make_dataset(**generate_long_history(), write_requests=requests).path
    with shuffles_of_writes(spark, monkeypatch) as shuffled_row_counts:
        result = replay_request_log(spark, source)
    expected_outcomes = [
        "accepted",
        "accepted",
        "unknown_check",
        "accepted",
        "duplicate",
    ]
    assert_same_rows(
        result.select("seq", "outcome"), list(enumerate(expected_outcomes, 1))
    )
    assert sum(shuffled_row_counts) < HISTORY_ROWS / 2


def test_door_gate_deduplicates_without_extra_shuffle(spark, make_dataset, monkeypatch):
    swipes = [(n, "p0", FIRST_DAY, n, 1 + n % 2) for n in range(HISTORY_ROWS)]
    source = make_dataset(door_events=swipes + swipes[::100]).path
    with shuffles_of_writes(spark, monkeypatch) as shuffled_row_counts:
        daily_df = stream_door_gate(spark, source)
    assert_same_rows(
        daily_df, [("p0", FIRST_DAY, HISTORY_ROWS, 0, False, HISTORY_ROWS // 2)]
    )
    # One shuffle partitions the log into a feed, and another groups the swipes by day.
    assert sum(shuffled_row_counts) < 2.5 * HISTORY_ROWS


def test_door_gate_looks_up_only_stored_dates(spark, make_dataset, monkeypatch):
    # Synthetic data: 150 peers enter and exit on 20 days, two of which span two batches.
    swipes = [
        (n, f"p{n % 150}", FIRST_DAY + timedelta(n // 300), n, 1 + n // 150 % 2)
        for n in range(HISTORY_ROWS)
    ]
    with shuffles_of_writes(spark, monkeypatch) as shuffled_row_counts:
        daily_df = stream_door_gate(spark, make_dataset(door_events=swipes).path)
    assert to_tuples(daily_df.groupBy("accepted", "campus_us").count()) == [
        (2, 150, HISTORY_ROWS // 2)
    ]
    # The swipes are shuffled twice, and the daily aggregation adds another HISTORY_ROWS / 2 rows.
    assert sum(shuffled_row_counts) < 2.85 * HISTORY_ROWS
