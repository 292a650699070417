"""Tests that set-based request jobs match the results and tables of sequential processing."""

import shutil
from collections import Counter
from datetime import date
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from peerlake import Store
from peerlake.maintenance import jobs
from peerlake.schema import RECORD_TABLES
from tests.row_by_row import ReferenceModel
from tests.support import assert_same_rows, to_tuples

LIFECYCLE_KINDS = ("review", "auto_test", "award")
OUTCOME_GETTER = itemgetter("seq", "kind", "outcome", "on_check", "new_id")
DAY = date(2024, 12, 2)


def apply_requests_sequentially(dataset, kinds=None):
    model = ReferenceModel(dataset.records())
    return model, model.apply(dataset.rows("write_requests"), kinds)


def filter_accepted_starts(processed):
    return [
        request
        for request in processed
        if (request["status"], request["outcome"]) == ("Start", "accepted")
    ]


def test_accrue_points_adds_each_point_once(spark, dataset, target):
    model, processed = apply_requests_sequentially(dataset, ["review"])
    start_counts = Counter(
        (start["other_peer"], start["peer"])
        for start in filter_accepted_starts(processed)
    )
    expected = [
        (row_id, reviewer, reviewed, start_counts[reviewer, reviewed], points)
        for row_id, reviewer, reviewed, points in to_tuples(
            model.tables["points_ledger"]
        )
    ]
    for _ in range(2):
        assert_same_rows(jobs.accrue_points(spark, dataset.path, target), expected)


def test_accrue_points_can_create_the_missing_pairs(spark, sample):
    model, processed = apply_requests_sequentially(sample, ["review"])
    start_counts = Counter(
        (start["other_peer"], start["peer"])
        for start in filter_accepted_starts(processed)
    )
    for (reviewer, reviewed), count in start_counts.items():
        if not model.find("points_ledger", reviewer=reviewer, reviewed=reviewed):
            model.insert("points_ledger", reviewer, reviewed, count)
    assert len(model.tables["points_ledger"]) > len(sample.rows("points_ledger"))
    ledger_df = jobs.accrue_points(spark, sample.path, create_pairs=True)
    assert_same_rows(ledger_df.drop("new_starts"), model.tables["points_ledger"])


def assign_sequence_numbers(*requests, first_seq=1):
    return [request | {"seq": seq} for seq, request in enumerate(requests, first_seq)]


def make_review_request(status, time_us, request_date=DAY):
    names = {"peer": "ann", "other_peer": "bo", "task": "C1_x"}
    return {
        "kind": "review",
        "request_date": request_date,
        "status": status,
        "time_us": time_us,
        **names,
    }


def delete_check(check_id):
    return {"kind": "delete_check", "check_id": check_id}


@pytest.fixture
def school(make_dataset):
    tables = {"peers": [("ann", None), ("bo", None)], "tasks": [("C1_x", None, 100)]}
    return lambda requests, **extra_tables: make_dataset(
        **tables, **extra_tables, write_requests=requests
    ).path


def test_deleting_new_check_frees_unique_key_and_falls_back_to_previous_start(
    spark, school
):
    requests = assign_sequence_numbers(
        make_review_request("Start", 10, date(2024, 12, 1)),
        make_review_request("Start", 50),
        make_review_request("Start", 51),
        delete_check(2),
        make_review_request("Start", 52),
        delete_check(3),
        make_review_request("Start", 53),
        make_review_request("Success", 20),
        delete_check(4),
        make_review_request("Success", 20),
    )
    outcomes_df = jobs.replay_request_log(spark, school(requests)).where(
        "kind = 'review'"
    )
    assert to_tuples(outcomes_df.orderBy("seq").select("outcome", "check_id")) == [
        ("accepted", 1),
        ("accepted", 2),
        ("duplicate", None),
        ("accepted", 3),
        ("accepted", 4),
        ("too_early", None),
        ("accepted", 1),
    ]


def test_deleted_row_id_is_not_reused(spark, school, target):
    existing_checks = [(7, "ann", "C1_x", DAY)]
    jobs.delete_cascade(
        spark,
        school(assign_sequence_numbers(delete_check(7)), checks=existing_checks),
        target,
    )
    jobs.record_reviews(
        spark,
        school(assign_sequence_numbers(make_review_request("Start", 10), first_seq=2)),
        target,
    )
    assert to_tuples(Store(spark, target).read("checks")) == [(8, "ann", "C1_x", DAY)]


def test_delete_rewrites_only_affected_files(spark, school, target):
    existing_tables = {
        "door_events": [(1, "ann", DAY, 5, 1)],
        "friends": [(1, "ann", "ann")],
    }
    delete_unknown_requests = assign_sequence_numbers(
        {"kind": "delete_peer", "peer": "stranger"}
    )
    jobs.delete_cascade(
        spark, school(delete_unknown_requests, **existing_tables), target
    )
    assert not any(Path(target, table).exists() for table in RECORD_TABLES)

    store = Store(spark, target)
    original_files = store.read("door_events").inputFiles()
    new_swipes_df = store.read("door_events").withColumns(
        {"id": F.lit(2).cast("long"), "peer": F.lit("bo")}
    )
    store.commit(append={"door_events": new_swipes_df})
    delete_bo_requests = assign_sequence_numbers(
        {"kind": "delete_peer", "peer": "bo"}, first_seq=2
    )
    jobs.delete_cascade(spark, school(delete_bo_requests), target)
    swipes_df = (
        Store(spark, target).read("door_events").select("id", F.input_file_name())
    )
    assert to_tuples(swipes_df) == [(1, *original_files)]
    assert not Path(target, "friends").exists()
