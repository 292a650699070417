"""Small hand-computed test cases that catch logic errors shared by a job and its SQL equivalent."""

from datetime import date

import pytest

from peerlake import Store
from peerlake.catalog import JOBS
from peerlake.functions.clock import HOUR_US, MINUTE_US
from tests.support import assert_same_rows, to_tuples

MONDAY = date(2024, 11, 25)
YESTERDAY = date(2024, 11, 28)
TODAY = date(2024, 11, 29)
FIRST = "C1_ByteKit"
SECOND = "C2_TextSlicer"
THIRD = "C3_RingBuffer"
PEERS = [("ann", date(2001, 11, 25)), ("bo", None), ("cy", None), ("di", None)]


def with_ids(*rows):
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


PROGRESS_TABLES = {
    "tasks": [
        (FIRST, None, 200),
        (SECOND, FIRST, 200),
        (THIRD, SECOND, 200),
        ("A1_x", None, 50),
    ],
    "checks": with_ids(
        ("ann", FIRST, MONDAY),
        ("ann", FIRST, YESTERDAY),
        ("ann", SECOND, YESTERDAY),
        ("ann", THIRD, TODAY),
        ("bo", SECOND, MONDAY),
        ("bo", SECOND, TODAY),
        ("cy", "A1_x", MONDAY),
    ),
    "xp_awards": with_ids((1, 100), (2, 150), (3, 40), (6, 250), (7, 50)),
}

POINTS_TABLES = {
    "points_ledger": with_ids(
        ("ann", "bo", 5), ("bo", "ann", 2), ("bo", "ann", 1), ("cy", "ann", 4)
    ),
    "friends": with_ids(("ann", "bo"), ("ann", "bo"), ("ann", "cy"), ("di", "cy")),
    "recommendations": with_ids(
        ("bo", "ann"), ("bo", "ann"), ("bo", "di"), ("cy", "bo")
    ),
}

REVIEW_TABLES = {
    "tasks": [(FIRST, None, 200)],
    "checks": with_ids(
        ("ann", FIRST, MONDAY),
        ("bo", FIRST, MONDAY),
        ("cy", FIRST, TODAY),
        ("ann", FIRST, TODAY),
    ),
    "reviews": with_ids(
        (1, "cy", "Start", 10),
        (1, "cy", "Success", 30),
        (2, "cy", "Start", 20),
        (2, "cy", "Success", 40),
        (3, "ann", "Success", 50),
        (4, "bo", "Start", 90),
        (4, "bo", "Success", 80),
    ),
    "auto_tests": with_ids((1, "Start", 31), (1, "Success", 32)),
    "xp_awards": with_ids((1, 200), (2, 159), (3, 200), (4, 158)),
}

CAMPUS_TABLES = {
    "door_events": with_ids(
        ("ann", YESTERDAY, 0, 1),
        ("ann", YESTERDAY, 5 * MINUTE_US, 2),
        ("ann", YESTERDAY, 16 * MINUTE_US, 1),
        ("ann", YESTERDAY, 20 * MINUTE_US, 2),
        ("ann", YESTERDAY, 30 * MINUTE_US, 1),
        ("ann", YESTERDAY, 31 * MINUTE_US, 2),
        ("bo", YESTERDAY, 12 * HOUR_US, 1),
        ("bo", YESTERDAY, 13 * HOUR_US, 1),
        ("bo", TODAY, 100, 1),
        ("bo", TODAY, 300, 2),
        ("cy", TODAY, 200, 1),
        ("cy", TODAY, 400, 2),
        ("cy", TODAY, 12 * HOUR_US, 1),
    )
}

INVALID_TABLES = {
    "tasks": [("CX_y", "", 10), ("C10_x", "C10_x", None), ("A1_", "C10_x", None)],
    "checks": with_ids(
        ("Ann", "CX_y", TODAY), ("Ann", "CX_y", TODAY), (None, "A1_", None)
    ),
    "reviews": with_ids(
        (1, "bo", "Success", 1), (2, "bo", "success", 1), (3, "bo", "Success", 1)
    ),
    "auto_tests": [(1, 1, "Start", 2)] * 2 + [(2, 2, "Start", 2), (3, 3, "Failure", 2)],
    "xp_awards": with_ids((1, 10), (2, 10), (3, 10), (9, 10)),
}

ROUNDING_TABLES = {
    "checks": with_ids(*[("ann", FIRST, None)] * 40),
    "xp_awards": with_ids(*[(1, 10)] * 23),
}


def test_check_lifecycle_processes_reviews_auto_tests_and_awards(
    spark, make_dataset, target
):
    def make_request(kind, peer, task, status, time_us):
        fields = {"peer": peer, "other_peer": "di", "task": task}
        return {
            "kind": kind,
            "request_date": TODAY,
            "status": status,
            "time_us": time_us,
            **fields,
        }

    def make_award_request(check_id, xp_amount):
        return {"kind": "award", "check_id": check_id, "xp_amount": xp_amount}

    cases = [
        (make_request("review", "ann", "A1_x", "Start", 100), "accepted"),
        (make_request("review", "ann", "A1_x", "Success", 110), "accepted"),
        (make_request("review", "bo", FIRST, "Start", 200), "accepted"),
        (make_request("review", "bo", FIRST, "Failure", 190), "too_early"),
        (make_request("review", "bo", FIRST, "Failure", 210), "accepted"),
        (make_request("review", "cy", SECOND, "Start", 300), "accepted"),
        (make_request("review", "cy", SECOND, "Success", 310), "accepted"),
        (make_request("review", "ann", THIRD, "Success", 20), "accepted"),
        (make_request("auto_test", "ann", "A1_x", "Start", 120), "wrong_block"),
        (make_request("auto_test", "bo", FIRST, "Start", 220), "not_reviewed"),
        (make_request("auto_test", "cy", SECOND, "Start", 320), "accepted"),
        (make_request("auto_test", "cy", SECOND, "Success", 319), "too_early"),
        (make_request("auto_test", "cy", SECOND, "Success", 330), "accepted"),
        (make_award_request(4, 201), "bad_amount"),
        (make_award_request(4, 200), "accepted"),
        (make_award_request(2, 45), "accepted"),
        (make_award_request(1, 200), "accepted"),
        (make_award_request(3, 100), "not_passed"),
    ]
    dataset = make_dataset(
        peers=PEERS,
        tasks=PROGRESS_TABLES["tasks"],
        checks=[(1, "ann", THIRD, MONDAY)],
        reviews=[(1, 1, "di", "Start", 10)],
        points_ledger=with_ids(("di", "ann", 0), ("di", "bo", 3), ("ann", "di", 0)),
        write_requests=[
            request | {"seq": seq} for seq, (request, _) in enumerate(cases)
        ],
    )
    outcomes = JOBS["record_check_lifecycle"](spark, dataset.path, target).select(
        "seq", "outcome"
    )
    assert_same_rows(
        outcomes, [(seq, outcome) for seq, (_, outcome) in enumerate(cases)]
    )
    points = Store(spark, target).read("points_ledger").select("id", "points")
    assert_same_rows(points, [(1, 1), (2, 4), (3, 0)])
