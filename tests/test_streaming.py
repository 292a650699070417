"""Tests that streams match batch results regardless of batch boundaries, redelivery or restarts."""

import os
import random
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from peerlake import Store
from peerlake.catalog import JOBS
from peerlake.plain_sql import get_sql_statements
from peerlake.sources.tables import open_tables
from peerlake.streaming.doors import stream_door_gate
from peerlake.streaming.reviews import (
    stream_points_ledger,
    stream_record_reviews,
    stream_review_durations,
)
from peerlake.streaming.rosters import stream_import_peers
from peerlake.streaming.runner import Feed, StreamJob
from tests.row_by_row import ReferenceModel, distinct_in_order, parse_import_lines
from tests.support import (
    assert_same_rows,
    assert_store_matches,
    stopping_at_version,
    to_tuples,
    write_rows,
)


def compute_expected_swipes(dataset):
    accepted = defaultdict(list)
    rejected_counts = defaultdict(int)
    for row in distinct_in_order(dataset.rows("door_events")):
        if None not in row.values() and row["direction"] in (1, 2):
            swipes = accepted[row["peer"], row["event_date"]]
            is_expected_direction = row["direction"] == len(swipes) % 2 + 1
            if is_expected_direction and (
                not swipes or row["time_us"] > swipes[-1]["time_us"]
            ):
                swipes.append(row)
            else:
                rejected_counts[row["peer"], row["event_date"]] += 1
    return accepted, rejected_counts


def gate_days(dataset):
    accepted, rejected_counts = compute_expected_swipes(dataset)
    for key, swipes in accepted.items():
        durations = [
            end["time_us"] - start["time_us"]
            for start, end in zip(swipes[::2], swipes[1::2])
        ]
        yield (
            *key,
            len(swipes),
            rejected_counts[key],
            len(swipes) % 2 == 1,
            sum(durations),
        )


def get_roster_records(dataset):
    records = parse_import_lines(dataset.rows("import_lines"))
    return [record for record in records if record["target_table"] == "peers"]


def merged_peers(dataset):
    peers = {row["nickname"]: (row["birthday"], None) for row in dataset.rows("peers")}
    for record in get_roster_records(dataset):
        if row := record["row"]:
            peers.setdefault(row["nickname"], (row["birthday"], record["file_name"]))
    return [(nickname, *values) for nickname, values in peers.items()]


def accepted_reviews(dataset, programme=None):
    programme = programme or ReferenceModel(dataset.records())
    processed = programme.apply(dataset.rows("write_requests"), ["review"])
    return [
        (req["seq"], req["new_id"], req["on_check"])
        for req in processed
        if req["new_id"]
    ]


def test_stream_door_gate(spark, dataset, target):
    assert_same_rows(stream_door_gate(spark, dataset.path, target), gate_days(dataset))
    accepted = [
        row for swipes in compute_expected_swipes(dataset)[0].values() for row in swipes
    ]
    assert_store_matches(spark, target, {"accepted_swipes": accepted})
    rejected_count = len(distinct_in_order(dataset.rows("door_events"))) - len(accepted)
    assert Store(spark, target).read("refused_swipes").count() == rejected_count


def test_stream_import_peers(spark, dataset, target):
    assert_same_rows(
        stream_import_peers(spark, dataset.path, target), merged_peers(dataset)
    )
    skipped = [
        (record["file_name"], record["line_no"], record["line_text"])
        for record in get_roster_records(dataset)
        if not record["row"]
    ]
    assert_store_matches(spark, target, {"skipped_roster_lines": skipped})


def test_stream_record_reviews(spark, dataset, target):
    reference_model = ReferenceModel(dataset.records())
    expected = accepted_reviews(dataset, reference_model)
    assert_same_rows(stream_record_reviews(spark, dataset.path, target), expected)
    assert_store_matches(spark, target, reference_model.tables)


@pytest.mark.parametrize(
    ("name", "table", "in_order", "expected"),
    [
        ("stream_door_traffic", "door_events", False, None),
        ("stream_points_ledger", "reviews", False, None),
        ("stream_review_durations", "reviews", False, None),
        ("stream_xp_totals", "xp_awards", False, None),
        ("stream_import_peers", "import_lines", False, merged_peers),
        ("stream_door_gate", "door_events", True, gate_days),
        ("stream_record_reviews", "write_requests", True, accepted_reviews),
    ],
)
def test_stream_restarts_without_data_loss_or_duplicates(
    spark, awkward, tmp_path, target, monkeypatch, name, table, in_order, expected
):
    rows = awkward.rows(table)
    rows = (
        distinct_in_order(rows)
        if in_order
        else random.Random(3).sample(rows, len(rows))
    )
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for file_no in (1, 2, 3):
        # Each file redelivers all previous rows, and modification times are in reverse order.
        path = feed_dir / f"{file_no}.parquet"
        write_rows(path, table, rows[: len(rows) * file_no // 3])
        os.utime(path, (9 - file_no, 9 - file_no))

    def run_stream():
        return JOBS[name](
            spark, awkward.path, target, Feed(str(feed_dir), files_per_batch=1)
        )

    # Fail once before the store commit, then again after it but before Spark checkpoints the batch.
    for after_commit in (False, True):
        injected_failure = stopping_at_version(monkeypatch, 2, after_commit)
        with injected_failure, pytest.raises(StreamingQueryException, match="Stop"):
            run_stream()
    expected_rows = (
        expected(awkward) if expected else awkward.sql(get_sql_statements()[name])
    )
    assert_same_rows(run_stream(), expected_rows)
    store = Store(spark, target)
    for quarantine_table in {
        "invalid_awards",
        "skipped_roster_lines",
    } & store.files.keys():
        quarantined_rows = to_tuples(store.read(quarantine_table))
        assert len(quarantined_rows) == len(set(quarantined_rows)) > 0


def test_door_gate_orders_by_id_and_quarantines_late_events(
    spark, empty, tmp_path, target
):
    feed_dir = tmp_path / "feed"
    day = date(2024, 5, 6)
    feed_dir.mkdir()

    def write_swipes(name, *ids):
        write_rows(
            feed_dir / name,
            "door_events",
            [(n, "ann", day, n, 2 - n // 10 % 2) for n in ids],
        )

    def run_stream():
        return to_tuples(
            stream_door_gate(spark, empty.path, target, Feed(str(feed_dir), 1))
        )

    for name, swipe_id in (("a", 30), ("b", 20), ("c", 10)):
        write_swipes(name, swipe_id)
    assert run_stream() == [("ann", day, 3, 0, True, 10)]
    write_swipes("d", 20, 25, 40)
    assert run_stream() == [("ann", day, 4, 0, False, 20)]
    assert_store_matches(
        spark, target, {"door_gate_out_of_order": [(25, "ann", day, 25, 2)]}
    )


def test_door_gate_computes_all_batch_stats_in_one_scan(spark, awkward, monkeypatch):
    df_class, scratch_scans = type(spark.range(0)), []

    def spy_on(action):
        def wrapper(df):
            scratch_scans.append(any("/scratch-" in file for file in df.inputFiles()))
            return action(df)

        return wrapper

    for name in ("collect", "count"):
        monkeypatch.setattr(df_class, name, spy_on(getattr(df_class, name)))
    stream_door_gate(spark, awkward.path)
    assert sum(scratch_scans) == 1


def test_extents_are_exact_with_redelivery_and_overlapping_files(
    spark, empty, tmp_path, target
):
    feed_dir, extents = tmp_path / "feed", []
    feed_dir.mkdir()

    def record_extent(batch_df, extent):
        day_range = extent.bounds.selectExpr(
            "min(day(event_date))", "max(day(event_date))"
        ).first()
        extents.append((extent.size, *day_range))
        return {"append": {"log": batch_df}}

    def run_stream(**files):
        for name, ids in files.items():
            swipes = [
                (n, "ann", date(2024, 5, n) if n < 30 else None, n, 1) for n in ids
            ]
            write_rows(feed_dir / name, "door_events", swipes)
        job = StreamJob("notes", Store(spark, target), Feed(str(feed_dir), 1))
        tables = open_tables(spark, empty.path)
        job.run_in_order(
            tables, "door_events", record_extent, ["log"], bounded=["event_date"]
        )

    run_stream(a=[1, 2, 2], b=[3, 5])
    run_stream(
        copies=[1], resent=[2, 6, 7], d=[10, 14], overlapping=[12, 16], undated=[30]
    )
    assert extents == [
        (3, 1, 2),
        (2, 3, 5),
        (2, 6, 7),
        (None, 10, 14),
        (None, 16, 16),
        (1, None, None),
    ]


def test_door_gate_updates_earlier_dates_with_nulls_and_duplicates(
    spark, empty, tmp_path, target
):
    old_date, mid_date, new_date = (date(year, 5, 6) for year in (1999, 2024, 2999))
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    # Synthetic swipe data.
    batches = [
        [(1, None, mid_date, 1, 1), (2, "ann", None, 1, 1)],
        [
            (3, "ann", old_date, 10, 1),
            (4, "ann", mid_date, 10, 1),
            (None, "ann", old_date, 11, 2),
        ],
        [(5, "ann", None, 12, 2), (6, None, None, None, None)],
        [
            (7, "ann", new_date, 10, 1),
            *[(8, "ann", mid_date, 30, 2)] * 2,
            (9, None, mid_date, 31, 1),
        ],
        [
            (10, "ann", old_date, 15, 2),
            (11, "ann", mid_date, 20, 1),
            (12, "ann", new_date, None, 2),
        ],
    ]
    for file_no, swipes in enumerate(batches):
        write_rows(feed_dir / f"{file_no}.parquet", "door_events", swipes)
    assert_same_rows(
        stream_door_gate(spark, empty.path, target, Feed(str(feed_dir), 1)),
        [
            ("ann", old_date, 2, 0, False, 5),
            ("ann", mid_date, 2, 1, False, 20),
            ("ann", new_date, 1, 0, True, 0),
        ],
    )
    assert_same_rows(
        Store(spark, target).read("refused_swipes").select("id", "reason"),
        [*[(n, "ignored") for n in (1, 2, 5, 6, 9, 12)], (11, "too_early")],
    )


def test_backfill_runs_in_multiple_batches_and_is_idempotent(spark, awkward, target):
    for _ in range(2):
        stream_review_durations(spark, awkward.path, target, Feed(replay_batches=4))
        assert len(Store(spark, target).files["review_durations"].folders) == 4
    offsets_path = Path(
        target, "_checkpoints", "review_durations.backfill", "offsets", "0"
    )
    assert "RocksDBStateStoreProvider" in offsets_path.read_text()


def test_live_feed_resumes_from_backfill(
    spark, awkward, make_dataset, tmp_path, target
):
    reviews = awkward.rows("reviews")
    history = make_dataset(checks=awkward.rows("checks"), reviews=reviews[:400])
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    write_rows(feed_dir / "overlapping.parquet", "reviews", reviews[300:])

    stream_points_ledger(spark, history.path, target)
    ledger_df = stream_points_ledger(spark, history.path, target, Feed(str(feed_dir)))
    assert_same_rows(
        ledger_df, awkward.sql(get_sql_statements()["stream_points_ledger"])
    )

    stream_review_durations(spark, history.path, target)
    with pytest.raises(ValueError, match="backfill"):
        stream_review_durations(spark, history.path, target, Feed(str(feed_dir)))


def test_roster_files_are_ingested_incrementally(
    spark, make_dataset, tmp_path, target, monkeypatch
):
    dataset = make_dataset(peers=[("ann", None)])
    feed_dir = tmp_path / "rosters"
    feed_dir.mkdir()
    (feed_dir / "b.csv").write_text(
        "name;born\nann;2000-01-01\nbo;2000-01-02\ncy;someday\n"
    )
    injected_failure = stopping_at_version(monkeypatch, 2, after_commit=True)
    with injected_failure, pytest.raises(StreamingQueryException, match="Stop"):
        stream_import_peers(
            spark, dataset.path, target, Feed(str(feed_dir), poll_seconds=1), ";"
        )

    (feed_dir / "a.csv").write_text('name;born\nbo;\n"d\nd";\n')
    (feed_dir / "blank.csv").write_text("")
    peers_df = stream_import_peers(
        spark, dataset.path, target, Feed(str(feed_dir), 1), ";"
    )
    assert_same_rows(
        peers_df.selectExpr(
            "nickname", "birthday", "substring_index(source_file, '/', -1)"
        ),
        [("ann", None, None), ("bo", None, "a.csv"), ("d\nd", None, "a.csv")],
    )
    skipped_df = Store(spark, target).read("skipped_roster_lines")
    assert_same_rows(skipped_df.drop("file_name"), [(4, "cy;someday")])


def test_roster_import_skips_only_lines_with_unmatched_quotes(
    spark, empty, tmp_path, target
):
    feed_dir = tmp_path / "rosters"
    feed_dir.mkdir()
    lines = ["name,born", "ann,", 'b"o,', '"cy,', *[f"peer{n}," for n in range(40)]]
    (feed_dir / "a.csv").write_text("\n".join(lines))
    assert (
        stream_import_peers(spark, empty.path, target, Feed(str(feed_dir)), ",").count()
        == 41
    )
