"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from peerlake import Tables
from peerlake.reports import estimates
from tests.support import to_tuples


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def dataset(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, key_length):
    return {row[:key_length]: row[key_length:] for row in to_tuples(rows)}


def test_campus_visitors(spark, dataset):
    exact = dataset.sql("""
        SELECT grain, date_trunc(grain, event_date)::DATE, count(DISTINCT peer)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM door_events)
        WHERE direction = 1 AND peer IS NOT NULL AND event_date IS NOT NULL
        GROUP BY ALL
        """)
    exact = index_by_key(exact, 2)
    estimated = index_by_key(estimates.approx_campus_visitors(spark, dataset.path), 2)
    assert estimated.keys() == exact.keys()
    for period, visitors in exact.items():
        assert estimated[period] == pytest.approx(visitors, rel=0.05, abs=2)


def test_review_duration_quantiles(spark, dataset):
    exact = dataset.sql("""
        SELECT task, list(duration ORDER BY duration)
        FROM (
            SELECT task, max(time_us) FILTER (status IN ('Success', 'Failure'))
                         - min(time_us) FILTER (status = 'Start') AS duration
            FROM reviews JOIN checks ON checks.id = check_id
            GROUP BY check_id, task
        )
        WHERE duration > 0 AND task IS NOT NULL
        GROUP BY task
        """)
    estimated = index_by_key(
        estimates.approx_review_duration_quantiles(spark, dataset.path), 1
    )
    assert len(estimated) == len(exact)
    for task, durations in to_tuples(exact):
        count, *quantiles = estimated[(task,)]
        assert count == len(durations) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(durations, value) + 1
            max_rank = bisect_right(durations, value)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_block_overlap(spark, dataset):
    peers_by_block = dataset.sql("""
        SELECT regexp_extract(task, '(?s)^(C|CPP|A|DO|SQL)._', 1) AS block, list(DISTINCT peer)
        FROM checks WHERE peer IS NOT NULL AND block <> '' GROUP BY block ORDER BY block
        """)
    exact = {
        (block_a, block_b): (
            len({*peers_a, *peers_b}),
            len(set(peers_a) & set(peers_b)),
        )
        for (block_a, peers_a), (block_b, peers_b) in combinations(
            to_tuples(peers_by_block), 2
        )
    }
    estimated = index_by_key(estimates.approx_block_overlap(spark, dataset.path), 2)
    assert estimated.keys() == exact.keys()
    for pair, counts in exact.items():
        assert estimated[pair] == pytest.approx(counts, abs=0.05 * counts[0] + 2)


def test_overused_badges(spark, dataset):
    exact = dataset.sql("""
        SELECT date_trunc('month', event_date)::DATE AS month, peer, count(*) AS swipes,
               (sum(swipes) OVER (PARTITION BY month))::BIGINT
        FROM door_events WHERE peer IS NOT NULL AND event_date IS NOT NULL GROUP BY month, peer
        """)
    estimated = index_by_key(estimates.approx_overused_badges(spark, dataset.path), 2)
    for key, (swipes, monthly_total) in index_by_key(exact, 2).items():
        if key in estimated:
            assert swipes >= 0.005 * monthly_total >= abs(estimated[key][0] - swipes)
        else:
            assert swipes < 0.01 * monthly_total


def test_sketches_stay_accurate_at_high_cardinality(spark):
    ids_df = spark.range(1_000_000)
    tables = Tables(
        spark,
        {
            "door_events": ids_df.selectExpr(
                "id",
                "CASE WHEN id % 100 = 0 THEN 'shared' WHEN id % 250 = 1 THEN 'busy'"
                " ELSE string(id) END AS peer",
                "DATE '2024-05-06' AS event_date",
                "id AS time_us",
                "1 AS direction",
            ),
            "checks": ids_df.selectExpr(
                "id",
                "string(id % 800000) AS peer",
                "if(id < 500000, 'A1_x', 'C1_x') AS task",
                "DATE '2024-05-06' AS check_date",
            ),
        },
    )
    [(_, badge, swipes)] = to_tuples(estimates.approx_overused_badges(spark, tables))
    assert badge == "shared" and swipes == pytest.approx(10_000, abs=5_000)
    [(_, _, *overlap)] = to_tuples(estimates.approx_block_overlap(spark, tables))
    assert overlap == pytest.approx([800_000, 200_000], abs=40_000)
    visitors = [
        row[-1] for row in to_tuples(estimates.approx_campus_visitors(spark, tables))
    ]
    assert visitors == pytest.approx([986_002] * 3, rel=0.05)
