"""Tests for model accuracy on held-out data and for data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerlake import Tables, open_tables
from peerlake.models.dropout import predict_dropout
from peerlake.models.forecast import forecast_campus_visitors
from peerlake.models.habits import FEATURES, attendance_habit_clusters
from peerlake.models.review_success import predict_review_success
from tests.support import assert_same_rows, to_tuples


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def make_modified_tables(spark, dataset, **transforms):
    tables = open_tables(spark, dataset.path)
    modified = {
        table: transform(tables[table]) for table, transform in transforms.items()
    }
    return Tables(spark, tables.contents | modified)


def test_review_success_scores_all_holdout_checks(spark, dataset):
    result = predict_review_success(spark, dataset.path).toArrow()
    expected = dataset.sql("""
        SELECT check_id, bool_or(status = 'Success')
        FROM reviews JOIN checks ON checks.id = check_id
        WHERE status IN ('Success', 'Failure') AND peer IS NOT NULL AND task IS NOT NULL
          AND check_date >= DATE '2024-09-01'
        GROUP BY check_id
        """)
    assert_same_rows(result.drop_columns("probability"), expected)
    assert all(
        0 <= probability <= 1 for probability in result["probability"].to_pylist()
    )


@pytest.mark.parametrize("size", ["sample", "large_sample"])
def test_review_success_accuracy(spark, request, size):
    result = predict_review_success(
        spark, request.getfixturevalue(size).path
    ).toPandas()
    assert area_under_roc(result.succeeded, result.probability) >= 0.66


def test_review_success_ignores_same_day_and_future_verdicts(spark, sample):
    through_cutoff = sample.sql(
        "SELECT id FROM checks WHERE check_date <= DATE '2024-09-02'"
    )
    before_cutoff = sample.sql(
        "SELECT id FROM checks WHERE check_date < DATE '2024-09-02'"
    )
    is_earlier = F.expr(
        f"check_id IN ({', '.join(map(str, before_cutoff['id'].to_pylist()))})"
    )
    status = F.col("status")
    flipped_status = F.when(~is_earlier & (status == "Success"), "Failure").otherwise(
        status
    )
    sources = (
        sample.path,
        make_modified_tables(
            spark, sample, reviews=lambda df: df.withColumn("status", flipped_status)
        ),
    )
    predictions = [
        predict_review_success(spark, source).drop("succeeded") for source in sources
    ]
    baseline, modified = (dict(to_tuples(df)) for df in predictions)
    check_ids = baseline.keys() & set(through_cutoff["id"].to_pylist())
    assert check_ids and all(
        baseline[key] == pytest.approx(modified[key]) for key in check_ids
    )
    assert baseline != pytest.approx(modified)


def test_dropout_scores_all_active_peers(spark, dataset):
    result = predict_dropout(spark, dataset.path).toArrow()
    expected = dataset.sql("""
        SELECT peer, NOT bool_or(day BETWEEN DATE '2024-10-01' AND DATE '2024-11-29')
        FROM (
            SELECT peer, check_date AS day FROM checks
            UNION SELECT peer, event_date FROM door_events
        )
        WHERE peer IN (SELECT nickname FROM peers)
        GROUP BY peer
        HAVING bool_or(day BETWEEN DATE '2024-09-01' AND DATE '2024-09-30')
        """)
    assert_same_rows(result.drop_columns("risk"), expected)
    assert all(0 <= risk <= 1 for risk in result["risk"].to_pylist())


@pytest.mark.parametrize(("size", "bar"), [("sample", 0.6), ("large_sample", 0.75)])
def test_dropout_accuracy(spark, request, size, bar):
    result = predict_dropout(spark, request.getfixturevalue(size).path).toPandas()
    assert area_under_roc(result.dropped_out, result.risk) >= bar


def test_dropout_risk_ignores_future_data(spark, sample):
    truncated_tables = make_modified_tables(
        spark,
        sample,
        checks=lambda df: df.where("check_date <= '2024-09-30'"),
        door_events=lambda df: df.where("event_date <= '2024-09-30'"),
    )
    risks = [
        predict_dropout(spark, source).drop("dropped_out")
        for source in (sample.path, truncated_tables)
    ]
    baseline, truncated = (dict(to_tuples(df)) for df in risks)
    assert baseline == pytest.approx(truncated)


def test_habit_clusters_compute_features_for_regular_visitors(spark, dataset):
    result = attendance_habit_clusters(spark, dataset.path).toArrow()
    expected = dataset.sql("""
        SELECT peer, avg(arrival) / 3600e6, avg((isodow(event_date) > 5)::INT), avg(entries)
        FROM (
            SELECT peer, event_date, min(time_us) AS arrival, count(DISTINCT id) AS entries
            FROM door_events JOIN peers ON nickname = peer
            WHERE direction = 1 AND event_date IS NOT NULL AND time_us IS NOT NULL
            GROUP BY ALL
        )
        GROUP BY peer
        HAVING count(*) >= 5
        """)
    assert_same_rows(result.drop_columns("cluster_id"), expected)
    assert set(result["cluster_id"].to_pylist()) <= {0, 1, 2, 3}


@pytest.mark.parametrize("size", ["sample", "large_sample"])
def test_habit_clusters_explained_variance(spark, request, size):
    result = attendance_habit_clusters(
        spark, request.getfixturevalue(size).path
    ).toPandas()
    scaled = result[FEATURES] / result[FEATURES].std()
    inertia = (
        np.square(scaled - scaled.groupby(result.cluster_id).transform("mean"))
        .sum()
        .sum()
    )
    assert inertia <= 0.6 * np.square(scaled - scaled.mean()).sum().sum()


def test_single_regular_visitor_forms_one_cluster(spark, make_dataset):
    swipes = [(day, "ann", date(2024, 5, day), 0, 1) for day in range(1, 6)]
    dataset = make_dataset(peers=[("ann", None)], door_events=swipes)
    assert to_tuples(attendance_habit_clusters(spark, dataset.path)) == [
        ("ann", 0.0, 0.4, 1.0, 0)
    ]


def test_forecast_covers_every_hour(spark, dataset):
    result = to_tuples(forecast_campus_visitors(spark, dataset.path))
    expected = dataset.sql("""
        SELECT event_date, time_us // 3600000000, count(DISTINCT peer)
        FROM door_events
        WHERE direction = 1 AND peer IS NOT NULL AND time_us BETWEEN 0 AND 86399999999
          AND event_date BETWEEN DATE '2024-11-01' AND DATE '2024-11-28'
        GROUP BY ALL
        """)
    assert len({row[:2] for row in result}) == len(result) == 672
    assert_same_rows([row[:3] for row in result if row[2]], expected)
    assert all(0 <= row[3] < np.inf for row in result)


@pytest.mark.parametrize(("size", "bar"), [("sample", 0.5), ("large_sample", 0.22)])
def test_forecast_accuracy(spark, request, size, bar):
    result = forecast_campus_visitors(
        spark, request.getfixturevalue(size).path
    ).toPandas()
    assert (result.actual - result.forecast).abs().sum() <= bar * result.actual.sum()


def test_forecast_ignores_future_data(spark, sample):
    truncated_tables = make_modified_tables(
        spark, sample, door_events=lambda df: df.where("event_date < '2024-11-01'")
    )
    baseline, truncated = (
        forecast_campus_visitors(spark, source)
        for source in (sample.path, truncated_tables)
    )
    assert_same_rows(baseline.drop("actual"), truncated.drop("actual"))
