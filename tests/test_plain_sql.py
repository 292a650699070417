"""Tests that each job with a plain SQL equivalent returns the same schema and rows as the SQL."""

import pytest

from peerlake.catalog import JOBS
from peerlake.plain_sql import get_sql_statements
from tests.support import assert_plan_scales, assert_same_rows

STATEMENTS = get_sql_statements()


def assert_matches_statement(spark, dataset, job_name):
    result = JOBS[job_name](spark, dataset.path)
    assert_plan_scales(result)
    actual = result.toArrow()
    expected = dataset.sql(STATEMENTS[job_name])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql_statement(spark, dataset, name):
    assert_matches_statement(spark, dataset, name)
