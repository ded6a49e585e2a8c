"""Test that every job returns its declared types. Reference SQL comparisons also check them."""

import pytest

from saldomart import expected_sql
from saldomart.catalog import JOBS
from tests.comparing import RESULT_TYPES, assert_result_types


def test_every_job_declares_result_types():
    assert RESULT_TYPES.keys() == JOBS.keys()


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - expected_sql.get_complete_query_names())
)
def test_job_without_complete_reference_query_returns_declared_types(
    spark, odd_company, name
):
    assert_result_types(JOBS[name](spark, odd_company), name)
