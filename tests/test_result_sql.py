"""Check that each job with a reference SQL query returns exactly that query's result."""

import pytest

from knotwork.jobs.catalog import all_jobs, result_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize("name", result_sql())
def test_job_matches_reference_sql(spark, rough_folder, name):
    assert_matches_sql(
        all_jobs()[name](spark, rough_folder), rough_folder, result_sql()[name]
    )
