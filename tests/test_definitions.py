"""Compare job results against their reference SQL definitions."""

import inspect

import pytest

from staymart.catalog import all_jobs
from staymart.sql_definitions import list_definition_names
from tests.support.compare import assert_matches_definition

JOBS = all_jobs()
JOBS_WITH_SQL_DEFINITION = sorted(set(JOBS) & set(list_definition_names()))
STAR_JOBS = [
    name
    for name in JOBS_WITH_SQL_DEFINITION
    if "folder" in inspect.signature(JOBS[name]).parameters
]
FIXED_ROW_COUNTS = {
    "check_required_and_size": 47,
    "check_star_columns": 69,
    "load_audit": 14,
    "verify_warehouse_display": 10,
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition(spark, source_dir, name):
    assert_matches_definition(JOBS[name](spark, source_dir), name, source_dir)


@pytest.mark.parametrize("name", STAR_JOBS)
def test_job_on_stored_warehouse_matches_sql_definition(
    spark, odd_dir, odd_warehouse, name
):
    assert_matches_definition(JOBS[name](spark, odd_warehouse), name, odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_source(spark, uncompiled, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in JOBS_WITH_SQL_DEFINITION:
        assert_matches_definition(result_df, name, empty_dir)
    else:
        assert len(result_df.collect()) == FIXED_ROW_COUNTS.get(name, 0)
