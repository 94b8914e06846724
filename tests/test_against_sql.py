"""Tests that every job with an exact result matches its reference SQL in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.jobs import DATED_JOBS
from tracklake.registry import JOBS


def get_reference_sql(job_name: str) -> str | None:
    module = JOBS[job_name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


REFERENCE_SQL = {
    name: statement for name in JOBS if (statement := get_reference_sql(name))
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(DATED_JOBS[name](spark, data_dir), REFERENCE_SQL[name], data_dir)
