"""Tests that every query with a reference SQL statement matches that statement's result."""

import pytest

from tests.support import assert_matches_sql, side_by_side
from tickwright.catalog import discover_jobs
from tickwright.statements import has_statement, load_statement

JOBS_WITH_SQL = [job for name, job in discover_jobs().items() if has_statement(name)]


@pytest.fixture(scope="module", params=["sample", "odd"])
def compared(request, spark):
    data_dir = request.getfixturevalue(request.param)
    with side_by_side(
        request, "query", lambda job: assert_matches_sql(job, spark, data_dir)
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", JOBS_WITH_SQL)
def test_query_matches_reference_sql(compared, query):
    assert compared[query].result().num_rows > 0


def test_unknown_statement_raises_key_error():
    with pytest.raises(KeyError):
        load_statement("no_such_query")
