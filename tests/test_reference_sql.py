"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from buzzboard.jobs import JOBS
from buzzboard.plans.reference_sql import available, reference_sql
from tests.helpers import diff, duckdb_rows, spark_rows


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = spark_rows(JOBS[name](spark, data_dir))
    want = duckdb_rows(reference_sql(name), data_dir)
    assert got == want, diff(got, want)
