"""Queries compared with their reference SQL in DuckDB on the sf0.01 and odd tables."""

import pytest

from epiflow import jobs
from epiflow.reference_sql import all_sql

from .compare import diff, duckdb_rows, spark_rows

SQL = all_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    got = spark_rows(df)
    want = duckdb_rows(folder, SQL[name], df.columns)
    assert got == want, diff(got, want)
