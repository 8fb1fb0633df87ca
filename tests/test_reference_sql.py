"""Every job that has reference SQL returns the same rows as DuckDB running that SQL.

Runs on the smallest table set and on the copy with nulls, repeated rows and
repeated keys.
"""

import os

import pytest

from debtcast.operators.reference import reference_sql
from debtcast.plans import jobs
from tests.frames import diff, duck

SQL = reference_sql()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, tables, name):
    tables_dir = os.path.join(data_root, tables)
    got = getattr(jobs, name)(spark, tables_dir).toPandas()
    want = duck(tables_dir).execute(SQL[name]).df()
    problem = diff(got, want)
    assert problem is None, f"{name} on {tables}: {problem}"
