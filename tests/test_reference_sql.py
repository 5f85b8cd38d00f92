"""Every job that has reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from spikewatch.plans import jobs
from spikewatch.plans.reference_sql import reference_sql
from tests.compare import columns_of_duck, diff, duck, rows_of_duck, rows_of_spark

SQL = reference_sql()
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, tables_root, name, folder):
    data_dir = f"{tables_root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    con = duck(data_dir)
    assert df.columns == columns_of_duck(con, SQL[name])
    problems = diff(rows_of_spark(df), rows_of_duck(con, SQL[name]))
    assert not problems, "\n".join(problems)
