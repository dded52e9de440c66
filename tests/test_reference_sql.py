"""Each job with reference SQL returns what the SQL returns, on every table set."""

import pytest

from compare import diff
from stratus import jobs
from stratus.sql import available, reference_sql


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_root, tables, name):
    tables_dir = f"{data_root}/{tables}"
    result = getattr(jobs, name)(spark, tables_dir)
    assert diff(result, tables_dir, reference_sql(name)) == []
