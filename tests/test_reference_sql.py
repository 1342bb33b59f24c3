"""Each job that SQL can state exactly is compared with its reference SQL
on DuckDB over the same landed tables."""

import pytest

from panelkit.plans import reference_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(reference_sql.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    job = reference_sql.JOBS[name]
    assert_same_rows(job(spark, data_dir), reference_sql.REFERENCE_SQL[name], data_dir)
