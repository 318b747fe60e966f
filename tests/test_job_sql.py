import pytest

from oracle import assert_same

from closebooks import jobs, jobs_sql

NAMES = sorted(n[:-4].lower() for n in dir(jobs_sql) if n.endswith("_SQL")
               and isinstance(getattr(jobs_sql, n), str) and hasattr(jobs, n[:-4].lower()))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, name):
    sql = getattr(jobs_sql, name.upper() + "_SQL")
    assert_same(getattr(jobs, name)(spark, sf001), sql, sf001)
