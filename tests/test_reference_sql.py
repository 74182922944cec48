"""Every job with reference SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from tallyspark.plans import jobs, runs
from tallyspark.plans.reference_sql import all_reference_sql
from tests.oracle import assert_same_rows

CASES = sorted(all_reference_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, medium_dir, name, sql):
    job = getattr(jobs, name, None) or getattr(runs, name)
    assert_same_rows(job(spark, medium_dir), sql, medium_dir)
