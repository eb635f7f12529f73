"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from tripzones.plans import jobs
from tripzones.plans.expected import expected_sql

CASES = sorted(expected_sql())


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    got, cols = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    want, want_cols = rows_of_duck(duck(data_dir), expected_sql()[name])
    assert cols == list(want_cols)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql
