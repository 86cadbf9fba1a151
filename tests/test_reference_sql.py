"""Each job with a fixed result equals its reference SQL, on the regular and the odd tables."""

import pytest

from compare import diff, duck, duck_rows, spark_rows
from listsmith import jobs
from listsmith.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    cols, got = spark_rows(getattr(jobs, name)(spark, data_dir))
    want = duck_rows(duck(data_dir), REFERENCE_SQL[name], cols)
    assert got == want, diff(got, want)
