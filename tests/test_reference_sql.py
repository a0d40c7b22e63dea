"""Every job that has reference SQL returns the same rows as the SQL."""

import pytest

from tickerscope import jobs
from tickerscope.plans.sql import available, reference_sql

from helpers import assert_same_bag, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    if not (data_root / folder).exists():
        pytest.skip(f"{folder} not present")
    base = str(data_root / folder)
    got = getattr(jobs, name)(spark, base).collect()
    ref = duck(base).execute(reference_sql(name)).fetchall()
    if name.endswith("_csv_lines"):  # data lines may come in any order
        assert sorted(r[0] for r in got) == list(range(1, len(got) + 1))
        got, ref = ([(n == 1, line) for n, line in rows] for rows in (got, ref))
    assert_same_bag(got, ref)
