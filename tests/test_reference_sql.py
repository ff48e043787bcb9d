"""Every job with reference SQL returns exactly the rows DuckDB computes,
on the small scale and on the copy with nulls, repeats and odd values."""

from __future__ import annotations

import pytest

from glyco.plans import cohort_jobs, cohort_sql, intake_jobs, intake_sql, monitoring_jobs, monitoring_sql
from tests.conftest import duck_views, sorted_rows

CASES = ([(name, intake_jobs, sql) for name, sql in intake_sql.ORACLES.items()]
         + [(name, cohort_jobs, sql) for name, sql in cohort_sql.ORACLES.items()]
         + [(name, monitoring_jobs, sql) for name, sql in monitoring_sql.ORACLES.items()])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,module,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, name, module, sql):
    data_dir = request.getfixturevalue(folder)
    df = getattr(module, name)(spark, data_dir)
    got = sorted_rows(df.collect())
    res = duck_views(data_dir).execute(sql)
    assert [c[0] for c in res.description] == df.columns
    want = sorted_rows(res.fetchall())
    assert len(got) == len(want)
    assert got == want
