"""Every job that plain SQL can state agrees with its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from compare import bag, diff, duck
from sql_oracles import PAIRS


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    base_dir = request.getfixturevalue(folder)
    job, sql = PAIRS[name]
    want = bag(duck(base_dir).sql(sql).fetchall())
    got = bag(job(spark, base_dir).collect())
    assert want == got, diff(want, got)
