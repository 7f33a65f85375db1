"""Every job with reference SQL returns exactly the rows the SQL states, on odd and regular data."""

from __future__ import annotations

import pytest

from tests.conftest import duck, rows
from trendlake.compare import diff
from trendlake.jobs import JOBS
from trendlake.oracles import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, roots, name, data):
    root = roots[data]
    df = JOBS[name](spark, root)
    cols = df.columns
    quoted = ", ".join(f'"{c}"' for c in cols)
    expected = duck(root).execute(f"SELECT {quoted} FROM ({ORACLES[name]})").fetchall()
    problem = diff(rows(df), expected, columns=cols)
    assert not problem, problem
