"""Every job that has a DuckDB reference query returns the same rows as that query.

A job's reference SQL is the ``<job name>.sql`` file next to the code that
implements it; it reads the landed tables as DuckDB views of the same names.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from conftest import duck_for, rows_of_spark, rows_of_sql, same_rows
from oddsboard import jobs

PACKAGE = Path(jobs.__file__).parent
REFERENCE_SQL = sorted(PACKAGE.glob("*/*.sql"))


def test_every_reference_query_names_a_job():
    assert REFERENCE_SQL, "no reference SQL found"
    for path in REFERENCE_SQL:
        assert callable(getattr(jobs, path.stem, None)), f"{path.name} names no job"


@pytest.mark.parametrize("path", REFERENCE_SQL, ids=[p.stem for p in REFERENCE_SQL])
def test_job_matches_reference_sql(spark, sf001, path):
    base = os.path.join(os.path.dirname(sf001), "sf0.01")
    df = getattr(jobs, path.stem)(spark, base)
    cols = df.columns
    problem = same_rows(rows_of_spark(df, cols), rows_of_sql(duck_for(base), path.read_text(), cols))
    assert problem is None, problem
