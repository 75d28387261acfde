"""Every query with reference SQL returns what the SQL (run by DuckDB) returns."""

import pytest

from tillrecon import jobs
from tillrecon.plans import sql

import oracle

NAMES = sql.names()


def _job(name):
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, small, name):
    df = _job(name)(spark, small)
    con = oracle.duck(small)
    want = con.execute(sql.load(name)).fetchall()
    assert df.columns == [c[0] for c in con.description]
    assert oracle.diff_rows(df.collect(), want) == ""
