"""Each job with DuckDB SQL matches it, on the regular and the odd-rows data."""

import os

import pytest

from muster import jobs
from muster.oracles import oracle_queries
from support import compare, duckdb_views

ORACLES = oracle_queries()


@pytest.fixture(scope="module")
def views():
    cons = {}
    def get(scale):
        if scale not in cons:
            cons[scale] = duckdb_views(os.path.join(os.environ["TEST_DATA_DIR"], scale))
        return cons[scale]
    return get


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, views, name, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    ok, msg = compare(getattr(jobs, name)(spark, base), views(scale), ORACLES[name])
    assert ok, msg
