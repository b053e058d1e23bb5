"""Every query that has DuckDB SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from slatrack.plans import jobs
from slatrack.plans.sql import oracle_queries
from tests.compare import assert_same, duck

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, name, folder):
    from tests.conftest import sf_dir
    data_dir = sf_dir(folder)
    job = getattr(jobs, name)
    assert_same(job(spark, data_dir), duck(data_dir), SQL[name])
