"""Every job that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from ballotlog.plans import jobs
from ballotlog.plans.sql import available, load
from tests.oracle import assert_same

# Jobs whose result is an ordered top-k list.
ORDERED = {"slowest_zones", "slowest_zones_by_machine", "rank_zones_from_logs", "slowest_machines", "approx_top_messages"}


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_job_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, load(name), root, ordered=name in ORDERED)
