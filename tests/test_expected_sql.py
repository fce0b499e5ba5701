"""Every job with an expected-result SQL statement returns the same rows as DuckDB over the same tables."""

import os

import pytest

from socialscope.plans import audience, campaign, landing, membership, walls
from socialscope.plans.expected_sql import EXPECTED_SQL
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

JOBS = {}
for module in (audience, campaign, landing, membership, walls):
    for name in EXPECTED_SQL:
        if getattr(getattr(module, name, None), "__module__", None) == module.__name__:
            JOBS[name] = getattr(module, name)


def folders():
    root = os.environ.get("TEST_DATA_DIR", "")
    return [f for f in ("sf0.01", "odd") if root and os.path.isdir(os.path.join(root, f))] or ["sf0.01"]


@pytest.mark.parametrize("folder", folders())
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_expected_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    assert name in JOBS, f"no job named {name}"
    cols, rows = duckdb_rows(root, EXPECTED_SQL[name])
    assert_same_rows(JOBS[name](spark, root), cols, rows)
