"""Estimates stay within their stated errors; results do not depend on the partition count."""

import os

import pytest

from socialscope.plans import audience, membership
from tests.compare import normalized
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_distinct_estimates_within_three_percent(spark, folder):
    root = os.path.join(data_root(), folder)
    exact = {(r.scope_id, r.scan_ts): r for r in membership.audit_member_counts(spark, root).collect()}
    estimates = membership.approx_scan_distinct_members(spark, root).collect()
    assert {(r.scope_id, r.scan_ts) for r in estimates} == set(exact)
    for r in estimates:
        want = exact[(r.scope_id, r.scan_ts)]
        assert r.reported_count == want.reported_count
        assert abs(r.distinct_estimate - want.distinct_users) <= 0.03 * want.distinct_users


@pytest.mark.parametrize("folder", FOLDERS)
def test_popularity_estimates_within_five_percent(spark, folder):
    root = os.path.join(data_root(), folder)
    exact = {r.group_id: r.users_with_grp for r in audience.group_popularity(spark, root).collect()}
    estimates = audience.approx_group_popularity(spark, root).collect()
    assert {r.group_id for r in estimates} == set(exact)
    for r in estimates:
        assert abs(r.users_estimate - exact[r.group_id]) <= 0.05 * exact[r.group_id]


@pytest.mark.parametrize(
    "job", [membership.membership_changes, membership.assign_batches, audience.best_group_per_user]
)
def test_results_do_not_depend_on_partition_count(spark, job):
    root = os.path.join(data_root(), "odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(normalized(job(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
