"""The log with two times against logs made from what had landed by each day."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from socialscope.operators import changes, revisions
from socialscope.plans import membership
from tests.compare import normalized
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_day_has_the_log_known_then(spark, folder):
    root = os.path.join(data_root(), folder)
    raw = spark.read.parquet(f"{root}/member_pages.parquet").cache()
    found = membership.membership_log_revisions(spark, root).cache()
    days = sorted(r[0] for r in raw.select(F.to_date("landed_at")).distinct().collect())
    for day in [*days[:: max(1, len(days) // 8)], days[-1]]:
        known = changes.membership_changes(raw.filter(F.to_date("landed_at") <= F.lit(day)))
        held = found.filter((F.col("known_from") <= F.lit(day)) & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(day))))
        assert normalized(held.select(known.columns).collect()) == normalized(known.collect()), day


def test_a_late_scan_takes_changes_back_and_restores_them(spark):
    at = lambda day: dt.datetime(2020, 1, day)
    # Made up: user 2 is missing from the scan of the 9th, then from a late one of the 5th, until its second page lands.
    pages = [(1, 1, 0, "1, 2", 2), (9, 9, 0, "1", 1), (5, 12, 0, "1", 1), (5, 14, 1000, "2", 2)]
    rows = [(7, at(scan), at(landed), offset, f'{{"users": [{users}], "count": {count}}}') for scan, landed, offset, users, count in pages]
    raw = spark.createDataFrame(rows, "scope_id long, scan_ts timestamp_ntz, landed_at timestamp_ntz, offset long, payload string")
    day = lambda d: d and d.day
    found = [(r.user_id, r.action_type, day(r.action_dt), day(r.known_from), day(r.known_to)) for r in revisions.membership_log_revisions(raw).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, "enter", 1, 1, None), (2, "enter", 1, 1, None), (2, "exit", 9, 9, 12), (2, "exit", 5, 12, 14), (2, "exit", 9, 14, None)], key=str
    )


def test_outsiders_are_found_without_shuffling_pages(spark, tmp_path, monkeypatch):
    """Pages and reactions made up for the test: of three who like a post, one is a member and one was."""
    day = lambda n: dt.datetime(2020, 1, n)
    members = [(7, day(n), day(n), 0, f'{{"users":{users},"count":{len(users)}}}') for n, users in ((1, [1, 2]), (2, [1]))]
    liked = '[{"post_id":5,"offset":0,"count":3,"items":[1,2,3]},{"post_id":6,"offset":0,"count":1,"items":[3]}]'
    columns = "scope_id long, scan_ts timestamp_ntz, landed_at timestamp_ntz, offset long, payload string"
    spark.createDataFrame([*members, (8, *members[0][1:])], columns).write.parquet(f"{tmp_path}/member_pages.parquet")
    reactions = [(-7, day(n), day(n), 0, liked, "likes") for n in (1, 2)]
    spark.createDataFrame(reactions, columns + ", variant string").write.parquet(f"{tmp_path}/reaction_pages.parquet")
    audited, plans = changes.complete_member_scans, []

    def noted(raw):
        plans.append(raw._jdf.queryExecution().executedPlan().toString())
        return audited(raw)

    monkeypatch.setattr(changes, "complete_member_scans", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        found = membership.engaged_outsiders(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(tuple, found)) == [(7, 2, 1, 0, day(2), True), (7, 3, 2, 0, day(2), False)]
    assert "SortMergeJoin" not in plans[0]


def test_users_are_not_laid_out_for_every_pair_of_scans(spark):
    columns = "scope_id long, scan_ts timestamp_ntz, landed_at timestamp_ntz, offset long, payload string"
    found = revisions.membership_log_revisions(spark.createDataFrame([], columns))
    assert "Union" not in found._jdf.queryExecution().analyzed().toString()
