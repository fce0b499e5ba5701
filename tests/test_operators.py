"""Small hand-built cases for the operators, including odd rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from socialscope.functions.ids import signed_id, split_signed_id
from socialscope.functions.time import epoch_to_local, local_to_epoch, lookback_cutoff
from socialscope.operators import changes, members, ordering, photos, posts, subscriptions
from socialscope.sources import text

T0 = dt.datetime(2017, 11, 1)
PAGE = "scope_id bigint, scan_ts timestamp_ntz, landed_at timestamp_ntz, offset bigint, payload string"


def day(n):
    return T0 + dt.timedelta(days=n)


def member_page(group, scan_day, users, count, offset=0):
    return (group, day(scan_day), day(scan_day), offset, json.dumps({"users": users, "count": count}))


def changes_of(spark, rows):
    log = changes.membership_changes(spark.createDataFrame(rows, PAGE))
    return sorted((r.user_id, r.action_type, r.action_dt) for r in log.collect())


def test_first_scan_enters_and_later_scans_diff(spark):
    rows = [member_page(1, 0, [10, 11], 2), member_page(1, 14, [11, 12], 2)]
    assert changes_of(spark, rows) == [
        (10, "enter", day(0)),
        (10, "exit", day(14)),
        (11, "enter", day(0)),
        (12, "enter", day(14)),
    ]


def test_incomplete_scan_never_causes_exits(spark):
    rows = [
        member_page(1, 0, [10, 11], 2),
        member_page(1, 7, [10], 2),  # one page missing: 1 distinct id of 2 reported
        member_page(1, 14, [10, 11], 2),
    ]
    assert changes_of(spark, rows) == [(10, "enter", day(0)), (11, "enter", day(0))]


def test_empty_complete_scan_is_everyone_leaving(spark):
    rows = [member_page(1, 0, [10], 1), member_page(1, 14, [], 0)]
    assert changes_of(spark, rows) == [(10, "enter", day(0)), (10, "exit", day(14))]


def test_reentry_and_repeated_rows(spark):
    rows = [
        member_page(1, 0, [10, 10], 1),  # an id repeated within a page counts once
        member_page(1, 0, [10, 10], 1),  # an exact repeated landed row
        member_page(1, 7, [], 0),
        member_page(1, 14, [10], 1),
        (1, day(20), day(20), 0, '{"users":[10,1'),  # a payload cut off mid-text
    ]
    assert changes_of(spark, rows) == [(10, "enter", day(0)), (10, "enter", day(14)), (10, "exit", day(7))]


def test_overlapping_pages_are_complete(spark):
    rows = [member_page(1, 0, list(range(1000)), 1005), member_page(1, 0, list(range(995, 1005)), 1005, 1000)]
    audit = members.audit_member_counts(spark.createDataFrame(rows, PAGE)).first()
    assert (audit.pages, audit.listed, audit.distinct_users, audit.is_complete) == (2, 1010, 1005, True)


def test_log_rebuilds_every_complete_scan(spark):
    rows = [
        member_page(1, 0, [1, 2, 3], 3),
        member_page(1, 5, [2, 3, 4], 3),
        member_page(1, 9, [9], 3),
        member_page(1, 12, [1, 4], 2),
        member_page(2, 3, [1], 1),
        member_page(2, 8, [], 0),
    ]
    raw = spark.createDataFrame(rows, PAGE)
    log = changes.membership_changes(raw)
    complete = [r for r in members.audit_member_counts(raw).collect() if r.is_complete]
    for scan in complete:
        rebuilt = changes.members_as_of(log, F.lit(scan.scan_ts)).filter(F.col("group_id") == scan.scope_id)
        expected = {u for g, d, _, _, p in rows if g == scan.scope_id and d == scan.scan_ts for u in json.loads(p)["users"]}
        assert {r.user_id for r in rebuilt.collect()} == expected


def test_signed_ids_round_trip(spark):
    df = spark.createDataFrame([(5,), (-7,), (0,)], "x bigint")
    abs_id, is_user = split_signed_id(F.col("x"))
    got = df.select(abs_id.alias("a"), is_user.alias("u")).select("a", "u", signed_id(F.col("a"), F.col("u")).alias("back"))
    assert [tuple(r) for r in got.collect()] == [(5, 1, 5), (7, 0, -7), (0, 0, 0)]


def test_local_time_across_daylight_saving(spark):
    # 2017-10-29 01:00 UTC is when Berlin falls back from +02:00 to +01:00.
    # Half an hour before and after it, Berlin clocks both read 02:30.
    df = spark.createDataFrame([(1509238800 - 1800,), (1509238800 + 1800,)], "s bigint")
    local = df.select(epoch_to_local(F.col("s"), "Europe/Berlin").alias("t"))
    assert [r.t for r in local.collect()] == [dt.datetime(2017, 10, 29, 2, 30)] * 2
    back = local.select(local_to_epoch(F.col("t"), "UTC").alias("e")).collect()
    assert back[0].e == 1509244200
    summer = spark.createDataFrame([(dt.datetime(2017, 7, 1, 12, 0),)], "t timestamp_ntz")
    assert summer.select(local_to_epoch(F.col("t"), "Europe/Berlin").alias("e")).first().e == 1498903200


def test_lookback_cutoff_is_local_midnight_minus_days(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 11, 20, 23, 30),)], "ts timestamp_ntz")
    assert df.select(lookback_cutoff(F.col("ts"), 10).alias("c")).first().c == int(
        dt.datetime(2017, 11, 10, tzinfo=dt.timezone.utc).timestamp()
    )
    # In Moscow (+03:00) the same instant is already 21 November.
    moscow = df.select(lookback_cutoff(F.col("ts"), 10, "Europe/Moscow").alias("c")).first().c
    assert moscow == int(dt.datetime(2017, 11, 10, 21, 0, tzinfo=dt.timezone.utc).timestamp())


def test_post_sentinels(spark):
    items = [
        {"id": 1, "date": 1510000000, "likes": {"count": 3}},
        {"id": 2, "date": 1510000001, "views": {"count": 9}, "copy_history": []},
        {"id": 3, "date": 1510000002, "copy_history": [{"owner_id": -5, "id": 8}, {"owner_id": 6, "id": 9}]},
    ]
    raw = spark.createDataFrame([(-42, day(0), day(0), 0, json.dumps({"count": 3, "items": items}))], PAGE)
    got = {r.post_id: r for r in posts.normalize_posts(raw).collect()}
    assert (got[1].views, got[1].likes, got[1].comments) == (-1, 3, 0)
    assert (got[2].repost_from_source_id_signed, got[2].repost_from_post_id, got[2].views) == (0, 0, 9)
    assert (got[3].repost_from_source_id_signed, got[3].repost_from_post_id) == (-5, 8)
    assert (got[1].source_id, got[1].is_posted_by_user) == (42, 0)


def test_non_object_entries_keep_their_neighbours(spark):
    # Made-up subscription batch: a private user (false) sits between two entries.
    payload = '[{"user_id":1,"groups":{"count":1,"items":[7]}},false,{"user_id":2,"users":{"count":1,"items":[3]}}]'
    raw = spark.createDataFrame([(day(0), day(0), 0, payload)], "scan_ts timestamp_ntz, landed_at timestamp_ntz, offset bigint, payload string")
    got = sorted(tuple(r)[:3] for r in subscriptions.flatten_subscriptions(raw).collect())
    assert got == [(1, 1, 7), (2, 0, 3)]


def test_id_lines(spark):
    lines = [
        (1, " 123\r"),
        (2, "\t-45 "),
        (3, "+6"),
        (4, "７８"),  # full-width digits 7 and 8
        (5, "  9 "),
        (6, ""),
        (7, "user_id"),
        (8, "1O0"),  # a letter O for a zero
        (9, "123"),
    ]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    got = [tuple(r) for r in text.read_id_list(df).orderBy("line_no").collect()]
    assert got == [(1, 123), (2, -45), (3, 6), (4, 78), (5, 9), (9, 123)]


def test_ordinals_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("user_id"))
    a = ordering.with_ordinal(df.repartition(3), [F.col("user_id")], partitions=2)
    b = ordering.with_ordinal(df.repartition(11), [F.col("user_id")], partitions=13)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(r.ordinal for r in a.collect()) == list(range(1, 5001))


def test_calendar_rolls_over_to_the_next_day(spark):
    items = [{"id": i, "album_id": 5, "owner_id": -9} for i in range(12)] + [{"id": 99, "album_id": 6, "owner_id": -9}]
    raw = spark.createDataFrame([(-9, day(0), day(0), 0, json.dumps({"count": 13, "items": items}))], PAGE)
    plan = photos.plan_album_posts(raw, -9, 5, 9, "2018-01-01").orderBy("position").collect()
    assert len(plan) == 12
    assert plan[0].attachments == "photo-9_0" and plan[0].owner_id == -9 and plan[0].from_group == 1
    stamps = [dt.datetime.fromtimestamp(r.publish_date, dt.timezone.utc).strftime("%d %H:%M") for r in plan]
    assert stamps[:2] == ["01 06:44", "01 07:44"]
    assert stamps[9:] == ["01 23:44", "02 06:44", "02 07:44"]
    assert len({r.publish_date for r in plan}) == 12
