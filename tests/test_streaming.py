"""Streams equal their batch jobs, also when restarted from the checkpoint with more files landed."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from socialscope.operators import changes, members
from socialscope.plans import campaign, stores, walls
from socialscope.streaming import jobs as streams
from socialscope.tables import LIST_TABLES
from tests.compare import normalized
from tests.conftest import data_root


def same(a, b):
    assert a.columns == b.columns
    assert normalized(a.collect()) == normalized(b.collect())


def split_by_arrival(spark, src_root, table, dest_root, parts):
    """Lands ``table`` as ``parts`` files in ``landed_at`` order, one folder per file."""
    rows = spark.read.parquet(f"{src_root}/{table}.parquet")
    # A global window is fine here: it only splits a small test table.
    ranked = rows.withColumn("_part", F.ntile(parts).over(Window.orderBy("landed_at", "scope_id", "offset")))
    folders = []
    for i in range(1, parts + 1):
        folder = f"{dest_root}/chunks/{table}/{i}"
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def land(folder, table, dest_root):
    target = f"{dest_root}/{table}.parquet"
    os.makedirs(target, exist_ok=True)
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(folder, name), os.path.join(target, f"{os.path.basename(folder)}-{name}"))


@pytest.fixture()
def landing(spark):
    src = os.path.join(data_root(), "sf0.01")
    dest = tempfile.mkdtemp(prefix="landing-")
    for name in LIST_TABLES:
        shutil.copy(f"{src}/{name}.parquet", f"{dest}/{name}.parquet")
    return src, dest


def expected_stream_changes(spark, root):
    raw = spark.read.parquet(f"{root}/member_pages.parquet")
    monitored = spark.read.parquet(f"{root}/monitor_groups.parquet").filter("is_members_scan_enabled = 1")
    scoped = raw.join(monitored.select(F.col("group_id").alias("scope_id")), "scope_id", "left_semi")
    return changes.membership_changes(scoped, exclude_scans=members.late_scans(scoped))


def test_membership_stream_restarts_without_loss(spark, landing):
    src, dest = landing
    chunks = split_by_arrival(spark, src, "member_pages", dest, 3)
    store = tempfile.mkdtemp(prefix="store-")
    land(chunks[0], "member_pages", dest)
    land(chunks[1], "member_pages", dest)
    streams.stream_membership_changes(spark, dest, store).count()
    land(chunks[2], "member_pages", dest)
    result = streams.stream_membership_changes(spark, dest, store)
    same(result, expected_stream_changes(spark, src))
    assert result.count() == result.dropDuplicates().count()


def test_membership_stream_with_pages_landing_out_of_order(spark, landing):
    src, dest = landing
    chunks = split_by_arrival(spark, src, "member_pages", dest, 3)
    store = tempfile.mkdtemp(prefix="store-")
    for chunk in (chunks[2], chunks[0], chunks[1]):
        land(chunk, "member_pages", dest)
        result = streams.stream_membership_changes(spark, dest, store)
    same(result, expected_stream_changes(spark, src))
    late = streams.late_scans(stores.member_store(spark, store))
    raw = spark.read.parquet(f"{src}/member_pages.parquet")
    monitored = spark.read.parquet(f"{src}/monitor_groups.parquet").filter("is_members_scan_enabled = 1")
    scoped = raw.join(monitored.select(F.col("group_id").alias("scope_id")), "scope_id", "left_semi")
    same(late, members.late_scans(scoped))


def test_scan_audit_stream_equals_batch_after_restart(spark, landing):
    src, dest = landing
    chunks = split_by_arrival(spark, src, "member_pages", dest, 2)
    store = tempfile.mkdtemp(prefix="store-")
    land(chunks[0], "member_pages", dest)
    streams.stream_scan_audits(spark, dest, store).count()
    land(chunks[1], "member_pages", dest)
    result = streams.stream_scan_audits(spark, dest, store)
    same(result, members.audit_member_counts(spark.read.parquet(f"{src}/member_pages.parquet")))


def test_campaign_entry_stream_equals_batch(spark, landing):
    src, dest = landing
    chunks = split_by_arrival(spark, src, "member_pages", dest, 2)
    store = tempfile.mkdtemp(prefix="store-")
    for chunk in reversed(chunks):  # newer pages land first, older ones late
        land(chunk, "member_pages", dest)
        result = streams.stream_campaign_entries(spark, dest, store=store)
    same(result, campaign.campaign_entries(spark, src))


def test_wall_stream_equals_batch(spark, landing):
    src, dest = landing
    store = tempfile.mkdtemp(prefix="store-")
    post_chunks = split_by_arrival(spark, src, "post_pages", dest, 2)
    reaction_chunks = split_by_arrival(spark, src, "reaction_pages", dest, 2)
    for posts_part, reactions_part in zip(post_chunks, reaction_chunks):
        land(posts_part, "post_pages", dest)
        land(reactions_part, "reaction_pages", dest)
        result = streams.stream_wall_refresh(spark, dest, store)
    same(result, walls.refresh_walls(spark, src))
    same(stores.stored_reactions(stores.wall_store(spark, store)), walls.refresh_wall_reactions(spark, src))


def landed_in_three_files(spark, landing, *tables):
    src, dest = landing
    for table in tables:
        for chunk in split_by_arrival(spark, src, table, dest, 3):
            land(chunk, table, dest)
    return dest, tempfile.mkdtemp(prefix="store-")


def test_membership_backlog_is_merged_at_once(spark, landing):
    dest, store = landed_in_three_files(spark, landing, "member_pages")
    same(streams.stream_membership_changes(spark, dest, store), expected_stream_changes(spark, dest))
    assert stores.member_store(spark, store).version() == 1


def test_wall_backlog_is_merged_at_once(spark, landing):
    dest, store = landed_in_three_files(spark, landing, "post_pages", "reaction_pages")
    same(streams.stream_wall_refresh(spark, dest, store), walls.refresh_walls(spark, dest))
    assert stores.wall_store(spark, store).version() == 1


def test_entry_backlog_is_merged_at_once(spark, landing):
    dest, store = landed_in_three_files(spark, landing, "member_pages")
    same(streams.stream_campaign_entries(spark, dest, store=store), campaign.campaign_entries(spark, dest))
    assert stores.member_store(spark, store).version() == 1


def test_audit_backlog_is_judged_at_once(spark, landing):
    dest, store = landed_in_three_files(spark, landing, "member_pages")
    found = streams.stream_scan_audits(spark, dest, store)
    same(found, members.audit_member_counts(spark.read.parquet(f"{dest}/member_pages.parquet")))
    assert [name for name in os.listdir(f"{store}/audit") if name.startswith("batch=")] == ["batch=0"]
