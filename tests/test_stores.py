"""Stores that grow from run to run: whatever pages a run gets, nothing stored is lost and all runs add up."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from socialscope.operators import changes, posts, reactions, subscriptions
from socialscope.plans import audience, membership, stores, walls
from socialscope.sources.parts import PartedStore
from tests.compare import normalized
from tests.conftest import data_root


def same(found, expected):
    assert normalized(found.select(expected.columns).collect()) == normalized(expected.collect())


@pytest.fixture(params=["sf0.001", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def folder():
    return tempfile.mkdtemp(prefix="store-")


def pages_in_turn(raw):
    """The pages in three runs by chance, so that scans arrive in parts and late, then some of them again."""
    chance = F.pmod(F.xxhash64("payload", "landed_at"), F.lit(3))
    yield from (raw.filter(chance == n) for n in range(3))
    yield raw.filter("offset = 0")


def test_member_pages_in_any_order(spark, root):
    raw = spark.read.parquet(f"{root}/member_pages.parquet")
    store = PartedStore(spark, folder(), stores.MEMBER_TABLES, parts=4)
    for pages in pages_in_turn(raw):
        stores.merge_member_pages(pages, store)
    same(store.read("changes"), changes.membership_changes(raw))
    audit = changes.complete_member_scans(raw)[2].select("scope_id", "scan_ts", "distinct_users", "reported_count", "is_complete")
    same(store.read("audit"), audit)
    version = store.version()
    stores.merge_member_pages(raw, store)
    assert store.version() == version  # all pages were known


def test_subscription_batches_in_any_order(spark, root):
    raw = spark.read.parquet(f"{root}/subscription_pages.parquet")
    store = PartedStore(spark, folder(), stores.SUBSCRIPTION_TABLES, parts=4)
    for pages in pages_in_turn(raw):
        stores.merge_subscription_pages(pages, store)
    same(store.read("changes"), subscriptions.subscription_changes(raw))
    same(store.read("subscriptions"), subscriptions.subscriptions_as_of(raw))


def test_wall_pages_in_any_order(spark, root):
    t = [spark.read.parquet(f"{root}/{name}.parquet") for name in ("post_pages", "reaction_pages")]
    store = PartedStore(spark, folder(), stores.WALL_TABLES, parts=4)
    for post_pages, reaction_pages in zip(*map(pages_in_turn, t), strict=True):
        stores.merge_wall_pages(post_pages, reaction_pages, store)
    same(store.read("posts"), posts.upsert_posts(t[0]))
    same(stores.stored_reactions(store), reactions.merge_reactions(t[1]))


def test_refresh_of_some_groups_and_walls_keeps_the_others(spark):
    root, path = os.path.join(data_root(), "sf0.001"), folder()
    log = membership.refresh_members(spark, root, store=f"{path}/members")
    same(log, membership.refresh_members(spark, root))
    quarantined = spark.read.parquet(f"{path}/members/quarantine").count()
    same(membership.refresh_members(spark, root, groups=[log.first().group_id], store=f"{path}/members"), log)
    assert spark.read.parquet(f"{path}/members/quarantine").count() == quarantined
    state = walls.refresh_walls(spark, root, store=f"{path}/walls")
    same(state, walls.refresh_walls(spark, root))
    wall = spark.read.parquet(f"{root}/wall_sources.parquet").first().source_id
    same(walls.refresh_walls(spark, root, sources=[wall], store=f"{path}/walls"), state)


def test_cohort_refresh_changes_the_cohort_alone(spark, root):
    stamp = "2017-12-01 00:00:00"
    before, now = audience.subscriptions_as_of(spark, root, stamp), audience.subscriptions_as_of(spark, root)
    cohort, path = audience.seed_users(spark, root), folder()
    found = audience.refresh_cohort_subscriptions(spark, root, store=path)
    same(found, now.join(cohort, "user_id", "left_semi").unionByName(before.join(cohort, "user_id", "left_anti")))
    same(audience.refresh_cohort_subscriptions(spark, root, store=path), found)
    store = stores.subscription_store(spark, path)
    same(store.read("subscriptions", version=1), before)
    stores.merge_subscription_pages(spark.read.parquet(f"{root}/subscription_pages.parquet"), store, cohort.limit(0))
    same(store.read("subscriptions"), found)


def test_a_run_writes_only_the_parts_it_touches(spark):
    root = os.path.join(data_root(), "sf0.001")
    raw = spark.read.parquet(f"{root}/subscription_pages.parquet")
    store = PartedStore(spark, folder(), stores.SUBSCRIPTION_TABLES, parts=4)
    stores.merge_subscription_pages(raw, store)
    first = {(r.name, r.part): r.run for r in store.contents()}
    user = store.read("scans").select("user_id").limit(1)
    stores.merge_subscription_pages(raw, store, user)
    second = {(r.name, r.part): r.run for r in store.contents()}
    assert {part for (_, part), run in second.items() if first[(_, part)] != run} == set(store.parts_of(user))


def test_joins_with_an_empty_stored_table_are_left_out(spark, tmp_path):
    store = PartedStore(spark, str(tmp_path), {"pages": "id bigint"})
    unread = spark.range(3).join(store.read("pages"), "id", "left_anti")
    assert "Join" not in unread._jdf.queryExecution().optimizedPlan().toString() and unread.count() == 3
