"""Stored state of members, subscriptions and walls, and the runs that merge landed pages into it.

A run may get any pages: the newest alone, late ones, or all of them again. What is stored afterwards is what
all pages ever given would yield at once; users, groups and walls without new pages keep their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialscope.operators import posts, reactions
from socialscope.operators.groups import group_states, normalize_groups
from socialscope.operators.history import contents_at, merged_changes
from socialscope.operators.members import SCAN
from socialscope.operators.subscriptions import KIND, branch_rows
from socialscope.session import checkpoint_dir
from socialscope.sources.landed import MEMBER_PAGE, is_valid_object, landing_quarantine, parse_object
from socialscope.sources.parts import PartedStore
from socialscope.sources.sinks import read_or_none

MEMBER_TABLES = {
    "changes": "group_id bigint, user_id bigint, action_type string, action_dt timestamp_ntz",
    "audit": "scope_id bigint, scan_ts timestamp_ntz, pages bigint, listed bigint, distinct_users bigint, reported_count bigint, is_complete boolean",
    "pages": "scope_id bigint, scan_ts timestamp_ntz, digest bigint, valid boolean, offset bigint, landed_at timestamp_ntz, count bigint, listed bigint",
    "open_scans": "scope_id bigint, scan_ts timestamp_ntz, user_id bigint",
}
SUBSCRIPTION_TABLES = {
    "subscriptions": "user_id bigint, is_group int, subscribed_on bigint, scan_ts timestamp_ntz",
    "changes": "user_id bigint, is_group int, subscribed_on bigint, action_type string, action_dt timestamp_ntz",
    "scans": "user_id bigint, is_group int, scan_ts timestamp_ntz",
}
GROUP_TABLES = {
    "states": "group_id bigint, scan_ts timestamp_ntz, name string, screen_name string, members_count bigint, is_banned boolean"
}
WALL_TABLES = {
    "posts": "source_id bigint, is_posted_by_user int, post_id bigint, comments bigint, likes bigint, reposts bigint, views bigint, "
    "repost_from_source_id_signed bigint, repost_from_post_id bigint, posted_dt_precise timestamp_ntz, last_scan_ts timestamp_ntz, last_offset bigint",
    "reactions": "target_id bigint, is_target_a_user int, target_post_id bigint, is_like int, actor_id bigint, is_actor_a_user int, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz",
    "reaction_scans": "target_id bigint, is_target_a_user int, target_post_id bigint, is_like int, latest_scan_ts timestamp_ntz",
    "pages": "source_id bigint, is_posted_by_user int, digest bigint",
}


def member_store(spark: SparkSession, path: str) -> PartedStore:
    """``changes`` (the log), ``audit`` (one row per scan), ``pages`` read so far and ids of ``open_scans``, not yet complete."""
    return PartedStore(spark, path, MEMBER_TABLES)


def subscription_store(spark: SparkSession, path: str) -> PartedStore:
    """``subscriptions`` (current ones), ``changes`` (the log) and ``scans`` (of each user and kind)."""
    return PartedStore(spark, path, SUBSCRIPTION_TABLES)


def group_store(spark: SparkSession, path: str) -> PartedStore:
    """``states``: each group's attributes at each of its scans."""
    return PartedStore(spark, path, GROUP_TABLES)


def wall_store(spark: SparkSession, path: str) -> PartedStore:
    """``posts``, ``reactions``, each post's latest ``reaction_scans`` and the ``pages`` read so far."""
    return PartedStore(spark, path, WALL_TABLES)


def add_to_quarantine(tables: dict[str, DataFrame], path: str) -> None:
    """Append the landed rows whose payload has the wrong shape, unless they are there already."""
    bad = landing_quarantine(tables)
    known = read_or_none(bad.sparkSession, path)
    if known is not None:
        digest = F.xxhash64(*bad.columns).alias("digest")
        bad = bad.withColumn("digest", digest).join(known.select(digest), "digest", "left_anti").drop("digest")
    bad.write.mode("append").parquet(path)


def merge_member_pages(raw: DataFrame, store: PartedStore) -> None:
    """Merge landed member pages into the store; only pages it has not read yet are parsed.

    A scan's pages may arrive in several runs. Until its distinct users equal the reported count they wait in
    ``open_scans``; a page that makes a complete scan incomplete takes its changes back.
    """
    checkpoint_dir(raw.sparkSession)
    digest = F.xxhash64("scan_ts", "landed_at", "offset", "payload")
    known = store.read("pages").select("scope_id", "digest")
    page = F.col("page")
    fresh = (
        raw.withColumn("digest", digest)
        .join(known, ["scope_id", "digest"], "left_anti")
        .withColumn("page", parse_object(F.col("payload"), MEMBER_PAGE))
        .withColumn("valid", is_valid_object(page) & page["users"].isNotNull())
        .select(*SCAN, "digest", "valid", "offset", "landed_at", page["count"].alias("count"), page["users"].alias("users"))
        .checkpoint()
    )
    parts = store.parts_of(fresh.select("scope_id"))
    if not parts:
        return
    old = {name: store.read(name, parts) for name in MEMBER_TABLES}
    log = old["changes"].withColumnRenamed("group_id", "scope_id")
    read = fresh.withColumn("listed", F.size("users").cast("bigint")).drop("users").distinct()
    pages = old["pages"].unionByName(read)

    scans = fresh.filter("valid").select(*SCAN).distinct().checkpoint()
    complete = old["audit"].filter("is_complete").select(*SCAN)
    contents = (
        fresh.filter("valid")
        .select(*SCAN, F.explode("users").alias("user_id"))
        .unionByName(old["open_scans"].join(scans, SCAN, "left_semi"))
        .unionByName(contents_at(log, complete.join(scans, SCAN, "left_semi"), ["scope_id"], "user_id"))
        .distinct()
        .checkpoint()
    )
    counted = pages.filter("valid").join(scans, SCAN, "left_semi").groupBy(*SCAN)
    audit = (
        counted.agg(
            F.count(F.lit(1)).alias("pages"),
            F.sum("listed").alias("listed"),
            F.max_by("count", F.struct("offset", "landed_at")).alias("reported_count"),
        )
        .join(contents.groupBy(*SCAN).agg(F.count(F.lit(1)).alias("distinct_users")), SCAN, "left")
        .fillna(0, "distinct_users")
        .withColumn("is_complete", F.coalesce(F.col("distinct_users") == F.col("reported_count"), F.lit(False)))
        .checkpoint()
    )
    changes = merged_changes(log, complete, audit.select(*SCAN, "is_complete"), contents, ["scope_id"], "user_id")
    still_open = contents.join(audit.filter("NOT is_complete"), SCAN, "left_semi")
    store.publish(
        {
            "changes": changes.withColumnRenamed("scope_id", "group_id"),
            "audit": old["audit"].join(scans, SCAN, "left_anti").unionByName(audit),
            "pages": pages,
            "open_scans": old["open_scans"].join(scans, SCAN, "left_anti").unionByName(still_open),
        },
        parts,
    )


def merge_subscription_pages(raw: DataFrame, store: PartedStore, cohort: DataFrame | None = None) -> None:
    """Merge landed subscription batches into the store.

    ``cohort`` has a ``user_id`` column, of any size and with repeats; other users' scans are then left aside.
    """
    checkpoint_dir(raw.sparkSession)
    branches = branch_rows(raw, dedupe=False)
    if cohort is not None:
        branches = branches.join(cohort.select("user_id"), "user_id", "left_semi")
    branches = branches.checkpoint()
    parts = store.parts_of(branches.select("user_id"))
    if not parts:
        return
    old, scan = {name: store.read(name, parts) for name in SUBSCRIPTION_TABLES}, [*KIND, "scan_ts"]
    arrived = branches.select(*scan).distinct().withColumn("is_complete", F.lit(True))
    again = old["scans"].join(arrived, scan, "left_semi")
    contents = (
        branches.select(*scan, F.explode("items").alias("subscribed_on"))
        .unionByName(contents_at(old["changes"], again, KIND, "subscribed_on"))
        .distinct()
    )
    changes = merged_changes(old["changes"], old["scans"], arrived, contents, KIND, "subscribed_on").checkpoint()
    scans = old["scans"].unionByName(arrived.select(*scan)).distinct()
    latest = scans.groupBy(*KIND).agg(F.max("scan_ts").alias("scan_ts"))
    current = contents_at(changes, latest, KIND, "subscribed_on")
    store.publish({"subscriptions": current, "changes": changes, "scans": scans}, parts)


def merge_group_pages(raw: DataFrame, store: PartedStore) -> None:
    """Merge landed group info into the store."""
    checkpoint_dir(raw.sparkSession)
    fresh = group_states(normalize_groups(raw, dedupe=False)).checkpoint()
    parts = store.parts_of(fresh.select("group_id"))
    if parts:
        store.publish({"states": group_states(store.read("states", parts).unionByName(fresh))}, parts)


def merge_wall_pages(post_raw: DataFrame, reaction_raw: DataFrame, store: PartedStore, days: int = 10) -> None:
    """Merge landed posts and reactions into the store; only pages it has not read yet are parsed."""
    checkpoint_dir(post_raw.sparkSession)
    wall = [F.abs("scope_id").alias("source_id"), (F.col("scope_id") > 0).cast("int").alias("is_posted_by_user")]
    known = store.read("pages")

    def unread(raw: DataFrame) -> DataFrame:
        marked = raw.select("*", *wall, F.xxhash64(*raw.columns).alias("digest"))
        return marked.join(known, known.columns, "left_anti").checkpoint()

    post_raw, reaction_raw = unread(post_raw), unread(reaction_raw)
    read = post_raw.select(*known.columns).unionByName(reaction_raw.select(*known.columns)).distinct()
    parts = store.parts_of(read.select("source_id"))
    if not parts:
        return
    old = {name: store.read(name, parts) for name in WALL_TABLES}
    stored = old["posts"].withColumnsRenamed({"last_scan_ts": "scan_ts", "last_offset": "offset"})
    rows = posts.recent_post_rows(post_raw, days, dedupe=False).select(*stored.columns).unionByName(stored)
    latest = F.max_by(F.struct("*"), F.struct("scan_ts", "offset")).alias("row")
    merged = rows.groupBy(*posts.POST_KEY).agg(latest).select("row.*")

    flat = reactions.flatten_reactions(reaction_raw, dedupe=False)
    seen = flat.select(*reactions.REACTION, F.col("scan_ts").alias("first_seen"), F.col("scan_ts").alias("last_seen"))
    seen = seen.unionByName(old["reactions"]).groupBy(*reactions.REACTION)
    scans = reactions.latest_reaction_scans(reaction_raw).unionByName(old["reaction_scans"])
    store.publish(
        {
            "posts": merged.withColumnsRenamed({"scan_ts": "last_scan_ts", "offset": "last_offset"}),
            "reactions": seen.agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")),
            "reaction_scans": scans.groupBy(*reactions.TARGET, "is_like").agg(F.max("latest_scan_ts").alias("latest_scan_ts")),
            "pages": old["pages"].unionByName(read),
        },
        parts,
    )


def stored_reactions(store: PartedStore) -> DataFrame:
    """Every reaction ever seen, marked as removed if its post's latest scan lacks it."""
    return reactions.with_removed(store.read("reactions"), store.read("reaction_scans"))
