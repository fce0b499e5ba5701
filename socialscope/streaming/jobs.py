"""Streaming jobs over landed tables, run as file streams with ``availableNow`` triggers.

Each job reads its landed table(s) as a stream, keeps a store current and
returns the current result once everything landed so far is processed.  The
final result equals the batch job over the same rows, whatever the arrival
order.  Members and walls are merged into the stores that the batch jobs use,
without reading earlier pages again; scan audits are recomputed per scan.
Passing the same ``store`` again resumes from its checkpoint and only
processes newly landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialscope.operators import campaign, members
from socialscope.operators.history import merged_changes
from socialscope.operators.members import SCAN
from socialscope.plans import stores
from socialscope.plans.defaults import CAMPAIGN_LIST, TARGET_GROUP
from socialscope.session import scratch_path
from socialscope.sources.parts import PartedStore
from socialscope.streaming.runner import ScopedRecompute, current_rows, landed_stream, run_available
from socialscope.tables import Tables

AUDIT_SCHEMA = (
    "scope_id bigint, scan_ts timestamp_ntz, pages bigint, listed bigint, distinct_users bigint, "
    "reported_count bigint, is_complete boolean"
)


def _store(spark: SparkSession, store: str | None, name: str) -> str:
    return store.rstrip("/") if store else scratch_path(spark, name)


def _run(spark: SparkSession, t: Tables, table: str, store: str, scope: list[str], recompute) -> None:
    schema = t.read(table).schema
    run_available(landed_stream(spark, t.path(table), schema), ScopedRecompute(store, scope, recompute), f"{store}/_checkpoint")


def _merge_members(spark: SparkSession, t: Tables, groups: DataFrame, store: str) -> PartedStore:
    """Merge member pages of the groups into the store as they land. A batch done twice changes nothing."""

    def merge(batch: DataFrame, _: int) -> None:
        stores.merge_member_pages(batch.join(groups, "scope_id", "left_semi"), stores.member_store(spark, store))

    stream = landed_stream(spark, t.path("member_pages"), t.read("member_pages").schema)
    run_available(stream, merge, f"{store}/_checkpoint")
    return stores.member_store(spark, store)


def stream_membership_changes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Change log of the monitored groups from member scans as they land; late scans set aside.

    The store keeps every scan, and :func:`late_scans` lists the late ones; they are taken out of the log on reading,
    which works changes out again only from a group's first late scan on. ``audit`` there has one row per scan.
    """
    t = Tables(spark, root)
    monitored = t.monitor_groups.filter(F.col("is_members_scan_enabled") == 1).select(
        F.col("group_id").alias("scope_id")
    )
    found = _merge_members(spark, t, monitored, _store(spark, store, "stream-membership"))
    log = found.read("changes").withColumnRenamed("group_id", "scope_id")
    late = late_scans(found).select(*SCAN, F.lit(False).alias("is_complete"))
    nothing = spark.createDataFrame([], stores.MEMBER_TABLES["open_scans"])
    kept = merged_changes(log, found.read("audit").filter("is_complete"), late, nothing, ["scope_id"], "user_id")
    return kept.select(F.col("scope_id").alias("group_id"), "user_id", "action_type", "action_dt")


def late_scans(store: PartedStore) -> DataFrame:
    """Scans in a member store that arrived after a newer one of their group."""
    return members.late_scans(store.read("pages"))


def stream_scan_audits(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Member scan audit rows, recomputed for every scan a batch of pages touches."""
    t = Tables(spark, root)
    store = _store(spark, store, "stream-audits")
    _run(spark, t, "member_pages", store, SCAN, lambda landed: {"audit": members.audit_member_counts(landed)})
    return current_rows(spark, store, "audit", SCAN, AUDIT_SCHEMA)


def stream_campaign_entries(
    spark: SparkSession,
    root: str,
    group_id: int = TARGET_GROUP,
    list_name: str = CAMPAIGN_LIST,
    store: str | None = None,
) -> DataFrame:
    """Campaign entries into the target group, corrected whenever its member scans land.

    The target group's change log is kept incrementally, every complete scan
    counting; entries are its enters paired with the list's sends.
    """
    t = Tables(spark, root)
    target = spark.range(1).select(F.lit(group_id).cast("bigint").alias("scope_id"))
    found = _merge_members(spark, t, target, _store(spark, store, "stream-entries"))
    recipients = campaign.campaign_recipients(t.campaign_sends, list_name)
    return campaign.campaign_entries(found.read("changes"), recipients, group_id)


def stream_wall_refresh(spark: SparkSession, root: str, store: str | None = None, days: int = 10) -> DataFrame:
    """Merged recent posts of the default walls as post and reaction pages land.

    Both kinds of pages are read as one union stream, so a batch's posts and reactions are published together. A late
    page of an older scan never replaces values of a newer one. Reactions stand in the same store.
    """
    t = Tables(spark, root)
    store = _store(spark, store, "stream-walls")
    walls = t.wall_sources.select(F.col("source_id").alias("scope_id"))
    columns = ["scope_id", "scan_ts", "landed_at", "offset", "payload"]
    posts = landed_stream(spark, t.path("post_pages"), t.read("post_pages").schema).select(
        *columns, F.lit(None).cast("string").alias("variant")
    )
    reactions = landed_stream(spark, t.path("reaction_pages"), t.read("reaction_pages").schema).select(*columns, "variant")

    def merge(batch: DataFrame, _: int) -> None:
        landed = batch.join(walls, "scope_id", "left_semi")
        post_raw, reaction_raw = landed.filter("variant IS NULL").select(*columns), landed.filter("variant IS NOT NULL")
        stores.merge_wall_pages(post_raw, reaction_raw, stores.wall_store(spark, store), days)

    run_available(posts.unionByName(reactions), merge, f"{store}/_checkpoint")
    return stores.wall_store(spark, store).read("posts").drop("last_offset")
