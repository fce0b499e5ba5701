"""Jobs over member pages: flattening, audits, change history and membership state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialscope.functions.bloom import sifted
from socialscope.operators import changes, members, ordering, overlap, reactions, retention, revisions
from socialscope.operators.groups import member_count_reconciliation as reconcile
from socialscope.operators.groups import normalize_groups
from socialscope.operators.photos import ntz
from socialscope.plans import stores
from socialscope.session import checkpoint_dir
from socialscope.sources.sinks import literal_rows, replace_partition
from socialscope.tables import Tables


def flatten_members(spark: SparkSession, root: str) -> DataFrame:
    """``group_id, user_id, scan_ts, offset`` for every listed id of every valid page."""
    return members.flatten_members(Tables(spark, root).member_pages)


def member_page_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct valid page: offset, reported count and listed / distinct ids."""
    return members.member_page_profile(Tables(spark, root).member_pages)


def audit_member_counts(spark: SparkSession, root: str) -> DataFrame:
    """One completeness verdict per member scan."""
    return members.audit_member_counts(Tables(spark, root).member_pages)


def approx_scan_distinct_members(spark: SparkSession, root: str, precision: int = 14) -> DataFrame:
    """HyperLogLog distinct-member estimate per scan, with the exact reported count."""
    return members.approx_scan_distinct_members(Tables(spark, root).member_pages, precision)


def pending_member_pages(spark: SparkSession, root: str, page_size: int = 1000) -> DataFrame:
    """Expected page offsets that never landed, per scan."""
    return members.pending_member_pages(Tables(spark, root).member_pages, page_size)


def member_scan_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per group: scans, complete scans and whether the latest one is usable."""
    return members.member_scan_summary(Tables(spark, root).member_pages)


def late_scans(spark: SparkSession, root: str) -> DataFrame:
    """Scans that arrived after a newer scan of the same group."""
    return members.late_scans(Tables(spark, root).member_pages)


def stage_member_batch(
    spark: SparkSession, root: str, day: str | dt.date | None = None, store: str | None = None
) -> DataFrame:
    """Flattened member rows of one UTC day of scans (default: the day of the latest scan).

    With ``store``, the rows replace that day's ``day=<D>`` partition there
    (an empty day clears it), so a rerun leaves the same staged rows.
    """
    raw = Tables(spark, root).member_pages
    if day is None:
        day = raw.agg(F.max(F.to_date("scan_ts"))).first()[0]
    rows = members.stage_member_batch(raw, day)
    if store is None:
        return rows
    replace_partition(rows.withColumn("day", F.lit(str(day))), store, "day", str(day))
    return spark.read.parquet(f"{store}/day={day}")


def membership_changes(spark: SparkSession, root: str) -> DataFrame:
    """Enter/exit log of every group in the member pages."""
    return changes.membership_changes(Tables(spark, root).member_pages)


def monitored_groups(spark: SparkSession, root: str, groups: list[int] | None = None) -> DataFrame:
    """The given group ids, or else the monitor list's enabled groups."""
    if groups:
        return literal_rows(spark, groups, "group_id").distinct()
    monitor = Tables(spark, root).monitor_groups
    return monitor.filter(F.col("is_members_scan_enabled") == 1).select("group_id")


def refresh_members(spark: SparkSession, root: str, groups: list[int] | None = None, store: str | None = None) -> DataFrame:
    """Change log of the monitored groups; with ``store``, the log stored there after merging the landed pages.

    The folder may hold all pages or only new ones. Pages read before are not parsed again, other groups and
    scans keep their changes, and a late scan corrects those after it. Also written are invalid pages, under
    ``quarantine``, and one audit row per scan.
    """
    t = Tables(spark, root)
    scope = monitored_groups(spark, root, groups)
    if store is None:
        return changes.membership_changes(t.member_pages, scope)
    pages = t.member_pages.join(scope.select(F.col("group_id").alias("scope_id")), "scope_id", "left_semi")
    stores.add_to_quarantine({"member_pages": pages}, f"{store}/quarantine")
    stores.merge_member_pages(pages, found := stores.member_store(spark, store))
    return found.read("changes")


def membership_log_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every change the log ever held, with the days on which it was known: late scans correct earlier days' logs."""
    return revisions.membership_log_revisions(Tables(spark, root).member_pages)


def entry_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users who entered a group together, the share still there at each later complete scan."""
    raw = Tables(spark, root).member_pages
    scans = changes.complete_member_scans(raw)[2].filter("is_complete").select(F.col("scope_id").alias("group_id"), "scan_ts")
    return retention.entry_retention(changes.membership_changes(raw), scans)


def engaged_outsiders(spark: SparkSession, root: str) -> DataFrame:
    """Users who like or repost a group's posts without being members, as people to invite."""
    t = Tables(spark, root)
    checkpoint_dir(spark)
    # Only groups with reactions on their walls matter, so other groups' pages are not parsed. No page is shuffled for this.
    walls = t.reaction_pages.filter("scope_id < 0").select((-F.col("scope_id")).alias("scope_id")).distinct()
    _, presences, audit = changes.complete_member_scans(sifted(t.member_pages, walls))
    scans = audit.filter("is_complete").select(F.col("scope_id").alias("group_id"), "scan_ts").checkpoint()
    return retention.engaged_outsiders(
        reactions.merge_reactions(t.reaction_pages), presences.withColumnRenamed("scope_id", "group_id"), scans
    )


def members_as_of(spark: SparkSession, root: str, ts: str | dt.datetime | None = None) -> DataFrame:
    """Membership rebuilt from the change log at ``ts`` (default: after all data)."""
    log = changes.membership_changes(Tables(spark, root).member_pages)
    return changes.members_as_of(log, None if ts is None else ntz(ts))


def group_growth_daily(spark: SparkSession, root: str) -> DataFrame:
    """Enters, exits and net growth per group and day."""
    return changes.group_growth_daily(membership_changes(spark, root))


def reentry_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Users who entered the same group more than once."""
    return changes.reentry_pairs(membership_changes(spark, root))


def member_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Days of membership per pair over all its intervals."""
    raw = Tables(spark, root).member_pages
    return changes.member_tenure(changes.membership_changes(raw), changes.last_complete_scans(raw))


def member_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Complete scan sizes against the group info's member count at that time."""
    t = Tables(spark, root)
    return reconcile(members.audit_member_counts(t.member_pages), normalize_groups(t.group_pages, dedupe=False))


def assign_batches(spark: SparkSession, root: str, size: int = 1000) -> DataFrame:
    """Current members of all groups, numbered ascending and cut into batches of ``size``."""
    current = changes.current_members(Tables(spark, root).member_pages)
    return ordering.assign_batches(current, size)


def approx_group_overlap(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Pairs of groups whose current member sets have a Jaccard index of at least ``threshold``."""
    current = changes.current_members(Tables(spark, root).member_pages)
    return overlap.group_overlap(current, threshold)
