"""Jobs over subscriptions and group info, and the audience extension built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialscope.operators import audience, changes, groups, members, ordering, people, reactions, subscriptions, worklist
from socialscope.operators.history import state_at
from socialscope.operators.photos import ntz
from socialscope.plans import stores
from socialscope.plans.defaults import SIMILAR_TOP_N, TARGET_GROUP
from socialscope.plans.membership import monitored_groups
from socialscope.plans.walls import walls_to_scan
from socialscope.session import scratch_path
from socialscope.sources import landed
from socialscope.sources.ledger import RunLedger
from socialscope.sources.sinks import literal_rows, publish_versions, read_current
from socialscope.tables import Tables

Stamp = str | dt.datetime | None


def _ts(value: Stamp):
    return None if value is None else ntz(value)


def flatten_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, is_group, subscribed_on, scan_ts`` per listed id of every object entry."""
    return subscriptions.flatten_subscriptions(Tables(spark, root).subscription_pages)


def subscriptions_as_of(spark: SparkSession, root: str, ts: Stamp = None) -> DataFrame:
    """Each user's subscriptions of each kind from its latest scan of that branch at ``ts``."""
    return subscriptions.subscriptions_as_of(Tables(spark, root).subscription_pages, _ts(ts))


def refresh_subscriptions(
    spark: SparkSession, root: str, cohort: DataFrame | list[int] | None = None, store: str | None = None
) -> DataFrame:
    """Subscription enters and exits of a cohort (default: every scanned user).

    ``cohort`` is a list of ids or a frame with a ``user_id`` column. With ``store``, the cohort's landed scans are
    merged into the subscriptions and the log stored there, and the whole log is returned; what is stored of other
    users and of older scans stays. Invalid batches go to ``quarantine``.
    """
    raw = Tables(spark, root).subscription_pages
    if isinstance(cohort, list):
        cohort = literal_rows(spark, cohort, "user_id") if cohort else None
    if store is None:
        return subscriptions.subscription_changes(raw, cohort)
    stores.add_to_quarantine({"subscription_pages": raw}, f"{store}/quarantine")
    stores.merge_subscription_pages(raw, found := stores.subscription_store(spark, store), cohort)
    return found.read("changes")


def refresh_cohort_subscriptions(
    spark: SparkSession, root: str, stored_at: Stamp = "2017-12-01 00:00:00", seed_group: int = TARGET_GROUP, store: str | None = None
) -> DataFrame:
    """All stored subscriptions after bringing in the seed group members' scans since ``stored_at``.

    A new store first gets every user's scans up to ``stored_at``. Only the parts of the store that hold cohort
    users are written again; later scans of other users are left aside. Without ``store``, a fresh one below the
    checkpoint folder is used.
    """
    t, path = Tables(spark, root), store or scratch_path(spark, "subscriptions")
    raw, found = t.subscription_pages, stores.subscription_store(spark, path)
    stores.add_to_quarantine({"subscription_pages": raw}, f"{path}/quarantine")
    if not found.version():
        stores.merge_subscription_pages(raw.filter(F.col("scan_ts") <= _ts(stored_at)), found)
    later = raw.filter(F.col("scan_ts") > _ts(stored_at))
    stores.merge_subscription_pages(later, found, audience.seed_users(t.member_pages, seed_group))
    return found.read("subscriptions")


def group_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct current subscribers per group."""
    return subscriptions.group_popularity(subscriptions_as_of(spark, root))


def approx_group_popularity(spark: SparkSession, root: str, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct current subscribers per group."""
    current = subscriptions.subscriptions_as_of(Tables(spark, root).subscription_pages, distinct=False)
    return subscriptions.approx_group_popularity(current, precision)


def top_groups(spark: SparkSession, root: str, n: int = 200000) -> DataFrame:
    """The ``n`` most subscribed groups with their 1-based position (ties: smaller group_id)."""
    numbered = ordering.with_ordinal(
        group_popularity(spark, root), [F.col("users_with_grp").desc(), F.col("group_id").asc()], name="position"
    )
    return numbered.filter(F.col("position") <= F.lit(n)).select("group_id", "users_with_grp", "position")


def normalize_groups(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per landed group entry."""
    return groups.normalize_groups(Tables(spark, root).group_pages).select(
        "group_id", "name", "screen_name", "members_count", "is_banned", "scan_ts"
    )


def upsert_groups(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One current row per group, labelled insert, update or same.

    With ``store``, the table is written as a new version and published only
    once it is complete, so readers never see a partial table.
    """
    current = groups.upsert_groups(groups.normalize_groups(Tables(spark, root).group_pages, dedupe=False))
    if store is None:
        return current
    publish_versions(spark, {"groups": current}, store)
    return read_current(spark, store, "groups")


def group_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Name and screen-name versions of each group with validity intervals."""
    return groups.group_attribute_history(groups.normalize_groups(Tables(spark, root).group_pages, dedupe=False))


#: Groups whose info an audience extension refreshes.
REFRESHED_GROUPS = 20_000
REFRESHED = ["group_id", "name", "screen_name", "members_count", "is_banned", "users_with_grp", "info_scan_ts"]


def refresh_groups(spark: SparkSession, root: str, n: int = 200000, store: str | None = None) -> DataFrame:
    """Latest landed attributes of the ``n`` most subscribed groups.

    With ``store``, upserts them into the published groups table there: each
    refreshed row is labelled ``insert``, ``update`` or ``same`` against the
    stored one, groups outside the top ``n`` keep their stored rows, and the
    result is published as a new version. Invalid pages go to ``quarantine``.
    """
    t = Tables(spark, root)
    top = top_groups(spark, root, n).select("group_id", "users_with_grp")
    info = groups.latest_group_info(groups.normalize_groups(t.group_pages, dedupe=False))
    fresh = info.join(top, "group_id").select(*REFRESHED)
    if store is None:
        return fresh
    stores.add_to_quarantine({"group_pages": t.group_pages}, f"{store}/quarantine")
    stored = read_current(spark, store, "groups")
    if stored is None:
        merged = fresh.withColumn("change", F.lit("insert"))
    else:
        old = stored.select(*[F.col(c).alias(f"old_{c}") if c != "group_id" else F.col(c) for c in REFRESHED])
        joined = fresh.join(old, "group_id", "left")
        attrs = ["name", "screen_name", "members_count", "is_banned"]
        differs = F.lit(False)
        for c in attrs:
            differs = differs | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
        change = F.when(F.col("old_info_scan_ts").isNull(), "insert").when(differs, "update").otherwise("same")
        merged = joined.select(*REFRESHED, change.alias("change")).unionByName(
            stored.join(fresh.select("group_id"), "group_id", "left_anti").select(*REFRESHED, "change")
        )
    publish_versions(spark, {"groups": merged}, store)
    return read_current(spark, store, "groups")


def seed_users(spark: SparkSession, root: str, seed_group: int = TARGET_GROUP, as_of: Stamp = None) -> DataFrame:
    """Distinct members of the seed group's latest complete scan at ``as_of``."""
    return audience.seed_users(Tables(spark, root).member_pages, seed_group, _ts(as_of))


def people_followed_by_seed(
    spark: SparkSession, root: str, seed_group: int = TARGET_GROUP, as_of: Stamp = None
) -> DataFrame:
    """People whom the seed group's members follow, and how much more often than all users do."""
    return subscriptions.people_followed_by_seed(subscriptions_as_of(spark, root, as_of), seed_users(spark, root, seed_group, as_of))


def similar_groups(
    spark: SparkSession, root: str, seed_group: int = TARGET_GROUP, top_n: int | None = SIMILAR_TOP_N, as_of: Stamp = None
) -> DataFrame:
    """Top ``top_n`` groups by the share of their members in the seed audience."""
    t = Tables(spark, root)
    return audience.similar_groups(t.member_pages, t.subscription_pages, t.group_pages, seed_group, top_n, _ts(as_of))


def best_group_per_user(
    spark: SparkSession, root: str, seed_group: int = TARGET_GROUP, top_n: int = SIMILAR_TOP_N, as_of: Stamp = None
) -> DataFrame:
    """Best source group and scores of each similar-group member outside the seed."""
    t = Tables(spark, root)
    return audience.best_group_per_user(
        t.member_pages, t.subscription_pages, t.group_pages, seed_group, top_n, _ts(as_of)
    )


def extend_audience(
    spark: SparkSession,
    root: str,
    seed_group: int = TARGET_GROUP,
    top_n: int = SIMILAR_TOP_N,
    as_of: Stamp = None,
    store: str | None = None,
) -> DataFrame:
    """The audience table: seed group to similar groups to their outside members.

    With ``store``, the run has six steps, each recorded with its table when it ends: members of the seed group,
    their subscriptions, info of the most subscribed groups, similar groups with the run's time, members of these,
    and the audience. Members and subscriptions are merged into stores of their own, which later runs extend. A run
    that stopped is taken up after its last finished step; :func:`audience_runs` reads earlier ones.
    """
    if store is None:
        return best_group_per_user(spark, root, seed_group, top_n, as_of)
    t, ts, run = Tables(spark, root), _ts(as_of), audience_runs(spark, store, seed_group, top_n, as_of)
    key = ["user_id", "is_group", "subscribed_on"]

    def members_of(groups_given: DataFrame) -> DataFrame:
        """Current members of the groups, after merging their landed pages."""
        pages = t.member_pages.join(groups_given.select(F.col("group_id").alias("scope_id")), "scope_id", "left_semi")
        stores.add_to_quarantine({"member_pages": pages}, f"{store}/members/quarantine")
        stores.merge_member_pages(pages, found := stores.member_store(spark, f"{store}/members"))
        return state_at(found.read("changes").join(groups_given, "group_id", "left_semi"), ["group_id", "user_id"], ts)

    def subscriptions_of(users: DataFrame) -> DataFrame:
        log = refresh_subscriptions(spark, root, users, f"{store}/subscriptions")
        return state_at(log.join(users, "user_id", "left_semi"), key, ts)

    def group_sizes() -> DataFrame:
        refresh_groups(spark, root, REFRESHED_GROUPS, f"{store}/groups")
        return groups.sizes_as_of(groups.normalize_groups(t.group_pages, dedupe=False), ts)

    def chosen_groups() -> DataFrame:
        run_time = F.current_timestamp().cast("timestamp_ntz") if ts is None else ts
        return audience.score_groups(seed, current, sizes, seed_group, top_n).withColumn("run_time", run_time)

    seed = run.do("seed_members", lambda: members_of(literal_rows(spark, [seed_group], "group_id")).select("user_id"))
    current = run.do("seed_subscriptions", lambda: subscriptions_of(seed))
    sizes = run.do("group_sizes", group_sizes)
    similar = run.do("similar_groups", chosen_groups)
    members = run.do("similar_members", lambda: members_of(similar.select("group_id")))
    return run.do("audience", lambda: audience.attribute_audience(members, similar, seed))


def audience_runs(
    spark: SparkSession, store: str, seed_group: int = TARGET_GROUP, top_n: int = SIMILAR_TOP_N, as_of: Stamp = None
) -> RunLedger:
    """The steps and tables of all audience extensions in a store."""
    return RunLedger(spark, f"{store}/runs", f"{seed_group}, {top_n}, {as_of}", "audience")


def extended_groups(
    spark: SparkSession,
    root: str,
    run_times: list | None = None,
    seed_group: int = TARGET_GROUP,
    top_n: int = SIMILAR_TOP_N,
) -> DataFrame:
    """Groups of the latest similar-group run with its run time.

    By default the runs are those that followed each landed group-info scan.
    """
    t = Tables(spark, root)
    if not run_times:
        latest = t.group_pages.agg(F.max("scan_ts")).first()[0]
        run_times = [latest] if latest is not None else []
    if not run_times:
        return spark.createDataFrame([], "group_id bigint, run_time timestamp_ntz")
    return audience.extended_groups(t.member_pages, t.subscription_pages, t.group_pages, run_times, seed_group, top_n)


def audience_tiles(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """The audience split into ``n`` near-equal tiles by score."""
    return audience.audience_tiles(best_group_per_user(spark, root), n)


def multi_hop_extension(
    spark: SparkSession, root: str, seed_group: int = TARGET_GROUP, top_n: int = SIMILAR_TOP_N, rounds: int = 3
) -> DataFrame:
    """Rounds of audience extension, each scoring against the grown pool."""
    t = Tables(spark, root)
    return audience.multi_hop_extension(t.member_pages, t.subscription_pages, t.group_pages, seed_group, top_n, rounds)


def subscription_growth_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per group and day, users subscribing and unsubscribing: the user-side growth of each group."""
    return subscriptions.subscription_growth_daily(refresh_subscriptions(spark, root))


def backtest_top_n(
    spark: SparkSession, root: str, seed_group: int = TARGET_GROUP, as_of: str | dt.datetime = "2017-11-01 00:00:00"
) -> DataFrame:
    """Audience extension tested on the past: audience size and later entries for every number of similar groups."""
    t, ts = Tables(spark, root), _ts(as_of)
    seed = seed_users(spark, root, seed_group, as_of)
    scored = similar_groups(spark, root, seed_group, None, as_of)
    log = changes.membership_changes(t.member_pages.filter(F.col("scope_id") == seed_group))
    entered = log.filter((F.col("action_type") == "enter") & (F.col("action_dt") > ts)).select("user_id").distinct()
    return audience.backtest_top_n(scored, audience.latest_complete_members(t.member_pages, ts=ts), seed, entered)


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per known person: memberships, subscriptions, followers, reactions and messages."""
    t = Tables(spark, root)
    return people.user_profiles(
        changes.membership_changes(t.member_pages),
        subscriptions.branch_rows(t.subscription_pages, dedupe=False).select("user_id", "is_group"),
        landed.subscription_entries(t.subscription_pages, dedupe=False),
        subscriptions_as_of(spark, root),
        reactions.merge_reactions(t.reaction_pages),
        t.campaign_sends,
    )


def scan_worklist(spark: SparkSession, root: str, seed_group: int = TARGET_GROUP) -> DataFrame:
    """Monitored groups, default walls and seed users in the order to crawl them next."""
    t = Tables(spark, root)
    complete = members.audit_member_counts(t.member_pages).filter("is_complete")
    return worklist.scan_worklist(
        {
            "members": (monitored_groups(spark, root), complete.select("scope_id", "scan_ts")),
            "wall": (walls_to_scan(spark, root), landed.post_pages(t.post_pages, dedupe=False).select("scope_id", "scan_ts")),
            "subscriptions": (
                seed_users(spark, root, seed_group),
                landed.subscription_entries(t.subscription_pages, dedupe=False).select(F.col("user_id").alias("scope_id"), "scan_ts"),
            ),
        }
    )
