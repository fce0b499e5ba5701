"""User subscriptions: flattening, point-in-time state, change log and popularity.

A subscription entry carries two independent branches: ``groups`` (edges with
``is_group = 1``) and ``users`` (``is_group = 0``).  An absent branch means that
kind was not scanned, so scans and change history are kept per
``(user_id, is_group)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialscope.operators.changes import diff_presences, number_scans
from socialscope.sources.landed import subscription_entries

KIND = ["user_id", "is_group"]


def branch_rows(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per entry and present branch: ``user_id, is_group, scan_ts, items``."""
    entries = subscription_entries(raw, dedupe)
    branches = F.filter(
        F.array(
            F.when(F.col("groups").isNotNull(), F.struct(F.lit(1).alias("k"), F.col("groups.items").alias("items"))),
            F.when(F.col("users").isNotNull(), F.struct(F.lit(0).alias("k"), F.col("users.items").alias("items"))),
        ),
        lambda x: x.isNotNull(),
    )
    return entries.select("user_id", "scan_ts", F.explode(branches).alias("b")).select(
        "user_id",
        F.col("b.k").alias("is_group"),
        "scan_ts",
        F.coalesce(F.col("b.items"), F.array().cast("array<bigint>")).alias("items"),
    )


def flatten_subscriptions(raw: DataFrame) -> DataFrame:
    """One row per listed id: ``user_id, is_group, subscribed_on, scan_ts``; repeats kept."""
    return branch_rows(raw).select(
        "user_id", "is_group", F.explode("items").alias("subscribed_on"), "scan_ts"
    )


def subscriptions_as_of(raw: DataFrame, ts: Column | None = None, distinct: bool = True) -> DataFrame:
    """Each user's subscriptions of each kind at its latest scan of that branch at or before ``ts``.

    Estimates of distinct users need no ``distinct`` rows and spare a shuffle of all of them.
    """
    branches = branch_rows(raw, dedupe=False)
    if ts is not None:
        branches = branches.filter(F.col("scan_ts") <= ts)
    latest = branches.groupBy(*KIND).agg(F.max("scan_ts").alias("scan_ts"))
    rows = branches.join(latest, KIND + ["scan_ts"], "left_semi").select(
        *KIND, F.explode("items").alias("subscribed_on"), "scan_ts"
    )
    return rows.dropDuplicates(KIND + ["subscribed_on"]) if distinct else rows


def subscription_changes(raw: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """Enter/exit log per ``(user_id, is_group)`` from successive scans carrying that branch.

    ``cohort`` (one ``user_id`` column) limits the users; by default every scanned user.
    """
    branches = branch_rows(raw, dedupe=False)
    if cohort is not None:
        branches = branches.join(cohort.select("user_id"), "user_id", "left_semi")
    seq = number_scans(branches.select(*KIND, "scan_ts").distinct(), KIND)
    present = branches.join(seq, KIND + ["scan_ts"]).select(
        *KIND, F.explode("items").alias("subscribed_on"), "idx", "scan_ts", "next_ts", "last_idx"
    )
    return diff_presences(present, KIND, "subscribed_on").select(
        *KIND, "subscribed_on", "action_type", "action_dt"
    )


def group_popularity(current: DataFrame) -> DataFrame:
    """Distinct current subscribers per group, from :func:`subscriptions_as_of` rows.

    Those rows are unique per ``(user_id, is_group, subscribed_on)``, so a plain
    count (partially aggregated before the shuffle) is exact and skew-safe.
    """
    return (
        current.filter(F.col("is_group") == 1)
        .groupBy(F.col("subscribed_on").alias("group_id"))
        .agg(F.count(F.lit(1)).alias("users_with_grp"))
    )


def approx_group_popularity(current: DataFrame, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct current subscribers per group, from sketches of 2 ** ``precision`` buckets."""
    return (
        current.filter(F.col("is_group") == 1)
        .groupBy(F.col("subscribed_on").alias("group_id"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).cast("double").alias("users_estimate"))
    )


def people_followed_by_seed(current: DataFrame, seed: DataFrame) -> DataFrame:
    """People whom seed users follow, with ``lift``: how much more often they do so than all users.

    ``current`` are rows of :func:`subscriptions_as_of`; only those that follow people count.
    """
    marked = current.filter("is_group = 0").join(seed.select("user_id", F.lit(True).alias("in_seed")), "user_id", "left")
    users = marked.agg(F.count_distinct("user_id").alias("all"), F.count_distinct(F.when(F.col("in_seed"), F.col("user_id"))).alias("seed")).first()
    people = marked.groupBy(F.col("subscribed_on").alias("person_id")).agg(
        F.count("in_seed").alias("seed_followers"), F.count(F.lit(1)).alias("all_followers")
    )
    share = (F.col("seed_followers") / F.lit(users["seed"])) / (F.col("all_followers") / F.lit(users["all"]))
    members = seed.select(F.col("user_id").alias("person_id"), F.lit(True).alias("is_member"))
    return people.filter("seed_followers > 0").withColumn("lift", share).join(members, "person_id", "left").fillna(False, "is_member")


def subscription_growth_daily(subscription_log: DataFrame) -> DataFrame:
    """Per group and day: users who subscribed, who left, and the net change.

    ``subscription_log`` is the output of :func:`subscription_changes`; only
    group subscriptions (``is_group = 1``) count.
    """
    groups_only = subscription_log.filter(F.col("is_group") == 1)
    enters = F.count(F.when(F.col("action_type") == "enter", 1))
    exits = F.count(F.when(F.col("action_type") == "exit", 1))
    return (
        groups_only.groupBy(F.col("subscribed_on").alias("group_id"), F.to_date("action_dt").alias("day"))
        .agg(enters.alias("enters"), exits.alias("exits"))
        .withColumn("net", F.col("enters") - F.col("exits"))
    )
