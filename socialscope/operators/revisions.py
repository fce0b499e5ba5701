"""The member change log with two times: when a change happened, and on which days it was known.

What is known of a group changes only on days when pages of it land. A scan has a version for each such day,
with the users listed so far. Changes follow from two neighbouring complete scans, so each pair of scan
versions is compared once, for all the days on which they were neighbours. A scan that lands in time makes
one new pair; a late one parts two neighbours and so takes back what was known from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialscope.operators.members import SCAN
from socialscope.sources.landed import valid_member_pages

CHANGE = ["group_id", "user_id", "action_type", "action_dt"]


def scan_versions(pages: DataFrame, users: DataFrame) -> DataFrame:
    """Each scan on each day that brought pages of it: ``scope_id, scan_ts, day, is_complete``."""
    so_far = Window.partitionBy(*SCAN).orderBy("day")
    last = pages.groupBy(*SCAN, "day").agg(F.max(F.struct("offset", "landed_at", "count")).alias("last"))
    new = users.groupBy(*SCAN, "day").agg(F.count(F.lit(1)).alias("new"))
    joined = last.join(new, [*SCAN, "day"], "left")
    distinct, reported = F.sum(F.coalesce("new", F.lit(0))).over(so_far), F.max("last").over(so_far)["count"]
    return joined.select(*SCAN, "day", F.coalesce(distinct == reported, F.lit(False)).alias("is_complete"))


def neighbours(versions: DataFrame) -> DataFrame:
    """Pairs of successive complete scans, as their versions stood, with the days on which they were neighbours.

    ``known_to`` is null if they still are. The first scan of a group has none before it.
    """
    days = versions.select("scope_id", F.col("day").alias("today")).distinct()
    days = days.withColumn("tomorrow", F.lead("today").over(Window.partitionBy("scope_id").orderBy("today")))
    known = versions.join(days, "scope_id").filter("day <= today").groupBy("scope_id", "scan_ts", "today", "tomorrow")
    complete = known.agg(F.max(F.struct("day", "is_complete")).alias("state")).filter("state.is_complete")
    scan = F.struct("scan_ts", F.col("state.day").alias("day"))
    before = F.lag(scan).over(Window.partitionBy("scope_id", "today").orderBy("scan_ts"))
    pairs = complete.select("scope_id", scan.alias("scan"), before.alias("before"), F.col("today").alias("known_from"), F.col("tomorrow").alias("known_to"))
    return unbroken(pairs, ["scope_id", "scan", "before"])


def unbroken(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows of one key whose times ``known_from`` to ``known_to`` follow on each other, as one row."""
    order = Window.partitionBy(*key).orderBy("known_from")
    starts = F.coalesce(F.lag("known_to").over(order) != F.col("known_from"), F.lit(True))
    run = rows.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(order))
    last = F.max_by("known_to", "known_from").alias("known_to")
    return run.groupBy(*key, "run").agg(F.min("known_from").alias("known_from"), last).drop("run")


def membership_log_revisions(raw: DataFrame) -> DataFrame:
    """Every change that the log has ever held, once for each unbroken run of days on which it did.

    A user's scans of a group are one row, which meets the group's pairs of scans: only changes become rows of
    their own, not every user of every pair. One row per pair is broadcast, never users.
    """
    # The filter is the one that the joins below imply; stated here, all uses of the users share one shuffle.
    named = raw.filter("scope_id IS NOT NULL AND scan_ts IS NOT NULL")
    pages = valid_member_pages(named, dedupe=False).withColumn("day", F.to_date("landed_at"))
    users = pages.select(*SCAN, "day", F.explode("users").alias("user_id")).groupBy(*SCAN, "user_id").agg(F.min("day").alias("day"))
    pairs = neighbours(scan_versions(pages, users))
    pairs = pairs.groupBy("scope_id").agg(F.collect_list(F.struct("scan", "before", "known_from", "known_to")).alias("pairs"))
    seen = F.map_from_entries(F.collect_list(F.struct("scan_ts", "day"))).alias("seen")
    member = users.repartition("scope_id", "user_id").groupBy("scope_id", "user_id").agg(seen)
    held = lambda scan: F.coalesce(F.try_element_at("seen", scan["scan_ts"]) <= scan["day"], F.lit(False))
    differing = F.filter("pairs", lambda pair: held(pair["scan"]) != held(pair["before"]))
    changed = member.join(F.broadcast(pairs), "scope_id").select("scope_id", "user_id", "seen", F.explode(differing).alias("pair"))
    changed = changed.select(
        F.col("scope_id").alias("group_id"),
        "user_id",
        F.when(held(F.col("pair.scan")), "enter").otherwise("exit").alias("action_type"),
        F.col("pair.scan.scan_ts").alias("action_dt"),
        "pair.known_from",
        "pair.known_to",
    )
    return unbroken(changed, CHANGE)
