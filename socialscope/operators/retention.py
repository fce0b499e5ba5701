"""How long members stay, and who takes part without being one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialscope.functions.bloom import sifted
from socialscope.session import checkpoint_dir

COHORT = ["group_id", "entered_at"]


def entry_retention(changes: DataFrame, scans: DataFrame) -> DataFrame:
    """Of the users who entered a group together, how many are left at each later scan.

    ``scans`` are the group's complete scans (``group_id, scan_ts``). Users are counted by the times they came and
    went before anything meets the scans, so the work after that grows with the number of scans alone.
    """
    following = F.lead("action_dt").over(Window.partitionBy("group_id", "user_id").orderBy("action_dt"))
    stays = changes.withColumn("left_at", following).filter("action_type = 'enter'")
    counts = stays.groupBy("group_id", F.col("action_dt").alias("entered_at"), "left_at").agg(F.count(F.lit(1)).alias("users"))
    cohorts = counts.groupBy(*COHORT).agg(F.sum("users").alias("entered"))
    left = counts.filter("left_at IS NOT NULL").withColumnsRenamed({"left_at": "scan_ts", "users": "gone"})
    so_far = Window.partitionBy(*COHORT).orderBy("scan_ts")
    remaining = F.col("entered") - F.sum(F.coalesce("gone", F.lit(0))).over(so_far)
    return (
        cohorts.join(scans, "group_id")
        .filter("scan_ts >= entered_at")
        .join(left, [*COHORT, "scan_ts"], "left")
        .select(*COHORT, "scan_ts", "entered", remaining.alias("remaining"))
        .withColumn("retention", F.col("remaining") / F.col("entered"))
    )


def engaged_outsiders(reactions: DataFrame, presences: DataFrame, scans: DataFrame) -> DataFrame:
    """Users whose likes and reposts stand on a group's wall and who are not in its latest complete scan.

    ``reactions`` are merged ones, ``presences`` say who was in which scan (``group_id, scan_ts, user_id``), and
    ``scans`` are the complete ones. Only the presences of users who react are shuffled to them.
    """
    checkpoint_dir(reactions.sparkSession)
    known = scans.groupBy("group_id").agg(F.max("scan_ts").alias("latest"))
    standing = reactions.filter("NOT removed AND is_actor_a_user = 1 AND is_target_a_user = 0")
    # A merged reaction is one row, so posts need no distinct count, which would shuffle every reaction twice more.
    posts = lambda is_like: F.count(F.when(F.col("is_like") == is_like, F.col("target_post_id")))
    active = (
        standing.groupBy(F.col("target_id").alias("group_id"), F.col("actor_id").alias("user_id"))
        .agg(posts(1).alias("posts_liked"), posts(0).alias("posts_reposted"), F.max("last_seen").alias("last_seen"))
        .join(known, "group_id")
        .checkpoint()
    )
    seen = sifted(presences, active.select("group_id", "user_id")).join(scans, ["group_id", "scan_ts"], "left_semi")
    last = seen.groupBy("group_id", "user_id").agg(F.max("scan_ts").alias("last_in"))
    outside = active.join(last, ["group_id", "user_id"], "left").filter("last_in IS NULL OR last_in < latest")
    return outside.select(
        "group_id", "user_id", "posts_liked", "posts_reposted", "last_seen", F.col("last_in").isNotNull().alias("was_member")
    )
