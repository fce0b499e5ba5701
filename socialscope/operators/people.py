"""One row per known person, from all sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counts that are 0 for a person whom their source doesn't know.
COUNTS = ["groups_now", "groups_left", "followers", "posts_liked", "posts_reposted", "messages"]


def user_profiles(changes: DataFrame, branches: DataFrame, scanned: DataFrame, subscriptions: DataFrame, reactions: DataFrame, sends: DataFrame) -> DataFrame:
    """Memberships, subscriptions, followers, reactions and messages of every person in any source.

    ``branches`` says which kinds of subscriptions were scanned of whom (``user_id, is_group``), ``scanned`` has all
    ``user_id`` with a scan. Each source is summed up by person first, so that only one row per person and source
    meets the others.
    """
    count_if = lambda condition: F.count(F.when(F.expr(condition), 1))
    pairs = changes.groupBy("group_id", "user_id").agg(F.max_by("action_type", "action_dt").alias("last"))
    kinds = subscriptions.select("user_id", "is_group", F.lit(1).alias("n")).unionByName(branches.select("user_id", "is_group", F.lit(0).alias("n")))
    of_kind = lambda kind: F.sum(F.when(F.col("is_group") == kind, F.col("n")))
    sources = [
        pairs.groupBy("user_id").agg(count_if("last = 'enter'").alias("groups_now"), count_if("last = 'exit'").alias("groups_left")),
        kinds.groupBy("user_id").agg(of_kind(1).alias("subscriptions"), of_kind(0).alias("follows")),
        scanned.select("user_id").distinct(),
        subscriptions.filter("is_group = 0").groupBy(F.col("subscribed_on").alias("user_id")).agg(F.count(F.lit(1)).alias("followers")),
        reactions.filter("is_actor_a_user = 1").groupBy(F.col("actor_id").alias("user_id")).agg(
            count_if("NOT removed AND is_like = 1").alias("posts_liked"), count_if("NOT removed AND is_like = 0").alias("posts_reposted")
        ),
        sends.select("user_id", "list_name", "sent_at").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("messages"), F.max("sent_at").alias("last_sent")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name) if name in COUNTS else F.sum(name).alias(name)
    order = ["groups_now", "groups_left", "subscriptions", "follows", *COUNTS[2:]]
    return rows.groupBy("user_id").agg(*map(total, order), F.max("last_sent").alias("last_sent"))
