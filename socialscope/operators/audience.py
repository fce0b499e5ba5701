"""Audience extension: from a seed group to similar groups and their members.

The score of a group is ``k = seed subscribers / members_count``, the share of
its members who belong to the seed audience.  Only the top-N similar groups are
ever broadcast, and N is a parameter, so the broadcast side has a proven bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialscope.operators.groups import normalize_groups, sizes_as_of
from socialscope.operators.members import SCAN, scan_audit
from socialscope.operators.ordering import near_equal_tiles, with_ordinal
from socialscope.operators.subscriptions import subscriptions_as_of
from socialscope.session import checkpoint_dir
from socialscope.sources.landed import valid_member_pages

#: Groups whose counts are added up in one task.
RUN = 100_000
AUDIENCE_COLUMNS = ["user_id", "best_group_id", "best_k", "best_cnt_users", "sum_k"]
SIMILAR_COLUMNS = ["group_id", "seed_users", "members_count", "k"]


def latest_complete_members(raw: DataFrame, groups: DataFrame | None = None, ts: Column | None = None) -> DataFrame:
    """Distinct ``(group_id, user_id)`` of each group's latest complete scan at or before ``ts``.

    Completeness is that of the member-count audit (pages with users and a count).
    """
    if groups is not None:
        raw = raw.join(groups.select(F.col("group_id").alias("scope_id")), "scope_id", "left_semi")
    if ts is not None:
        raw = raw.filter(F.col("scan_ts") <= ts)
    pages = valid_member_pages(raw, require_count=True, dedupe=False)
    latest = scan_audit(pages).filter("is_complete").groupBy("scope_id").agg(F.max("scan_ts").alias("scan_ts"))
    return (
        pages.join(latest, SCAN, "left_semi")
        .select(F.col("scope_id").alias("group_id"), F.explode("users").alias("user_id"))
        .distinct()
    )


def seed_users(raw: DataFrame, seed_group: int, as_of: Column | None = None) -> DataFrame:
    """Distinct members of the seed group's latest complete scan at or before ``as_of``."""
    one = raw.filter(F.col("scope_id") == F.lit(seed_group))
    return latest_complete_members(one, ts=as_of).select("user_id")


def score_groups(
    seed: DataFrame, current_subscriptions: DataFrame, sizes: DataFrame, seed_group: int, top_n: int | None
) -> DataFrame:
    """Top ``top_n`` groups by ``k`` (ties: smaller group_id) among those with size > 0 and a seed subscriber.

    With None, all of these groups, in no order.
    """
    subs = current_subscriptions.filter(F.col("is_group") == 1).select(
        "user_id", F.col("subscribed_on").alias("group_id")
    )
    counts = (
        subs.join(seed.select("user_id"), "user_id", "left_semi")
        .groupBy("group_id")
        .agg(F.count_distinct("user_id").alias("seed_users"))
    )
    scored = (
        counts.join(sizes, "group_id")
        .filter((F.col("group_id") != F.lit(seed_group)) & (F.col("members_count") > 0))
        .withColumn("k", F.col("seed_users") / F.col("members_count"))
    )
    if top_n is not None:
        scored = scored.orderBy(F.col("k").desc(), F.col("group_id").asc()).limit(top_n)
    return scored.select(*SIMILAR_COLUMNS)


def similar_groups(
    member_raw: DataFrame,
    subscription_raw: DataFrame,
    group_raw: DataFrame,
    seed_group: int,
    top_n: int = 10,
    as_of: Column | None = None,
) -> DataFrame:
    seed = seed_users(member_raw, seed_group, as_of)
    current = subscriptions_as_of(subscription_raw, as_of)
    sizes = sizes_as_of(normalize_groups(group_raw, dedupe=False), as_of)
    return score_groups(seed, current, sizes, seed_group, top_n)


def attribute_audience(members: DataFrame, similar: DataFrame, seed: DataFrame) -> DataFrame:
    """Best source group per member of the similar groups outside the seed.

    ``members`` is ``(group_id, user_id)``; ``similar`` has ``group_id, k``.
    """
    scores = F.broadcast(similar.select("group_id", "k"))
    audience = members.join(seed.select("user_id"), "user_id", "left_anti").join(scores, "group_id")
    per_user = audience.groupBy("user_id").agg(
        F.max_by("group_id", F.struct(F.col("k"), -F.col("group_id"))).alias("best_group_id"),
        F.max("k").alias("best_k"),
        F.sum("k").alias("sum_k"),
    )
    counts = per_user.groupBy("best_group_id").agg(F.count(F.lit(1)).alias("best_cnt_users"))
    return per_user.join(F.broadcast(counts), "best_group_id").select(*AUDIENCE_COLUMNS)


def best_group_per_user(
    member_raw: DataFrame,
    subscription_raw: DataFrame,
    group_raw: DataFrame,
    seed_group: int,
    top_n: int = 10,
    as_of: Column | None = None,
) -> DataFrame:
    """Audience rows of the similar groups.

    The seed (one id column) and the chosen groups (at most ``top_n`` rows) are
    each used twice, so both are checkpointed once to the shared checkpoint
    folder instead of being recomputed from the landed pages.
    """
    checkpoint_dir(member_raw.sparkSession)
    seed = seed_users(member_raw, seed_group, as_of).checkpoint(eager=True)
    current = subscriptions_as_of(subscription_raw, as_of)
    sizes = sizes_as_of(normalize_groups(group_raw, dedupe=False), as_of)
    similar = score_groups(seed, current, sizes, seed_group, top_n).checkpoint(eager=True)
    members = latest_complete_members(member_raw, F.broadcast(similar.select("group_id")), as_of)
    return attribute_audience(members, similar, seed)


def extended_groups(
    member_raw: DataFrame,
    subscription_raw: DataFrame,
    group_raw: DataFrame,
    run_times: list,
    seed_group: int,
    top_n: int = 10,
) -> DataFrame:
    """Groups of the latest run of :func:`similar_groups`, each with that run's time."""
    from socialscope.operators.photos import ntz

    if not run_times:
        raise ValueError("run_times must not be empty")
    latest = max(run_times)
    run = similar_groups(member_raw, subscription_raw, group_raw, seed_group, top_n, ntz(latest))
    return run.select("group_id", ntz(latest).alias("run_time"))


def audience_tiles(audience: DataFrame, n: int = 4) -> DataFrame:
    """Near-equal tiles 1..n of the audience ordered by ``best_k`` descending, then ``user_id``."""
    numbered = with_ordinal(audience.select("user_id", "best_k"), [F.col("best_k").desc(), F.col("user_id").asc()])
    total = numbered.count()
    return numbered.select("user_id", "best_k", near_equal_tiles(numbered, total, n).alias("tile"))


def multi_hop_extension(
    member_raw: DataFrame,
    subscription_raw: DataFrame,
    group_raw: DataFrame,
    seed_group: int,
    top_n: int = 10,
    rounds: int = 3,
) -> DataFrame:
    """Rounds of extension: score unselected groups against the pool, add the winners' members.

    Each round's pool is checkpointed so the lineage stays one round deep; the
    only driver-side values are the per-round pool size and selection count.
    """
    spark = member_raw.sparkSession
    checkpoint_dir(spark)
    # Every round reads these; checkpointing them once keeps the rounds from re-parsing pages.
    current = (
        subscriptions_as_of(subscription_raw)
        .filter(F.col("is_group") == 1)
        .select("user_id", "is_group", "subscribed_on")
        .checkpoint(eager=True)
    )
    sizes = sizes_as_of(normalize_groups(group_raw, dedupe=False)).checkpoint(eager=True)
    members = latest_complete_members(member_raw).checkpoint(eager=True)
    pool = seed_users(member_raw, seed_group).checkpoint(eager=True)
    selected = None
    for r in range(1, rounds + 1):
        pool_users = pool.count()
        candidates = sizes if selected is None else sizes.join(selected.select("group_id"), "group_id", "left_anti")
        chosen = (
            score_groups(pool, current, candidates, seed_group, top_n)
            .select("group_id", F.lit(r).alias("round"), "k", F.lit(pool_users).cast("bigint").alias("pool_users"))
            .checkpoint(eager=True)
        )
        if chosen.count() == 0:
            break
        selected = chosen if selected is None else selected.unionByName(chosen).checkpoint(eager=True)
        if r < rounds:
            added = members.join(F.broadcast(chosen.select("group_id")), "group_id", "left_semi").select("user_id")
            pool = pool.unionByName(added).distinct().checkpoint(eager=True)
    if selected is None:
        return spark.createDataFrame([], "group_id bigint, round int, k double, pool_users bigint")
    return selected


def running_total(rows: DataFrame, names: list[str], order: str) -> DataFrame:
    """Replaces each column by its sum up to the row, with ``order`` = 1, 2, ...: within runs of rows, plus all runs before."""
    runs = rows.withColumn("run", F.floor((F.col(order) - 1) / RUN))
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    totals = runs.groupBy("run").agg(*(F.sum(c).alias(f"before_{c}") for c in names))
    before = totals.select("run", *(F.coalesce(F.sum(f"before_{c}").over(earlier), F.lit(0)).alias(f"before_{c}") for c in names))
    within = Window.partitionBy("run").orderBy(order)
    summed = {c: F.sum(c).over(within) + F.col(f"before_{c}") for c in names}
    return runs.join(F.broadcast(before), "run").withColumns(summed).drop("run", *(f"before_{c}" for c in names))


def backtest_top_n(groups: DataFrame, members: DataFrame, seed: DataFrame, entered: DataFrame) -> DataFrame:
    """For every number of similar groups, the audience they give and how many of it entered the seed group later.

    ``groups`` are all scored groups, ``members`` their ``(group_id, user_id)``, ``entered`` the users with a later
    entry. Each outsider counts from the first of their groups on, so one pass serves all numbers of groups.
    """
    numbered = with_ordinal(groups.select("group_id", "k"), [F.col("k").desc(), F.col("group_id").asc()], "n")
    outside = members.join(seed.select("user_id"), "user_id", "left_anti").join(numbered.select("group_id", "n"), "group_id")
    first = outside.groupBy("user_id").agg(F.min("n").alias("n")).join(entered.select("user_id", F.lit(1).alias("came")), "user_id", "left")
    counts = first.groupBy("n").agg(F.count(F.lit(1)).alias("new_users"), F.count("came").alias("entered"))
    found = numbered.join(counts, "n", "left").fillna(0, ["new_users", "entered"]).withColumn("audience", F.col("new_users"))
    found = running_total(found, ["audience", "entered"], "n")
    rate = F.when(F.col("audience") > 0, F.col("entered") / F.col("audience"))
    return found.select("n", "group_id", "k", "new_users", "audience", "entered", rate.alias("entry_rate"))
