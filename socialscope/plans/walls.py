"""Jobs over wall posts and their likes and reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialscope.operators import posts, reactions, rings
from socialscope.plans import stores
from socialscope.sources.sinks import literal_rows
from socialscope.tables import Tables


def walls_to_scan(spark: SparkSession, root: str, sources: list[int] | None = None) -> DataFrame:
    """The given signed wall ids, or else the default walls table."""
    if sources:
        return literal_rows(spark, sources, "source_id").distinct()
    return Tables(spark, root).wall_sources.select("source_id")


def normalize_posts(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """One typed row per landed post item."""
    return posts.normalize_posts(Tables(spark, root).post_pages, tz)


def recent_posts(spark: SparkSession, root: str, days: int = 10, tz: str = "UTC") -> DataFrame:
    """Post rows newer than their scan's lookback cutoff, with the cutoff."""
    return posts.recent_posts(Tables(spark, root).post_pages, days, tz)


def upsert_posts(spark: SparkSession, root: str, days: int = 10, tz: str = "UTC") -> DataFrame:
    """Current state of every post that was recent in some scan."""
    return posts.upsert_posts(Tables(spark, root).post_pages, days, tz)


def _wall_pages(spark: SparkSession, root: str, sources: list[int] | None):
    t = Tables(spark, root)
    walls = walls_to_scan(spark, root, sources).select(F.col("source_id").alias("scope_id"))
    return (
        t.post_pages.join(walls, "scope_id", "left_semi"),
        t.reaction_pages.join(walls, "scope_id", "left_semi"),
    )


def refresh_walls(
    spark: SparkSession, root: str, sources: list[int] | None = None, days: int = 10, store: str | None = None
) -> DataFrame:
    """Merged recent posts of the chosen walls; with ``store``, all posts stored there after merging these.

    The folder may hold all pages or only new ones; posts and reactions are published together.
    """
    post_raw, reaction_raw = _wall_pages(spark, root, sources)
    if store is None:
        return posts.upsert_posts(post_raw, days)
    stores.add_to_quarantine({"post_pages": post_raw, "reaction_pages": reaction_raw}, f"{store}/quarantine")
    stores.merge_wall_pages(post_raw, reaction_raw, found := stores.wall_store(spark, store), days)
    return found.read("posts").drop("last_offset")


def refresh_wall_reactions(spark: SparkSession, root: str, sources: list[int] | None = None) -> DataFrame:
    """Reaction state of the chosen walls, the companion output of :func:`refresh_walls`."""
    _, reaction_raw = _wall_pages(spark, root, sources)
    return reactions.merge_reactions(reaction_raw)


def post_counter_history(spark: SparkSession, root: str) -> DataFrame:
    """Counters per post and scan with deltas since the previous scan."""
    return posts.post_counter_history(Tables(spark, root).post_pages)


def post_engagement_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Likes and reposts gained per hour of post age between scans, per wall."""
    return posts.post_engagement_velocity(post_counter_history(spark, root))


def wall_engagement_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per wall and posting day engagement sums of the merged posts."""
    return posts.wall_engagement_daily(upsert_posts(spark, root))


def top_posts_per_wall(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most liked merged posts of each wall."""
    return posts.top_posts_per_wall(upsert_posts(spark, root), n)


def repost_origins(spark: SparkSession, root: str) -> DataFrame:
    """Per reposted original post: copying posts and walls."""
    return posts.repost_origins(posts.normalize_posts(Tables(spark, root).post_pages, dedupe=False))


def posting_hour_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per wall and posting hour: posts, mean likes and mean known views."""
    return posts.posting_hour_engagement(upsert_posts(spark, root))


def flatten_reactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per actor of every landed like or repost record."""
    return reactions.flatten_reactions(Tables(spark, root).reaction_pages)


def distinct_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reactions over all six reaction columns."""
    return reactions.distinct_reactions(reactions.flatten_reactions(Tables(spark, root).reaction_pages, dedupe=False))


def merge_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Every reaction ever seen, with first and last sighting and a removed flag."""
    return reactions.merge_reactions(Tables(spark, root).reaction_pages)


def reactions_for_posts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reactions to the recent posts of the default walls."""
    return reactions.reactions_for_posts(distinct_reactions(spark, root), refresh_walls(spark, root))


def audit_reaction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landed actors against the reported count per post, kind and scan."""
    return reactions.audit_reaction_counts(Tables(spark, root).reaction_pages)


def pending_reaction_calls(spark: SparkSession, root: str, call_size: int = 1000) -> DataFrame:
    """Like or repost calls still missing per post of each wall scan."""
    return reactions.pending_reaction_calls(Tables(spark, root).reaction_pages, call_size)


def unfinished_reaction_scans(spark: SparkSession, root: str) -> DataFrame:
    """Reaction crawls that never reached their closing cursor."""
    return reactions.unfinished_reaction_scans(Tables(spark, root).reaction_pages)


def reactor_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per actor: posts liked, posts reposted and walls reached."""
    return reactions.reactor_activity(distinct_reactions(spark, root))


def coordinated_reactors(spark: SparkSession, root: str, min_posts: int = 5, t: float = 0.5) -> DataFrame:
    """Accounts that like largely the same posts as others, by ring: suspected fake audience."""
    return rings.coordinated_reactors(distinct_reactions(spark, root), min_posts, t)
