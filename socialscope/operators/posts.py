"""Wall posts: typed rows, the lookback filter, merged state and engagement reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialscope.functions.ids import split_signed_id
from socialscope.functions.json import first_element_field
from socialscope.functions.time import epoch_to_local, lookback_cutoff
from socialscope.sources.landed import post_pages

POST_KEY = ["source_id", "is_posted_by_user", "post_id"]
WALL = ["source_id", "is_posted_by_user"]
POST_VALUES = [
    "comments",
    "likes",
    "reposts",
    "views",
    "repost_from_source_id_signed",
    "repost_from_post_id",
    "posted_dt_precise",
]
NORMALIZED = POST_KEY + POST_VALUES + ["scan_ts", "offset"]


def post_rows(raw: DataFrame, tz: str = "UTC", dedupe: bool = True) -> DataFrame:
    """Every item of valid post pages, typed; keeps ``date`` (epoch seconds) and ``scope_id``."""
    source_id, is_user = split_signed_id(F.col("scope_id"))
    item = F.col("item")
    return (
        post_pages(raw, dedupe)
        .select("scope_id", "scan_ts", "offset", F.explode("items").alias("item"))
        .select(
            source_id.alias("source_id"),
            is_user.alias("is_posted_by_user"),
            item.id.alias("post_id"),
            F.coalesce(item.comments["count"], F.lit(0).cast("bigint")).alias("comments"),
            F.coalesce(item.likes["count"], F.lit(0).cast("bigint")).alias("likes"),
            F.coalesce(item.reposts["count"], F.lit(0).cast("bigint")).alias("reposts"),
            F.coalesce(item.views["count"], F.lit(-1).cast("bigint")).alias("views"),
            first_element_field(item.copy_history, "owner_id", 0).cast("bigint").alias("repost_from_source_id_signed"),
            first_element_field(item.copy_history, "id", 0).cast("bigint").alias("repost_from_post_id"),
            epoch_to_local(item.date, tz).alias("posted_dt_precise"),
            "scan_ts",
            "offset",
            item.date.alias("date"),
            "scope_id",
        )
    )


def normalize_posts(raw: DataFrame, tz: str = "UTC", dedupe: bool = True) -> DataFrame:
    """One typed row per landed post item; repeats across pages are kept."""
    return post_rows(raw, tz, dedupe).select(*NORMALIZED)


def recent_post_rows(raw: DataFrame, days: int = 10, tz: str = "UTC", dedupe: bool = True) -> DataFrame:
    """Post rows strictly newer than their scan's cutoff (local midnight minus ``days``)."""
    cutoff = lookback_cutoff(F.col("scan_ts"), days, tz)
    return post_rows(raw, tz, dedupe).withColumn("cutoff", cutoff).filter(F.col("date") > F.col("cutoff"))


def recent_posts(raw: DataFrame, days: int = 10, tz: str = "UTC") -> DataFrame:
    return recent_post_rows(raw, days, tz).select(*NORMALIZED, "cutoff")


def merge_post_state(rows: DataFrame) -> DataFrame:
    """One row per post key with all values from its greatest ``(scan_ts, offset)`` row."""
    return (
        rows.groupBy(*POST_KEY)
        .agg(F.max_by(F.struct(*POST_VALUES, "scan_ts"), F.struct("scan_ts", "offset")).alias("s"))
        .select(*POST_KEY, *[F.col(f"s.{c}").alias(c) for c in POST_VALUES], F.col("s.scan_ts").alias("last_scan_ts"))
    )


def upsert_posts(raw: DataFrame, days: int = 10, tz: str = "UTC") -> DataFrame:
    """Merged post state: the latest scan where a post was recent wins; older posts stay frozen."""
    return merge_post_state(recent_post_rows(raw, days, tz, dedupe=False))


def post_counter_history(raw: DataFrame) -> DataFrame:
    """Counters of each post per scan (highest offset wins) with deltas since its previous scan."""
    states = (
        normalize_posts(raw, dedupe=False)
        .groupBy(*POST_KEY, "scan_ts")
        .agg(F.max_by(F.struct("likes", "comments", "reposts", "views"), "offset").alias("s"))
        .select(*POST_KEY, "scan_ts", "s.*")
    )
    w = Window.partitionBy(*POST_KEY).orderBy("scan_ts")

    def delta(c):
        return F.col(c) - F.lag(c).over(w)

    prev_views = F.lag("views").over(w)
    views_delta = F.when((F.col("views") != -1) & (prev_views != -1), F.col("views") - prev_views)
    return states.select(
        *POST_KEY,
        "scan_ts",
        "likes",
        "comments",
        "reposts",
        "views",
        F.lag("scan_ts").over(w).alias("prev_scan_ts"),
        delta("likes").alias("likes_delta"),
        delta("comments").alias("comments_delta"),
        delta("reposts").alias("reposts_delta"),
        views_delta.alias("views_delta"),
    )


def wall_engagement_daily(state: DataFrame) -> DataFrame:
    """Per wall and posting day: posts and counter sums (views only where known)."""
    has_views = F.col("views") != -1
    return state.groupBy(*WALL, F.to_date("posted_dt_precise").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("likes").alias("likes"),
        F.sum("comments").alias("comments"),
        F.sum("reposts").alias("reposts"),
        F.sum(F.when(has_views, F.col("views"))).alias("views"),
        F.count(F.when(has_views, 1)).alias("posts_with_views"),
    )


def top_posts_per_wall(state: DataFrame, n: int = 10) -> DataFrame:
    """Each wall's ``n`` most liked posts (ties: larger post_id first).

    The ``row_number() <= n`` filter lets Spark cut each wall to ``n`` rows
    before the shuffle, so a wall with millions of posts ships only ``n``.
    """
    w = Window.partitionBy(*WALL).orderBy(F.col("likes").desc(), F.col("post_id").desc())
    return (
        state.select(*WALL, "post_id", "likes", F.row_number().over(w).alias("position"))
        .filter(F.col("position") <= n)
    )


def repost_origins(posts: DataFrame) -> DataFrame:
    """Per reposted original: distinct copying posts and distinct walls they sit on."""
    keyed = (
        posts.filter((F.col("repost_from_source_id_signed") != 0) | (F.col("repost_from_post_id") != 0))
        .select(
            F.col("repost_from_source_id_signed").alias("origin_owner_id"),
            F.col("repost_from_post_id").alias("origin_post_id"),
            *POST_KEY,
        )
        .distinct()
    )
    return keyed.groupBy("origin_owner_id", "origin_post_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_id", "is_posted_by_user").alias("walls"),
    )


def posting_hour_engagement(state: DataFrame) -> DataFrame:
    """Per wall and posting hour: posts, mean likes and mean known views."""
    return state.groupBy(*WALL, F.hour("posted_dt_precise").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("likes").alias("avg_likes"),
        F.avg(F.when(F.col("views") != -1, F.col("views"))).alias("avg_views"),
    )


def post_engagement_velocity(history: DataFrame) -> DataFrame:
    """Likes and reposts that each wall's posts gained per hour between scans that saw them; losses count as negative."""
    spans = history.filter("prev_scan_ts IS NOT NULL")
    seconds = F.timestamp_diff("SECOND", F.col("prev_scan_ts"), F.col("scan_ts"))
    found = spans.groupBy(*WALL, "post_id").agg(
        F.count(F.lit(1)).alias("intervals"), F.sum(seconds).alias("seconds"), F.sum("likes_delta").alias("likes"), F.sum("reposts_delta").alias("reposts")
    )
    found = found.groupBy(*WALL).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("intervals").alias("intervals"),
        (F.sum("seconds") / F.lit(3600.0)).alias("hours"),
        F.sum("likes").alias("likes_gained"),
        F.sum("reposts").alias("reposts_gained"),
    )
    return found.withColumns({f"{c}_per_hour": F.col(f"{c}_gained") / F.col("hours") for c in ("likes", "reposts")})
