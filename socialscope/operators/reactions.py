"""Likes and reposts: flattening, dedup, merged state, audits and resume cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialscope.functions.ids import split_signed_id
from socialscope.sources.landed import distinct_rows, raw_elements, reaction_records

REACTION = ["is_like", "actor_id", "is_actor_a_user", "target_id", "target_post_id", "is_target_a_user"]
TARGET = ["target_id", "is_target_a_user", "target_post_id"]
CALL = ["scope_id", "scan_ts", "variant", "post_id"]
CRAWL = ["scope_id", "scan_ts", "variant"]


def _targets(df: DataFrame) -> list:
    target_id, target_is_user = split_signed_id(F.col("scope_id"))
    return [
        F.when(F.col("variant") == "likes", F.lit(1)).otherwise(F.lit(0)).alias("is_like"),
        target_id.alias("target_id"),
        F.col("post_id").alias("target_post_id"),
        target_is_user.alias("is_target_a_user"),
    ]


def flatten_reactions(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per actor id of every post record; cursor records give no rows."""
    records = reaction_records(raw, dedupe).filter(F.col("post_id").isNotNull())
    exploded = records.select("*", F.explode("items").alias("actor"))
    actor_id, actor_is_user = split_signed_id(F.col("actor"))
    cols = _targets(exploded)
    return exploded.select(
        cols[0], actor_id.alias("actor_id"), actor_is_user.alias("is_actor_a_user"), cols[1], cols[2], cols[3], "scan_ts"
    )


def distinct_reactions(flat: DataFrame) -> DataFrame:
    """Distinct over the six reaction columns."""
    return flat.select(*REACTION).distinct()


def latest_reaction_scans(raw: DataFrame) -> DataFrame:
    """Greatest scan time of a valid record per post and kind, records with no items included."""
    records = reaction_records(raw, dedupe=False).filter(F.col("post_id").isNotNull())
    return records.select(*_targets(records), "scan_ts").groupBy(*TARGET, "is_like").agg(
        F.max("scan_ts").alias("latest_scan_ts")
    )


def merge_reactions(raw: DataFrame) -> DataFrame:
    """Every reaction ever seen with first/last sighting; removed when its post's latest scan lacks it."""
    seen = flatten_reactions(raw, dedupe=False).groupBy(*REACTION).agg(
        F.min("scan_ts").alias("first_seen"), F.max("scan_ts").alias("last_seen")
    )
    return with_removed(seen, latest_reaction_scans(raw))


def with_removed(seen: DataFrame, latest: DataFrame) -> DataFrame:
    """Reactions with their sightings, marked as removed if last seen before their post's latest scan."""
    return seen.join(latest, TARGET + ["is_like"], "left").select(
        *REACTION,
        "first_seen",
        "last_seen",
        F.coalesce(F.col("last_seen") < F.col("latest_scan_ts"), F.lit(False)).alias("removed"),
    )


def audit_reaction_counts(raw: DataFrame) -> DataFrame:
    """Per post, kind and scan: the last record's reported count against distinct signed actors."""
    records = reaction_records(raw, dedupe=False).filter(F.col("post_id").isNotNull())
    per_record = records.groupBy(*CALL).agg(
        F.max_by("count", F.struct("record_offset", "landed_at", "offset", "pos")).alias("reported_count"),
        F.count_distinct("record_offset").alias("records"),
    )
    actors = (
        records.select(*CALL, F.explode("items").alias("actor"))
        .groupBy(*CALL)
        .agg(F.count_distinct("actor").alias("distinct_actors"))
    )
    return (
        per_record.join(actors, CALL, "left")
        .withColumn("distinct_actors", F.coalesce("distinct_actors", F.lit(0)).cast("bigint"))
        .withColumn("is_complete", F.coalesce(F.col("distinct_actors") == F.col("reported_count"), F.lit(False)))
        .select(*CALL, "reported_count", "records", "distinct_actors", "is_complete")
    )


def pending_reaction_calls(raw: DataFrame, call_size: int = 1000) -> DataFrame:
    """Expected call offsets (0, size, ... below the reported count) with no landed record."""
    audit = audit_reaction_counts(raw).filter(F.col("reported_count") > 0)
    expected = audit.select(
        *CALL,
        F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.col("reported_count") - 1, F.lit(call_size).cast("bigint"))
        ).alias("offset"),
    )
    landed = (
        reaction_records(raw, dedupe=False)
        .filter(F.col("post_id").isNotNull())
        .select(*CALL, F.col("record_offset").alias("offset"))
    )
    return expected.join(landed, CALL + ["offset"], "left_anti")


def unfinished_reaction_scans(raw: DataFrame) -> DataFrame:
    """Crawls with no closing cursor (-1, -1), with the cursor of their latest landed batch."""
    rows = distinct_rows(raw).filter(raw_elements(F.col("payload")).isNotNull())
    records = reaction_records(raw)
    # One cursor per batch row: the closing record of that row.
    cursor = records.filter(F.col("non_finished_post").isNotNull() | F.col("non_finished_offset").isNotNull())
    batch_cursor = cursor.groupBy(*CRAWL, "landed_at", "offset").agg(
        F.max_by(F.struct("non_finished_post", "non_finished_offset"), "pos").alias("c"),
        F.max(
            (F.col("non_finished_post") == -1) & (F.col("non_finished_offset") == -1)
        ).alias("closes"),
    )
    per_batch = rows.groupBy(*CRAWL, "landed_at", "offset").agg(F.count(F.lit(1)).alias("n"))
    batches = per_batch.join(batch_cursor, CRAWL + ["landed_at", "offset"], "left")
    return (
        batches.groupBy(*CRAWL)
        .agg(
            F.sum("n").alias("batches"),
            F.max(F.coalesce("closes", F.lit(False))).alias("finished"),
            F.max_by("c", F.struct("landed_at", "offset")).alias("last"),
        )
        .filter(~F.col("finished"))
        .select(
            *CRAWL,
            "batches",
            F.col("last.non_finished_post").alias("resume_post"),
            F.col("last.non_finished_offset").alias("resume_offset"),
        )
    )


def reactor_activity(distinct: DataFrame) -> DataFrame:
    """Per actor: posts liked, posts reposted and distinct walls reached.

    Rows of :func:`distinct_reactions` are unique, so per-kind post counts are plain counts.
    """
    return distinct.groupBy("actor_id", "is_actor_a_user").agg(
        F.count(F.when(F.col("is_like") == 1, 1)).alias("posts_liked"),
        F.count(F.when(F.col("is_like") == 0, 1)).alias("posts_reposted"),
        F.count_distinct("target_id", "is_target_a_user").alias("walls"),
    )


def reactions_for_posts(reactions: DataFrame, posts: DataFrame) -> DataFrame:
    """Reactions whose target post is among ``posts`` (post-key columns)."""
    keys = posts.select(
        F.col("source_id").alias("target_id"),
        F.col("is_posted_by_user").alias("is_target_a_user"),
        F.col("post_id").alias("target_post_id"),
    )
    return reactions.join(keys, TARGET, "left_semi")
