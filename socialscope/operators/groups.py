"""Group info: typed entries, the current state per group and its history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialscope.sources.landed import group_entries

STATE = ["name", "screen_name", "members_count", "is_banned"]


def normalize_groups(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per group entry; a missing size (a banned group) becomes 0.

    States per ``(group_id, scan_ts)`` do not depend on repeated rows, so
    callers that only build states pass ``dedupe=False``.
    """
    return group_entries(raw, dedupe).select(
        F.col("id").alias("group_id"),
        "name",
        "screen_name",
        F.coalesce("members_count", F.lit(0).cast("bigint")).alias("members_count"),
        F.coalesce(F.col("deactivated") == "banned", F.lit(False)).alias("is_banned"),
        "scan_ts",
    )


def group_states(groups: DataFrame) -> DataFrame:
    """One state per ``(group_id, scan_ts)``; repeated entries of one scan collapse to one.

    Should one scan hold differing entries of a group, the greatest state wins,
    so the result never depends on partitioning.
    """
    return groups.groupBy("group_id", "scan_ts").agg(F.max(F.struct(*STATE)).alias("s")).select(
        "group_id", "scan_ts", "s.*"
    )


def upsert_groups(groups: DataFrame) -> DataFrame:
    """Current row per group from its latest scan, labelled insert, update or same."""
    states = group_states(groups)
    w = Window.partitionBy("group_id").orderBy(F.col("scan_ts").desc())
    ranked = states.select(
        "*",
        F.row_number().over(w).alias("rn"),
        F.lead(F.struct(*STATE)).over(w).alias("prev"),
    ).filter("rn = 1")
    changed = F.struct(*STATE) != F.col("prev")
    change = F.when(F.col("prev").isNull(), "insert").when(changed, "update").otherwise("same")
    return ranked.select(*(["group_id"] + STATE), F.col("scan_ts").alias("last_scan_ts"), change.alias("change"))


def group_attribute_history(groups: DataFrame) -> DataFrame:
    """Versions of ``(name, screen_name)`` with ``valid_from`` / ``valid_to`` per group."""
    states = group_states(groups)
    w = Window.partitionBy("group_id").orderBy("scan_ts")
    key = F.struct("name", "screen_name")
    starts = states.withColumn("_prev", F.lag(key).over(w)).filter(
        F.col("_prev").isNull() | (F.col("_prev") != key)
    )
    return starts.select(
        "group_id",
        "name",
        "screen_name",
        "members_count",
        F.col("scan_ts").alias("valid_from"),
        F.lead("scan_ts").over(w).alias("valid_to"),
    )


def sizes_as_of(groups: DataFrame, ts: Column | None = None) -> DataFrame:
    """``group_id, members_count`` from each group's latest state at or before ``ts``."""
    states = group_states(groups)
    if ts is not None:
        states = states.filter(F.col("scan_ts") <= ts)
    return states.groupBy("group_id").agg(F.max_by("members_count", "scan_ts").alias("members_count"))


def member_count_reconciliation(audit: DataFrame, groups: DataFrame) -> DataFrame:
    """Each complete member scan against the latest group info at or before it.

    An as-of join written as a union of both event kinds and a running
    ``last(..., ignorenulls)`` per group; info sorts before a scan at the same time.
    """
    scans = audit.filter("is_complete").select(
        F.col("scope_id").alias("group_id"),
        F.col("scan_ts").alias("ts"),
        F.lit(1).alias("kind"),
        F.col("distinct_users").alias("scanned"),
        F.lit(None).cast("bigint").alias("info_count"),
        F.lit(None).cast("timestamp_ntz").alias("info_scan_ts"),
    )
    info = group_states(groups).select(
        "group_id",
        F.col("scan_ts").alias("ts"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("scanned"),
        F.col("members_count").alias("info_count"),
        F.col("scan_ts").alias("info_scan_ts"),
    )
    w = Window.partitionBy("group_id").orderBy("ts", "kind").rowsBetween(Window.unboundedPreceding, 0)
    merged = scans.unionByName(info).select(
        "group_id",
        "ts",
        "kind",
        "scanned",
        F.last("info_count", ignorenulls=True).over(w).alias("info_count"),
        F.last("info_scan_ts", ignorenulls=True).over(w).alias("info_scan_ts"),
    )
    return merged.filter(F.col("kind") == 1).select(
        "group_id",
        F.col("ts").alias("scan_ts"),
        "scanned",
        "info_count",
        "info_scan_ts",
        (F.col("scanned") - F.col("info_count")).alias("difference"),
    )


def latest_group_info(groups: DataFrame) -> DataFrame:
    """Each group's state at its latest scan, with ``info_scan_ts``."""
    states = group_states(groups)
    return states.groupBy("group_id").agg(F.max_by(F.struct(*STATE, "scan_ts"), "scan_ts").alias("s")).select(
        "group_id", *[F.col(f"s.{c}").alias(c) for c in STATE], F.col("s.scan_ts").alias("info_scan_ts")
    )
