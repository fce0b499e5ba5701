"""Member pages: flattening, page profiles and per-scan completeness audits.

A member scan is one ``(scope_id, scan_ts)``: all pages fetched for one group
in one crawl.  Page-level work (counts, offsets, the reported size) stays at
page granularity; only the distinct-member count explodes ids, and it runs as
a two-level aggregation keyed by ``(scan, user_id)`` first, so a huge group's
scan is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialscope.sources.landed import member_pages, valid_member_pages

SCAN = ["scope_id", "scan_ts"]


def flatten_members(raw: DataFrame) -> DataFrame:
    """One ``(group_id, user_id, scan_ts, offset)`` row per listed id of every valid page."""
    return valid_member_pages(raw).select(
        F.col("scope_id").alias("group_id"),
        F.explode("users").alias("user_id"),
        "scan_ts",
        "offset",
    )


def member_page_profile(raw: DataFrame) -> DataFrame:
    """Offset, reported count and listed/distinct ids of each distinct valid page."""
    pages = valid_member_pages(raw, dedupe=False).select(
        "scope_id",
        "scan_ts",
        "offset",
        F.col("count").alias("reported_count"),
        "last_offset",
        F.size("users").cast("bigint").alias("users"),
        F.size(F.array_distinct("users")).cast("bigint").alias("distinct_users"),
        "digest",
    )
    return pages.distinct().drop("digest")


def scan_presences(pages: DataFrame) -> DataFrame:
    """Distinct ``(scope_id, scan_ts, user_id)`` of validated pages.

    Keyed by the user as well as the scan, so a scan of a huge group spreads
    over every task.  The audit and the change log both start from this
    frame, so Spark plans its exchange once and reuses it.
    """
    return pages.select(*SCAN, F.explode("users").alias("user_id")).distinct()


def scan_audit(pages: DataFrame, presences: DataFrame | None = None) -> DataFrame:
    """Audit rows of the scans in ``pages`` (already validated; exactly repeated pages count once).

    ``reported_count`` is the count on the page with the highest offset (latest
    landing breaks a tie); a scan is complete when its distinct ids equal it.
    """
    distinct_pages = pages.select(*SCAN, "offset", "landed_at", "count", F.size("users").alias("users"), "digest").distinct()
    per_page = distinct_pages.groupBy(*SCAN).agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("users").cast("bigint").alias("listed"),
        F.max_by("count", F.struct("offset", "landed_at")).alias("reported_count"),
    )
    present = scan_presences(pages) if presences is None else presences
    distinct = present.groupBy(*SCAN).agg(F.count(F.lit(1)).alias("distinct_users"))
    return (
        per_page.join(distinct, SCAN, "left")
        .withColumn("distinct_users", F.coalesce("distinct_users", F.lit(0)).cast("bigint"))
        .withColumn("is_complete", F.coalesce(F.col("distinct_users") == F.col("reported_count"), F.lit(False)))
        .select(*SCAN, "pages", "listed", "distinct_users", "reported_count", "is_complete")
    )


def audit_member_counts(raw: DataFrame) -> DataFrame:
    """One audit row per scan with at least one valid page (an object with users and count)."""
    return scan_audit(valid_member_pages(raw, require_count=True, dedupe=False))


def approx_scan_distinct_members(raw: DataFrame, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of each scan's distinct members, from sketches of 2 ** ``precision`` buckets."""
    pages = valid_member_pages(raw, require_count=True, dedupe=False)
    reported = pages.groupBy(*SCAN).agg(F.max_by("count", F.struct("offset", "landed_at")).alias("reported_count"))
    estimate = (
        pages.select(*SCAN, F.explode_outer("users").alias("user_id"))
        .groupBy(*SCAN)
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)), F.lit(0)).cast("double").alias("distinct_estimate"))
    )
    return estimate.join(reported, SCAN).select(*SCAN, "distinct_estimate", "reported_count")


def pending_member_pages(raw: DataFrame, page_size: int = 1000) -> DataFrame:
    """Expected page offsets (0, size, ... below the reported count) that have no valid page."""
    audit = audit_member_counts(raw).filter(F.col("reported_count") > 0)
    expected = audit.select(
        *SCAN,
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("reported_count") - 1, F.lit(page_size).cast("bigint"))).alias(
            "offset"
        ),
    )
    landed = valid_member_pages(raw, require_count=True, dedupe=False).select(*SCAN, "offset")
    return expected.join(landed, SCAN + ["offset"], "left_anti")


def member_scan_summary(raw: DataFrame) -> DataFrame:
    """Per group: number of scans, complete scans, first/last scan and whether the last is usable."""
    audit = audit_member_counts(raw)
    return audit.groupBy(F.col("scope_id").alias("group_id")).agg(
        F.count(F.lit(1)).alias("scans"),
        F.count(F.when(F.col("is_complete"), 1)).alias("complete_scans"),
        F.min("scan_ts").alias("first_scan_ts"),
        F.max("scan_ts").alias("last_scan_ts"),
        F.max(F.when(F.col("is_complete"), F.col("scan_ts"))).alias("last_complete_scan_ts"),
        F.max_by("is_complete", "scan_ts").alias("last_is_complete"),
    )


def scan_arrivals(raw: DataFrame) -> DataFrame:
    """Each scan's arrival: the earliest ``landed_at`` among its rows, valid or not."""
    return raw.groupBy(*SCAN).agg(F.min("landed_at").alias("arrival"))


def late_scans(raw: DataFrame) -> DataFrame:
    """Scans that arrived after a newer scan of the same group had already arrived.

    For each scan, ``newer_scan_ts`` is the greatest scan_ts among scans of the
    same group that arrived strictly earlier, found with a running maximum over
    the group's scans in arrival order (one row per scan, so the window is small).
    """
    arrivals = scan_arrivals(raw)
    by_arrival = arrivals.groupBy("scope_id", "arrival").agg(F.max("scan_ts").alias("max_ts_at_arrival"))
    w = Window.partitionBy("scope_id").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_arrival.select(
        "scope_id", "arrival", F.max("max_ts_at_arrival").over(w).alias("newer_scan_ts")
    )
    return (
        arrivals.join(earlier, ["scope_id", "arrival"])
        .filter(F.col("newer_scan_ts") > F.col("scan_ts"))
        .select(*SCAN, "arrival", "newer_scan_ts")
    )


def stage_member_batch(raw: DataFrame, day: dt.date | str) -> DataFrame:
    """Flattened member rows of valid pages whose ``scan_ts`` falls on ``day`` (UTC)."""
    d = F.to_date(F.lit(str(day)))
    start = d.cast("timestamp_ntz")
    end = F.date_add(d, 1).cast("timestamp_ntz")
    pages = raw.filter((F.col("scan_ts") >= start) & (F.col("scan_ts") < end))
    return flatten_members(pages)
