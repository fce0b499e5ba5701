"""Album photos: scan audits, ordered attachment keys and the publishing calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialscope.functions.ids import attachment_key
from socialscope.functions.time import local_to_epoch, slot_time
from socialscope.operators.ordering import with_ordinal
from socialscope.sources.landed import photo_pages

SCAN = ["scope_id", "scan_ts"]

# Default daily publishing slots, local (hour, minute): minute 44 of these ten hours.
DEFAULT_SLOTS = [(6, 44), (7, 44), (11, 44), (12, 44), (17, 44), (19, 44), (20, 44), (21, 44), (22, 44), (23, 44)]


def audit_photo_counts(raw: DataFrame) -> DataFrame:
    """Per photo scan: raw items returned (repeats counted) against the last reported count."""
    pages = photo_pages(raw, dedupe=False).filter(F.col("count").isNotNull())
    distinct_pages = pages.select(*SCAN, "offset", "landed_at", "count", F.size("items").alias("items"), "digest").distinct()
    per_page = distinct_pages.groupBy(*SCAN).agg(
        F.sum("items").cast("bigint").alias("raw_items"),
        F.max_by("count", F.struct("offset", "landed_at")).alias("reported_count"),
    )
    distinct = (
        pages.select(*SCAN, F.explode("items").alias("item"))
        .groupBy(*SCAN)
        .agg(F.count_distinct("item.id").alias("distinct_photos"))
    )
    return (
        per_page.join(distinct, SCAN, "left")
        .withColumn("distinct_photos", F.coalesce("distinct_photos", F.lit(0)).cast("bigint"))
        .select(
            *SCAN,
            "raw_items",
            "distinct_photos",
            "reported_count",
            F.coalesce(F.col("raw_items") == F.col("reported_count"), F.lit(False)).alias("is_complete"),
        )
    )


def _scan_filter(df: DataFrame, owner: int, scan: Column | None) -> DataFrame:
    df = df.filter(F.col("scope_id") == F.lit(owner))
    return df if scan is None else df.filter(F.col("scan_ts") == scan)


def scan_items(raw: DataFrame, owner: int, scan: Column) -> DataFrame:
    """Items of one owner's scan in page-offset order, ``position`` counting all items from 0.

    A page's first position is the number of items on earlier pages, a window
    over the scan's pages only (one row per page).
    """
    pages = photo_pages(_scan_filter(raw, owner, scan))
    w = Window.partitionBy(*SCAN).orderBy("offset", "landed_at").rowsBetween(Window.unboundedPreceding, -1)
    based = pages.withColumn("_base", F.coalesce(F.sum(F.size("items")).over(w), F.lit(0)))
    return based.select(*SCAN, "_base", F.posexplode("items").alias("pos", "item")).select(
        *SCAN,
        (F.col("_base") + F.col("pos")).cast("bigint").alias("position"),
        attachment_key(F.col("item.owner_id"), F.col("item.id")).alias("photo_key"),
        F.col("item.album_id").alias("album_id"),
    )


def latest_scan_ts(raw: DataFrame, owner: int, complete_only: bool = False):
    """The owner's latest photo scan time (optionally only scans passing the audit), or None."""
    if complete_only:
        scans = audit_photo_counts(raw.filter(F.col("scope_id") == F.lit(owner))).filter("is_complete")
    else:
        scans = raw.filter(F.col("scope_id") == F.lit(owner))
    return scans.agg(F.max("scan_ts")).first()[0]


def ntz(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a naive datetime or an ISO string."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.to_timestamp_ntz(F.lit(str(value)))


def album_photos(raw: DataFrame, owner: int, album_id: int, scan=None) -> DataFrame:
    """One album's photos of one scan as ``position, photo_key, album_id`` in source order."""
    if scan is None:
        scan = latest_scan_ts(raw, owner)
    if scan is None:
        return scan_items(raw.limit(0), owner, None).select("position", "photo_key", "album_id")
    items = scan_items(raw, owner, ntz(scan))
    return items.filter(F.col("album_id") == F.lit(album_id)).select("position", "photo_key", "album_id")


def plan_album_posts(
    raw: DataFrame,
    owner: int,
    album_id: int,
    to_group: int,
    start_date: str | dt.date,
    excluded: DataFrame | None = None,
    tz: str = "UTC",
    slots: list[tuple[int, int]] | None = None,
) -> DataFrame:
    """Publishing calendar: item ``i`` goes on day ``i div len(slots)`` at slot ``i mod len(slots)``.

    Uses the owner's latest photo scan that passes :func:`audit_photo_counts`.
    ``excluded`` holds ``photo_key`` values to leave out.
    """
    slots = slots or DEFAULT_SLOTS
    scan = latest_scan_ts(raw, owner, complete_only=True)
    source = raw if scan is not None else raw.limit(0)
    items = scan_items(source, owner, ntz(scan) if scan is not None else None).filter(
        F.col("album_id") == F.lit(album_id)
    )
    if excluded is not None:
        items = items.join(excluded.select("photo_key"), "photo_key", "left_anti")
    numbered = with_ordinal(items, [F.col("position").asc()], name="i").withColumn("i", F.col("i") - 1)
    n = len(slots)
    slot_hours = F.array(*[F.lit(h) for h, _ in slots])
    slot_minutes = F.array(*[F.lit(m) for _, m in slots])
    slot = (F.col("i") % n).cast("int")
    day = F.floor(F.col("i") / n).cast("int")
    local = slot_time(F.to_date(F.lit(str(start_date))), day, F.get(slot_hours, slot), F.get(slot_minutes, slot))
    return numbered.select(
        F.col("i").cast("bigint").alias("position"),
        F.lit(-to_group).cast("bigint").alias("owner_id"),
        F.lit(1).alias("from_group"),
        F.concat(F.lit("photo"), F.col("photo_key")).alias("attachments"),
        local_to_epoch(local, tz).alias("publish_date"),
    )


def excluded_overlap(items: DataFrame, excluded: DataFrame) -> DataFrame:
    """Number of distinct photo keys that are also on the exclusion list."""
    return (
        items.select("photo_key").intersect(excluded.select("photo_key")).agg(F.count(F.lit(1)).alias("excluded"))
    )
