"""Jobs over landed files: quarantine, id lists, wall dumps, payload shards and photos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialscope.operators import photos
from socialscope.sources import landed, text
from socialscope.sources.sinks import publish_versions, read_current
from socialscope.tables import LANDED_PAGE_TABLES, Tables


def landing_quarantine(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Distinct landed rows of all page tables whose payload has the wrong shape or is cut off.

    With ``store``, writes them as a new published version of ``quarantine``.
    Valid rows are not copied: every parser passes on only payloads of the
    expected shape, so the landed tables stay the single copy of the data.
    """
    t = Tables(spark, root)
    quarantined = landed.landing_quarantine({name: t.read(name) for name in LANDED_PAGE_TABLES})
    if store is None:
        return quarantined
    publish_versions(spark, {"quarantine": quarantined}, store)
    return read_current(spark, store, "quarantine")


def read_id_list(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Typed user ids of the id list, with their line numbers.

    With ``store``, publishes ``ids`` and ``rejects`` (the other lines with their line numbers).
    """
    lines = Tables(spark, root).id_lines
    ids = text.read_id_list(lines)
    if store is None:
        return ids
    publish_versions(spark, {"ids": ids, "rejects": text.rejected_id_lines(lines)}, store)
    return read_current(spark, store, "ids")


def wall_dump_posts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One typed row per post of every wall response in the dump.

    With ``store``, publishes ``posts`` and ``rejects`` (lines that are not wall
    responses, with the service's error code and message when there is one).
    """
    dumps = Tables(spark, root).wall_dumps
    found = text.wall_dump_posts(dumps)
    if store is None:
        return found
    publish_versions(spark, {"posts": found, "rejects": text.wall_dump_rejects(dumps)}, store)
    return read_current(spark, store, "posts")


def write_payload_shards(spark: SparkSession, root: str, size: int = 1000, path: str | None = None) -> DataFrame:
    """Shard number of each dump line; with ``path``, also writes one text file per shard."""
    shards = text.payload_shards(Tables(spark, root).wall_dumps, size)
    if path is not None:
        text.write_payload_shards(shards, path)
    return shards


def default_album(raw: DataFrame, owner: int | None, album_id: int | None):
    """``(owner, album_id)`` with the most landed photo items, ties to the smaller ids, within what is given."""
    if owner is not None:
        raw = raw.where(F.col("scope_id") == F.lit(owner))
    items = landed.photo_pages(raw).select("scope_id", F.explode("items.album_id").alias("album_id"))
    if album_id is not None:
        items = items.where(F.col("album_id") == F.lit(album_id))
    row = (
        items.groupBy("scope_id", "album_id")
        .count()
        .orderBy(F.col("count").desc(), "scope_id", "album_id")
        .first()
    )
    return (None, None) if row is None else (row["scope_id"], row["album_id"])


def audit_photo_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw photos returned against the reported count per photo scan."""
    return photos.audit_photo_counts(Tables(spark, root).photo_pages)


def album_photos(
    spark: SparkSession, root: str, owner: int | None = None, album_id: int | None = None, scan=None
) -> DataFrame:
    """One album's photo keys in source order (default: the most populous album)."""
    raw = Tables(spark, root).photo_pages
    if owner is None or album_id is None:
        owner, album_id = default_album(raw, owner, album_id)
    if owner is None:
        return spark.createDataFrame([], "position bigint, photo_key string, album_id bigint")
    return photos.album_photos(raw, owner, album_id, scan)


def plan_album_posts(
    spark: SparkSession,
    root: str,
    owner: int | None = None,
    album_id: int | None = None,
    to_group: int | None = None,
    start_date: str | None = None,
    excluded: DataFrame | None = None,
    tz: str = "UTC",
    store: str | None = None,
) -> DataFrame:
    """Publishing calendar of one album.

    Defaults: the most populous album, posted to its owner's group, starting
    the day after the owner's latest photo scan.  With ``store``, publishes
    the calendar with the owner's scan audits and, given ``excluded``, the
    number of distinct photos the exclusion list removed.
    """
    raw = Tables(spark, root).photo_pages
    if owner is None or album_id is None:
        owner, album_id = default_album(raw, owner, album_id)
    if owner is None:
        return spark.createDataFrame(
            [], "position bigint, owner_id bigint, from_group int, attachments string, publish_date bigint"
        )
    if to_group is None:
        to_group = abs(owner)
    if start_date is None:
        last = raw.filter(F.col("scope_id") == F.lit(owner)).agg(F.max(F.date_add(F.to_date("scan_ts"), 1))).first()[0]
        start_date = str(last)
    calendar = photos.plan_album_posts(raw, owner, album_id, to_group, start_date, excluded, tz)
    if store is None:
        return calendar
    owner_raw = raw.filter(F.col("scope_id") == F.lit(owner))
    outputs = {"calendar": calendar, "audit": photos.audit_photo_counts(owner_raw)}
    scan = photos.latest_scan_ts(owner_raw, owner, complete_only=True)
    if excluded is not None and scan is not None:
        items = photos.scan_items(owner_raw, owner, photos.ntz(scan)).filter(F.col("album_id") == F.lit(album_id))
        outputs["excluded"] = photos.excluded_overlap(items, excluded)
    publish_versions(spark, outputs, store)
    return read_current(spark, store, "calendar")
