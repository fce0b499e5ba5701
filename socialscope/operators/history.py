"""Merging further scans into a stored change log, without the scans behind it.

A change log and the times of its complete scans tell what each of these scans held. So when scans of a scope
(a group, or a user and kind of subscription) arrive, in whatever order, only changes from the earliest of
them on are worked out again: from the stored scan before it, the arrived scans and any stored later ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialscope.operators.changes import diff_presences, number_scans


def contents_at(log: DataFrame, scans: DataFrame, scope: list[str], item: str) -> DataFrame:
    """What each of the scans ``(scope..., scan_ts)`` held according to the log, as ``(scope..., item, scan_ts)``."""
    following = F.lead("action_dt").over(Window.partitionBy(*scope, item).orderBy("action_dt"))
    stays = log.withColumn("until", following).filter(F.col("action_type") == "enter")
    times = scans.groupBy(*scope).agg(F.collect_set("scan_ts").alias("times"))
    during = F.filter("times", lambda t: (t >= F.col("action_dt")) & (F.col("until").isNull() | (t < F.col("until"))))
    return stays.join(times, scope).select(*scope, item, F.explode(during).alias("scan_ts"))


def state_at(log: DataFrame, key: list[str], ts: Column | None = None) -> DataFrame:
    """The keys whose latest change, at or before ``ts`` if given, is an enter."""
    known = log if ts is None else log.filter(F.col("action_dt") <= ts)
    latest = known.groupBy(*key).agg(F.max_by("action_type", "action_dt").alias("latest"))
    return latest.filter("latest = 'enter'").select(*key)


def merged_changes(
    log: DataFrame, scans: DataFrame, judged: DataFrame, contents: DataFrame, scope: list[str], item: str
) -> DataFrame:
    """The change log as it is with the ``judged`` scans, equal to one made from all scans at once.

    ``scans`` are the complete scans behind the log. ``judged`` has ``scope..., scan_ts, is_complete``: complete
    ones are added or replaced, others are taken out. ``contents`` has what the judged scans hold.
    """
    scan = [*scope, "scan_ts"]
    start = judged.groupBy(*scope).agg(F.min("scan_ts").alias("start"))
    others = scans.select(*scan).join(judged, scan, "left_anti").join(start, scope)
    before = others.filter("scan_ts < start").groupBy(*scope).agg(F.max("scan_ts").alias("scan_ts"))
    known = before.unionByName(others.filter("scan_ts >= start").select(*scan))
    arrived = judged.filter("is_complete").select(*scan)
    present = contents_at(log, known, scope, item).unionByName(contents.join(arrived, scan, "left_semi"))
    numbered = present.join(number_scans(known.unionByName(arrived), scope), scan)
    changed = diff_presences(numbered, scope, item).join(start, scope).filter("action_dt >= start")
    unchanged = log.join(start, scope, "left").filter("start IS NULL OR action_dt < start")
    return unchanged.unionByName(changed).drop("start")
