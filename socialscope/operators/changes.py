"""Snapshot-to-change history: enters and exits between successive complete scans.

Only changes are stored.  For every scope (a group, or a user and kind of
subscription) its complete scans are numbered ``idx = 1, 2, ...`` by scan time.
Each item present in scan ``idx`` then needs only its neighbouring presences,
found with one window partitioned by ``(scope, item)``:

* ``enter`` at ``idx`` when the item was absent from scan ``idx - 1``;
* ``exit`` at scan ``idx + 1`` when it is absent there and that scan exists.

The window shuffles by ``(scope, item)``, so a group holding a third of all
members still spreads over every task; each window partition holds at most one
row per scan.  Scan numbering is a small window over one row per scan, and it
is joined to pages before ids are exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialscope.operators.members import SCAN, scan_audit, scan_presences
from socialscope.sources.landed import valid_member_pages

CHANGE_COLUMNS = ["group_id", "user_id", "action_type", "action_dt"]


def number_scans(scans: DataFrame, scope: list[str]) -> DataFrame:
    """Adds ``idx``, ``next_ts`` and ``last_idx`` to one row per complete scan of each scope."""
    w = Window.partitionBy(*scope).orderBy("scan_ts")
    return (
        scans.select(*scope, "scan_ts")
        .withColumn("idx", F.row_number().over(w))
        .withColumn("next_ts", F.lead("scan_ts").over(w))
        .withColumn("last_idx", F.count(F.lit(1)).over(Window.partitionBy(*scope)))
    )


def diff_presences(present: DataFrame, scope: list[str], item: str) -> DataFrame:
    """Enters and exits from presence rows ``(scope..., item, idx, scan_ts, next_ts, last_idx)``.

    Duplicate presences of one item in one scan are allowed and count once.
    Returns ``scope..., item, action_type, action_dt``.
    """
    w = Window.partitionBy(*scope, item).orderBy("idx")
    prev_idx = F.lag("idx").over(w)
    next_idx = F.lead("idx").over(w)
    marked = present.select(
        *scope,
        item,
        "scan_ts",
        "next_ts",
        (prev_idx.isNull() | (prev_idx < F.col("idx") - 1)).alias("is_enter"),
        ((next_idx.isNull() & (F.col("idx") < F.col("last_idx"))) | (next_idx > F.col("idx") + 1)).alias("is_exit"),
    )
    actions = F.filter(
        F.array(
            F.when(F.col("is_enter"), F.struct(F.lit("enter").alias("t"), F.col("scan_ts").alias("d"))),
            F.when(F.col("is_exit"), F.struct(F.lit("exit").alias("t"), F.col("next_ts").alias("d"))),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        marked.filter(F.col("is_enter") | F.col("is_exit"))
        .select(*scope, item, F.explode(actions).alias("a"))
        .select(*scope, item, F.col("a.t").alias("action_type"), F.col("a.d").alias("action_dt"))
    )


def complete_member_scans(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Valid pages (objects with a users array) and the audit of their scans.

    Repeated landed rows are kept: they change neither distinct ids, nor the
    highest-offset count, nor therefore any verdict or change.
    """
    pages = valid_member_pages(raw, dedupe=False)
    present = scan_presences(pages)
    return pages, present, scan_audit(pages, present)


def membership_changes(raw: DataFrame, groups: DataFrame | None = None, exclude_scans: DataFrame | None = None) -> DataFrame:
    """Enter/exit log of every group from its successive complete member scans.

    ``groups`` (one ``group_id`` column) limits the scopes; ``exclude_scans``
    (``scope_id, scan_ts``) removes scans, for example late arrivals.
    """
    if groups is not None:
        raw = raw.join(groups.select(F.col("group_id").alias("scope_id")), "scope_id", "left_semi")
    if exclude_scans is not None:
        raw = raw.join(exclude_scans.select(*SCAN), SCAN, "left_anti")
    _, scans, audit = complete_member_scans(raw)
    seq = number_scans(audit.filter("is_complete"), ["scope_id"])
    present = scans.join(seq, SCAN).select(
        F.col("scope_id").alias("group_id"),
        "user_id",
        "idx",
        "scan_ts",
        "next_ts",
        "last_idx",
    )
    return diff_presences(present, ["group_id"], "user_id").select(*CHANGE_COLUMNS)


def _before(col: str, ts: Column | None) -> Column:
    return F.lit(True) if ts is None else F.col(col) <= ts


def members_as_of(changes: DataFrame, ts: Column | None = None) -> DataFrame:
    """Pairs whose latest action at or before ``ts`` is ``enter``, with ``since`` = that action's time."""
    latest = (
        changes.filter(_before("action_dt", ts))
        .groupBy("group_id", "user_id")
        .agg(F.max_by(F.struct("action_type", "action_dt"), "action_dt").alias("last"))
    )
    return latest.filter(F.col("last.action_type") == "enter").select(
        "group_id", "user_id", F.col("last.action_dt").alias("since")
    )


def current_members(raw: DataFrame) -> DataFrame:
    """Who is in each group's latest complete scan: :func:`members_as_of` after all data, without the log."""
    _, present, audit = complete_member_scans(raw)
    latest = audit.filter("is_complete").groupBy("scope_id").agg(F.max("scan_ts").alias("scan_ts"))
    return present.join(latest, SCAN, "left_semi").select(F.col("scope_id").alias("group_id"), "user_id")


def group_growth_daily(changes: DataFrame) -> DataFrame:
    """Enters, exits and net change per group and calendar day."""
    enters = F.count(F.when(F.col("action_type") == "enter", 1))
    exits = F.count(F.when(F.col("action_type") == "exit", 1))
    return (
        changes.groupBy("group_id", F.to_date("action_dt").alias("day"))
        .agg(enters.alias("enters"), exits.alias("exits"))
        .withColumn("net", F.col("enters") - F.col("exits"))
    )


def reentry_pairs(changes: DataFrame) -> DataFrame:
    """Pairs with two or more enters into the same group."""
    is_enter = F.col("action_type") == "enter"
    return (
        changes.groupBy("group_id", "user_id")
        .agg(
            F.count(F.when(is_enter, 1)).alias("enters"),
            F.count(F.when(~is_enter, 1)).alias("exits"),
            F.min(F.when(is_enter, F.col("action_dt"))).alias("first_enter"),
            F.max(F.when(is_enter, F.col("action_dt"))).alias("last_enter"),
        )
        .filter(F.col("enters") >= 2)
    )


def member_tenure(changes: DataFrame, last_complete: DataFrame) -> DataFrame:
    """Membership intervals per pair: each enter lasts to the next exit or the group's last complete scan.

    ``last_complete`` has ``group_id, last_scan_ts``: the group's latest complete scan.
    """
    w = Window.partitionBy("group_id", "user_id").orderBy("action_dt")
    with_next = changes.select(
        "group_id",
        "user_id",
        "action_type",
        "action_dt",
        F.lead("action_type").over(w).alias("next_type"),
        F.lead("action_dt").over(w).alias("next_dt"),
    )
    is_enter = F.col("action_type") == "enter"
    end = F.when(F.col("next_type") == "exit", F.col("next_dt")).otherwise(F.col("last_scan_ts"))
    seconds = F.timestamp_diff("SECOND", F.col("action_dt"), end)
    return (
        with_next.join(last_complete, "group_id", "left")
        .groupBy("group_id", "user_id")
        .agg(
            F.count(F.when(is_enter, 1)).alias("intervals"),
            (F.sum(F.when(is_enter, seconds)) / F.lit(86400.0)).alias("total_days"),
            F.min(F.when(is_enter, F.col("action_dt"))).alias("first_enter"),
            (F.max_by("action_type", "action_dt") == "enter").alias("is_member"),
        )
    )


def last_complete_scans(raw: DataFrame) -> DataFrame:
    """``group_id, last_scan_ts``: each group's latest complete member scan."""
    _, _, audit = complete_member_scans(raw)
    return audit.filter("is_complete").groupBy(F.col("scope_id").alias("group_id")).agg(
        F.max("scan_ts").alias("last_scan_ts")
    )
