"""Campaign measurement jobs: who was sent, who entered, and through which source group."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialscope.operators import campaign, changes, leads
from socialscope.operators.audience import latest_complete_members
from socialscope.operators.photos import ntz
from socialscope.plans.audience import best_group_per_user, similar_groups
from socialscope.plans.defaults import CAMPAIGN_LIST, SIMILAR_TOP_N, TARGET_GROUP
from socialscope.session import checkpoint_dir
from socialscope.sources.sinks import publish_versions, read_current
from socialscope.tables import Tables


def campaign_recipients(spark: SparkSession, root: str, list_name: str = CAMPAIGN_LIST) -> DataFrame:
    """``user_id, sent_at`` of every send on the list, repeats kept."""
    return campaign.campaign_recipients(Tables(spark, root).campaign_sends, list_name)


def target_changes(spark: SparkSession, root: str, group_id: int) -> DataFrame:
    """The change log of one group; the scope filter reaches the Parquet scan."""
    raw = Tables(spark, root).member_pages.filter(F.col("scope_id") == F.lit(group_id))
    return changes.membership_changes(raw)


def campaign_entries(
    spark: SparkSession,
    root: str,
    group_id: int = TARGET_GROUP,
    list_name: str = CAMPAIGN_LIST,
    after: str | dt.datetime | None = None,
) -> DataFrame:
    """Each enter into the group paired with each send of the list to that user."""
    recipients = campaign_recipients(spark, root, list_name)
    return campaign.campaign_entries(
        target_changes(spark, root, group_id), recipients, group_id, None if after is None else ntz(after)
    )


def campaign_audience(spark: SparkSession, root: str, group_id: int, list_name: str) -> DataFrame:
    """The audience the list was drawn from: extension as of the list's first send."""
    first = campaign.earliest_send(Tables(spark, root).campaign_sends, list_name)
    return best_group_per_user(spark, root, group_id, SIMILAR_TOP_N, first)


def attribute_entries(
    spark: SparkSession, root: str, group_id: int = TARGET_GROUP, list_name: str = CAMPAIGN_LIST
) -> DataFrame:
    """Campaign entries with each user's best source group, nulls when unattributed."""
    entries = campaign_entries(spark, root, group_id, list_name)
    return campaign.attribute_entries(entries, campaign_audience(spark, root, group_id, list_name))


def campaign_outcomes(spark: SparkSession, root: str, group_id: int, list_name: str) -> DataFrame | None:
    """The campaign's audience, who of it was sent what, and who entered after the first send; None if nothing was sent."""
    sends = Tables(spark, root).campaign_sends
    start = sends.filter(F.col("list_name") == list_name).agg(F.min("sent_at")).first()[0]
    if start is None:
        return None
    entries = target_changes(spark, root, group_id).filter(F.col("action_dt") > ntz(start))
    audience = best_group_per_user(spark, root, group_id, SIMILAR_TOP_N, start)
    return leads.campaign_outcomes(audience, sends, list_name, entries)


def campaign_uplift(
    spark: SparkSession, root: str, group_id: int = TARGET_GROUP, list_name: str = CAMPAIGN_LIST
) -> DataFrame:
    """Per source group, how many recipients entered the target group against similar users who were sent nothing."""
    outcomes = campaign_outcomes(spark, root, group_id, list_name)
    if outcomes is None:
        rates = "sent_rate double, control_rate double, uplift double"
        counts = "sent_users bigint, sent_entered bigint, control_users bigint, control_entered bigint"
        return spark.createDataFrame([], f"best_group_id bigint, {counts}, {rates}")
    return leads.campaign_uplift(outcomes)


def score_campaign_leads(
    spark: SparkSession, root: str, group_id: int = TARGET_GROUP, list_name: str = CAMPAIGN_LIST
) -> DataFrame:
    """Each audience user's chance to enter the target group after a message, learned from those who were sent one."""
    outcomes = campaign_outcomes(spark, root, group_id, list_name)
    if outcomes is None:
        return spark.createDataFrame([], "user_id bigint, sent boolean, entered boolean, score double")
    return leads.score_leads(outcomes)


def conversion_by_source(
    spark: SparkSession, root: str, group_id: int = TARGET_GROUP, list_name: str = CAMPAIGN_LIST
) -> DataFrame:
    """Entries, audience size and conversion per source group and score."""
    return campaign.conversion_by_source(attribute_entries(spark, root, group_id, list_name)).select(
        "best_group_id", "best_k", "entries", "audience_size", "conversion"
    )


def campaign_report(
    spark: SparkSession, root: str, group_id: int = TARGET_GROUP, list_name: str = CAMPAIGN_LIST
) -> DataFrame:
    """Conversion by source group with the score rank, best converting first."""
    return campaign.campaign_report(attribute_entries(spark, root, group_id, list_name))


def campaign_list_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sends, recipients, repeats and send window of every list."""
    return campaign.campaign_list_summary(Tables(spark, root).campaign_sends)


def campaign_conversion_timing(
    spark: SparkSession, root: str, group_id: int = TARGET_GROUP, list_name: str = CAMPAIGN_LIST
) -> DataFrame:
    """Per distinct send, the recipient's first later enter and the hours it took."""
    return campaign.campaign_conversion_timing(
        target_changes(spark, root, group_id), campaign_recipients(spark, root, list_name), group_id
    )


def campaign_list_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Users on several campaign lists, with the lists and their earliest send."""
    return campaign.campaign_list_overlap(Tables(spark, root).campaign_sends)


def audience_coverage(
    spark: SparkSession, root: str, seed_group: int = TARGET_GROUP, top_n: int = SIMILAR_TOP_N, as_of: str | dt.datetime | None = None
) -> DataFrame:
    """For each similar group, the share of its members who were sent a message of any list."""
    t, ts = Tables(spark, root), None if as_of is None else ntz(as_of)
    checkpoint_dir(spark)
    similar = similar_groups(spark, root, seed_group, top_n, as_of).checkpoint()
    members = latest_complete_members(t.member_pages, F.broadcast(similar.select("group_id")), ts)
    return campaign.audience_coverage(similar, members, t.campaign_sends)


def growth_by_campaign(spark: SparkSession, root: str, group_id: int = TARGET_GROUP) -> DataFrame:
    """The group's growth by the campaign list whose message came last before each entry, with who stayed."""
    t = Tables(spark, root)
    pages = t.member_pages.filter(F.col("scope_id") == group_id)
    first = changes.complete_member_scans(pages)[2].filter("is_complete").agg(F.min("scan_ts"))
    return campaign.growth_by_campaign(changes.membership_changes(pages), first, t.campaign_sends)


def draw_campaign_lists(
    spark: SparkSession,
    root: str,
    seed_group: int = TARGET_GROUP,
    top_n: int = SIMILAR_TOP_N,
    as_of: str | dt.datetime | None = None,
    send_date: str = "2018-01-02",
    n: int = 4,
    d: int = 10,
    store: str | None = None,
) -> DataFrame:
    """The next campaign's mailing lists and control group, from the audience that was never written to.

    With ``store``, both are published there together, as ``lists`` and ``control`` under the date; a rerun publishes the same users.
    """
    audience = best_group_per_user(spark, root, seed_group, top_n, as_of)
    drawn = campaign.draw_campaign_lists(audience, Tables(spark, root).campaign_sends, send_date, n, d)
    if store is not None:
        tables = {"lists": drawn.filter("NOT is_control"), "control": drawn.filter("is_control")}
        publish_versions(spark, tables, path := f"{store}/{send_date}")
        return read_current(spark, path, "lists").unionByName(read_current(spark, path, "control"))
    return drawn
