"""The nightly run: all stored tables brought up to date with the newly landed pages alone."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialscope.operators.groups import upsert_groups
from socialscope.operators.photos import ntz
from socialscope.operators.posts import POST_KEY
from socialscope.operators.reactions import REACTION, with_removed
from socialscope.plans import stores
from socialscope.session import scratch_path
from socialscope.sources.sinks import read_or_none
from socialscope.tables import Tables

PAGES = ["member_pages", "subscription_pages", "group_pages", "post_pages", "reaction_pages"]
KEYS = {
    "member_log": ["group_id", "user_id", "action_dt"],
    "subscriptions": ["user_id", "is_group", "subscribed_on"],
    "groups": ["group_id"],
    "posts": POST_KEY,
    "reactions": REACTION,
}
STORES = {
    "members": stores.member_store,
    "subscriptions": stores.subscription_store,
    "groups": stores.group_store,
    "walls": stores.wall_store,
}
NIGHTS = "night int, " + ", ".join(f"{name} int" for name in STORES)


class NightlyTables:
    """The five stored tables below ``path``, published together night by night.

    Each night notes one version of every store. Readers get the versions of the last whole night, so a run that
    stopped halfway shows nothing; the next one finds the pages that it merged already and does the rest.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self.stores = {name: store(spark, f"{self.path}/{name}") for name, store in STORES.items()}

    def night(self) -> int:
        """The last published night; 0 before the first."""
        found = read_or_none(self.spark, f"{self.path}/_nights", NIGHTS)
        return 0 if found is None else found.agg(F.max("night")).first()[0] or 0

    def merge(self, pages: dict[str, DataFrame]) -> None:
        """Bring in landed pages, set invalid ones aside, and publish the night."""
        stores.add_to_quarantine(pages, f"{self.path}/quarantine")
        stores.merge_member_pages(pages["member_pages"], self.stores["members"])
        stores.merge_subscription_pages(pages["subscription_pages"], self.stores["subscriptions"])
        stores.merge_group_pages(pages["group_pages"], self.stores["groups"])
        stores.merge_wall_pages(pages["post_pages"], pages["reaction_pages"], self.stores["walls"])
        row = (self.night() + 1, *(store.version() for store in self.stores.values()))
        self.spark.createDataFrame([row], NIGHTS).coalesce(1).write.mode("append").parquet(f"{self.path}/_nights")

    def read(self, night: int) -> dict[str, DataFrame]:
        """All tables as a night left them."""
        versions = self.spark.read.schema(NIGHTS).parquet(f"{self.path}/_nights").filter(F.col("night") == night).first()

        def table(store: str, name: str) -> DataFrame:
            version = versions[store]
            return self.stores[store].read(name, None if version else [], version)

        return {
            "member_log": table("members", "changes"),
            "subscriptions": table("subscriptions", "subscriptions"),
            "groups": upsert_groups(table("groups", "states")),
            "posts": table("walls", "posts").drop("last_offset"),
            "reactions": with_removed(table("walls", "reactions"), table("walls", "reaction_scans")),
        }


def differences(name: str, before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """One row: how many rows a table had and has, and how many keys were added, changed and removed."""
    row = F.struct(F.lit(0).alias("same"), *(c for c in after.columns if c not in key))
    side = lambda rows, old: rows.select(*key, F.when(F.lit(old), row).alias("old"), F.when(F.lit(not old), row).alias("new"))
    both = side(before, True).unionByName(side(after, False)).groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return both.agg(
        F.lit(name).alias("table_name"),
        F.count("old").alias("rows_before"),
        F.count("new").alias("rows_after"),
        F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(F.col("old") != F.col("new")).alias("changed"),
        F.count_if(F.col("new").isNull()).alias("removed"),
    )


def nightly_refresh(spark: SparkSession, root: str, since: str | dt.datetime = "2017-12-01 00:00:00", store: str | None = None) -> DataFrame:
    """Bring all stored tables up to date with the pages landed since a time, and report what changed in each.

    A new store first gets the pages landed before. Pages that it has read already change nothing. Without
    ``store``, a fresh one below the checkpoint folder is used.
    """
    tables = NightlyTables(spark, store or scratch_path(spark, "nightly"))
    landed, new = Tables(spark, root), F.col("landed_at") >= ntz(since)
    pages = {name: getattr(landed, name) for name in PAGES}
    if not tables.night():
        tables.merge({name: rows.filter(~new) for name, rows in pages.items()})
    before = tables.read(night := tables.night())
    tables.merge({name: rows.filter(new) for name, rows in pages.items()})
    after = tables.read(night + 1)
    return reduce(DataFrame.unionByName, (differences(name, before[name], after[name], key) for name, key in KEYS.items()))
