"""Access to the landed tables of one data folder (one Parquet file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_PAGE_TABLES = (
    "member_pages",
    "post_pages",
    "reaction_pages",
    "subscription_pages",
    "group_pages",
    "photo_pages",
)
LIST_TABLES = ("campaign_sends", "monitor_groups", "wall_sources", "id_lines", "wall_dumps")


class Tables:
    """Lazy readers for ``<root>/<name>.parquet``; nothing is read until an action."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_PAGE_TABLES or name in LIST_TABLES:
            return self.read(name)
        raise AttributeError(name)
