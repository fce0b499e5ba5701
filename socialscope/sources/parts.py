"""Tables that grow from run to run, cut into parts by a hash of their key.

A run rewrites only the parts that its keys fall into and publishes all its tables at once. Files of earlier
runs stay, so every earlier version can still be read, and a run that stops halfway changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialscope.sources.sinks import read_or_none

RUNS = "version int, parts int, name string, part int, run string"


class PartedStore:
    """Tables below ``path``, each with its schema; a table's first column is the key that it is cut by.

    Only one run may write to a store at a time. The number of parts is fixed by the first run.
    """

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str], parts: int = 64) -> None:
        self.spark, self.path, self.schemas = spark, path.rstrip("/"), schemas
        self.latest = self.contents()
        self.parts = self.latest[0].parts if self.latest else parts

    def contents(self, version: int | None = None) -> list:
        """Which run wrote each table's parts, as of a version (default: the latest)."""
        runs = read_or_none(self.spark, f"{self.path}/_runs", RUNS)
        if runs is None:
            return []
        wanted = F.lit(version) if version else F.max("version").over(Window.partitionBy())
        return runs.withColumn("wanted", wanted).filter("version = wanted").collect()

    def version(self) -> int:
        """Number of the latest version; 0 before the first run."""
        return max((row.version for row in self.latest), default=0)

    def part(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def parts_of(self, keys: DataFrame) -> list[int]:
        """The parts that the keys (one column) fall into."""
        return [row[0] for row in keys.select(self.part(keys.columns[0])).distinct().collect()]

    def read(self, name: str, parts: list[int] | None = None, version: int | None = None) -> DataFrame:
        """A table or some of its parts; without rows before the first run."""
        rows = self.contents(version) if version else self.latest
        found = [r for r in rows if r.name == name and (parts is None or r.part in parts)]
        if not found:
            # The limit tells the planner that there are no rows, so it leaves out joins with them and their shuffles.
            return self.spark.createDataFrame([], self.schemas[name]).limit(0)
        paths = [f"{self.path}/{name}/run={r.run}/part={r.part}" for r in found]
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def publish(self, tables: dict[str, DataFrame], parts: list[int]) -> None:
        """Replace the given parts of every table by these rows, all of which fall into them."""
        run = uuid.uuid4().hex[:12]
        now = [(r.name, r.part, r.run) for r in self.latest if r.name not in tables or r.part not in parts]
        for name, rows in tables.items():
            columns = self.spark.createDataFrame([], self.schemas[name]).columns
            folder = f"{self.path}/{name}/run={run}"
            cut = rows.select(*columns, self.part(columns[0]).alias("part"))
            # Each part goes to one task, and a very large one to several.
            cut.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
            written = self.spark.read.schema(cut.schema).parquet(folder).select("part").distinct()
            now += [(name, row.part, run) for row in written.collect()]
        version = self.version() + 1
        # A store without rows still has a version.
        listed = [(version, self.parts, *row) for row in now] or [(version, self.parts, "", -1, run)]
        rows = self.spark.createDataFrame(listed, RUNS).coalesce(1)
        rows.write.mode("append").parquet(f"{self.path}/_runs")
        self.latest = rows.collect()
