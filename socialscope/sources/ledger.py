"""A record of finished steps, so that a job that stopped goes on where it was."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialscope.sources.sinks import read_or_none

STEPS = "run int, settings string, step string, folder string, finished_at timestamp"


class RunLedger:
    """The steps of a job's runs below ``path``, each with the table that it wrote.

    A new ledger takes up the latest run if that has the same ``settings`` and lacks its ``last`` step; else it
    starts another. Tables of all runs stay readable. One run at a time may write.
    """

    def __init__(self, spark: SparkSession, path: str, settings: str, last: str) -> None:
        self.spark, self.path, self.settings = spark, path.rstrip("/"), settings
        steps = self.steps().orderBy(F.desc("run")).limit(1).select("run")
        newest = self.steps().join(steps, "run", "left_semi").collect()
        self.run = newest[0].run if newest else 1
        if any(row.step == last or row.settings != settings for row in newest):
            self.run += 1

    def steps(self) -> DataFrame:
        """One row per finished step."""
        found = read_or_none(self.spark, f"{self.path}/_steps")
        return self.spark.createDataFrame([], STEPS) if found is None else found

    def read(self, step: str, run: int | None = None) -> DataFrame | None:
        """What a step of a run (default: this one) wrote, or None if it has not finished."""
        row = self.steps().filter((F.col("run") == (run or self.run)) & (F.col("step") == step)).first()
        return None if row is None else self.spark.read.parquet(row.folder)

    def do(self, step: str, work: Callable[[], DataFrame]) -> DataFrame:
        """The step's table, from ``work`` unless the run has finished this step before."""
        done = self.read(step)
        if done is not None:
            return done
        folder = f"{self.path}/{step}/run={self.run}-{uuid.uuid4().hex[:8]}"
        work().write.parquet(folder)
        row = self.spark.createDataFrame([(self.run, self.settings, step, folder)], "run int, settings string, step string, folder string")
        row.withColumn("finished_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.path}/_steps")
        return self.spark.read.parquet(folder)
