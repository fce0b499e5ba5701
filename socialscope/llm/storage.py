"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from socialscope.session import scratch_path


def stored(rows: DataFrame) -> DataFrame:
    """Write rows once below the session's checkpoint folder and read them back.

    Later steps then start from files that outlive any executor, and read only the columns they need.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
