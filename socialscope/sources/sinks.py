"""Table sinks on plain Parquet: published versions, partition replacement, idempotent appends.

Without a transactional table format a job must never overwrite the path it
reads.  Versioned tables are written to a new folder and then published by
replacing a one-row pointer table, so readers see either the old or the new
version whole.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if there is none; a known ``schema`` need not be read from its files."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


def publish_versions(spark: SparkSession, tables: dict[str, DataFrame], root: str, version: str | None = None) -> str:
    """Writes every table of one run as a new version, then publishes them together."""
    version = version or new_version_id()
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}/v={version}")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("overwrite").parquet(
        f"{root}/_current"
    )
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    pointer = read_or_none(spark, f"{root}/_current")
    if pointer is None:
        return None
    row = pointer.first()
    return row[0] if row else None


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The published version of ``name`` under ``root``, or None before the first publish."""
    version = current_version(spark, root)
    return None if version is None else spark.read.parquet(f"{root}/{name}/v={version}")


def replace_partition(df: DataFrame, root: str, column: str, value) -> None:
    """Replaces one partition folder; an empty frame clears it."""
    df.drop(column).write.mode("overwrite").parquet(f"{root}/{column}={value}")


def literal_rows(spark: SparkSession, values, column: str, type_name: str = "bigint") -> DataFrame:
    """A one-column frame of parameter values (an id list given by the caller)."""
    return spark.createDataFrame([(v,) for v in values], f"{column} {type_name}").select(F.col(column))
