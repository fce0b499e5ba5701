"""Micro-batch runner for landed tables: each batch recomputes only the scopes it touched.

Landed pages of one scope (a group, a wall, a scan) can arrive over many
batches and out of order, and every result here is defined over *all* rows of
a scope.  So each micro-batch

1. appends its rows to a landed store under ``batch=<id>``,
2. records the scopes it touched under ``touched/batch=<id>``,
3. recomputes the outputs of just those scopes from every row landed so far,
   and writes them under ``<output>/batch=<id>``.

Every write replaces its own ``batch=<id>`` folder, so a batch replayed after a
failure rewrites the same rows and a restart from the checkpoint neither loses
nor duplicates anything.  The current result of a scope is its rows in the
latest batch that touched it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Recompute = Callable[[DataFrame], dict[str, DataFrame]]


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def landed_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A file stream over a landed table: a folder of Parquet files, or a single Parquet file.

    All files that have landed since the last run make one batch. Each batch rewrites the stored scopes it touches,
    so a backlog cut into many batches would cost its number of files times the size of the store.
    """
    reader = spark.readStream.schema(schema)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


class ScopedRecompute:
    """``foreachBatch`` function: store a batch, then recompute its scopes' outputs."""

    def __init__(self, store: str, scope: list[str], recompute: Recompute):
        self.store = store.rstrip("/")
        self.scope = scope
        self.recompute = recompute

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{self.store}/landed/batch={batch_id}")
        landed_now = spark.read.parquet(f"{self.store}/landed/batch={batch_id}")
        touched = landed_now.select(*self.scope).distinct()
        touched.write.mode("overwrite").parquet(f"{self.store}/touched/batch={batch_id}")
        touched = spark.read.parquet(f"{self.store}/touched/batch={batch_id}")
        history = (
            spark.read.parquet(f"{self.store}/landed")
            .filter(F.col("batch") <= F.lit(batch_id))
            .drop("batch")
            .join(touched, self.scope, "left_semi")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        for name, df in self.recompute(history).items():
            df.write.mode("overwrite").parquet(f"{self.store}/{name}/batch={batch_id}")
        history.unpersist()


def run_available(stream: DataFrame, handler: ScopedRecompute, checkpoint: str) -> None:
    """Processes everything landed so far, then stops."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_rows(
    spark: SparkSession, store: str, name: str, scope: list[str], schema: str, before: int | None = None
) -> DataFrame:
    """Rows of ``name`` from the latest batch that touched each scope; empty before any batch.

    A batch passes its own number as ``before``, so that a replay never reads what its first attempt wrote.
    """
    store = store.rstrip("/")
    try:
        touched = spark.read.parquet(f"{store}/touched")
        rows = spark.read.parquet(f"{store}/{name}")
    except AnalysisException:  # nothing landed yet: no batch folder exists
        return spark.createDataFrame([], schema)
    if before is not None:
        touched = touched.filter(F.col("batch") < F.lit(before))
    latest = touched.groupBy(*scope).agg(F.max("batch").alias("batch"))
    return rows.join(latest, scope + ["batch"], "left_semi").drop("batch")
