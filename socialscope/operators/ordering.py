"""Global ordinals without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead rows are range-partitioned on the sort key and sorted inside each
partition; a per-partition row index plus the row counts of all earlier
partitions gives the global ordinal.  The range-partitioned frame is
checkpointed (reliably, in ``spark.checkpoint.dir``) so both passes see the
same partitions; the per-partition offsets have one row per partition, which
is the only thing broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialscope.session import checkpoint_dir


def with_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1, 2, ... in ``order``, which must be a total order for a stable result."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_base"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_base") + F.col("_local") + 1)
        .drop("_pid", "_local", "_base")
    )


def assign_batches(users: DataFrame, size: int = 1000) -> DataFrame:
    """Ordinal of each distinct ``user_id`` in ascending order and its batch ``(ordinal - 1) div size``."""
    distinct = users.select("user_id").distinct()
    numbered = with_ordinal(distinct, [F.col("user_id").asc()])
    return numbered.select(
        "user_id", "ordinal", F.floor((F.col("ordinal") - 1) / F.lit(size)).cast("bigint").alias("batch")
    )


def near_equal_tiles(numbered: DataFrame, total: int, n: int, ordinal: str = "ordinal") -> Column:
    """Tile 1..n for ordinal i of ``total`` rows: the first ``total mod n`` tiles get one extra row."""
    q, r = divmod(total, n)
    i = F.col(ordinal)
    big = r * (q + 1)
    first = F.ceil(i / F.lit(q + 1))
    rest = F.lit(r) + F.ceil((i - F.lit(big)) / F.lit(max(q, 1)))
    return F.when(i <= F.lit(big), first).otherwise(rest).cast("int")
