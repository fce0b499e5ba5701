"""What to crawl next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialscope.operators.ordering import with_ordinal


def scan_worklist(scopes: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Scopes of each kind in the order to scan them: those never scanned first, then the longest unscanned.

    ``scopes`` gives for each kind the ids to scan (one column) and the usable scans there were, as
    ``(scope_id, scan_ts)``. Scans of other ids are ignored.
    """

    def last_scans(kind: str) -> DataFrame:
        wanted, scans = scopes[kind]
        wanted = wanted.toDF("scope_id").distinct()
        last = scans.groupBy("scope_id").agg(F.max("scan_ts").alias("last_scan_ts"))
        return wanted.join(last, "scope_id", "left").select(F.lit(kind).alias("kind"), "scope_id", "last_scan_ts")

    found = reduce(DataFrame.unionByName, map(last_scans, scopes))
    numbered = with_ordinal(found, [F.col("kind"), F.col("last_scan_ts").asc_nulls_first(), F.col("scope_id")])
    before = numbered.groupBy("kind").agg((F.min("ordinal") - 1).alias("before"))
    return numbered.join(F.broadcast(before), "kind").select("kind", "scope_id", "last_scan_ts", (F.col("ordinal") - F.col("before")).alias("position"))
