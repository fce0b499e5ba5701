"""Pairs of groups with strongly overlapping member sets (Jaccard index).

A self-join of memberships on the user id would emit every pair of groups of
every user.  Instead, groups are compared through MinHash signatures and
locality-sensitive hashing:

1. ``bands * rows`` MinHash values per group by one-permutation hashing: one
   hash per member picks a bin and a value, and each bin keeps its minimum.
   This is an aggregation with map-side combine, so a group holding a third
   of all members is reduced in every task first.
2. Each band of ``rows`` consecutive values becomes a bucket key; groups that
   share a bucket in any band are candidates.  A pair with Jaccard index J is
   missed with probability ``(1 - J**rows) ** bands``: about 2e-6 at J = 0.36
   with the defaults.
3. Candidates whose sizes alone rule out the threshold are dropped, and the
   rest are verified exactly: the smaller group's members probe the larger
   group's membership on ``(group_id, user_id)``, so the hot group sits on the
   evenly spread probe side.

The reported ``jaccard`` is therefore exact for every reported pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS_PER_HASH = 4


def minhash_signatures(members: DataFrame, num_hashes: int) -> DataFrame:
    """``group_id, i, m``: ``num_hashes`` MinHash values per group from one hash per member.

    One-permutation hashing: each member's hash picks a bin and a value, and
    each bin keeps its minimum.  There are ``BINS_PER_HASH`` bins for each
    value of the signature, so members of small groups rarely share one.
    Value ``i`` is that of its own bin; if that is empty, of the filled bin
    that a hash of ``i`` and the bin puts first.  Two sets thus agree in each
    value with a probability near their Jaccard index, and a small group's
    values do not all depend on one bin.
    """
    h = F.xxhash64(F.col("user_id"))
    bins = (
        members.select("group_id", F.pmod(h, F.lit(num_hashes * BINS_PER_HASH)).cast("int").alias("bin"), h.alias("v"))
        .groupBy("group_id", "bin")
        .agg(F.min("v").alias("m"))
        .groupBy("group_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("bin", "m"))).alias("bins"))
    )

    def densified(i):
        # Only small groups have empty bins, and their list of filled ones is short.
        ranked = F.transform(F.map_entries("bins"), lambda b: F.struct(F.xxhash64(b["key"], i).alias("order"), b["value"].alias("m")))
        return F.coalesce(F.element_at("bins", i * BINS_PER_HASH), F.array_min(ranked)["m"])

    return bins.select(
        "group_id",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(num_hashes - 1)), densified)).alias("i", "m"),
    )


def candidate_pairs(signatures: DataFrame, rows: int) -> DataFrame:
    """Distinct ``group_a < group_b`` sharing all ``rows`` MinHash values of at least one band."""
    buckets = (
        signatures.groupBy("group_id", F.floor(F.col("i") / rows).alias("band"))
        .agg(F.xxhash64(F.sort_array(F.collect_list(F.struct("i", "m")))).alias("bucket"))
    )
    a = buckets.select(F.col("group_id").alias("group_a"), "band", "bucket")
    b = buckets.select(F.col("group_id").alias("group_b"), "band", "bucket")
    return a.join(b, ["band", "bucket"]).filter(F.col("group_a") < F.col("group_b")).select("group_a", "group_b").distinct()


def group_overlap(members: DataFrame, threshold: float = 0.3, bands: int = 96, rows: int = 2) -> DataFrame:
    """``group_a, group_b, jaccard`` for candidate pairs whose exact index is at least ``threshold``.

    ``members`` holds distinct ``(group_id, user_id)`` pairs.
    """
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    pairs = candidate_pairs(minhash_signatures(members, bands * rows), rows)
    sized = (
        pairs.join(sizes.select(F.col("group_id").alias("group_a"), F.col("size").alias("size_a")), "group_a")
        .join(sizes.select(F.col("group_id").alias("group_b"), F.col("size").alias("size_b")), "group_b")
        .filter(F.least("size_a", "size_b") >= F.lit(threshold) * F.greatest("size_a", "size_b"))
    )
    oriented = sized.select(
        "group_a",
        "group_b",
        "size_a",
        "size_b",
        F.when(F.col("size_a") <= F.col("size_b"), F.col("group_a")).otherwise(F.col("group_b")).alias("small"),
        F.when(F.col("size_a") <= F.col("size_b"), F.col("group_b")).otherwise(F.col("group_a")).alias("large"),
    )
    probes = oriented.join(members.select(F.col("group_id").alias("small"), "user_id"), "small")
    shared = probes.join(
        members.select(F.col("group_id").alias("large"), "user_id"), ["large", "user_id"], "left_semi"
    )
    inter = shared.groupBy("group_a", "group_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("inter"))
    jaccard = F.col("inter") / (F.col("size_a") + F.col("size_b") - F.col("inter"))
    return inter.select("group_a", "group_b", jaccard.alias("jaccard")).filter(F.col("jaccard") >= F.lit(threshold))
