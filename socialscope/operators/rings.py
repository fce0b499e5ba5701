"""Rings of accounts that like largely the same posts.

An exact similarity join of users on the sets of posts they liked. Users with equal sets, as in a ring whose
accounts all follow one script, count as one set with several users, so such a ring gives no pairs. Other sets
meet only through one of their rarest posts: two sets that are similar enough share one among the first few of
each, if all are ordered from the rarest post to the most liked one. Short sketches of the sets rule out most of
those that meet so but differ in too many other posts, before any posts are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialscope.session import checkpoint_dir

SKETCH = ["bits_0", "bits_1", "bits_2", "bits_3"]


def similar_sets(sets: DataFrame, t: float, least: int = 1) -> DataFrame:
    """Pairs ``a < b`` of ``id`` whose ``posts`` in common are at least ``t`` times those that either has.

    No set has fewer than ``least`` posts.
    """
    placed = sets.select("id", F.explode("posts").alias("post"))
    likes = placed.groupBy("post").agg(F.count(F.lit(1)).alias("likes"))
    likes = likes.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    numbered = placed.join(likes, "post").withColumn("bit", F.pmod(F.xxhash64("number"), F.lit(64 * len(SKETCH))))
    ordered = numbered.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("likes", "number"))).alias("posts"), *sketch("bit"))
    ordered = ordered.withColumns({"posts": F.col("posts.number"), "n": F.size("posts")}).checkpoint()
    pairs = candidates(ordered, t, least)
    posts = lambda name: ordered.select(F.col("id").alias(name), F.col("posts").alias(f"{name}_posts"))
    common = F.size(F.array_intersect("a_posts", "b_posts"))
    either = F.size("a_posts") + F.size("b_posts") - common
    return pairs.join(posts("a"), "a").join(posts("b"), "b").filter(common >= either * t - 1e-9).select("a", "b")


def sketch(bit: str) -> list[Column]:
    """Words of 64 bits, in which a bit is set if an odd number of posts fall on it.

    Two sets differ in at least as many posts as their sketches differ in bits.
    """
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col(bit) % 64).cast("int"))
    return [F.bit_xor(F.when(F.floor(F.col(bit) / 64) == i, mask).otherwise(F.lit(0))).alias(word) for i, word in enumerate(SKETCH)]


def candidates(ordered: DataFrame, t: float, least: int) -> DataFrame:
    """Pairs ``a < b`` of sets that can be similar: all that are, and few others.

    ``posts`` go from the rarest to the most liked. The first post that two similar sets share stands early in both,
    since all others that they share follow it; how early depends on which of the two sets is the smaller one.
    """
    share, n = t / (1 + t), F.col("n")  # two similar sets have at least this part of their summed sizes in common
    common = {"a": F.ceil(n * 2 * share - 1e-9), "b": F.ceil(F.greatest(n * t, (n + least) * share) - 1e-9)}

    def side(name: str) -> DataFrame:
        first = F.slice("posts", 1, (n - common[name] + 1).cast("int"))
        kept = [F.col(c).alias(f"{name}_{c}") for c in ("n", *SKETCH)]
        return ordered.select(F.col("id").alias(name), *kept, F.posexplode(first).alias(f"{name}_at", "post"))

    both = F.col("a_n") + F.col("b_n")
    smaller = (F.col("a_n") < F.col("b_n")) | ((F.col("a_n") == F.col("b_n")) & (F.col("a") < F.col("b")))
    differing = sum(F.bit_count(F.col(f"a_{word}").bitwiseXOR(F.col(f"b_{word}"))) for word in SKETCH)
    following = F.least(F.col("a_n") - F.col("a_at"), F.col("b_n") - F.col("b_at"))
    similar = (F.col("a_n") >= F.col("b_n") * t - 1e-9) & (following >= both * share - 1e-9) & (differing <= both * (1 - 2 * share) + 1e-9)
    met = side("a").join(side("b"), "post").filter(smaller & similar)
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``id, least``: the smallest id that links ``(a, b)`` lead to, for every linked id.

    Each round takes the least label among an id's neighbours and then that label's own label, so the number of
    rounds grows with the logarithm of the longest path in most graphs.
    """
    both = links.union(links.select("b", "a")).toDF("id", "other").checkpoint()
    labels = both.groupBy("id").agg(F.least("id", F.min("other")).alias("least")).checkpoint()
    while True:
        seen = both.join(labels.select(F.col("id").alias("other"), "least"), "other").groupBy("id").agg(F.min("least").alias("near"))
        own = labels.join(seen, "id").select("id", F.col("least").alias("before"), F.least("least", "near").alias("least"))
        further = labels.select(F.col("id").alias("least"), F.col("least").alias("next"))
        moved = own.join(further, "least", "left").select("id", "before", F.least("least", "next").alias("least")).checkpoint()
        labels = moved.select("id", "least")
        if moved.filter("least < before").isEmpty():
            return labels


def coordinated_reactors(reactions: DataFrame, min_posts: int = 5, t: float = 0.5) -> DataFrame:
    """Users in a ring, with the ring's smallest user, its size, and how many users are linked to each directly.

    ``reactions`` are distinct ones. Users who liked fewer than ``min_posts`` posts are left out. Every link counts,
    however popular the posts are.
    """
    checkpoint_dir(reactions.sparkSession)
    likes = reactions.filter("is_like = 1 AND is_actor_a_user = 1")
    post = F.struct("target_id", "is_target_a_user", "target_post_id")
    users = likes.groupBy(F.col("actor_id").alias("user_id")).agg(F.sort_array(F.collect_set(post)).alias("posts"))
    users = users.filter(F.size("posts") >= min_posts).checkpoint()
    sets = users.groupBy("posts").agg(F.min("user_id").alias("id"), F.count(F.lit(1)).alias("users")).checkpoint()
    links = similar_sets(sets, t, min_posts).checkpoint()
    both = links.union(links.select("b", "a")).toDF("id", "other")
    others = both.join(sets.select(F.col("id").alias("other"), "users"), "other").groupBy("id").agg(F.sum("users").alias("others"))
    rings = sets.join(others, "id", "left").join(connected(links), "id", "left").select(
        "posts",
        F.coalesce("least", "id").alias("ring_id"),
        "users",
        (F.col("users") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
    )
    sizes = rings.groupBy("ring_id").agg(F.sum("users").alias("ring_users"))
    found = users.join(rings.filter("links > 0").join(sizes, "ring_id"), "posts")
    return found.select("user_id", "ring_id", "ring_users", F.size("posts").cast("bigint").alias("posts"), "links")
