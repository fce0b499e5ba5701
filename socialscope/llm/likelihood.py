"""Quality rules for texts: repetition counts, and a likelihood ratio of hashed n-grams.

Two multinomials over hashed word n-grams are counted: one over all documents, one over trusted
documents. A text's score is the mean logarithm of the ratio of the two, so it does not depend on the
text's length, and every document is kept or dropped by one fixed threshold. All of it is built-in
column expressions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash buckets of the multinomials; their weights are the only data that the driver gathers.
BUCKETS = 1 << 16
#: Counts by which a bucket's ratio is drawn towards 1.
SMOOTHING = 10.0
#: Texts with a lower mean log ratio are dropped.
THRESHOLD = -0.08


def words_of(text: str) -> Column:
    """The runs of characters other than the six ASCII white-space characters; none for a null text."""
    spaced = F.coalesce(F.col(text), F.lit(""))
    for blank in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def mixed(first: Column, *rest: Column) -> Column:
    """One hash for a run of words, from the words' own hashes."""
    for i, h in enumerate(rest, 1):
        first = first.bitwiseXOR(F.shiftleft(h, i))
    return first


def bucket(*hashes: Column) -> Column:
    return F.pmod(mixed(*hashes), F.lit(BUCKETS)).cast("int")


def following(array: str, i: Column, by: int) -> Column:
    return F.get(array, i + by)


def with_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds counts of words, word characters, symbols, repeated lines and repeated words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line; ``n_repeat_words`` counts the words
    that lie in a three-word window found twice or more in the text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.withColumns({"_words": words_of(text), "_lines": lines})
    rows = rows.withColumns({"n_words": F.size("_words").cast("long"), "_hashes": F.transform("_words", lambda w: F.xxhash64(w))})
    triples = F.transform("_hashes", lambda h, i: mixed(h, following("_hashes", i, 1), following("_hashes", i, 2)))
    rows = rows.withColumn("_windows", F.slice(triples, 1, F.greatest(F.size("_hashes") - 2, F.lit(0))))
    # Only texts with a repeated window need its places: sorted, equal windows are neighbours.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    rows = rows.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    again = F.filter("_sorted", lambda w, j: (w["h"] == following("_sorted", j, -1)["h"]) | (w["h"] == following("_sorted", j, 1)["h"]))
    covered = F.array_distinct(F.flatten(F.transform(again, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))
    return rows.withColumns({
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(whole) - F.length(F.regexp_replace(whole, "[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.size(covered), F.lit(0)).cast("long"),
    }).drop("_lines", "_windows", "_sorted")


def bucket_weights(docs: DataFrame, trusted: DataFrame, most: int = 20_000, key: str = "doc_id", text: str = "text") -> list[float]:
    """The log ratio of trusted to all documents for each bucket of words and word pairs.

    All documents count towards the corpus; the trusted multinomial is fitted on ``most`` trusted ids,
    chosen by a hash, which is small enough to send to every task.
    """
    ids = trusted.select(F.col(key).alias("_id")).where("_id is not null").distinct().orderBy(F.xxhash64("_id"), "_id").limit(most)
    words = docs.select(F.col(key).alias("_id"), words_of(text).alias("_words"))
    marked = words.join(F.broadcast(ids.withColumn("_trusted", F.lit(1))), "_id", "left")
    placed = marked.select("_trusted", "_words", F.posexplode("_words").alias("i", "word"))
    word, following_word = F.xxhash64("word"), F.get("_words", F.col("i") + 1)
    pair = F.when(following_word.isNotNull(), bucket(word, F.xxhash64(following_word)))
    grams = placed.select("_trusted", F.explode(F.array(bucket(word), pair)).alias("bucket"))
    counts = grams.where("bucket is not null").groupBy("bucket").agg(F.count("*").alias("all"), F.count("_trusted").alias("trusted")).collect()
    share = sum(r.trusted for r in counts) / max(1, sum(r["all"] for r in counts))
    weights = [0.0] * BUCKETS
    for r in counts:
        weights[r.bucket] = log((r.trusted + SMOOTHING) / (r["all"] * share + SMOOTHING))
    return weights


def with_likelihood(rows: DataFrame, weights: list[float]) -> DataFrame:
    """Adds ``score``: the mean weight of a text's words and word pairs, by ``_hashes``; 0 without words."""
    table = F.split(F.lit(" ".join(f"{w:.4f}" for w in weights)), " ").cast("array<double>")
    pair = lambda h, i: F.coalesce(F.get(table, bucket(h, following("_hashes", i, 1))), F.lit(0.0))
    total = F.aggregate(F.transform("_hashes", lambda h, i: F.get(table, bucket(h)) + pair(h, i)), F.lit(0.0), lambda a, x: a + x)
    return rows.withColumn("score", total / F.greatest(2 * F.size("_hashes") - 1, F.lit(1)))


def quality_rules(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every whole text: ``base_failed`` by length and repetition, ``kept`` by the likelihood ratio.

    A text with under 50 words, or with over half of its words in repeated windows, fails the base rule.
    Null and empty texts have no words and fail it. Every row gives a row; other columns are ignored.
    ``trusted`` lists the ids of documents known to be good; without any, the ratio keeps everything.
    """
    weights = bucket_weights(docs, trusted, key=key, text=text)
    rows = with_likelihood(with_repetition(docs.select(key, text), text), weights)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & (F.col("score") >= threshold)).alias("kept"), "score")
