"""Document quality from the text and from where it was found, by hierarchical empirical Bayes.

A logistic classifier on hashed words and on what the text looks like gives each document's own evidence. The mean evidence of a host
is drawn towards the corpus mean, and that of a path towards its host's, the more the fewer documents
there are; how much is estimated from the spread between sites. A document's posterior combines its
own evidence with its path's.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from socialscope.llm.batches import slices, texts_of
from socialscope.llm.storage import stored

#: Documents that the classifier is fitted on.
MOST_LABELLED = 4_000
#: Documents with a lower posterior are dropped.
THRESHOLD = 0.2
MARKS = "!#$%&*|<>{}=@"
#: How many values the hashes of words have.
WORD_HASHES = 1 << 20
#: By how many standard deviations a word's good and bad documents must differ from chance for it to get a weight.
TELLING = 4.0


def traits(text: str) -> list[float]:
    """What a text looks like whatever its language: length, repetition, capitals, digits and marks."""
    words = text.split()
    n, distinct = max(1, len(words)), set(words)
    lines = text.split("\n")
    shares = [sum(map(test, distinct)) / max(1, len(distinct)) for test in (str.isupper, str.isdigit, str.isalpha)]
    marks = [min(2.0, text.count(c) / n) for c in MARKS]
    return [min(5.0, np.log10(n)), len(distinct) / n, len(set(lines)) / len(lines), min(20.0, len(text) / n) / 10, *shares, *marks]


def hashed_words(text: str) -> np.ndarray:
    """Hashes of a text's distinct words, whatever their case."""
    return np.unique(np.array([xxh32_intdigest(w) % WORD_HASHES for w in set(re.findall(r"\w+", text.lower()))], np.int32))


def telling_words(words: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """The hashed words that are more frequent in good or in bad documents than chance allows."""
    every, share = np.concatenate(words), good.mean()
    among = np.bincount(every, minlength=WORD_HASHES)
    among_good = np.bincount(every, np.repeat(good, [len(w) for w in words]), WORD_HASHES)
    # The last term stands for one document, so that a word that few documents have must differ by more.
    return np.flatnonzero(np.abs(among_good - among * share) > TELLING * np.sqrt(among * share * (1 - share)) + 1)


class TextClassifier:
    """Logistic regression on standardised traits and on which of the telling words a text has."""

    def learn(self, traits: np.ndarray, words: list[np.ndarray], good: np.ndarray) -> TextClassifier:
        self.words = telling_words(words, good)
        return self.fit(self.rows(traits, words), good)

    def rows(self, traits: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
        return np.c_[traits, np.array([np.isin(self.words, w) for w in words], np.float64)]

    def fit(self, rows: np.ndarray, good: np.ndarray, steps: int = 400, ridge: float = 1e-3) -> TextClassifier:
        self.middle, self.spread = rows.mean(0), rows.std(0) + 0.05
        x = self.standard(rows)
        self.weights = np.zeros(x.shape[1])
        for _ in range(steps):
            error = 1 / (1 + np.exp(-x @ self.weights)) - good
            self.weights -= x.T @ error / len(x) + ridge * self.weights
        return self

    def standard(self, rows: np.ndarray) -> np.ndarray:
        return np.c_[np.clip((rows - self.middle) / self.spread, -5, 5), np.ones(len(rows))]

    def evidence(self, texts: list[str]) -> np.ndarray:
        rows = self.rows(np.array([traits(t) for t in texts], np.float64), [hashed_words(t) for t in texts])
        return 1 / (1 + np.exp(-np.clip(self.standard(rows) @ self.weights, -8, 8)))


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, key: str = "doc_id", text: str = "text") -> TextClassifier | None:
    """A classifier fitted to ``most`` labelled documents (``quality`` 0 or 1), chosen by a hash of their ids."""
    known = labels.where("quality is not null").groupBy(F.col(key).alias("id")).agg(F.max("quality").alias("good"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(most)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = texts_of(part)
            columns = [pa.array([traits(t) for t in texts], pa.list_(pa.float64())), pa.array([hashed_words(t) for t in texts], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["good", "traits", "words"])

    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    found = texts.select(F.col("good").cast("double"), "text").mapInArrow(measure, "good double, traits array<double>, words array<int>").toPandas()
    return TextClassifier().learn(np.stack(found["traits"]), list(found["words"]), found["good"].to_numpy()) if len(found) else None


def shrunk(sites: DataFrame, mean: Column) -> tuple[DataFrame, float]:
    """Site means drawn towards ``mean``; how many documents that counts for comes from the sites' own spread."""
    own = F.col("total") / F.col("n")
    spread = F.greatest(F.col("squares") / F.col("n") - own * own, F.lit(0.0))
    moments = sites.agg(
        F.sum(spread * F.col("n")) / F.sum("n"),
        F.sum(F.col("n") * (own - mean) ** 2) / F.sum("n"),
        F.count("*") / F.sum("n"),
    ).first()
    within, between, thinness = (x or 0.0 for x in moments)
    strength = min(1e4, max(1.0, within / max(1e-9, between - within * thinness)))
    return sites.withColumn("posterior", (F.col("total") + strength * mean) / (F.col("n") + strength)), strength


def log_odds(p: Column) -> Column:
    safe = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(safe / (1 - safe))


def site_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, threshold: float = THRESHOLD, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's own evidence, its path's posterior, its combined posterior, and whether it is kept.

    A null or empty text has evidence 0.5 and is judged by its site alone; a null host or path is a site of
    its own. Without labels all evidence is 0.5 and everything is kept. Every row gives a row; other columns
    are ignored.
    """
    classifier = train(docs, labels, key=key, text=text)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = texts_of(part)
            chance = np.full(len(texts), 0.5) if classifier is None else np.where([bool(t) for t in texts], classifier.evidence(texts), 0.5)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(chance)], ["site", "evidence"])

    site = F.struct(F.col(key).alias("id"), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    rows = docs.select(site.alias("site"), F.col(text).alias("text"))
    judged = stored(rows.mapInArrow(judge, f"site {rows.schema['site'].dataType.simpleString()}, evidence double").select("site.*", "evidence"))
    sums = [F.count("*").alias("n"), F.sum("evidence").alias("total"), F.sum(F.col("evidence") ** 2).alias("squares")]
    overall = judged.agg(F.avg("evidence")).first()[0] or 0.5
    paths = judged.groupBy("host", "path").agg(*sums)
    by_host = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    hosts, _ = shrunk(by_host, F.lit(overall))
    paths, _ = shrunk(paths.join(hosts.select("host", F.col("posterior").alias("above")), "host"), F.col("above"))
    combined = log_odds(F.col("evidence")) + log_odds(F.col("posterior")) - log_odds(F.lit(overall))
    scored = judged.join(paths.select("host", "path", "posterior"), ["host", "path"])
    chance = 1 / (1 + F.exp(-combined))
    return scored.select(F.col("id").alias(key), "evidence", F.col("posterior").alias("site_posterior"), chance.alias("quality"), (chance >= threshold).alias("kept"))
