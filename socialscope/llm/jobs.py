"""The corpus operators applied to a data folder's ``documents`` and ``embeddings``, ready to run."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialscope.llm import (
    conversation_repair,
    language,
    likelihood,
    line_dedup,
    neighbours,
    packing,
    pair_merging,
    personal_data,
    shingle_join,
    simhash,
    site_quality,
    token_counts,
    whitening,
)
from socialscope.llm.storage import stored

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(path: str | None) -> str:
    """The tokenizer to use: the given file, or the byte-level BPE in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.token_counts(documents(spark, root), tokenizer_file(tokenizer))


def document_round_trip(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return pair_merging.round_trip(documents(spark, root), tokenizer_file(tokenizer))


def document_packing(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens, with a checksum of its ids."""
    pieces = packing.pack(documents(spark, root), tokenizer_file(tokenizer))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their ids: models never learn from these."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from the labelled documents that are not held out."""
    docs = documents(spark, root)
    network = language.train(docs.where(~held_out()))
    return language.identify(docs, network).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts of each document, and whether it reads like the documents labelled as good."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return likelihood.quality_rules(documents(spark, root), labels.where("quality = 1 and toxic = 0"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors, by cosine, of every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return neighbours.nearest(vectors, F.col("vec_id") % 50 == 0)


def document_site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality given its text and its source; a source's part in one language counts as a path.

    Documents labelled toxic are learned as bad, whatever their label for quality.
    """
    labels = spark.read.parquet(f"{root}/labels.parquet")
    labels = labels.withColumn("quality", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality")))
    return site_quality.site_quality(documents(spark, root), labels, F.col("source"), F.col("lang"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The documents without the passages of 50 words or more that an earlier document has."""
    return line_dedup.without_repeated_passages(documents(spark, root)).select("doc_id", "text", "removed_lines")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data of each kind a document has, and where."""
    docs = documents(spark, root)
    found = personal_data.personal_data(docs, personal_data.learn(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to: three quarters of the shingles in common."""
    return shingle_join.near_duplicates(documents(spark, root))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each document's 64-bit fingerprint and the group of documents whose fingerprints are close to it."""
    return simhash.near_copies(documents(spark, root))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every vector."""
    return whitening.whiten(spark.read.parquet(f"{root}/embeddings.parquet"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, its cheapest repair and a digest of the repaired text.

    ``conversations`` has the ids to report in ``conv_id``; those without turns have no faults and an empty text.
    """
    found = stored(conversation_repair.repairs(turns))
    digests = conversation_repair.text_digests(conversation_repair.repaired_turns(turns, found))
    known = conversations.select("conv_id").distinct().join(found, "conv_id", "left").join(digests, "conv_id", "left")
    return known.fillna(0).fillna({"audit": ""}).withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
