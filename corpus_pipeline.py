"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns them with the same columns; the
last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialscope.llm import language, line_dedup, packing, personal_data, shingle_join
from socialscope.llm.jobs import tokenizer_file
from socialscope.llm.storage import stored


def whole_rows(docs: DataFrame, *more: str | Column) -> DataFrame:
    """Each row as one column beside its text, so that operators carry all columns along, whatever their names."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text", *more)


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter; documents without a language label get the predicted one.

    If no document has a label there is nothing to learn from, and ``lang`` stays null.
    """
    found = language.identify(whole_rows(docs.where(language.has_letter("text"))), language.train(docs), key="row")
    predicted = F.nullif("lang_pred", F.lit(language.UNKNOWN))
    return found.select(*(F.coalesce("row.lang", predicted).alias(c) if c == "lang" else F.col(f"row.{c}") for c in docs.columns))


def with_text(rows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs``, kept in ``row``, with another text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return rows.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete passages that an earlier document has, and documents of which nothing is left."""
    left = line_dedup.without_repeated_passages(whole_rows(docs, "doc_id"))
    return with_text(left.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs, "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies. Rows count one by one, also if they repeat an id."""
    rows = stored(whole_rows(docs, "doc_id", F.monotonically_increasing_id().alias("place")))
    groups = shingle_join.near_duplicates(rows, key="place").select("place", "component_id")
    known = groups.join(rows.select("place", "doc_id"), "place")
    first = known.groupBy("component_id").agg(F.min_by("place", F.struct("doc_id", "place")).alias("first"))
    later = known.join(first, "component_id").where("place != first").select("place")
    return rows.join(later, "place", "left_anti").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data with the name of its kind."""
    found = personal_data.personal_data(whole_rows(docs), personal_data.learn(docs), key="row")
    return with_text(found, docs, "redacted")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the documents' tokens into sequences of 2,048."""
    return packing.pack(docs, tokenizer_file(None))


STAGES = [
    ("language", identify_language),
    ("repeated passages", drop_repeated_passages),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's documents; what each returns is written before the next reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
