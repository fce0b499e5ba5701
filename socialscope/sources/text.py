"""Line-oriented inputs: id lists, raw wall dumps and numbered payload shards."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialscope.functions.time import epoch_to_local
from socialscope.operators.ordering import with_ordinal
from socialscope.sources.landed import CORRUPT, is_object_text, parse_object

# White space trimmed from id lines: ASCII space characters, Unicode separators
# (including no-break spaces) and the other code points Python treats as space.
_EDGE_SPACE = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"
_TRIM = f"^{_EDGE_SPACE}+|{_EDGE_SPACE}+$"


def _unicode_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, from the Unicode database."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _unicode_digit_table()


def parse_id_lines(lines: DataFrame) -> DataFrame:
    """``line_no, line, user_id``; ``user_id`` is null when the trimmed line is not an integer."""
    trimmed = F.regexp_replace(F.col("line"), _TRIM, "")
    ascii_digits = F.translate(trimmed, _DIGITS_FROM, _DIGITS_TO)
    is_int = ascii_digits.rlike(r"^[+-]?[0-9]+$")
    value = F.when(is_int, F.expr("try_cast(regexp_replace(_ascii, '^[+]', '') AS BIGINT)"))
    return lines.withColumn("_ascii", ascii_digits).select("line_no", "line", value.alias("user_id"))


def read_id_list(lines: DataFrame) -> DataFrame:
    """Typed ids with their line numbers; duplicates kept, other lines dropped."""
    return parse_id_lines(lines).filter(F.col("user_id").isNotNull()).select("line_no", "user_id")


def rejected_id_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not an integer id, for the reject output."""
    return parse_id_lines(lines).filter(F.col("user_id").isNull()).select("line_no", "line")


def read_text_lines(spark, path: str) -> DataFrame:
    """A text file as ``line_no, line``; ``line_no`` follows file order within each input split."""
    return (
        spark.read.text(path)
        .select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    )


COUNT = T.StructType([T.StructField("count", T.LongType())])
DUMP_POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("from_id", T.LongType()),
        T.StructField("to_id", T.LongType()),
        T.StructField("date", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("comments", COUNT),
        T.StructField("likes", COUNT),
        T.StructField("reposts", COUNT),
        T.StructField(
            "copy_history",
            T.ArrayType(T.StructType([T.StructField("owner_id", T.LongType()), T.StructField("id", T.LongType())])),
        ),
    ]
)
DUMP_LINE = T.StructType(
    [
        T.StructField("response", T.StructType([T.StructField("wall", T.ArrayType(T.StringType()))])),
        T.StructField(
            "error",
            T.StructType([T.StructField("error_code", T.LongType()), T.StructField("error_msg", T.StringType())]),
        ),
        T.StructField(CORRUPT, T.StringType()),
    ]
)


def _dump_lines(dumps: DataFrame) -> DataFrame:
    parsed = parse_object(F.col("line"), DUMP_LINE)
    is_wall = parsed.isNotNull() & parsed.getField(CORRUPT).isNull() & parsed.error.isNull() & parsed.response.wall.isNotNull()
    return dumps.select("line_no", "line", parsed.alias("j"), F.coalesce(is_wall, F.lit(False)).alias("is_wall"))


def wall_dump_posts(dumps: DataFrame) -> DataFrame:
    """One typed row per post object of every wall response line."""
    lines = _dump_lines(dumps).filter("is_wall")
    elements = lines.select(
        "line_no",
        F.expr("try_cast(j.response.wall[0] AS BIGINT)").alias("wall_total"),
        F.posexplode("j.response.wall").alias("pos", "raw"),
    ).filter((F.col("pos") >= 1) & is_object_text(F.col("raw")))
    post = F.from_json(F.col("raw"), DUMP_POST)
    first = F.get(F.col("p.copy_history"), 0)
    return (
        elements.select("line_no", "wall_total", post.alias("p"))
        .filter(F.col("p").isNotNull())
        .select(
            "line_no",
            "wall_total",
            F.col("p.to_id").alias("owner_id"),
            F.col("p.id").alias("post_id"),
            F.col("p.from_id").alias("from_id"),
            epoch_to_local(F.col("p.date")).alias("posted_at"),
            F.col("p.text").alias("text"),
            F.col("p.comments.count").alias("comments"),
            F.col("p.likes.count").alias("likes"),
            F.col("p.reposts.count").alias("reposts"),
            F.coalesce(first.owner_id, F.lit(0).cast("bigint")).alias("repost_from_owner_id"),
            F.coalesce(first.id, F.lit(0).cast("bigint")).alias("repost_from_post_id"),
        )
    )


def wall_dump_rejects(dumps: DataFrame) -> DataFrame:
    """Lines that are not wall responses, with the service's error code when there is one."""
    return (
        _dump_lines(dumps)
        .filter(~F.col("is_wall"))
        .select("line_no", "line", F.col("j.error.error_code").alias("error_code"), F.col("j.error.error_msg").alias("error_msg"))
    )


def payload_shards(dumps: DataFrame, size: int = 1000) -> DataFrame:
    """Lines numbered ``i = 1, 2, ...`` by ``line_no``; line ``i`` goes to shard ``i div size``."""
    numbered = with_ordinal(dumps.select("line_no", "line"), [F.col("line_no").asc()], name="i")
    return numbered.select(F.floor(F.col("i") / F.lit(size)).cast("bigint").alias("shard"), "line_no", "line")


def write_payload_shards(shards: DataFrame, path: str) -> None:
    """One UTF-8 text file per shard (``shard=<n>/``), lines in ``line_no`` order."""
    (
        shards.repartition(F.col("shard"))
        .sortWithinPartitions("shard", "line_no")
        .select("shard", "line")
        .write.mode("overwrite")
        .option("encoding", "UTF-8")
        .partitionBy("shard")
        .text(path)
    )
