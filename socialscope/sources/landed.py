"""Landed response pages: exact-duplicate removal, typed parsing and validity.

Every landed table holds one row per response page with a JSON ``payload``.
Object-shaped tables (members, posts, photos) parse the payload with an
explicit schema; array-shaped tables (reactions, subscriptions, groups) are
split into raw elements first, and each element is parsed on its own so that
one malformed entry never empties its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
_PARSE_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
_STRICT_OPTS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

COUNT = T.StructType([T.StructField("count", T.LongType())])

MEMBER_PAGE = T.StructType(
    [
        T.StructField("users", T.ArrayType(T.LongType())),
        T.StructField("count", T.LongType()),
        T.StructField("last_offset", T.LongType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

POST_ITEM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.LongType()),
        T.StructField("comments", COUNT),
        T.StructField("likes", COUNT),
        T.StructField("reposts", COUNT),
        T.StructField("views", COUNT),
        T.StructField(
            "copy_history",
            T.ArrayType(
                T.StructType([T.StructField("owner_id", T.LongType()), T.StructField("id", T.LongType())])
            ),
        ),
    ]
)

POST_PAGE = T.StructType(
    [
        T.StructField("count", T.LongType()),
        T.StructField("items", T.ArrayType(POST_ITEM)),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

PHOTO_PAGE = T.StructType(
    [
        T.StructField("count", T.LongType()),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("album_id", T.LongType()),
                        T.StructField("owner_id", T.LongType()),
                    ]
                )
            ),
        ),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

REACTION_RECORD = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("items", T.ArrayType(T.LongType())),
        T.StructField("non_finished_offset", T.LongType()),
        T.StructField("non_finished_post", T.LongType()),
    ]
)

ITEMS = T.StructType([T.StructField("count", T.LongType()), T.StructField("items", T.ArrayType(T.LongType()))])
SUBSCRIPTION_ENTRY = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("groups", ITEMS),
        T.StructField("users", ITEMS),
    ]
)

GROUP_ENTRY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("members_count", T.LongType()),
        T.StructField("deactivated", T.StringType()),
    ]
)

RAW_ARRAY = T.ArrayType(T.StringType())

# Expected top-level JSON shape of each landed table's payload.
OBJECT_TABLES = ("member_pages", "post_pages", "photo_pages")
ARRAY_TABLES = ("reaction_pages", "subscription_pages", "group_pages")


def distinct_rows(df: DataFrame, dedupe: bool = True) -> DataFrame:
    """Exactly repeated landed rows count once.

    Removing them shuffles whole payloads, so results that repeated rows
    cannot change (distinct ids, latest states, completeness verdicts) pass
    ``dedupe=False`` and keep the parse narrow.
    """
    return df.dropDuplicates() if dedupe else df


def strict_json(text: Column) -> Column:
    """The text if it is one complete JSON value, else null.

    Spark's parser ignores what follows the first value.  So the text is read
    as an array's first element, before its own hash: text that is cut off,
    holds several values or goes on after one never gives just these two.
    """
    mark = F.xxhash64(text).cast("string")
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), RAW_ARRAY, _STRICT_OPTS)
    return F.when((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == mark), text)


def parse_object(payload: Column, schema: T.StructType) -> Column:
    """Parse a JSON object; null unless the payload is one complete JSON value, corrupt if that is no object."""
    return F.from_json(strict_json(payload), schema, _PARSE_OPTS)


def is_valid_object(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed.getField(CORRUPT).isNull()


def raw_elements(payload: Column) -> Column:
    """A JSON array as raw element texts (objects keep their JSON); null unless one complete array."""
    return F.from_json(strict_json(payload), RAW_ARRAY)


def is_object_text(element: Column) -> Column:
    return F.startswith(F.ltrim(element), F.lit("{"))


def parse_element(element: Column, schema: T.StructType) -> Column:
    """Parse one raw array element; non-objects become null."""
    return F.when(is_object_text(element), F.from_json(element, schema))


def is_valid_payload(table: str, payload: Column) -> Column:
    """True when the payload is one complete JSON value of the table's expected shape."""
    if table not in OBJECT_TABLES + ARRAY_TABLES:
        raise ValueError(f"unknown landed table {table}")
    opening = r"^[ \t\r\n]*\{" if table in OBJECT_TABLES else r"^[ \t\r\n]*\["
    return F.coalesce(strict_json(payload).rlike(opening), F.lit(False))


def page_digest() -> Column:
    """Tells a landed row's page from others of its scan, so that repeats are found without shuffling payloads."""
    return F.xxhash64("landed_at", "offset", "payload").alias("digest")


def member_pages(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct member pages with typed ``users``, ``count``, ``last_offset`` and ``valid``.

    A page is valid when its payload is a JSON object with a ``users`` array.
    ``digest`` is equal for exactly repeated rows.
    """
    parsed = parse_object(F.col("payload"), MEMBER_PAGE)
    return (
        distinct_rows(raw, dedupe)
        .select("scope_id", "scan_ts", "landed_at", "offset", page_digest(), parsed.alias("p"))
        .select(
            "scope_id",
            "scan_ts",
            "landed_at",
            "offset",
            "digest",
            F.col("p.users").alias("users"),
            F.col("p.count").alias("count"),
            F.col("p.last_offset").alias("last_offset"),
            (is_valid_object(F.col("p")) & F.col("p.users").isNotNull()).alias("valid"),
        )
    )


def valid_member_pages(raw: DataFrame, require_count: bool = False, dedupe: bool = True) -> DataFrame:
    pages = member_pages(raw, dedupe).filter("valid")
    if require_count:
        pages = pages.filter(F.col("count").isNotNull())
    return pages.drop("valid")


def post_pages(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct valid post pages (JSON objects with an ``items`` array), typed."""
    parsed = parse_object(F.col("payload"), POST_PAGE)
    return (
        distinct_rows(raw, dedupe)
        .select("scope_id", "scan_ts", "landed_at", "offset", parsed.alias("p"))
        .filter(is_valid_object(F.col("p")) & F.col("p.items").isNotNull())
        .select("scope_id", "scan_ts", "landed_at", "offset", F.col("p.count").alias("count"), F.col("p.items").alias("items"))
    )


def photo_pages(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct photo pages (JSON objects with ``items``), typed; ``count`` may be null.

    ``digest`` is equal for exactly repeated rows.
    """
    parsed = parse_object(F.col("payload"), PHOTO_PAGE)
    return (
        distinct_rows(raw, dedupe)
        .select("scope_id", "scan_ts", "landed_at", "offset", page_digest(), parsed.alias("p"))
        .filter(is_valid_object(F.col("p")) & F.col("p.items").isNotNull())
        .select("scope_id", "scan_ts", "landed_at", "offset", "digest", F.col("p.count").alias("count"), F.col("p.items").alias("items"))
    )


def array_entries(raw: DataFrame, schema: T.StructType, keep: list[str], dedupe: bool = True) -> DataFrame:
    """One row per object element of a valid array payload: ``keep`` columns, ``pos``, ``e`` (parsed)."""
    return (
        distinct_rows(raw, dedupe)
        .select(*keep, F.posexplode(raw_elements(F.col("payload"))).alias("pos", "raw"))
        .select(*keep, "pos", parse_element(F.col("raw"), schema).alias("e"))
        .filter(F.col("e").isNotNull())
    )


def reaction_records(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records of valid reaction batches, with the batch row's columns."""
    keep = ["scope_id", "scan_ts", "landed_at", "offset", "variant"]
    return array_entries(raw, REACTION_RECORD, keep, dedupe).select(
        *keep,
        "pos",
        F.col("e.post_id").alias("post_id"),
        F.col("e.offset").alias("record_offset"),
        F.col("e.count").alias("count"),
        F.col("e.items").alias("items"),
        F.col("e.non_finished_post").alias("non_finished_post"),
        F.col("e.non_finished_offset").alias("non_finished_offset"),
    )


def subscription_entries(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Object entries with a ``user_id`` of valid subscription batches."""
    keep = ["scan_ts", "landed_at", "offset"]
    return (
        array_entries(raw, SUBSCRIPTION_ENTRY, keep, dedupe)
        .filter(F.col("e.user_id").isNotNull())
        .select(
            *keep,
            "pos",
            F.col("e.user_id").alias("user_id"),
            F.col("e.groups").alias("groups"),
            F.col("e.users").alias("users"),
        )
    )


def group_entries(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Object entries with an ``id`` of valid group-info batches."""
    keep = ["scan_ts", "landed_at", "offset"]
    return (
        array_entries(raw, GROUP_ENTRY, keep, dedupe)
        .filter(F.col("e.id").isNotNull())
        .select(*keep, "pos", "e.*")
    )


def landing_quarantine(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct landed rows whose payload is not one JSON value of the table's expected shape."""
    parts = []
    for name, df in tables.items():
        scope = F.col("scope_id") if "scope_id" in df.columns else F.lit(None).cast("bigint")
        parts.append(
            distinct_rows(df)
            .filter(~is_valid_payload(name, F.col("payload")))
            .select(F.lit(name).alias("table_name"), scope.alias("scope_id"), "scan_ts", "landed_at", "offset", "payload")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
