"""Dropping rows that a join would drop anyway, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the bit map; only words with a set bit take up memory.
WORDS = 1 << 20


def sifted(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose values in the columns of ``keys`` may be among these keys, by a bit map of hashes.

    No row with such a key is lost. With far more keys than bits most rows pass, and the join that follows
    shuffles them as it would have done without the map.
    """
    place = F.pmod(F.xxhash64(*keys.columns), F.lit(WORDS * 64))
    word, bit = F.shiftright(place, 6).alias("sieve_word"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    words = keys.groupBy(word).agg(F.bit_or(bit).alias("sieve_bits"))
    return rows.withColumn("sieve_word", word).join(F.broadcast(words), "sieve_word").filter(F.col("sieve_bits").bitwiseAND(bit) != 0).select(*rows.columns)
