"""Dropping rows that a join would drop anyway, before their texts are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the bit map, whatever the number of ids.
WORDS = 1 << 16


def sifted(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows whose ``key`` may be among ``ids`` (one column), by a bit map of hashed ids.

    No row with such an id is lost. With far more ids than bits most rows pass, and the join that follows
    shuffles them as it would have done without the map.
    """
    name = ids.columns[0]
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(WORDS * 64))
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), (place(c) % 64).cast("int"))
    marks = ids.groupBy(F.shiftright(place(name), 6).alias("word")).agg(F.bit_or(bit(name)).alias("mark")).collect()
    words = ["0"] * WORDS
    for row in marks:
        words[row.word] = str(row.mark)
    table = F.split(F.lit(" ".join(words)), " ").cast("array<bigint>")
    return rows.where(F.get(table, F.shiftright(place(key), 6).cast("int")).bitwiseAND(bit(key)) != 0)
