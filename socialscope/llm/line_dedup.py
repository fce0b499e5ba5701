"""Removing passages that an earlier document has, by hashes of the shortest runs of lines that are long enough.

From each line on, and up to each line, the shortest run of whole lines with enough words gets a hash. Any
passage that two documents share, however long, is covered by such runs within it, and both documents have
them all. So a line goes if one of its runs is in a document with a smaller id, and only hashes are grouped:
no two documents are compared, whatever else they or others have in common.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from socialscope.llm.batches import slices, texts_of
from socialscope.llm.shingle_join import scrambled
from socialscope.llm.sieve import sifted
from socialscope.llm.storage import stored

#: Passages with fewer words stay: short lines repeat in texts that have nothing else in common.
LEAST_WORDS = 50
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shortest_runs(words: np.ndarray, sizes: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the shortest runs of ``least_words`` words start and end, in order, from each line on and up to each line.

    ``words`` has the words of each line, for texts of ``sizes`` lines one after another; no run leaves its text.
    """
    total, ends = np.r_[0, np.cumsum(words)], np.cumsum(sizes)
    line = np.arange(len(words))
    after = np.searchsorted(total, total[:-1] + least_words)
    before = np.searchsorted(total, total[1:] - least_words, side="right") - 1
    onward, back = after <= np.repeat(ends, sizes), before >= np.repeat(ends - sizes, sizes)
    wide = len(words) + 1
    return np.divmod(np.unique(np.r_[(line * wide + after)[onward], (before * wide + line + 1)[back]]), wide)


def run_hashes(lines: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run's lines in their order, in the same time for long runs as for short ones.

    A run is hashed as two parts that overlap, each as long as the largest power of two that fits.
    """
    sizes, found, width = ends - starts, np.empty(len(starts), np.uint64), 1
    while len(own := np.flatnonzero(sizes >= width)):
        own = own[sizes[own] < 2 * width]
        found[own] = scrambled(scrambled(lines[starts[own]] * _ODD + sizes[own].astype(np.uint64)) + lines[ends[own] - width])
        lines = scrambled(lines[:-width] * _ODD + lines[width:])
        width *= 2
    return found


def run_table(docs: DataFrame, least_words: int, key: str, text: str) -> DataFrame:
    """Hashes and places of each document's shortest runs. ``mark`` tells texts under a repeated id apart."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [t.split("\n") for t in texts_of(part)]
            sizes = np.array([len(t) for t in texts])
            words = np.array([len(x.split()) for t in texts for x in t])
            starts, ends = shortest_runs(words, sizes, least_words)
            hashes = run_hashes(np.array([xxh64_intdigest(x) for t in texts for x in t], np.uint64), starts, ends)
            first = np.r_[0, np.cumsum(sizes)]
            offsets = np.searchsorted(starts, first).astype(np.int32)
            above = np.repeat(first[:-1], np.diff(offsets))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (hashes.view(np.int64), (starts - above).astype(np.int32), (ends - above).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([part.column(0), *lists], ["row", "run", "start", "end"])

    rows = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("mark")).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return stored(rows.mapInArrow(read, f"row {kind}, run array<long>, start array<int>, end array<int>").select("row.id", "row.mark", "run", "start", "end"))


def repeated_blocks(runs: DataFrame) -> DataFrame:
    """The blocks (first line, line after the last) of each document that earlier ones have; blocks don't overlap."""
    holders = runs.select("id", F.explode("run").alias("run")).groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = stored(holders.where("first < last").select("run", "first"))
    placed = runs.select("id", "mark", F.explode(F.arrays_zip("run", "start", "end")).alias("at")).select("id", "mark", "at.*")
    found = sifted(placed, "run", shared.select("run")).join(shared, "run").where("id > first")
    found = found.groupBy("id", "mark", "start").agg(F.max("end").alias("end"))
    text = Window.partitionBy("id", "mark").orderBy("start")
    before = F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.withColumn("apart", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    blocks = apart.withColumn("block", F.sum("apart").over(text)).groupBy("id", "mark", "block")
    return blocks.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("block")


def without_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the passages that a document with a smaller id has too.

    Returns all columns of ``docs`` with the shorter text, and ``removed_lines``, in place of any column of that name. A passage is one or more
    whole lines in a row with ``least_words`` words or more. The first document keeps it. Null and empty
    texts, and rows without an id, stay as they are; repeated rows are treated alike.
    """
    blocks = repeated_blocks(run_table(docs, least_words, key, text))
    found = blocks.groupBy("id", "mark").agg(F.collect_set(F.struct("start", "end")).alias("blocks"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("id"), F.xxhash64(text).alias("mark"))
    joined = rows.join(found, ["id", "mark"], "left")
    inside = lambda i: F.exists("blocks", lambda b: (i >= b["start"]) & (i < b["end"]))
    whole = F.col("row").getField(text)
    lines = F.split(whole, "\n")
    left = F.filter(lines, lambda _, i: ~inside(i))
    shorter = F.when(F.col("blocks").isNull(), whole).otherwise(F.array_join(left, "\n"))
    removed = F.when(F.col("blocks").isNull(), 0).otherwise(F.size(lines) - F.size(left))
    return joined.select(*(shorter.alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns if c != "removed_lines"), removed.alias("removed_lines"))
