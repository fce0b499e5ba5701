"""Packing documents into training sequences with a fixed number of open windows.

Each partition keeps a few partly filled windows. A document goes into the open window that it fills
best. When none has room and no more may be opened, the fullest is topped up with the document's
first tokens and emitted, so every emitted window is full. What is still open at the end of the
partitions is merged: the leftovers are laid end to end and cut again, which leaves one short
sequence for the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialscope.llm.batches import slices, texts_of
from socialscope.llm.pair_merging import SLICE_BYTES, unit_codec
from socialscope.llm.storage import stored

#: Sequence ids hold the partition in their upper half; merged leftovers use this one.
MERGED = 2**31 - 1


class OpenWindows:
    """Places documents, given by their length; a piece is (document, start, length, sequence, offset)."""

    def __init__(self, window: int, most_open: int, first_id: int) -> None:
        self.window, self.most_open, self.next_id = window, most_open, first_id
        self.open: dict[int, tuple[int, list[tuple]]] = {}  # free tokens and pieces, by sequence

    def put(self, sequence: int, document: object, start: int, length: int) -> list[tuple]:
        """Add a piece; returns the window's pieces once it is full."""
        free, pieces = self.open.pop(sequence, (self.window, []))
        pieces.append((document, start, length, sequence, self.window - free))
        if free > length:
            self.open[sequence] = free - length, pieces
            return []
        return pieces

    def place(self, document: object, length: int) -> Iterator[tuple]:
        """Place one document; yields the pieces of the windows that it completes."""
        start = 0
        while start < length:
            rest = min(length - start, self.window)
            fitting = [(free, s) for s, (free, _) in self.open.items() if free >= rest]
            if fitting and rest < self.window:
                sequence = min(fitting)[1]
            elif rest == self.window or len(self.open) < self.most_open:
                sequence, self.next_id = self.next_id, self.next_id + 1
            else:
                free, sequence = min((free, s) for s, (free, _) in self.open.items())
                rest = free
            yield from self.put(sequence, document, start, rest)
            start += rest


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, most_open: int = 16, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut documents into pieces and lay these into sequences of ``window`` tokens.

    A document is its token ids, then ``end_id``; a null or empty text is that id alone. Returns one row
    for each piece: the document, ``start`` and ``length`` in its tokens, ``ids`` (little-endian 32-bit),
    ``doc_tokens``, and its ``sequence_id`` and ``offset`` there. Every sequence is full but the last one of
    the merged leftovers. Repeated rows are packed as often as they occur; other columns are ignored.
    """

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = OpenWindows(window, most_open, TaskContext.get().partitionId() << 32)
        names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "full"]

        def rows(pieces: list[tuple], full: bool) -> pa.RecordBatch:
            kinds = (docs_kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_())
            values = [(d[0], s, n, d[1][s : s + n].tobytes(), len(d[1]), q, o, full) for d, s, n, q, o in pieces]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*values, strict=True), kinds, strict=True)], names)

        docs_kind = pa.null()
        for part in slices(batches, SLICE_BYTES):
            docs_kind = part.column(0).type
            ids, cuts = unit_codec(tokenizer).encode(texts_of(part))
            done: list[tuple] = []
            for name, a, b in zip(part.column(0).to_pylist(), cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                document = name, np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                done += windows.place(document, len(document[1]))
                if len(done) > 4096:
                    yield rows(done, True)
                    done = []
            if done:
                yield rows(done, True)
        if rest := [piece for _, pieces in windows.open.values() for piece in pieces]:
            yield rows(rest, False)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, full boolean"
    pieces = stored(docs.select(key, text).mapInArrow(fill, schema))
    return pieces.where("full").drop("full").unionByName(merge_leftovers(pieces.where("not full").drop("full"), window))


def merge_leftovers(pieces: DataFrame, window: int) -> DataFrame:
    """Lay partly filled sequences end to end, and cut the row of pieces at each multiple of ``window``."""
    partition = F.shiftright("sequence_id", 32)
    sizes = pieces.groupBy(partition.alias("part")).agg(F.sum("length").alias("size"))
    # One row for each partition of the input, at most.
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    order = Window.partitionBy("part").orderBy("sequence_id", "offset")
    placed = pieces.withColumn("part", partition).join(before, "part")
    placed = placed.withColumn("at", F.col("before") + F.sum("length").over(order) - F.col("length"))
    cut = placed.withColumn("slot", F.explode(F.sequence(F.floor(F.col("at") / window), F.floor((F.col("at") + F.col("length") - 1) / window))))
    skipped = F.greatest(F.col("slot") * window - F.col("at"), F.lit(0))
    length = F.least((F.col("slot") + 1) * window, F.col("at") + F.col("length")) - F.col("at") - skipped
    return cut.select(
        *(c for c in pieces.columns[:1]),
        (F.col("start") + skipped).alias("start"),
        length.alias("length"),
        F.substring("ids", (4 * skipped + 1).cast("int"), (4 * length).cast("int")).alias("ids"),
        "doc_tokens",
        (F.col("slot") + F.lit(MERGED << 32)).alias("sequence_id"),
        (F.col("at") + skipped - F.col("slot") * window).alias("offset"),
    )
