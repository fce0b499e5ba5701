"""Near copies by SimHash: texts whose 64-bit fingerprints differ in few bits, found through Golay codewords.

A fingerprint is cut into three segments. If two fingerprints differ in three bits or fewer, at least two
of the segments differ in one bit or none. Each segment is decoded to the nearest word of the binary Golay
code, which splits all 23-bit words into balls of radius three. Words that differ in one bit can lie in
neighbouring balls, so one of the two also takes the codewords of its neighbours: the one with an even
number of ones, as exactly one of them has. Both then share a codeword. The codewords of two segments
together form a key; fingerprints that share a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from socialscope.llm.batches import slices, texts_of
from socialscope.llm.components import components
from socialscope.llm.storage import stored

#: Differing bits that still link two fingerprints. The segments and codes below hold for three.
MOST_APART = 3
SEGMENTS = (22, 21, 21)
#: Fingerprints of one key that are compared with each other in one go; larger keys are cut into blocks.
BLOCK = 4096
#: Generator polynomial of the cyclic [23, 12] Golay code.
GENERATOR = 0b101011100011


def fingerprint(text: str, size: int = 3, seed: int = 42) -> int:
    """64 bits, each set if more than half of the text's shingle hashes have it; 0 without words.

    Words are what stands between ASCII white space, with A-Z in lower case. A shingle is ``size`` words in a
    row, or all words if there are fewer; repeated ones count each time.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(size))) if len(words) >= size else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, rows), repeat(seed)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[start : start + 65536].astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def remainder(words: np.ndarray) -> np.ndarray:
    """What is left of 23-bit words after division by the generator; 0 for codewords."""
    for bit in range(22, 10, -1):
        words = words ^ ((words >> bit & 1) * (GENERATOR << (bit - 11)))
    return words


#: For each remainder, the flips of three bits or fewer that lead to the nearest codeword.
FLIPS = np.zeros(2048, np.int64)
for _flips in (sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)):
    FLIPS[remainder(np.int64(_flips))] = _flips


def codewords(words: np.ndarray) -> np.ndarray:
    """The 12-bit numbers of the codewords for each word, one row each, filled up with -1.

    Words with an odd number of ones have the nearest codeword; the others also those of all words one bit away.
    """
    even = np.bitwise_count(words) % 2 == 0
    near = words[:, None] ^ np.where(even[:, None], np.r_[0, 1 << np.arange(23)], 0)
    found = np.sort((near ^ FLIPS[remainder(near)]) >> 11, axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return -np.sort(-found, axis=1)[:, :6]  # there are six at most


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of (place in ``prints``, key); two fingerprints at most three bits apart share a key."""
    codes, shift = [], 0
    for bits in SEGMENTS:
        codes.append(codewords((prints >> np.uint64(shift) & np.uint64((1 << bits) - 1)).astype(np.int64)))
        shift += bits
    places, found = [], []
    for n, (a, b) in enumerate(combinations(codes, 2)):
        at, i, j = np.nonzero((a[:, :, None] >= 0) & (b[:, None, :] >= 0))
        places.append(at)
        found.append(n << 24 | a[at, i] << 12 | b[at, j])
    return np.concatenate(places), np.concatenate(found)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links between a and b, thinned out to one from each element to the least one it is connected with."""
    names, places = np.unique(np.r_[a, b], return_inverse=True)
    a, b = places[: len(a)], places[len(a) :]
    root = np.arange(len(names))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    other = root != np.arange(len(names))
    return names[other], names[root[other]]


def close_pairs(groups: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between close fingerprints of equal group; groups are sorted.

    Each row is compared with the next, then with the one after it, while a group has rows left.
    """
    at, step = np.arange(len(groups) - 1), 1
    a, b = prints[:0], prints[:0]
    while len(at := at[at + step < len(groups)]) and len(at := at[groups[at] == groups[at + step]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= MOST_APART]
        a, b = np.r_[a, prints[near]], np.r_[b, prints[near + step]]
        if len(a) > 1_000_000:
            a, b = forest(a, b)
        step += 1
    return forest(a, b)


def link_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the groups of rows (group, print) that are sorted by group."""

    def links(groups: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in close_pairs(groups, prints)], ["a", "b"])

    groups, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        groups = np.r_[groups, batch.column(0).to_numpy()]
        prints = np.r_[prints, batch.column(1).to_numpy().view(np.uint64)]
        if len(groups):
            done = int(np.searchsorted(groups, groups[-1]))  # the last group may go on in the next batch
            yield links(groups[:done], prints[:done])
            groups, prints = groups[done:], prints[done:]
    yield links(groups, prints)


def print_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints ``print`` that are close, directly or through others."""

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = keys(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(found), batch.column(0).take(pa.array(at))], ["key", "print"])

    rows = prints.select("print").mapInArrow(keyed, "key long, print long")
    # A key with many fingerprints is cut into blocks; each pair of blocks is a group of its own.
    large = rows.groupBy("key").count().where(F.col("count") > BLOCK).select("key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    rows = rows.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("print"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    # Groups that share a hash by chance are only compared in vain.
    rows = rows.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "print")
    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(link_batches, "a long, b long").distinct()


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The fingerprint of each row's text, as (key, print)."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = np.array([fingerprint(t) for t in texts_of(part)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found)], [key, "print"])

    return docs.select(key, text).mapInArrow(read, f"`{key}` {docs.schema[key].dataType.simpleString()}, print long")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint, as 16 hexadecimal digits, and the smallest id that links lead to.

    Documents link if their fingerprints differ in three bits or fewer. Null texts and texts without words have
    fingerprint zero and link like any other. Every row gives a row, also if it repeats an id; null ids name no
    component unless it has no other. Other columns are ignored.
    """
    read = stored(fingerprints(docs, key, text).toDF("id", "print"))
    prints = read.groupBy("print").agg(F.min("id").alias("first"))
    groups = components(print_links(prints)).toDF("print", "root")
    prints = prints.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = prints.groupBy("root").agg(F.min("first").alias("component_id"))
    named = prints.join(least, "root").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return read.join(named, "print").select(F.col("id").alias(key), digits.alias("fingerprint"), "component_id")
