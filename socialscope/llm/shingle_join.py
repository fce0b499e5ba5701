"""An exact similarity join of documents on the Jaccard index of their word shingles, by PartEnum signatures.

The domain of shingles is cut into parts by hash, in as many parts as suit a band of set sizes. Two sets
that are similar enough differ in few shingles, so in most parts they hold the same ones. The shingles of
one part form a signature. A set gives just so many signatures, those of its fullest parts first, that it
must share one with every set similar enough, whatever the differences are. Sets near the lower end of
their band also give signatures for the band below, so that neighbours across a border meet.

Of documents with equal sets only the first takes part; the others are linked to it. Documents that share a
signature are compared with the first one that has it. Those that this leaves outside its group are then
compared with all others that share a signature with that first one, in blocks of bounded size, unless sketches
of the sets already rule them out. No pair is compared twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from socialscope.llm.batches import slices, texts_of
from socialscope.llm.components import components
from socialscope.llm.sieve import sifted
from socialscope.llm.storage import stored

#: The least Jaccard index of a link, as a fraction, so that it is compared exactly.
SIMILAR = (3, 4)
#: Sets of fewer shingles than this have one part for each shingle; bands above double in size.
FIRST_BAND = 64
SKETCH_WORDS = 8
#: How many times finer the sketches are that decide which documents of one signature are compared.
FINER = 4
#: With one document of how many other groups one is compared first; each further round takes MORE times as many of both.
FIRST_GROUPS, MORE = 4, 64
#: Pairs that a task holds before it drops all but each document's nearest.
KEPT_PAIRS = 1_000_000
#: Rows of one signature that meet in one block.
BLOCK = 2_048
#: Words of sketches, and pairs, that are compared at a time.
WORDS_AT_ONCE, PAIRS_AT_ONCE = 1 << 22, 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def shingles(text: str, size: int = 5) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles: ``size`` words in a row, or all words if there are fewer.

    Words are what stands between ASCII white space, with A-Z in lower case.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxh64_intdigest(b" ".join(words), len(words))], np.uint64)
    hashes = np.array(list(map(xxh64_intdigest, words)), np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = scrambled(total + hashes[i : i + len(total)]) if i else hashes[: len(total)] * _ODD
    return np.unique(total)


def most_different(total: int, similar: tuple[int, int]) -> int:
    """How many elements two sets with ``total`` together may differ in, if they are similar enough."""
    part, whole = similar
    return total * (whole - part) // (whole + part)


def signatures(features: np.ndarray, similar: tuple[int, int] = SIMILAR) -> np.ndarray:
    """The signatures of a set, for its own band and, near its lower end, for the band below."""
    size, (part, whole) = len(features), similar
    if not size:
        return np.empty(0, np.uint64)
    band = max(0, (size // FIRST_BAND).bit_length())
    found = []
    for own in range(band, max(band - 2, -1), -1):
        above = FIRST_BAND << own  # sizes in the band are below this
        if own < band and size * part > (above - 1) * whole:
            continue
        largest = size * whole // part if own == band else above - 1  # of the sets to meet here
        needed = most_different(size + largest, similar) + 1
        if own:
            places = ((features >> np.uint64(32)) * np.uint64((above * whole // part) // 2)) >> np.uint64(32)
            starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])  # features are sorted, and so are their parts
            content, filled = np.add.reduceat(scrambled(features), starts), np.diff(np.r_[starts, size])
        else:
            content, filled = features, np.ones(size, np.int64)
        content = scrambled(content ^ np.uint64(own + 1))
        found.append(content[np.lexsort((content, -filled))[:needed]])
    return np.concatenate(found)


def sketch(features: np.ndarray, finer: int = 1) -> np.ndarray:
    """Bits that tell whether an odd number of features falls on each; sets differ in at least as many features as bits.

    There are ``finer`` times as many bits as features or more, a power of two. Halves can be combined with an
    exclusive or, which gives the sketch of half the length. The finer a sketch, the fewer differences cancel out.
    """
    bits = 64 * SKETCH_WORDS
    while bits < finer * len(features):
        bits *= 2
    odd = np.bincount((scrambled(features) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def least_apart(lists: pa.ListArray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits the sketches of rows a and b differ; a longer one is first folded to the other's length.

    Words are counted as unsigned: of a negative number, numpy counts the bits of its absolute value.
    """
    flat, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
    sizes = np.diff(offsets)
    apart, least = np.zeros(len(a), np.int64), np.minimum(sizes[a], sizes[b])

    def words(rows: np.ndarray, size: int) -> np.ndarray:
        places = offsets[rows][:, None] + np.arange(size)
        found, longer = flat[places], sizes[rows] > size
        found[longer] ^= flat[places[longer] + size]
        return found

    for size in np.unique(least):
        same_size, step = np.flatnonzero(least == size), max(1, WORDS_AT_ONCE // size)
        for start in range(0, len(same_size), step):
            own = same_size[start : start + step]
            apart[own] = np.bitwise_count((words(a[own], size) ^ words(b[own], size)).view(np.uint64)).sum(1, dtype=np.int64)
    return apart


def set_table(docs: DataFrame, similar: tuple[int, int], key: str, text: str) -> DataFrame:
    """Each document's number of shingles, a digest and a sketch of their set, and its signatures."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [shingles(t) for t in texts_of(part)]
            lists = lambda parts: pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)], dtype=np.int32), np.concatenate(parts).view(np.int64))
            digests = [xxh64_intdigest(s.tobytes()) - (1 << 63) for s in sets]
            sketches = [lists([sketch(s, finer) for s in sets]) for finer in (1, FINER)]
            columns = [part.column(0), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.int64()), *sketches, lists([signatures(s, similar) for s in sets])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "digest", "sketch", "fine_sketch", "signatures"])

    kind = docs.schema[key].dataType.simpleString()
    return stored(docs.select(key, text).mapInArrow(read, f"id {kind}, n long, digest long, sketch array<long>, fine_sketch array<long>, signatures array<long>"))


def may_link(similar: tuple[int, int]) -> Column:
    """Whether the sketches of sets a and b leave room for a link."""
    part, whole = similar
    words = F.least(F.size("a_sketch"), F.size("b_sketch"))
    either = lambda x, y: x.bitwiseXOR(y)
    # Sets of similar size have sketches of the same length, or of twice the length.
    folded = lambda c: F.when(F.size(c) > words, F.zip_with(F.slice(c, 1, words), F.slice(c, words + 1, words), either)).otherwise(F.col(c))
    apart = F.aggregate(F.zip_with(folded("a_sketch"), folded("b_sketch"), either), F.lit(0), lambda s, x: s + F.bit_count(x))
    total = F.col("a_n") + F.col("b_n")
    near_size = F.least("a_n", "b_n") * whole >= F.greatest("a_n", "b_n") * part
    return F.when(near_size, apart * (whole + part) <= total * (whole - part)).otherwise(False)


def links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, similar: tuple[int, int], key: str, text: str) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    part, whole = similar
    side = lambda name: sets.select(F.col("id").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("n", "digest", "sketch")))
    known = pairs.join(side("a"), "a").join(side("b"), "b")
    same = (F.col("a_digest") == F.col("b_digest")) & (F.col("a_n") == F.col("b_n"))
    tested = stored(known.where(same | may_link(similar)).select("a", "b", same.alias("same")))
    open_pairs = tested.where("not same").select("a", "b")
    near = sifted(docs.select(key, text), key, open_pairs.select("a").union(open_pairs.select("b")))
    texts = lambda name: near.select(F.col(key).alias(name), F.col(text).alias(f"{name}_text"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, np.empty(0, np.uint64)
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if b != last:
                    last, own = b, shingles(b)
                other = shingles(a)
                common = len(np.intersect1d(own, other, assume_unique=True))
                keep.append(common * whole >= part * (len(own) + len(other) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = open_pairs.join(texts("a"), "a").join(texts("b"), "b").select("a", "b", "a_text", "b_text")
    kind = docs.schema[key].dataType.simpleString()
    return tested.where("same").select("a", "b").union(both.mapInArrow(compare, f"a {kind}, b {kind}"))


def places(sorted_values: np.ndarray) -> np.ndarray:
    """The place of each value among its equals, from 0."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def nearest(found: np.ndarray, most: int, each: int) -> tuple[np.ndarray, np.ndarray]:
    """Of rows (from, to, distance, group of to), the ``each`` nearest in each of the ``most`` nearest groups of every ``from``.

    Also tells what this leaves out for each row kept: nothing (0), more rows of the same group (1) or other groups (2).
    """
    if not len(found):
        return found, np.empty(0, np.int64)
    found = found[np.lexsort((found[:, 1], found[:, 2], found[:, 3], found[:, 0]))]
    first = np.flatnonzero(np.r_[True, (found[1:, [0, 3]] != found[:-1, [0, 3]]).any(1)])
    size = np.diff(np.r_[first, len(found)])
    place = np.arange(len(found)) - np.repeat(first, size)
    start, distance = found[first, 0], found[first, 2]
    order, rank = np.lexsort((distance, start)), np.empty(len(first), np.int64)
    rank[order] = places(start[order])
    groups = np.searchsorted(start, start, "right") - np.searchsorted(start, start)
    cut = np.where(groups > most, 2, size > each)
    keep = (place < each) & (np.repeat(rank, size) < most)
    return found[keep], np.repeat(cut, size)[keep]


def in_blocks(rows: DataFrame, block: int) -> DataFrame:
    """Deal each signature's rows into cells of bounded size, so that every row outside meets every other row.

    ``outside`` marks the rows to compare with all others of their ``signature``. They are cut into blocks, all rows
    into blocks of their own, and each two blocks meet in one cell. In a cell, ``seeks`` marks rows of the
    first block and ``sought`` rows of the second.
    """
    bucket = Window.partitionBy("signature")
    blocks = lambda n: F.ceil(n / block).cast("int")
    sizes = {"seekers": blocks(F.count_if("outside").over(bucket)), "others": blocks(F.count("*").over(bucket))}
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    cell = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    across = F.transform(F.sequence(F.lit(0), F.col("seekers") - 1), lambda i: cell(i, own("others")))
    along = F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda j: cell(own("seekers"), j))
    cells = F.when(F.col("outside"), F.array_union(across, along)).otherwise(across)
    dealt = rows.withColumns(sizes).where("seekers > 0").withColumn("cell", F.explode(cells))
    seeks, sought = F.col("outside") & (F.col("cell.i") == own("seekers")), F.col("cell.j") == own("others")
    return dealt.select(F.xxhash64("signature", "cell.i", "cell.j").alias("cell"), "id", "component", seeks.alias("seeks"), sought.alias("sought"))


def cross_pairs(meetings: DataFrame, similar: tuple[int, int], most: int, each: int) -> DataFrame:
    """Pairs of one cell but different groups that the sketches don't rule out.

    Each row that seeks gives pairs with the ``each`` nearest rows sought in each of the ``most`` nearest groups;
    ``cut`` tells what it had besides, as :func:`nearest` does.
    """
    part, whole = similar

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(table: pa.Table) -> pa.RecordBatch:
            column = lambda name: table.column(name).to_numpy()
            cell, group, n, sought = map(column, ("cell", "component", "n", "sought"))
            number = np.unique(group, return_inverse=True)[1]
            sketches = pa.concat_arrays(table.column("sketch").chunks)
            seekers = np.flatnonzero(column("seeks"))
            start = np.searchsorted(cell, cell[seekers])
            count = np.searchsorted(cell, cell[seekers], "right") - start
            found, waiting = [np.empty((0, 4), np.int64)], 0
            for own in np.split(np.arange(len(seekers)), np.flatnonzero(np.diff(np.cumsum(count) // PAIRS_AT_ONCE)) + 1):
                a = np.repeat(seekers[own], count[own])
                b = np.arange(len(a)) + np.repeat(start[own] - np.cumsum(count[own]) + count[own], count[own])
                good = sought[b] & (group[a] != group[b]) & (np.minimum(n[a], n[b]) * whole >= np.maximum(n[a], n[b]) * part)
                a, b = a[good], b[good]
                apart = least_apart(sketches, a, b)
                good = apart * (whole + part) <= (n[a] + n[b]) * (whole - part)
                found.append(np.c_[a, b, apart, number[b]][good])
                waiting += len(found[-1])
                if waiting > KEPT_PAIRS:
                    found, waiting = [nearest(np.concatenate(found), most + 1, each + 1)[0]], 0
            best, cut = nearest(np.concatenate(found), most, each)
            rows = np.unique(np.c_[best[:, :2].min(1), best[:, :2].max(1), cut], axis=0)
            ids = table.column("id").combine_chunks()
            return pa.RecordBatch.from_arrays([ids.take(pa.array(rows[:, 0])), ids.take(pa.array(rows[:, 1])), pa.array(rows[:, 2])], ["a", "b", "cut"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = batch.column(0).to_numpy()
            whole_ones = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on in the next batch
            if whole_ones or (waiting and waiting[-1].column(0)[-1].as_py() != cell[-1]):
                yield pairs(pa.Table.from_batches([*waiting, batch.slice(0, whole_ones)]))
                waiting = []
            waiting.append(batch.slice(whole_ones))
        if waiting:
            yield pairs(pa.Table.from_batches(waiting))

    kind = meetings.schema["id"].dataType.simpleString()
    rows = meetings.repartition("cell").sortWithinPartitions("cell", "id").select("cell", "id", "component", "n", "sketch", "seeks", "sought")
    return rows.mapInArrow(compare, f"a {kind}, b {kind}, cut long")


def near_duplicates(docs: DataFrame, similar: tuple[int, int] = SIMILAR, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's number of distinct shingles and the smallest id that links lead to.

    Two documents link if the Jaccard index of their sets is at least ``similar``. Null texts and texts without
    words have an empty set and no links. Rows that repeat an id count as one document; every row gives a row.
    """
    sets = set_table(docs, similar, key, text)
    first = sets.where("n > 0").groupBy("digest", "n").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = stored(sets.select("id", "digest", "n").join(first, ["digest", "n"]).where("id > first").select("id", "first", "digest"))
    distinct = sets.select("id", "digest", "signatures").join(copies, ["id", "digest"], "left_anti")
    bucket = Window.partitionBy("signature")
    shared = distinct.select("id", F.explode("signatures").alias("signature")).select("id", F.min("id").over(bucket).alias("first"))
    tried = stored(shared.where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct())
    # Near copies share many signatures. Those with the same first document count as one, named for it.
    shared = tried.select(F.col("a").alias("id"), F.col("b").alias("signature")).union(tried.select("b", "b").distinct())
    found = stored(links(tried, sets, docs, similar, key, text).union(copies.select("id", "first")))
    groups, most, each = components(found), FIRST_GROUPS, 1

    # Documents outside the group of their signature's first one may link to others there. One link joins a document to
    # a whole group, so it is first compared with the nearest of each group alone, and with more only if these don't link.
    own = lambda name: F.coalesce(name, F.col("id"))
    while True:
        grouped = shared.join(groups, "id", "left").withColumn("component", own("component"))
        outside = F.col("component") != F.min_by("component", "id").over(bucket)
        meetings = in_blocks(grouped.withColumn("outside", outside), BLOCK).join(sets.select("id", "n", F.col("fine_sketch").alias("sketch")), "id")
        near = stored(cross_pairs(meetings, similar, most, each).groupBy("a", "b").agg(F.max("cut").alias("cut")))
        if near.isEmpty():
            break
        more = stored(near.select("a", "b").join(tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"))
        new = stored(links(more, sets, docs, similar, key, text))
        if not new.isEmpty():
            groups = components(groups.union(new))
        side = lambda name: groups.select(F.col("id").alias(name), F.col("component").alias(f"{name}_component"))
        left = near.where("cut > 0").join(side("a"), "a", "left").join(side("b"), "b", "left")
        if left.where("cut = 2 OR coalesce(a_component, a) != coalesce(b_component, b)").isEmpty():
            break
        tried = tried.union(more)
        most, each = MORE * most, MORE * each
    return sets.join(groups, "id", "left").select(F.col("id").alias(key), F.col("n").alias("n_shingles"), own("component").alias("component_id"))
